"""Encode and decode texts with a SentencePiece vocabulary of the merge type.

A text starts as single characters.  An agenda holds the adjacent pairs that
together are a piece, best score first and leftmost first among equals; the
top pair is merged and its new neighbours enter the agenda, until it is empty.

No piece of such a vocabulary continues past a space or a line end, so a text
is encoded in units cut there, and frequent units come from a cache.  Every
newly encoded unit is compared with the ``sentencepiece`` library.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁"
#: Units remembered by a Python worker; the older half is dropped when it is full.
CACHE_UNITS = 600_000
#: Texts encoded together.
BATCH = 256


class PieceTokenizer:
    """Tokenizer for one model file, given as bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        if lib.encode("a a", out_type=str, add_bos=False)[0][0] != SPACE or len(lib.encode("  ")) == 0:
            raise ValueError("only models that keep spaces and add one before the text are supported")
        ids = range(lib.get_piece_size())
        self.text_of = {i: lib.id_to_piece(i) for i in ids}
        self.byte_of = {i: int(self.text_of[i][1:-1], 16) for i in ids if lib.is_byte(i)}
        self.id_of_byte = {b: i for i, b in self.byte_of.items()}
        whole = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.id_of = {self.text_of[i]: i for i in whole}
        self.score = {self.text_of[i]: -lib.get_score(i) for i in whole}
        if len(self.id_of_byte) != 256:
            raise ValueError("only models with a piece for each byte are supported")
        self._find_cuts()
        self.fresh: dict[str, str] = {}
        self.older: dict[str, str] = {}

    def _find_cuts(self) -> None:
        """Patterns that cut a text where no piece of this vocabulary continues."""
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.id_of):
            self.units = self.coarse_units = re.compile(r"(?s).+").findall
            self.joined = None
            return
        marks = re.escape(string.punctuation)
        self.coarse_units = re.compile(r" *[^ \n]+|\n| +").findall
        self.units = re.compile(rf" *[^ \n{marks}]+| *[{marks}]+|\n| +").findall
        # Pieces that do join a mark and another character: texts with such a pair are cut at spaces only.
        pairs = {a + b for p in self.id_of for a, b in zip(p, p[1:]) if SPACE != a and (a in string.punctuation) != (b in string.punctuation)}
        self.joined = re.compile("|".join(map(re.escape, sorted(pairs)))).search if pairs else None

    def cut(self, text: str | None) -> list[str]:
        if not text:
            return []
        text = " " + text.replace(SPACE, " ")  # a space mark in the text itself is the same symbol as a space
        return self.coarse_units(text) if self.joined and self.joined(text) else self.units(text)

    def merge(self, text: str) -> list[int]:
        """Piece ids of a text whose spaces are already marked."""
        score_of, end = self.score.get, len(text)
        agenda = [(score, i, pair) for i, pair in enumerate(map(add, text, text[1:])) if (score := score_of(pair)) is not None]
        symbols: list[str | None] = list(text)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            left, j = symbols[i], after[i]
            if left is None or j == end or left + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                longer = pair + symbols[k]
                if (score := score_of(longer)) is not None:
                    heappush(agenda, (score, i, longer))
            h = before[i]
            if h >= 0:
                longer = symbols[h] + pair
                if (score := score_of(longer)) is not None:
                    heappush(agenda, (score, h, longer))
        try:
            return [self.id_of[symbol] for symbol in symbols if symbol is not None]
        except KeyError:
            bytes_of = lambda symbol: [self.id_of_byte[b] for b in symbol.encode()]
            return [i for s in symbols if s is not None for i in ([self.id_of[s]] if s in self.id_of else bytes_of(s))]

    def spell(self, ids: list[int]) -> str:
        """Text of the pieces; the space put before the text is still there."""
        text = "".join([self.text_of[i] for i in ids])
        if "<0x" in text:
            # Byte pieces that follow each other are decoded together.
            runs = groupby(ids, self.byte_of.__contains__)
            text = "".join(
                bytes(map(self.byte_of.get, run)).decode(errors="replace") if raw else "".join(map(self.text_of.get, run)) for raw, run in runs
            )
        return text.replace(SPACE, " ")

    def learn(self, units: set[str]) -> None:
        """Encode units that are not in the cache and compare them with the library."""
        new = []
        for unit in units:
            if unit not in self.fresh:
                if unit in self.older:
                    self.fresh[unit] = self.older[unit]
                else:
                    new.append(unit)
        ids = [self.merge(unit.replace(" ", SPACE)) for unit in new]
        spelt = [self.spell(i) for i in ids]
        # The library puts a space before a text; a unit without one is shown to it after a line end.
        spaced = [unit[0] == " " for unit in new]
        theirs = self.library.encode([u[1:] if s else "\n" + u for u, s in zip(new, spaced)], num_threads=1)
        for unit, mine, text, s, their in zip(new, ids, spelt, spaced, theirs):
            # A lone space is an empty text to the library.
            if text != unit or mine != (their if s else their[2:]) and unit != " ":
                raise ValueError(f"encoding of {unit!r} differs from the library's")
            self.fresh[unit] = ",".join(map(str, mine))

    def encode_batch(self, texts: list[str | None]) -> Iterator[tuple[int, str, str]]:
        """For each text: its number of ids, the ids joined by commas, and the text decoded from them."""
        cut = [self.cut(text) for text in texts]
        self.learn(set().union(*cut))
        for units in cut:
            ids = ",".join(map(self.fresh.__getitem__, units))
            numbers = [*map(int, ids.split(","))] if ids else []
            yield len(numbers), ids, self.spell(numbers)[1:]
        if len(self.fresh) > CACHE_UNITS // 2:
            self.older, self.fresh = self.fresh, {}


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME), "rb") as file:
        return file.read()


_loaded: dict[bytes, PieceTokenizer] = {}


def _tokenizer(model: bytes) -> PieceTokenizer:
    """The worker's tokenizer, kept from task to task with its cache."""
    key = hashlib.sha256(model).digest()
    if key not in _loaded:
        _loaded[key] = PieceTokenizer(model)
    return _loaded[key]


def _per_text(documents: DataFrame, columns: tuple[str, str], model_path: str | None, schema: str, row: Callable) -> DataFrame:
    # The model file (half a megabyte) is read where the job starts and travels with the function.
    model = _model(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in batches:
            for first in range(0, len(batch), BATCH):
                part = batch.slice(first, BATCH)
                rows = [row(*r) for r in tokenizer.encode_batch(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows))], names=names)

    ids = documents.select(F.col(columns[0]), F.col(columns[1]).cast("string").alias("text"))
    kind = ids.schema[0].dataType.simpleString()
    names = ["id", *(c.split()[0] for c in schema.split(", "))]
    return ids.mapInArrow(encode, f"id {kind}, {schema}").withColumnRenamed("id", columns[0])


def tokenize(documents: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    Returns the id column, ``n_tokens``, ``token_ids`` (array of int) and
    ``decoded``.  Null and empty texts have no tokens and decode to an empty
    text.  The model file defaults to piece_bpe_32k.model in TOKENIZER_DIR.
    Repeated rows give repeated results, an empty table gives none, a text is
    encoded as a whole however long, and other columns play no part.
    """
    row = lambda n, ids, text: (n, ids, text)
    found = _per_text(documents, (id_column, text_column), model_path, "n_tokens long, ids string, decoded string", row)
    ids = F.when(F.col("ids") == "", F.array().cast("array<int>")).otherwise(F.split("ids", ",").cast("array<int>"))
    return found.select(id_column, "n_tokens", ids.alias("token_ids"), "decoded")


def token_digests(documents: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Digests of what ``tokenize`` returns, for comparing runs and tokenizers.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    row = lambda n, ids, text: (n, digest(ids), digest(text))
    return _per_text(documents, (id_column, text_column), model_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", row)
