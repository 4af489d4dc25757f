"""Find toxic documents and their offending sentences.

Only whole documents are labelled, so the model learns by multiple instances:
a document is toxic if any of its sentences is.  Each sentence has a
probability from the weights of its words and of their beginnings (so that
inflected forms count together), and the document's is their noisy-or, one
minus the chance that no sentence is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.labelled_sample import held_out, labelled_sample
from fundlens.llm.text_hashing import slices, text_bytes, words

#: Labelled texts used for learning; further ones are not read by the fit.
TRAINING_ROWS = 5000
#: Least score of a toxic document, and of a sentence that is reported.
THRESHOLD = 0.5
WORD_BITS = 18
#: Lengths in bytes of the word beginnings that have weights of their own.
STEMS = (4, 5, 6, 7, 8)

_MARKS = np.arange(128)
_MARKS = _MARKS[[not chr(c).isalnum() for c in _MARKS]]
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


def sentence_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: word buckets, the sentence of each word, and the sentences' first and last byte.

    Marks between and inside words are dropped, and letter case ignored.
    Sentences without words are left out.
    """
    data, offsets = text_bytes(texts)
    plain = np.arange(256, dtype=np.uint8)
    plain[_MARKS] = 32
    for first, last in slices(offsets):
        at = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        hashes, starts, ends, rows = words(plain[part], at, STEMS)
        used = hashes != 0
        buckets = (hashes[used] >> np.uint64(64 - WORD_BITS)).astype(np.int32)
        before = np.concatenate(([0], np.cumsum(used.sum(axis=1))))
        sentence = np.searchsorted(np.flatnonzero(_ENDS[part]), starts)
        for k in range(last - first):
            lo, hi = rows[k], rows[k + 1]
            own = sentence[lo:hi]
            new = np.ones(hi - lo, bool)
            new[1:] = own[1:] != own[:-1]
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], hi - lo)[: len(heads)] - 1
            number = np.repeat((np.cumsum(new) - 1).astype(np.int32), np.diff(before[lo : hi + 1]))
            yield buckets[before[lo] : before[hi]], number, starts[lo:hi][heads] - at[k], ends[lo:hi][tails] - at[k]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(sentence_words(batch.column(0)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array([w.tobytes() for w, *_ in found], pa.binary()), pa.array([s.tobytes() for _, s, *_ in found], pa.binary())],
            names=["label", "words", "sentences"],
        )


class SentenceModel:
    """Word weights and a common offset of the sentences' log-odds."""

    def __init__(self) -> None:
        self.weights, self.offset = np.zeros(1 << WORD_BITS), -7.0

    def odds(self, buckets: np.ndarray, sentences: np.ndarray) -> np.ndarray:
        """Log-odds of each sentence of a text."""
        return self.offset + np.bincount(sentences, self.weights[buckets]) if len(buckets) else np.zeros(0)

    def fit(self, buckets: list[np.ndarray], sentences: list[np.ndarray], y: np.ndarray, steps: int = 150, price: float = 0.5) -> SentenceModel:
        """Proximal Adam on the documents' likelihood; weights that do not pay for themselves stay 0."""
        counts = np.array([s[-1] + 1 if len(s) else 0 for s in sentences], np.int64)
        before = np.concatenate(([0], np.cumsum(counts)))
        word, sentence = np.concatenate(buckets), np.concatenate([s + b for s, b in zip(sentences, before)])
        document = np.repeat(np.arange(len(y)), counts)
        # A word can only matter if it occurs in more than one toxic document.
        toxic = np.concatenate([np.unique(b) for b, t in zip(buckets, y) if t > 0.5] or [np.zeros(0, np.int32)])
        known = np.flatnonzero(np.bincount(toxic, minlength=len(self.weights)) >= 2)
        place = np.full(len(self.weights), -1)
        place[known] = np.arange(len(known))
        use = place[word] >= 0
        word, sentence = place[word[use]], sentence[use]
        w, offset = np.zeros(len(known)), self.offset
        m, v = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
        for step in range(1, steps + 1):
            z = np.clip(offset + np.bincount(sentence, w[word], before[-1]), -30, 30)
            none = np.bincount(document, np.logaddexp(0, z), len(y))  # minus the log of the chance that no sentence is toxic
            chance = np.exp(-none)
            # A small part of the labels is wrong; no single one may weigh without bound.
            push = np.where(y > 0.5, -chance / (1 - chance + 0.01), 1.0)
            slope = push[document] / (1 + np.exp(-z)) / len(y)
            full = np.append(np.bincount(word, slope[sentence], len(known)), slope.sum())
            m, v = 0.9 * m + 0.1 * full, 0.99 * v + 0.01 * full**2
            rate = 0.3 * (1 - step / (steps + 1)) + 0.01
            scale = rate / (np.sqrt(v / (1 - 0.99**step)) + 1e-5)
            move = scale * m / (1 - 0.9**step)
            w = w - move[:-1]
            w = np.sign(w) * np.maximum(0, np.abs(w) - scale[:-1] * price / len(y))
            offset -= move[-1]
        self.weights[known], self.offset = w, float(offset)
        return self


def train_toxicity_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_column: str = "doc_id", text_column: str = "text") -> SentenceModel:
    """Fit the model on at most ``rows`` labelled texts that are not held out."""
    sample = labelled_sample(documents, labels, "toxic", rows, id_column, text_column)
    packed = sample.mapInArrow(_pack, "label double, words binary, sentences binary").toArrow()
    model = SentenceModel()
    if len(packed):
        arrays = ([np.frombuffer(x.as_buffer(), np.int32) for x in packed.column(k)] for k in (1, 2))
        model.fit(*arrays, packed.column(0).to_numpy())
    return model


def score_toxicity(
    documents: DataFrame, labels: DataFrame, model: SentenceModel | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Toxicity of every whole text, and where it lies.

    Returns for each input row: the id, ``held_out`` (the id never takes part
    in learning), ``score`` from 0 to 1, ``predicted`` (1 from a score of 0.5)
    and ``sentences``: start and end (UTF-8 bytes) and score of each sentence
    that is itself at least 0.5.  Null, empty and wordless texts score 0.
    Only the text decides the score; other columns play no part.
    """
    model = model or train_toxicity_model(documents, labels, id_column=id_column, text_column=text_column)
    used = np.flatnonzero(model.weights)
    weights, offset, size = model.weights[used], model.offset, len(model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SentenceModel()
        own.weights, own.offset = np.zeros(size), offset
        own.weights[used] = weights
        for batch in batches:
            scores, located = [], []
            for buckets, sentences, starts, ends in sentence_words(batch.column(1)):
                z = np.clip(own.odds(buckets, sentences), -30, 30)
                scores.append(float(-np.expm1(-np.logaddexp(0, z).sum())))
                located.append([{"start": int(starts[k]), "end": int(ends[k]), "score": float(1 / (1 + np.exp(-z[k])))} for k in np.flatnonzero(z >= 0)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(located, kind)], names=["id", "score", "sentences"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    spans = "array<struct<start: long, end: long, score: double>>"
    scored = texts.mapInArrow(score, f"id {texts.schema[0].dataType.simpleString()}, score double, sentences {spans}")
    return scored.select(
        F.col("id").alias(id_column),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "sentences",
    )
