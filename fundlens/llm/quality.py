"""Score the quality of texts with a factorisation machine.

Inputs are hashed words, twenty statistics of the text's structure and the
size classes of the document.  Besides a weight, every input has a small
vector; two inputs interact by the product of their vectors.  The sum over all
pairs is half of (square of the summed vectors minus the sum of their
squares), so scoring takes time linear in the text.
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
TRAINING_ROWS = 4000
#: Least score of a text that counts as good.
THRESHOLD = 0.3
WORD_BITS = 14
FACTORS = 4

_BYTES = np.arange(256)
_KINDS = np.stack(
    [(_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), _BYTES == 32, _BYTES == 10, _BYTES >= 128]
    + [np.isin(_BYTES, [ord(c) for c in marks]) for marks in (".,;:?", "!", "$%&#*@^~", "|<>{}[]\\/=_", "'\"()-+")]
).astype(np.float64)
SIZE_CLASSES = 16
STATISTICS = len(_KINDS) + 9


def _distinct(hashes: np.ndarray) -> float:
    found = np.sort(hashes)
    return (1 + np.count_nonzero(found[1:] != found[:-1])) / len(found) if len(found) else 1.0


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hash bucket of every word and the dense inputs."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        at = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        hashes, starts, ends, rows = words(part, at)
        lengths, buckets = (ends - starts).astype(np.float64), (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)
        breaks = np.flatnonzero(part == 10)
        for k in range(last - first):
            lo, hi, size = rows[k], rows[k + 1], int(at[k + 1] - at[k])
            h, length = hashes[lo:hi], lengths[lo:hi]
            dense = np.zeros(STATISTICS + SIZE_CLASSES)
            if hi > lo:
                dense[: len(_KINDS)] = _KINDS @ np.bincount(part[at[k] : at[k + 1]], minlength=256) / size
                # First words of the lines stand for the lines.
                inner = breaks[np.searchsorted(breaks, at[k]) : np.searchsorted(breaks, at[k + 1])]
                heads = np.minimum(np.searchsorted(starts[lo:hi], np.concatenate(([at[k]], inner))), hi - lo - 1)
                pairs = h[1:] ^ (h[:-1] << np.uint64(1))
                n = hi - lo
                dense[len(_KINDS) : STATISTICS] = (
                    _distinct(h), _distinct(pairs), _distinct(h[heads]), min(length.mean() / 10, 3), min(length.std() / 10, 3),
                    (length == 1).mean(), (length > 20).mean(), min(len(heads) / n, 1), np.log1p(n) / 10,
                )
            dense[STATISTICS + min(SIZE_CLASSES - 1, size.bit_length())] = 1
            yield buckets[lo:hi], dense


def packed_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(features(batch.column(0)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array([w.tobytes() for w, _ in found], pa.binary()), pa.array([d.tobytes() for _, d in found], pa.binary())],
            names=["label", "words", "dense"],
        )


class FactorisationMachine:
    """Weights and interaction vectors of hashed words and dense inputs."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        dense = STATISTICS + SIZE_CLASSES
        # Column 0 holds the weight, the others the interaction vector.
        self.of_word = rng.normal(0, 0.01, (1 << WORD_BITS, 1 + FACTORS))
        self.of_dense = rng.normal(0, 0.05, (dense, 1 + FACTORS))
        self.of_word[:, 0] = self.of_dense[:, 0] = 0
        self.bias, self.mean, self.scale = 0.0, np.zeros(dense), np.ones(dense)

    def _parts(self, buckets: list[np.ndarray], dense: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log-odds, summed vectors, and the value of each word of the texts."""
        lengths = np.array([len(b) for b in buckets])
        every = np.concatenate([*buckets, np.zeros(1, np.int32)])
        value = np.repeat(1 / np.sqrt(np.maximum(lengths, 1)), lengths)
        rows = self.of_word[every[:-1]] * value[:, None]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        x = np.clip((dense - self.mean) / self.scale, -8, 8)
        total, squares = x @ self.of_dense, (x**2) @ (self.of_dense[:, 1:] ** 2)
        full = np.flatnonzero(lengths)
        if len(full):
            total[full] += np.add.reduceat(rows, ends[full])
            squares[full] += np.add.reduceat(rows[:, 1:] ** 2, ends[full])
        odds = self.bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2) - squares).sum(axis=1)
        return np.clip(odds, -30, 30), total[:, 1:], every[:-1], value, lengths, x

    def score(self, buckets: list[np.ndarray], dense: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._parts(buckets, dense)[0])) if len(buckets) else np.zeros(0)

    def fit(self, buckets: list[np.ndarray], dense: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 100) -> FactorisationMachine:
        """Adam on the logistic loss, with shrinking of all weights."""
        self.mean, self.scale = dense.mean(axis=0), dense.std(axis=0) + 0.02
        share = np.clip(y.mean(), 0.02, 0.98)
        self.bias = float(np.log(share / (1 - share)))
        rng, tables = np.random.default_rng(5), [self.of_word, self.of_dense]
        m, v = ([np.zeros_like(t) for t in tables] for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(y), min(batch, len(y)))
            odds, total, every, value, lengths, x = self._parts([buckets[r] for r in rows], dense[rows])
            error = (1 / (1 + np.exp(-odds)) - y[rows]) / len(rows)
            per_word = np.repeat(error, lengths) * value
            sums = np.repeat(total, lengths, axis=0)
            in_word = np.empty_like(self.of_word)
            in_word[:, 0] = np.bincount(every, per_word, len(in_word))
            squared = np.bincount(every, per_word * value, len(in_word))
            for k in range(FACTORS):
                in_word[:, k + 1] = np.bincount(every, per_word * sums[:, k], len(in_word)) - squared * self.of_word[:, k + 1]
            in_dense = np.empty_like(self.of_dense)
            in_dense[:, 0] = error @ x
            in_dense[:, 1:] = x.T @ (error[:, None] * total) - (error @ x**2)[:, None] * self.of_dense[:, 1:]
            rate = 0.03 * (1 - step / (steps + 1))
            for k, (table, slope, shrink) in enumerate(((self.of_word, in_word, 1e-3), (self.of_dense, in_dense, 1e-4))):
                slope = slope + shrink * table
                m[k], v[k] = 0.9 * m[k] + 0.1 * slope, 0.99 * v[k] + 0.01 * slope**2
                table -= rate * (1, 0.1)[k == 0] * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-6)
            self.bias -= rate * float(error.sum())
        return self


def train_quality_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_column: str = "doc_id", text_column: str = "text") -> FactorisationMachine:
    """Fit the model on at most ``rows`` labelled texts that are not held out."""
    sample = labelled_sample(documents, labels, "quality", rows, id_column, text_column)
    packed = sample.mapInArrow(packed_features, "label double, words binary, dense binary").toArrow()
    model = FactorisationMachine()
    if len(packed):
        buckets = [np.frombuffer(w.as_buffer(), np.int32) for w in packed.column(1)]
        dense = np.stack([np.frombuffer(d.as_buffer(), np.float64) for d in packed.column(2)])
        model.fit(buckets, dense, packed.column(0).to_numpy())
    return model


def score_quality(
    documents: DataFrame, labels: DataFrame, model: FactorisationMachine | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Quality score of every whole text.

    Returns for each input row: the id, ``held_out`` (the id never takes part
    in learning), ``score`` from 0 to 1, higher for better texts, and
    ``predicted`` (1 from a score of 0.3).  Null and empty texts are scored as
    texts without words.  Only the text decides the score; other columns play
    no part.  Without any label, scores stay close to 0.5.
    """
    model = model or train_quality_model(documents, labels, id_column=id_column, text_column=text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                found = list(features(part.column(1)))
                scores = model.score([b for b, _ in found], np.stack([d for _, d in found]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=["id", "score"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    scored = texts.mapInArrow(score, f"id {texts.schema[0].dataType.simpleString()}, score double")
    return scored.select(
        F.col("id").alias(id_column), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
