"""Exact nearest vectors by inner product, with bounds that skip most products.

Vectors are cut into equal segments, coarse ones first.  The mean and the
deviation of each segment bound the distance of two vectors from below, and
so, with their lengths, the inner product from above.  A query compares a block
of vectors by the coarse bound, then the finer one, and computes exact products
only where the bound reaches its fifth best product so far.

Queries and vectors are packed into blocks of small whole numbers.  Query blocks
are sent to the vector blocks, which stay where they are.  In a first round each
query meets one block only; its k-th best product there is a floor for the
second round, in which bounds below it rule out most vectors at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize

SCALE = 256.0
#: Segments of the coarse and of the finer bound.
SEGMENTS = (4, 16)
#: Vectors and queries in a block.
VECTOR_BLOCK, QUERY_BLOCK = 4096, 1024


def _pack(size: int):
    """Pack sorted rows (block, width, id, values) into one row per block."""

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        values = rows.column("values").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        whole = np.floor(SCALE * values.astype(np.float64)).astype(np.int64)
        kind = next(k for k in (np.int16, np.int32, np.int64) if k == np.int64 or np.abs(whole).max(initial=0) < np.iinfo(k).max)
        ids = rows.column("id").to_numpy().astype(np.int64)
        least = rows.column("least").to_numpy().astype(np.float64)
        packed = {"ids": ids, "least": least, "whole": whole.astype(kind)}
        return pa.table({"width": [key[0].as_py()], "block": [key[1].as_py()], **{k: [v.tobytes()] for k, v in packed.items()}})

    return pack


def _block_counts(vectors: DataFrame, size: int) -> DataFrame:
    """How many blocks the vectors of each width take: one row for each width."""
    return vectors.groupBy("width").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors (id, width, values, least) of one width in blocks of about ``size``, dealt by a hash of the id."""
    dealt = vectors.join(F.broadcast(_block_counts(vectors, size)), "width")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    packed = dealt.select("width", "block", "id", "values", "least").groupBy("width", "block")
    return packed.applyInArrow(_pack(size), "width long, block long, ids binary, least binary, whole binary")


def _statistics(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of the segments, scaled so that their products bound the inner product."""
    width = x.shape[1] // segments
    parts = x[:, : width * segments].reshape(len(x), segments, width)
    mean = parts.mean(axis=2)
    deviation = np.sqrt(np.maximum(0, (parts**2).mean(axis=2) - mean**2))
    return mean * np.sqrt(width), deviation * np.sqrt(width)


def _bounds(q: np.ndarray, x: np.ndarray, segments: int) -> np.ndarray:
    """Largest inner products that the segment statistics allow.

    With lower-bound distance d, the product is at most (|q|² + |x|² - d²) / 2.
    """
    (qm, qd), (xm, xd) = _statistics(q, segments), _statistics(x, segments)
    rest = x.shape[1] // segments * segments
    tail = np.linalg.norm(q[:, rest:], axis=1)[:, None] * np.linalg.norm(x[:, rest:], axis=1)
    most = qm @ xm.T + qd @ xd.T + tail
    return most + 1e-9 * np.abs(most) + 1e-3


def _best(key: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The k highest products, ties to the smaller id."""
    return np.lexsort((ids, -key))[:k]


def _unpacked(packed: bytes, rows: int, width: int) -> np.ndarray:
    """Vectors packed by ``_pack``; the length tells the size of the numbers."""
    size = len(packed) // (rows * width) if rows and width else 8
    return np.frombuffer(packed, f"i{size}").reshape(rows, width).astype(np.int64)


def _search_block(q_ids: np.ndarray, q: np.ndarray, floor: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    exact = np.abs(q).max(initial=0).astype(float) * np.abs(x).max(initial=0).astype(float) * max(1, q.shape[1]) < 2**52
    kind = np.float64 if exact else object  # Python integers where doubles could round
    qf, xf = q.astype(np.float64), x.astype(np.float64)
    coarse = [s for s in SEGMENTS if s <= q.shape[1]]
    first = _bounds(qf, xf, coarse[0]) if coarse else np.full((len(q), len(x)), np.inf)
    fine = [_statistics(v, coarse[-1]) for v in (qf, xf)] if coarse else None
    exact_q, exact_x = q.astype(kind), x.astype(kind)
    for i in np.flatnonzero(first.max(axis=1, initial=-np.inf) >= floor):
        others = ids != q_ids[i]
        bound = np.where(others, first[i], -np.inf)
        seed = np.argpartition(-bound, min(2 * k, len(ids)) - 1)[: 2 * k]
        seed = seed[others[seed]]
        if not len(seed):
            continue
        products = exact_x[seed] @ exact_q[i]
        least = max(floor[i], np.sort(products)[-k] if len(seed) >= k else -np.inf)
        left = np.flatnonzero(bound >= least)
        if fine is not None and len(left) > k:
            (qm, qd), (xm, xd) = fine
            most = xm[left] @ qm[i] + xd[left] @ qd[i]
            rest = q.shape[1] // coarse[-1] * coarse[-1]
            if rest < q.shape[1]:
                most = most + np.linalg.norm(qf[i, rest:]) * np.linalg.norm(xf[left][:, rest:], axis=1)
            left = left[most + 1e-9 * np.abs(most) + 1e-3 >= least]
        products = exact_x[left] @ exact_q[i]
        for j in _best(products, ids[left], k):
            yield int(q_ids[i]), int(ids[left[j]]), int(products[j])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Components x count as floor(256 * x).  ``is_query`` marks the queries; all
    other rows, and the other queries, are candidates.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    query has fewer rows if there are fewer candidates.  Vectors that are null
    or hold a null, NaN or infinite component take no part; vectors are
    compared with those of the same width.  Rows repeated with an id count once,
    an empty table gives none, and other columns play no part.
    """
    values = F.col(vector_column).cast("array<double>")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = vectors.where(values.isNotNull() & finite & F.col(id_column).isNotNull())
    sound = sound.select(F.col(id_column).cast("long").alias("id"), F.size(values).alias("width"), values.alias("values"), is_query.alias("query"))
    sound = materialize(sound.dropDuplicates(["id"]).withColumn("least", F.lit(float("-inf"))))
    name = lambda frame, start: frame.select("width", *[F.col(c).alias(f"{start}_{c}") for c in ("block", "ids", "least", "whole")])
    blocks = name(materialize(_blocks(sound, VECTOR_BLOCK)), "x").drop("x_least")
    counts = F.broadcast(_block_counts(sound, VECTOR_BLOCK))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, ids, floor = (np.frombuffer(row[c], kind) for c, kind in (("q_ids", np.int64), ("x_ids", np.int64), ("q_least", np.float64)))
                q, x = (_unpacked(row[c], n, row["width"]) for c, n in (("q_whole", len(q_ids)), ("x_whole", len(ids))))
                found = list(_search_block(q_ids, q, floor, ids, x, k))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], names=["query_id", "vec_id", "score"])

    def best(queries: DataFrame, met: Column) -> DataFrame:
        """The k best products of each query in the vector blocks that its own block meets."""
        sent = name(_blocks(queries, QUERY_BLOCK), "q").join(counts, "width").withColumn("x_block", F.explode(met))
        # Each vector block has a key of its own and is shuffled once, however many query blocks come to it.
        found = sent.join(blocks, ["width", "x_block"]).mapInArrow(search, "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    queries = sound.where("query")
    first = best(queries, F.array(F.pmod(F.col("q_block"), F.col("blocks"))))
    floors = materialize(first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least")))
    queries = queries.drop("least").join(floors, "id", "left").na.fill(float("-inf"), ["least"])
    return best(queries, F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))
