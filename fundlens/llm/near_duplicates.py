"""Near-duplicate documents: MinHash bands, confirmed links, connected components.

1. Every document gets 128 minima of universal hashes over its set of
   five-word shingles.  Documents with equal sets are one class from here on.
2. Four minima make a band; classes that share a band's key are a bucket.
   A pair at the similarity asked for (0.75) shares none of the 32 bands with
   a chance of 5 in a million.
3. In each bucket every class is first compared with the smallest one, which
   takes as many comparisons as the bucket has members.  Links are confirmed
   on the full shingle sets, and linked classes merged.
4. Buckets that still hold unmerged classes are compared in blocks, pairs of
   the same component excepted.  Sketches kept in numpy arrays decide which
   pairs are worth confirming, so unlike pairs never become rows.
5. Components come from alternating large-star and small-star steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.text_hashing import shingle_sets
from fundlens.session import materialize

SIMILARITY_PERCENT = 75
SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4
#: Cells of the finer sketch that decides which pairs are confirmed.
CELLS = 1024
#: Sets smaller than this are confirmed without a look at the sketches, in which a few collisions would weigh much.
SMALL_SET = 64
#: Classes of one bucket compared in one step; larger buckets are split into blocks.
BLOCK = 4096

_RNG = np.random.default_rng(75)
_FACTORS = _RNG.integers(1, 2**63, (BANDS * BAND_ROWS, 1), dtype=np.uint64) | np.uint64(1)
_SHIFTS = _RNG.integers(0, 2**63, (BANDS * BAND_ROWS, 1), dtype=np.uint64)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each universal hash over the shingles, in pieces that fit the cache."""
    low = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 1024):
        np.minimum(low, (_FACTORS * shingles[k : k + 1024] + _SHIFTS).min(axis=1), out=low)
    return low


def _cells(shingles: np.ndarray) -> np.ndarray:
    """One byte for each of CELLS hash ranges: that of the smallest shingle there, or 0."""
    out = np.zeros(CELLS, np.uint8)
    # Sorted shingles written backwards: the smallest of a range stays.
    out[(shingles >> np.uint64(54)).astype(np.int64)[::-1]] = ((shingles % np.uint64(255)) + np.uint64(1))[::-1]
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, bands, sketches = [], [], [], []
        for shingles in shingle_sets(batch.column(1), SHINGLE_WORDS):
            counts.append(len(shingles))
            if not len(shingles):
                digests.append(None), bands.append(None), sketches.append(None)
                continue
            low = _minima(shingles)
            keys = low.reshape(BANDS, BAND_ROWS)
            key = np.arange(1, BANDS + 1, dtype=np.uint64)
            for k in range(BAND_ROWS):
                key = (key ^ keys[:, k]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            bands.append(key.view(np.int64))
            sketches.append((low >> np.uint64(40)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            names=["id", "n", "digest", "bands", "sketch"],
        )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 256):
            part = batch.slice(first, 256)
            sets = list(shingle_sets(part.column(1), SHINGLE_WORDS))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([_cells(s).tobytes() for s in sets], pa.binary())],
                names=["id", "shingles", "cells"],
            )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.sort(np.concatenate((a, b)))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * shared >= SIMILARITY_PERCENT * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["u", "v"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (u, v) whose shingle sets, taken from ``sets``, are similar enough."""
    of = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(of("u"), "u").join(of("v"), "v").select("u", "v", "u_set", "v_set")
    return both.mapInArrow(_confirm, "u long, v long")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, as (node, component).

    ``links`` holds undirected edges (u, v).  Large-star ties every larger
    neighbour of a node to the smallest one, small-star every smaller one,
    until each component is a star around its smallest node.  A node's
    neighbours are never gathered: each step is an aggregation and a join.
    """
    edges = materialize(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while True:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = near.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        after = materialize(small.where("u != v").distinct())
        # A star forest is a fixed point of both steps.
        roots = after.select(F.col("v").alias("u")).distinct()
        if after.join(roots, "u", "left_semi").isEmpty() and after.groupBy("u").count().where("count > 1").isEmpty():
            return after.select(F.col("u").alias("node"), F.col("v").alias("component"))
        edges = after


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely links between components, from rows sorted by bucket and block pair."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
        at = _group_starts(table)
        for lo, hi in zip(at[:-1], at[1:]):
            yield from _compare_group(table.slice(lo, hi - lo))
        rest = table.slice(at[-1])
    if rest is not None and len(rest):
        yield from _compare_group(rest)


def _group_starts(table: pa.Table) -> np.ndarray:
    keys = np.stack([table.column(c).to_numpy() for c in ("key", "low", "high")], axis=1)
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    return np.flatnonzero(new) if len(keys) else np.zeros(1, np.int64)


def _matrix(table: pa.Table, name: str, width: int, kind: type = np.uint8) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(-1, width)


def _compare_group(group: pa.Table) -> Iterator[pa.RecordBatch]:
    ids, label, n, block = (group.column(c).to_numpy() for c in ("id", "label", "n", "block"))
    if len(ids) < 2 or (label == label[0]).all():
        return
    low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
    key = group.column("key")[0].as_py()
    sketch, cells = _matrix(group, "sketch", BANDS * BAND_ROWS), _matrix(group, "cells", CELLS)
    bands = np.array(group.column("bands").to_pylist(), np.int64)
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    us, vs = [], []
    for i in left:
        others = right[right > i] if low == high else right
        small, large = np.minimum(n[others], n[i]), np.maximum(n[others], n[i])
        others = others[(label[others] != label[i]) & (100 * small >= SIMILARITY_PERCENT * large)]
        few = n[others] < SMALL_SET
        # Four standard deviations below the similarity asked for, by either sketch.
        likely = few | ((sketch[others] == sketch[i]).mean(axis=1) >= SIMILARITY_PERCENT / 100 - 0.155)
        others, few = others[likely], few[likely]
        if len(others):
            used = (cells[others] | cells[i]) != 0
            same = (cells[others] == cells[i]) & used
            others = others[few | (same.sum(axis=1) >= (SIMILARITY_PERCENT / 100 - 0.055) * used.sum(axis=1))]
        if len(others):
            # A pair is told only by the first band it shares.
            shared = bands[others] == bands[i]
            others = others[bands[i][shared.argmax(axis=1)] == key]
            us.append(np.full(len(others), ids[i]))
            vs.append(ids[others])
    if us:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(us)), pa.array(np.concatenate(vs))], names=["u", "v"])


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked when their sets of five-word shingles (words
    lower-cased in A-Z) have a Jaccard similarity of 0.75 or more.  Returns
    for each input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    it is that smallest one).  Null, empty and blank texts have no shingles
    and are linked with nothing; a text of fewer than five words is one
    shingle.  Rows with a null id are left out.  Rows repeated with an id and a
    text give repeated results, an empty table gives none, and texts are
    compared as a whole however long.  Further columns play no part.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    signed = materialize(texts.mapInArrow(_sign, "id long, n long, digest binary, bands array<long>, sketch binary"))
    classes = materialize(
        signed.where("digest is not null").groupBy("digest").agg(F.min(F.struct("id", "n", "bands", "sketch")).alias("c")).select("digest", "c.*")
    )
    keys = classes.select("id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.count("*").alias("members"), F.min("id").alias("pivot")).where("members > 1")
    buckets = materialize(keys.join(buckets, "key"))
    pairs = buckets.where("id != pivot").select(F.col("pivot").alias("u"), F.col("id").alias("v")).distinct()
    wanted = buckets.select("id").distinct()
    sets = materialize(texts.join(wanted, "id", "left_semi").mapInArrow(_shingles, "id long, shingles binary, cells binary"))

    links = materialize(_links(pairs, sets))
    stars = connected_components(links)
    labelled = buckets.join(stars.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("component", "id"))
    labelled = materialize(labelled.select("key", "id", "label", "members"))
    mixed = labelled.groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a != b").select("key")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    left = (
        labelled.join(mixed, "key", "left_semi")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "label")
        .join(classes.select("id", "n", "bands", "sketch"), "id")
        .join(sets.select("id", "cells"), "id")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "id")
    )
    more = materialize(_links(left.mapInArrow(_compare, "u long, v long"), sets))
    if not more.isEmpty():
        stars = connected_components(links.unionByName(more))

    component = classes.select("digest", "id").join(stars.withColumnRenamed("node", "id"), "id", "left")
    component = component.select("digest", F.coalesce("component", "id").alias("component"))
    found = signed.select("id", "n", "digest").join(component, "digest", "left").withColumn("component", F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
