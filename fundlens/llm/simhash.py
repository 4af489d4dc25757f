"""Near duplicates by SimHash: 64-bit fingerprints compared exactly, tile by tile.

Documents with equal fingerprints are one class.  Classes are put into tiles by
the population counts of the four 16-bit words of their fingerprints.  Two
fingerprints within the radius have counts whose differences add up to no more
than the radius, so all other pairs of tiles are skipped.  The rest is compared
with exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.near_duplicates import connected_components
from fundlens.session import materialize

SHINGLE_WORDS, RADIUS, SEED = 3, 2, 42
#: Classes in a tile, on average at most.
TILE = 4096
#: Words of a fingerprint whose population counts are told apart, and the base that packs these into a number.
PARTS, BASE = 4, 32
#: Hashes whose bits are counted at once.
HASHES = 1 << 14

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes | None) -> int:
    """Majority of each bit over the hashes of all word shingles, repeats included; 0 without words."""
    words = (text or b"").translate(_LOWER).split()  # at the same white space as [\x20\x09-\x0D]+
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    hashes = [xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, starts[min(SHINGLE_WORDS, len(words)) :])]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), HASHES):
        part = np.array(hashes[k : k + HASHES], np.uint64)
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["id", "print"])


def _stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (u, v) as ties of each node to the smallest one it reaches over them."""
    nodes, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    u, v = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[u], root[v])
        after = root.copy()
        np.minimum.at(after, u, least)
        np.minimum.at(after, v, least)
        after = after[after]
        if (after == root).all():
            return nodes, nodes[root]
        root = after


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within pairs of tiles; each row holds the ids and fingerprints of both."""
    for batch in batches:
        us, vs = [], []
        flat = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in batch.columns]
        for row in range(len(batch)):
            ids, prints, other_ids, others = (values[at[row] : at[row + 1]] for at, values in flat)
            prints, others = prints.view(np.uint64), others.view(np.uint64)
            for k in range(0, len(ids), 256):
                near = np.bitwise_count(prints[k : k + 256, None] ^ others) <= RADIUS
                i, j = np.nonzero(near)
                us.append(ids[k : k + 256][i])
                vs.append(other_ids[j])
        if us:
            u, v = np.concatenate(us), np.concatenate(vs)
            nodes, roots = _stars(u[u != v], v[u != v])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], names=["u", "v"]).filter(pa.array(nodes != roots))


def _links(classes: DataFrame) -> DataFrame:
    """Links that join the classes (id, print) within the radius, as few as their components need."""
    counts = [F.bit_count(F.shiftrightunsigned("print", 64 // PARTS * k).bitwiseAND((1 << 64 // PARTS) - 1)) for k in range(PARTS)]
    keyed = classes.withColumn("key", sum(c * BASE**k for k, c in enumerate(counts)).cast("long"))
    # One row for each combination of counts, 17 ** PARTS at most.
    sizes = materialize(keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    tiles = keyed.join(F.broadcast(sizes), "key").withColumn("tile", tile)
    tiles = materialize(tiles.groupBy("key", "tile").agg(F.collect_list(F.struct("id", "print")).alias("of")).select("key", "tile", "of.id", "of.print"))
    # Each pair of keys is met from its smaller one.
    steps = [sum(d * BASE**k for k, d in enumerate(step)) for step in product(range(-RADIUS, RADIUS + 1), repeat=PARTS) if sum(map(abs, step)) <= RADIUS]
    met = F.explode(F.array(*[F.lit(s).cast("long") for s in steps if s >= 0]))
    met = tiles.withColumn("step", met).withColumn("other", F.col("key") + F.col("step"))
    met = met.join(F.broadcast(sizes.withColumnRenamed("key", "other")), "other")
    first = F.when(F.col("step") == 0, F.col("tile")).otherwise(0)
    met = met.withColumn("other_tile", F.explode(F.sequence(first, F.col("tiles") - 1))).select("other", "other_tile", "id", "print")
    others = tiles.select(F.col("key").alias("other"), F.col("tile").alias("other_tile"), F.col("id").alias("other_id"), F.col("print").alias("other_print"))
    pairs = met.join(others, ["other", "other_tile"]).select("id", "print", "other_id", "other_print")
    return pairs.mapInArrow(_compare, "u long, v long")


def simhash_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint of every whole text and the component it belongs to.

    Fingerprints are taken over three-word shingles (words lower-cased in A-Z,
    a shorter text being one shingle), and link at two or fewer differing bits.
    Returns for each input row: the id, ``fingerprint`` (long, the 64 bits) and
    ``component_id``, the smallest id reachable over links.  Null, empty and
    blank texts have the fingerprint 0 and are linked like any other.  Repeated
    rows give repeated results, rows with a null id are left out, and an empty
    table gives none.  A text is hashed as a whole however long it is; further
    columns play no part.
    """
    text = F.col(text_column).cast("string").cast("binary").alias("text")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), text).where("id is not null")
    signed = materialize(texts.mapInArrow(_sign, "id long, print long"))
    classes = materialize(signed.groupBy("print").agg(F.min("id").alias("id")))
    stars = connected_components(_links(classes)).withColumnRenamed("node", "id")
    component = classes.join(stars, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return signed.join(component, "print").select(F.col("id").alias(id_column), F.col("print").alias("fingerprint"), "component_id")
