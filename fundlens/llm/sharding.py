"""Deal documents into shards of nearly equal bytes with a histogram sort.

Every document has a 64-bit key: the high bits come from its text, the low
bits from its id.  Equal texts are therefore neighbours, and a text with very
many copies can still be split.  To place the shard boundaries, each round
counts the exact bytes between candidate keys over all partitions and narrows
every boundary to one gap between candidates, until the bytes below it are
close enough to their share.  Only then do rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize

#: Low key bits taken from the id.
ID_BITS = 24
#: Candidate keys tried in each gap and round; a power of two.
PROBES = 256
#: Bytes counted for each document besides its text.
ROW_BYTES = 16
#: Rows numbered together within a shard.
SLOT_ROWS = 20_000


def _key(id_column: Column, text: Column) -> Column:
    low = F.lit((1 << ID_BITS) - 1)
    return F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.bitwise_not(low)).bitwiseOR(F.xxhash64(id_column).bitwiseAND(low))


def _size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _histogram(keyed: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows between neighbouring probes, over all partitions."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            np.add.at(size, at, batch.column(1).to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        full = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(size[full]), pa.array(rows[full])], names=["gap", "size", "rows"])

    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    counted = keyed.select("key", "size").mapInArrow(count, "gap long, size long, rows long")
    for gap, s, r in counted.groupBy("gap").agg(F.sum("size"), F.sum("rows")).collect():
        size[gap], rows[gap] = s, r
    return size, rows


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """First keys of shards 1, 2, ... of ``keyed`` (key, size).

    The bytes below a splitter differ from their share by at most
    ``tolerance`` of a shard, or by less than the one document there.
    Per round, (shards - 1) * PROBES counts reach the driver.
    """
    lows, highs = [-(2**63)] * (shards - 1), [2**63] * (shards - 1)
    found: dict[int, int] = {}
    total = None
    while len(found) < shards - 1:
        grid = {}
        for i in range(shards - 1):
            if i not in found:
                step = max(1, (highs[i] - lows[i]) // PROBES)
                grid[i] = [*range(lows[i], min(highs[i], lows[i] + step * PROBES), step), highs[i]]
        probes = np.array(sorted({p for g in grid.values() for p in g if -(2**63) < p < 2**63}), np.int64)
        size, rows = _histogram(keyed, probes)
        total = int(size.sum())
        below = {-(2**63): (0, 0), 2**63: (total, int(rows.sum()))}
        below |= {int(p): (int(s), int(r)) for p, s, r in zip(probes, np.cumsum(size), np.cumsum(rows))}
        for i, points in grid.items():
            share = total * (i + 1) / shards
            best = min(points, key=lambda p: abs(below[p][0] - share))
            k = max(k for k in range(len(points) - 1) if below[points[k]][0] <= share or k == 0)
            lows[i], highs[i] = points[k], points[k + 1]
            close = abs(below[best][0] - share) <= tolerance * total / shards
            if close or below[highs[i]][1] - below[lows[i]][1] <= 1 or highs[i] - lows[i] <= 1:
                found[i] = best
    return [found[i] for i in range(shards - 1)]


def _shard(key: Column, splitters: list[int]) -> Column:
    inner = [s for s in splitters if s < 2**63]
    if not inner:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(s) for s in inner]), lambda s: s <= key)).cast("int")


def shard_by_bytes(
    documents: DataFrame, shards: int = 40, tolerance: float = 0.005, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Whole documents moved into shards of nearly equal bytes.

    Returns every input row with all its columns, dealt to the tasks by shard,
    and four more: ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``
    (unsigned; 0 for a null text), ``shard`` from 0 to ``shards`` - 1 and
    ``slot``, counted from 0 without gaps in each shard.  Input columns named
    like these (in any case) are replaced.  Equal texts stay together unless a
    boundary has to cut their group.  Rows repeated with the same id and text
    share a shard.  With an empty table the result is empty.
    """
    text, row_id = F.col(text_column).cast("string"), F.col(id_column)
    keyed = materialize(documents.select(row_id.alias("id"), _size(text).alias("size"), _key(row_id, text).alias("key")))
    splitters = find_splitters(keyed, shards, tolerance) if not keyed.isEmpty() else []
    parts = max(1, -(-keyed.count() // (shards * SLOT_ROWS)))
    place = {"shard": _shard(F.col("key"), splitters), "part": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts))}

    counts = keyed.withColumns(place).groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))

    whole = documents.select(F.struct("*").alias("document"), row_id.alias("id"), _key(row_id, text).alias("key")).withColumns(place)
    within = Window.partitionBy("shard", "part").orderBy("key", "id")
    moved = whole.withColumn("row", F.row_number().over(within)).join(F.broadcast(starts), ["shard", "part"])
    text = F.col("document")[text_column].cast("string")
    found = {
        "size": _size(text),
        "text_crc32": F.coalesce(F.crc32(text), F.lit(0)).cast("long"),
        "shard": F.col("shard"),
        "slot": (F.col("start") + F.col("row") - 1).cast("long"),
    }
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c.lower() not in found]
    return moved.select(*kept, *[value.alias(name) for name, value in found.items()])


def write_shards(
    documents: DataFrame, path: str, shards: int = 40, tolerance: float = 0.005, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write the rows of :func:`shard_by_bytes` as Parquet, one folder ``shard=N`` for each shard; return them as written."""
    placed = shard_by_bytes(documents, shards, tolerance, id_column, text_column)
    placed.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(placed.schema).parquet(path)
