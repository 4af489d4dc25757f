"""Find benchmark items inside documents, allowing a budget of edits.

By the q-gram lemma, a passage within k edits of an item of m characters shares
at least m + 1 - q (k + 1) of the item's q-grams with it, at nearly equal
offsets.  Shared q-grams are therefore counted in overlapping bands of
diagonals (place in the text minus place in the item); bands with enough of
them are aligned with the item, and passages within the budget are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a q-gram, and the edits allowed for each character of an item.
Q, ERROR_RATE = 8, 0.1
#: Shorter items match exactly and as whole words only: phrases like them are common.  Those under Q characters match nothing.
MIN_ITEM_CHARS = 40
#: Places in the benchmark at which a q-gram may stand before items look for rarer ones.
COMMON = 64
#: Letters that are read in the time that aligning one band takes.
MANY = 400
#: UTF-8 bytes of benchmark text compared at once.  One block travels with the function, more are joined with the documents.
BLOCK_BYTES = 1 << 20
#: Characters of text looked at together.
SLICE_CHARS = 1 << 19
_TABLE_BITS = 21

# Letter case and the kind of white space do not count; longer lower-case forms are left alone.
_FOLD = np.array([ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in range(0x600)], np.uint32)
_FOLD[[9, 10, 11, 12, 13, 0xA0]] = 32


def _codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    if len(codes) and codes.max() >= len(_FOLD):
        return np.where(codes < len(_FOLD), _FOLD[np.minimum(codes, len(_FOLD) - 1)], codes)
    return _FOLD[codes]


def _grams(codes: np.ndarray) -> np.ndarray:
    """Hash of the Q characters from each place on, Q being a power of two."""
    found, reach = codes * np.uint32(0x9E3779B1), 1
    for factor in (0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F):
        found = found[:-reach] * np.uint32(factor) + (found[reach:] ^ (found[reach:] >> np.uint32(15)))
        reach *= 2
    return found ^ (found >> np.uint32(13))


def _align(item: np.ndarray, text: np.ndarray, first: int, width: int, budget: int) -> tuple[int, int] | None:
    """Fewest edits between the item and a passage, and the passage's end.

    Only diagonals from ``first`` to ``first + width`` are computed.
    """
    # Beyond the text's ends stands a letter that equals none; matching it costs what leaving a letter out does.
    lo, hi = max(0, first), max(0, min(len(text), first + width + len(item)))
    around = np.full(width + len(item) + 1, 0xFFFFFFFF, np.uint32)
    around[lo - first : max(lo, hi) - first] = text[lo : max(lo, hi)]
    differ = (np.lib.stride_tricks.sliding_window_view(around, width + 1)[: len(item)] != item[:, None]).astype(np.int32)
    places = np.arange(width + 1, dtype=np.int32)
    row = np.zeros(width + 1, np.int32)
    for k in range(len(item)):
        left_out = row[1:] + 1
        row = row + differ[k]
        np.minimum(row[:-1], left_out, out=row[:-1])
        row -= places
        np.minimum.accumulate(row, out=row)
        row += places
        if k % 8 == 7 and row.min() > budget:
            return None
    best = int(row.argmin())
    return (int(row[best]), min(best + first + len(item), len(text))) if row[best] <= budget else None


def _near_ends(item: np.ndarray, text: np.ndarray, budget: int) -> np.ndarray:
    """Places in the text where a passage within the budget of edits ends.

    Each letter updates a whole column of the alignment, kept as the bits of
    two whole numbers, so many bands of one text are ruled out in one reading.
    """
    place: dict[int, int] = {}
    for k, letter in enumerate(item.tolist()):
        place[letter] = place.get(letter, 0) | 1 << k
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits, ends = every, 0, len(item), []
    for k, letter in enumerate(text.tolist(), 1):
        same = place.get(letter, 0) | down
        diagonal = (((same & up) + up) ^ up) | same
        more, less = down | every & ~(up | diagonal), up & diagonal
        edits += (more & last > 0) - (less & last > 0)
        more = more << 1 & every
        up, down = less << 1 & every | every & ~(more | diagonal), more & diagonal
        if edits <= budget:
            ends.append(k)
    return np.array(ends, np.int64)


class Benchmark:
    """The items of one block, with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.codes = [_codes(text) for _, text in items]
        length = np.array([len(c) for c in self.codes])
        budget = np.minimum((length * ERROR_RATE).astype(int), length // Q - 1)
        self.length, self.budget = length, np.where(length < MIN_ITEM_CHARS, 0, budget)
        self.least = length + 1 - Q * (self.budget + 1)
        grams = [_grams(c) for c in self.codes]
        every = np.concatenate(grams)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        # An item may leave out some of its q-grams if it then asks for so many fewer: the most common ones, up to half of those it needs.
        _, which, times = np.unique(every, return_inverse=True, return_counts=True)
        order = np.lexsort((place, -times[which], item))
        nth = place[np.argsort(order, kind="stable")]
        out = (times[which] > COMMON) & (nth < self.least[item] // 2)
        self.least = self.least - np.bincount(item[out], minlength=len(items))
        every, item, place = every[~out], item[~out], place[~out]
        order = np.argsort(every, kind="stable")
        self.gram, self.start = np.unique(every[order], return_index=True)
        self.count = np.diff(np.append(self.start, len(every)))
        self.item, self.place = item[order], place[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.gram >> np.uint32(32 - _TABLE_BITS)] = True

    def _candidates(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, item and first diagonal of the bands that share enough q-grams."""
        if len(codes) < Q:
            return
        grams = _grams(codes)
        hits = np.flatnonzero(self.table[grams >> np.uint32(32 - _TABLE_BITS)])
        at = np.minimum(np.searchsorted(self.gram, grams[hits]), len(self.gram) - 1)
        real = self.gram[at] == grams[hits]
        hits, at = hits[real], at[real]
        text = np.searchsorted(starts, hits, "right") - 1
        whole = hits + Q <= starts[text + 1]
        hits, at, text = hits[whole], at[whole], text[whole]
        times = self.count[at]
        index = np.repeat(self.start[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, text = self.item[index], np.repeat(text, times)
        within, place = np.repeat(hits, times) - starts[text], self.place[index]
        diagonal = within - place + self.length.max()
        step = self.budget[item] + 1
        for shift in (0, 1):
            band = (diagonal + shift * step) // (2 * step)
            size = int(band.max(initial=0)) + 1
            keys = (text * len(self.ids) + item) * size + band
            key, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
            own = key // size % len(self.ids)
            enough = counts >= self.least[own]
            # In repetitive text one place meets many; each place counts once, on either side.
            some = np.flatnonzero(enough[which])
            for side in (within, place):
                width = int(side.max(initial=0)) + 1
                met = np.sort(which[some] * width + side[some])
                once = met[np.append(True, met[1:] != met[:-1])[: len(met)]] // width
                enough &= np.bincount(once, minlength=len(key)) >= self.least[own]
                some = some[enough[which[some]]]
            for k, i in zip(key[enough], own[enough]):
                width = 2 * (int(self.budget[i]) + 1)
                yield int(k // size // len(self.ids)), int(i), int(k % size) * width - shift * width // 2 - int(self.length.max())

    def _worthwhile(self, codes: list[np.ndarray], bands: dict[tuple[int, int], list[int]]) -> Iterator[tuple[int, int, int]]:
        """The bands, without those that can't hold a passage where a text has many of one item."""
        for (text, item), firsts in bands.items():
            pattern, budget = self.codes[item], int(self.budget[item])
            lo, hi = max(0, min(firsts) - budget), max(firsts) + len(pattern) + 3 * budget + 2
            if len(firsts) * MANY > hi - lo:
                ends = lo + _near_ends(pattern, codes[text][lo:hi], budget)
                reach = np.array(firsts) + len(pattern)
                near = np.searchsorted(ends, reach - budget) < np.searchsorted(ends, reach + 3 * budget + 2, "right")
                firsts = [f for f, n in zip(firsts, near) if n]
            for first in firsts:
                yield text, item, first

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item id, start, end and edits of each passage."""
        codes = [_codes(t) for t in texts]
        starts = np.concatenate(([0], np.cumsum([len(c) for c in codes])))
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        bands: dict[tuple[int, int], list[int]] = {}
        for text, item, first in self._candidates(np.concatenate(codes), starts):
            bands.setdefault((text, item), []).append(first)
        for text, item, first in self._worthwhile(codes, bands):
            pattern, budget = self.codes[item], int(self.budget[item])
            first, width = first - budget, 2 * (budget + 1) + 2 * budget
            hit = _align(pattern, codes[text], first, width, budget)
            if hit and len(pattern) < MIN_ITEM_CHARS:
                start, end = hit[1] - len(pattern), hit[1]
                if not texts[text][max(0, start - 1) : start].isalnum() and not texts[text][end : end + 1].isalnum():
                    found.setdefault((text, item), []).append((0, start, end))
            elif hit:
                edits, end = hit
                # Read backwards from its end, the passage shows its start.
                back = codes[text][max(0, end - len(pattern) - budget) : end][::-1]
                _, length = _align(pattern[::-1], back, -budget, 2 * budget, 2 * budget) or (0, len(back))
                found.setdefault((text, item), []).append((edits, end - length, end))
        for (text, item), passages in found.items():
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(passages):
                if all(end <= s or e <= start for s, e in taken):
                    taken.append((start, end))
                    yield text, self.ids[item], start, end, edits


def _search(known: Benchmark, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Passages in the texts of rows (id, text)."""
    ids, lengths = rows.column("id"), np.cumsum(pc.utf8_length(rows.column("text")).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(rows):
        done = lengths[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(lengths, done + SLICE_CHARS, "right")))
        found = list(known.find(rows.column("text").slice(first, last - first).to_pylist()))
        if found:
            text, item, start, end, edits = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, last - first).take(pa.array(text)), pa.array(item, pa.int64()), pa.array(start, pa.int64()),
                 pa.array(end, pa.int64()), pa.array(edits, pa.int32())],
                names=["id", "item", "start", "end", "edits"],
            )
        first = last


def _search_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search parts of the documents, each preceded by the items of one block (rows with an item and no id)."""
    known, items, at = None, [], None
    for batch in batches:
        part = np.stack([batch.column(c).to_numpy() for c in ("part", "block")], axis=1)
        is_item = batch.column("item").is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((part[1:] != part[:-1]).any(axis=1) | (is_item[1:] != is_item[:-1])) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(batch)]):
            if hi > lo and at != tuple(part[lo]):
                known, items, at = None, [], tuple(part[lo])
            rows = batch.slice(lo, hi - lo)
            if hi > lo and is_item[lo]:
                items += zip(rows.column("item").to_pylist(), rows.column("text").to_pylist())
            elif hi > lo and items:
                known = known or Benchmark(items)
                yield from _search(known, rows)


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """Passages of the documents that match a benchmark item.

    A passage matches within one edit for every ten characters of the item;
    letter case and the kind of white space do not count.  Items under 40
    characters match exactly, as whole words; those under 8 match nothing.
    Returns the document id, the item id, ``start`` and ``end`` of the passage
    (code points) and its ``edits``.  Null and empty texts match nothing, equal
    items each match, and an empty table on either side gives no passages.
    Repeated rows give repeated results.  Texts are searched as a whole, and
    other columns play no part.
    """
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col("text").cast("string").alias("text"))
    items = items.where((F.length("text") >= Q) & F.col("item").isNotNull()).distinct()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where(F.length("text") >= Q)
    schema = f"id {texts.schema[0].dataType.simpleString()}, item long, start long, end long, edits int"
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= BLOCK_BYTES:
        own = [tuple(row) for row in items.collect()]

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Benchmark(own) if own else None
            for batch in batches if known else ():
                yield from _search(known, batch)

        found = texts.mapInArrow(search, schema)
    else:
        # Parts of the documents meet blocks of items in the tasks; neither side passes through the driver.
        blocks, parts = size // BLOCK_BYTES + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        deal = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n)).cast("int")
        left = items.select(each(parts).alias("part"), deal(blocks, "item", "text").alias("block"), F.lit(None).cast(texts.schema[0].dataType).alias("id"), "item", "text")
        right = texts.select(deal(parts, "id", "text").alias("part"), each(blocks).alias("block"), "id", F.lit(None).cast("long").alias("item"), "text")
        rows = left.union(right).repartition(parts, "part", "block").sortWithinPartitions("part", "block", F.col("item").isNull())
        found = rows.mapInArrow(_search_sorted, schema)
    return found.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "start", "end", "edits")
