"""Find stretches of words that repeat with a period, and collapse them.

A stretch with period q and its start a give a maximal pair: the words from a
on and those from a + q on agree up to the stretch's end, and differ in the
word before.  All maximal pairs lie in the intervals of the suffix array whose
suffixes share a prefix.  These intervals form a tree, which is built bottom-up
from the common prefixes of neighbouring suffixes.  Each interval keeps its
places in order, every place classed by the word to its left; when two
intervals join, places of different classes that are neighbours and no farther
apart than the shared prefix is long are a periodic stretch.

A stretch of ``MIN_LENGTH`` words repeats at least half as many, so only places
where that many words occur twice in their document enter the suffix array.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in the shortest stretch, which also holds its period at least twice.
MIN_LENGTH = 12
#: Words that such a stretch shares with itself one period on.
SHARED = MIN_LENGTH // 2

Run = tuple[int, int, int]  # first word, number of words, period


def _repeated_parts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches covered by repeated sequences of SHARED words.

    Returns their word numbers with one further place after each stretch, and
    the words there; each further place holds a word of its own.
    """
    n = len(words) - SHARED + 1
    key = np.zeros(max(n, 0), np.uint64)
    for k in range(SHARED if n > 1 else 0):
        key = (key ^ words[k : k + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return np.zeros(0, np.int64), words[:0]
    covered = np.zeros(len(words) + 2, np.int64)
    for place in (order[1:][same], order[:-1][same]):
        np.add.at(covered, place, 1)
        np.add.at(covered, place + SHARED, -1)
    inside = np.cumsum(covered) > 0
    after = np.flatnonzero(~inside[1:] & inside[:-1]) + 1
    inside[after] = True
    at = np.flatnonzero(inside)
    symbols = np.where(at < len(words), words[np.minimum(at, len(words) - 1)], 0)
    ends = np.searchsorted(at, after)
    symbols[ends] = words.max() + 1 + np.arange(len(ends))
    return at, symbols


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling."""
    rank, length = np.unique(symbols, return_inverse=True)[1], 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-length] = rank[length:] + 1
        pair = rank * (len(rank) + 1) + following
        order = np.argsort(pair)
        steps = np.cumsum(pair[order[1:]] != pair[order[:-1]])
        rank = np.zeros(len(order), np.int64)
        rank[order[1:]] = steps
        length *= 2
        if steps[-1] == len(order) - 1:
            return order


def _common_prefixes(symbols: list[int], order: list[int]) -> list[int]:
    """Words that each suffix shares with the one before it in the order; 0 for the first and at the end."""
    previous = [-1] * len(order)
    for before, place in zip(order, order[1:]):
        previous[place] = before
    # The last symbol occurs once, so no comparison runs past the end.
    shared, length = [0] * len(order), 0
    for place, before in enumerate(previous):
        if before < 0:
            length = 0
            continue
        while symbols[place + length] == symbols[before + length]:
            length += 1
        shared[place] = length
        length -= length > 0
    return [shared[place] for place in order] + [0]


def find_cycles(words: np.ndarray) -> list[Run]:
    """Maximal stretches with their smallest periods, by start and then period, in a sequence of word numbers."""
    at, symbols = _repeated_parts(words)
    if not len(at):
        return []
    order = _suffix_order(symbols).tolist()
    prefixes = _common_prefixes(symbols.tolist(), order)
    # Class of each place: the word to its left; a document starts with a class of its own.
    left = np.where(at > 0, words[at - 1], -1).tolist()
    at = at.tolist()
    found: dict[tuple[int, int], int] = {}

    def join(one: list[int], two: list[int], prefix: int) -> list[int]:
        large, small = (one, two) if len(one) >= len(two) else (two, one)
        for place in small:
            k = bisect_left(large, place)
            for other in large[max(0, k - 1) : k + 1]:
                period = abs(at[place] - at[other])
                if period <= prefix and left[place] != left[other] and period + prefix >= MIN_LENGTH:
                    run = min(at[place], at[other]), period + prefix
                    found[run] = min(period, found.get(run, period))
        if len(small) == 1:
            insort(large, small[0])
        else:
            large += small
            large.sort()
        return large

    open_intervals: list[tuple[int, list[int]]] = []
    for place, following in zip(order, prefixes[1:]):
        places = [place]
        while open_intervals and open_intervals[-1][0] > following:
            prefix, before = open_intervals.pop()
            places = join(before, places, prefix)
        if following >= SHARED:
            if open_intervals and open_intervals[-1][0] == following:
                places = join(open_intervals.pop()[1], places, following)
            open_intervals.append((following, places))
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without those that follow the first period of a run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    return b" ".join(words)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        runs, texts = [], []
        for text in batch.column(1):
            words = (text.as_py() or b"").split()  # at the same white space as [\x20\x09-\x0D]+
            number = {word: k for k, word in enumerate(dict.fromkeys(words))}
            own = find_cycles(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
            texts.append(_collapsed(words, own))
        collapsed = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(run)), collapsed], names=["id", "runs", "collapsed"])


def word_cycles(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Periodic stretches of words in every whole text, and the text without them.

    Returns for each input row: the id; ``runs``, an array of (start, length,
    period) in words, by start and then period; and ``collapsed``, the words
    joined by single spaces without those that only repeat a stretch's first
    period.  A stretch has at least twelve words, holds its smallest period
    twice, and no neighbouring word continues it.  Null, empty and blank texts
    have no runs and collapse to an empty text.  Repeated rows give repeated
    results, an empty table gives none, and further columns play no part.  A
    text is searched as a whole, in memory proportional to its length.
    """
    row_id = F.col(id_column).alias("id")
    texts = documents.select(row_id, F.col(text_column).cast("string").cast("binary").alias("text"))
    kind = texts.schema[0].dataType.simpleString()
    found = texts.mapInArrow(_find, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)
