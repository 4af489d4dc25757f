"""Hash the words and word shingles of Arrow text columns with numpy.

Words are runs of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z.  All words of a slice of rows are
hashed together from one running polynomial sum, so there is no Python step
per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed at once; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        made = []
        for factor in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = made
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of at most SLICE_BYTES of text each, or of one row."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and each row's first word.

    ``offsets`` are the rows' places in ``data``, from 0; words do not span rows.
    With ``stems``, the hashes have a row for each word and a column for the
    word and for its first so many bytes; 0 where the word is no longer than that.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        hashes = np.zeros((0, 1 + len(stems)) if stems else 0, np.uint64)
        return hashes, none, none, np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[offsets < n]] = True
    after[offsets[offsets > 0] - 1] = True
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    power, inverse = _powers_to(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    if stems:
        columns = [hashes]
        for length in stems:
            stem = mix((total[np.minimum(starts + length, n)] - total[starts]) * inverse[starts] + np.uint64(length))
            columns.append(np.where(ends - starts > length, stem, np.uint64(0)))
        hashes = np.stack(columns, axis=1)
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has its whole word sequence as one shingle; a row
    without words has none.
    """
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        part = data[offsets[first] : offsets[last]]
        hashes, _, _, at = words(part, offsets[first : last + 1] - offsets[first])
        runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for k in range(size):
            runs = runs * _STEP + hashes[k : k + len(runs)]
        runs = mix(runs)
        for lo, hi in zip(at[:-1], at[1:]):
            if hi - lo >= size:
                found = np.sort(runs[lo : hi - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif hi > lo:
                whole = np.uint64(hi - lo)
                with np.errstate(over="ignore"):
                    for h in hashes[lo:hi]:
                        whole = whole * _STEP + h
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
