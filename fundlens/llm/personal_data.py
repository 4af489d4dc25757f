"""Find e-mail and IP addresses, card and phone numbers in texts.

Exact patterns give the base spans.  A character-level bidirectional LSTM with
CRF transitions, trained here from spans labelled by those patterns and from
altered copies of them, adds spans in forms that the patterns do not cover,
such as phone numbers without a plus sign.

Every such span holds a number or an at sign, so only the surroundings of those
outside the base spans are shown to the network, in overlapping windows.  Each character takes its
scores from the window in which it lies farthest from an edge, and one best
label sequence is decoded over each whole stretch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Windows used for training; rows beyond this bound are not read by the fit.
TRAINING_WINDOWS = 3000
#: Characters in a window, and around a digit or at sign that are looked at.
WINDOW, CONTEXT = 64, 20
#: Least probability of a span's labels for it to be added.
CONFIDENCE = 0.9

Span = tuple[int, int, int]  # start, index in KINDS, end (exclusive)

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# A number that fails as the start of an address fails from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")
#: What a span can hold: an at sign, or a number no longer than a card's.
_NUMBER = re.compile(r"(?<![0-9])[0-9]{1,19}+(?![0-9])|@")
#: A place between two digits.
_CUT = re.compile(r"(?<=[0-9])(?=[0-9])")


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start from each at sign, so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = max(done, at + 1) if start == at else done
        at = text.find("@", max(at + 1, done))


def _plausible(text: str, kind: int) -> bool:
    """Whether the digits of a span can be of its kind, however they are written."""
    numbers = re.findall("[0-9]+", text)
    digits = "".join(numbers)
    if kind == 0:
        return "@" in text
    if kind == 1:
        return len(numbers) == 4 and all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in numbers)
    if kind == 2:
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Base spans of a text in order."""
    if not _ANCHOR.search(text):
        return []
    found = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _plausible(m.group(), kind)]
    return sorted(found)


# Characters as the network sees them: letters of either case, digits, and marks that occur in such spans.
_MARKS = " .-+()@_%\n\t:/=\"',"
CLASSES = 5 + len(_MARKS)
_CLASS = np.full(0x110000, 1, np.uint8)
_CLASS[ord("a") : ord("z") + 1], _CLASS[ord("A") : ord("Z") + 1], _CLASS[ord("0") : ord("9") + 1] = 2, 3, 4
_CLASS[[ord(c) for c in _MARKS]] = np.arange(5, CLASSES)
#: Labels: 0 outside, then first and further characters of each kind.
LABELS = 1 + 2 * len(KINDS)


def _classes(text: str) -> np.ndarray:
    return _CLASS[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def _labels(length: int, spans: list[Span], offset: int = 0) -> np.ndarray:
    out = np.zeros(length, np.int64)
    for start, kind, end in spans:
        lo, hi = max(0, start - offset), min(length, end - offset)
        if lo < hi:
            out[lo:hi] = 2 + 2 * kind
            if start >= offset:
                out[lo] = 1 + 2 * kind
    return out


def _stretches(text: str, known: Sequence[Span] = ()) -> list[tuple[int, int]]:
    """Merged surroundings of the numbers and at signs outside the known spans."""
    out: list[list[int]] = []
    upto, spans = 0, iter([*known, (len(text) + 1, 0, 0)])
    start, _, end = next(spans)
    for match in _NUMBER.finditer(text):
        while start <= match.start():
            upto = max(upto, end)
            start, _, end = next(spans)
        if match.start() < upto:
            continue
        lo, hi = max(0, match.start() - CONTEXT), min(len(text), match.end() + CONTEXT)
        if out and lo <= out[-1][1]:
            out[-1][1] = hi
        else:
            out.append([lo, hi])
    return [(lo, hi) for lo, hi in out]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Bidirectional LSTM over characters with a CRF on top, in numpy."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        make = lambda *shape: rng.normal(0, 0.3, shape)
        self.hidden = hidden
        # The first axis of "in" and "past" is the reading direction.
        self.p = {"in": make(2, CLASSES, 4 * hidden), "past": make(2, hidden, 4 * hidden) / 2}
        self.p |= {"out": make(2 * hidden, LABELS), "bias": np.zeros(LABELS), "next": np.zeros((LABELS, LABELS))}
        self.p["in"][:, :, hidden : 2 * hidden] += 1.0  # remember at first

    def _read(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States (length, direction, windows, hidden) in reading order, and what the gradients need."""
        n, length = x.shape
        size, ways = self.hidden, np.arange(2)[:, None]
        inputs = self.p["in"][ways, np.stack((x.T, x.T[::-1]), axis=1)]
        h, c, out, memory = np.zeros((2, n, size)), np.zeros((2, n, size)), np.zeros((length, 2, n, size)), []
        for t in range(length):
            gates = inputs[t] + h @ self.p["past"]
            s, g = _sigmoid(gates[..., : 3 * size]), np.tanh(gates[..., 3 * size :])
            before = c
            c = s[..., size : 2 * size] * c + s[..., :size] * g
            tc = np.tanh(c)
            h = out[t] = s[..., 2 * size :] * tc
            memory.append((s, g, before, tc))
        return out, memory

    def _joined(self, states: np.ndarray) -> np.ndarray:
        """Both directions' states of each character side by side."""
        return np.concatenate((states[:, 0], states[::-1, 1]), axis=2)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Label scores (length, windows, labels) of windows of character classes."""
        return self._joined(self._read(x)[0]) @ self.p["out"] + self.p["bias"]

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        states, memory = self._read(x)
        both, trans = self._joined(states), self.p["next"]
        e = both @ self.p["out"] + self.p["bias"]
        length, n, _ = e.shape
        ahead, back = np.zeros_like(e), np.zeros_like(e)
        ahead[0] = e[0]
        for t in range(1, length):
            ahead[t] = _logsum(ahead[t - 1][:, :, None] + trans, 1) + e[t]
            k = length - 1 - t
            back[k] = _logsum(trans + (e[k + 1] + back[k + 1])[:, None, :], 2)
        z = _logsum(ahead[-1], 1)
        de = np.exp(ahead + back - z[None, :, None])
        pairs = ahead[:-1, :, :, None] + trans + (e[1:] + back[1:])[:, :, None, :] - z[None, :, None, None]
        dnext = np.exp(pairs).sum((0, 1))
        np.add.at(dnext, (y[:, :-1].ravel(), y[:, 1:].ravel()), -1)
        de[np.arange(length)[:, None], np.arange(n)[None, :], y.T] -= 1
        grads = {"out": both.reshape(-1, both.shape[2]).T @ de.reshape(-1, LABELS), "bias": de.sum((0, 1)), "next": dnext}
        size, dstates = self.hidden, de @ self.p["out"].T
        dstates = np.stack((dstates[:, :, :size], dstates[::-1, :, size:]), axis=1)
        dgates, back_in = np.zeros((length, 2, n, 4 * size)), self.p["past"].transpose(0, 2, 1)
        dh, dc = np.zeros((2, n, size)), np.zeros((2, n, size))
        for t in range(length - 1, -1, -1):
            s, g, before, tc = memory[t]
            dh, d = dh + dstates[t], dgates[t]
            dc = dc + dh * s[..., 2 * size :] * (1 - tc**2)
            d[..., :size], d[..., size : 2 * size] = dc * g, dc * before
            d[..., 2 * size : 3 * size] = dh * tc
            d[..., : 3 * size] *= s * (1 - s)
            d[..., 3 * size :] = dc * s[..., :size] * (1 - g**2)
            dh, dc = d @ back_in, dc * s[..., size : 2 * size]
        seen = np.eye(CLASSES)[np.stack((x.T, x.T[::-1]))].reshape(2, -1, CLASSES)
        flat = dgates.transpose(1, 0, 2, 3).reshape(2, -1, 4 * size)
        earlier = np.concatenate((np.zeros((1, 2, n, size)), states[:-1])).transpose(1, 0, 2, 3).reshape(2, -1, size)
        grads |= {"in": seen.transpose(0, 2, 1) @ flat, "past": earlier.transpose(0, 2, 1) @ flat}
        return {k: g / n for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.05) -> Tagger:
        """Adam with a falling rate; ``steps`` batches, whatever the number of windows."""
        rng = np.random.default_rng(1)
        m, v = ({k: np.zeros_like(w) for k, w in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            for k, g in self._gradients(x[rows], y[rows]).items():
                g = np.clip(g, -5, 5)
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                slope = (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-6)
                self.p[k] = self.p[k] - rate * (1 - step / (steps + 1)) * slope
        return self

    def stretch_scores(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """Scores of whole stretches, joined from windows that overlap by half."""
        cut, places = [], []
        for k, chars in enumerate(stretches):
            for start in range(0, max(1, len(chars) - WINDOW // 2), WINDOW // 2):
                part = chars[start : start + WINDOW]
                cut.append(np.pad(part, (0, WINDOW - len(part))))
                places.append((k, start))
        out = [np.zeros((len(s), LABELS)) for s in stretches]
        for first in range(0, len(cut), 512):
            scores = self.scores(np.stack(cut[first : first + 512]))
            for w, (k, start) in enumerate(places[first : first + 512]):
                # Characters in the first quarter lie deeper in the window before.
                skip = WINDOW // 4 if start else 0
                part = scores[skip : len(out[k]) - start, w]
                out[k][start + skip : start + skip + len(part)] = part
        return out

    def spans(self, scores: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Start, kind, end and probability of the spans on the best label path."""
        trans, length = self.p["next"], len(scores)
        best, ahead, back, came = scores[0], [scores[0]], [np.zeros(LABELS)], []
        for e in scores[1:]:
            paths = best[:, None] + trans
            came.append(paths.argmax(0))
            best = paths.max(0) + e
            ahead.append(_logsum(ahead[-1][:, None] + trans, 0) + e)
        path = [int(best.argmax())]
        for c in reversed(came):
            path.append(int(c[path[-1]]))
        path.reverse()
        if not any(path):
            return
        for e in scores[:0:-1]:
            back.append(_logsum(trans + e + back[-1], 1))
        sure = np.exp(np.array(ahead) + np.array(back[::-1]) - _logsum(ahead[-1], 0))
        t = 0
        while t < length:
            if path[t] % 2:
                end = t + 1
                while end < length and path[end] == path[t] + 1:
                    end += 1
                yield t, path[t] // 2, end, float(min(sure[k, path[k]] for k in range(t, end)))
                t = end
            else:
                t += 1


def _altered(text: str, kind: int) -> list[str]:
    """The same data in forms that the patterns do not cover."""
    if kind == 0:
        return [text.replace("@", at) for at in (" @ ", " (@) ")]
    if kind == 1:
        short = re.sub(r"([0-9])[0-9]*\.([0-9])[0-9]*$", r"\1.\2", text)
        return [address.replace(".", dot) for address in (text, short) for dot in (" . ", "-")]
    digits = re.sub("[^0-9]", "", text)
    if kind == 2:
        return [mark.join(re.findall("[0-9]{1,4}", digits)) for mark in (".", "/", "  ", " - ")]
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    national = [f"{area}-{middle}-{last}", f"{area}.{middle}.{last}", f"({area}) {middle}-{last}", f"0{area[1:]} {area[:1]}{middle} {last}"]
    return [text.replace("+", "00", 1), text.replace("+", "", 1), *national]


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chars, labels, order = [], [], []
        for text in batch.column(0).to_pylist():
            if not text:
                continue
            spans = pattern_spans(text)
            for lo, hi in _stretches(text):
                inner = [s for s in spans if s[0] >= lo and s[2] <= hi]
                digest = hashlib.blake2b(text[lo:hi].encode("utf-8", "replace"), digest_size=8).digest()
                versions = [(text[lo:hi], [(s - lo, k, e - lo) for s, k, e in inner])]
                if len(inner) == 1:
                    start, kind, end = inner[0]
                    for other in _altered(text[start:end], kind):
                        versions.append((text[lo:start] + other + text[end:hi], [(start - lo, kind, start - lo + len(other))]))
                for k, (part, own) in enumerate(versions):
                    every, truth = _classes(part), _labels(len(part), own)
                    for start in range(0, max(1, len(part) - WINDOW // 2), WINDOW // 2):
                        x, y = every[start : start + WINDOW], truth[start : start + WINDOW]
                        pad = (0, WINDOW - len(x))
                        chars.append(np.pad(x, pad).astype(np.uint8).tobytes())
                        labels.append(np.pad(y, pad).astype(np.uint8).tobytes())
                        order.append(int.from_bytes(digest, "little", signed=True) ^ (k + 16 * start))
        yield pa.RecordBatch.from_arrays([pa.array(order, pa.int64()), pa.array(chars, pa.binary()), pa.array(labels, pa.binary())], names=["o", "x", "y"])


def train_tagger(documents: DataFrame, text_column: str = "text", windows: int = TRAINING_WINDOWS) -> Tagger | None:
    """Fit the network on at most ``windows`` distinct windows of the table; None if there are none."""
    texts = documents.select(F.col(text_column).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    sample = texts.mapInArrow(_training_windows, "o long, x binary, y binary").dropDuplicates(["o"]).orderBy("o").limit(windows).collect()
    if not sample:
        return None
    x, y = (np.frombuffer(b"".join(bytes(r[k]) for r in sample), np.uint8).reshape(-1, WINDOW).astype(np.int64) for k in (1, 2))
    return Tagger().fit(x, y)


def _detect(texts: list[str | None], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Base spans and all spans of each text."""
    found, where, stretches = [], [], []
    for row, text in enumerate(texts):
        base = pattern_spans(text or "")
        found.append((base, list(base)))
        for lo, hi in _stretches(text, base) if text and tagger else ():
            where.append((row, lo))
            stretches.append(_classes(text[lo:hi]))
    if stretches:
        for (row, lo), scores in zip(where, tagger.stretch_scores(stretches)):
            (base, spans), text = found[row], texts[row]
            for start, kind, end, sure in tagger.spans(scores):
                start, end = start + lo, end + lo
                # Digits that fail for a kind fail in every form of it, and no number is cut.
                whole = not _CUT.match(text, start) and not _CUT.match(text, end)
                if sure >= CONFIDENCE and whole and _plausible(text[start:end], kind) and not any(s < end and start < e for s, _, e in base):
                    spans.append((start, kind, end))
    return [(base, sorted(spans)) for base, spans in found]


def _line(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns for each row: the id; ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, the spans found by the exact patterns; ``base_sha256``, the
    digest of those spans; and ``spans``, all spans with those the network
    adds, as ``kind:start:end`` (code points, end exclusive) joined by commas
    in order of start.  Null and empty texts have no spans.  Repeated rows
    give repeated results, an empty table gives none, and other columns play no
    part.  A text is read as a whole, in time proportional to its length.
    Without ``tagger``, one is trained from the table itself.
    """
    tagger = tagger or train_tagger(documents, text_column)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                rows = _detect(part.column(1).to_pylist(), tagger)
                counts = [pa.array([sum(s[1] == k for s in base) for base, _ in rows], pa.int64()) for k in range(len(KINDS))]
                digests = [hashlib.sha256(_line(base).encode()).hexdigest() for base, _ in rows]
                spans = [_line(every) for _, every in rows]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, pa.array(digests), pa.array(spans, pa.string())], names=names)

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    names = ["id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    schema = f"id {texts.schema[0].dataType.simpleString()}, " + ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"
    return texts.mapInArrow(detect, schema).withColumnRenamed("id", id_column)
