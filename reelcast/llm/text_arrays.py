"""NumPy views of Arrow text columns, and word and shingle hashes computed from them.

Texts stay UTF-8 bytes: separators and A-Z are single bytes, so words can be
found and lower-cased without decoding.  All functions work on bounded runs of
documents (`runs`), so memory does not follow the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20
RUN_ROWS = 512
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LENGTH_SALT = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than rows) of a text column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), bounds


def runs(offsets: np.ndarray, limit: int = RUN_BYTES, most: int = RUN_ROWS) -> Iterator[tuple[int, int]]:
    """Ranges of up to ``most`` rows and ``limit`` bytes; a longer text is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, rows, row + most)
        yield row, end
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.uint64, np.uint64]:
    """Powers of the hash base and of its inverse modulo 2**64 within a piece, and both over a whole piece."""
    inverse = pow(int(_BASE), -1, 1 << 64)
    out = []
    for base in (_BASE, np.uint64(inverse)):
        steps = np.full(RUN_BYTES, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1], np.uint64(pow(int(_BASE), RUN_BYTES, 1 << 64)), np.uint64(pow(inverse, RUN_BYTES, 1 << 64))


def _sums_before(data: np.ndarray, at: np.ndarray, through: np.ndarray | None) -> np.ndarray:
    """Polynomial hash of all bytes before each position, computed piece by piece."""
    power, _, step, _ = _powers()
    order = np.argsort(at, kind="stable") if len(data) >= RUN_BYTES else np.arange(len(at))
    ranked = at[order] if len(data) >= RUN_BYTES else at
    out, carry, factor, done = np.empty(len(at), np.uint64), np.uint64(0), np.uint64(1), 0
    for lo in range(0, len(data) + 1, RUN_BYTES):
        part = data[lo : lo + RUN_BYTES]
        part = part if through is None else through[part]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[: len(part)], out=sums[1:])
        end = int(np.searchsorted(ranked, lo + RUN_BYTES)) if len(data) >= RUN_BYTES else len(at)
        out[order[done:end]] = carry + factor * sums[ranked[done:end] - lo]
        carry, factor, done = carry + factor * sums[-1], factor * step, end
    return out


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, through: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of the bytes of every range, wherever it stands; ``through`` maps each byte first."""
    _, inverse, _, step = _powers()
    with np.errstate(over="ignore"):
        sums = _sums_before(data, np.concatenate([starts, ends]), through)
        pieces = np.full(len(data) // RUN_BYTES + 1, step, np.uint64)
        pieces[0] = 1
        shift = inverse[starts % RUN_BYTES] * np.cumprod(pieces)[starts // RUN_BYTES]
        return mix((sums[len(starts) :] - sums[: len(starts)]) * shift)


def words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and last byte + 1 of every word; no word crosses one of the ``breaks``."""
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo in range(0, len(data), RUN_BYTES):
        from_, to = max(0, lo - 1), min(len(data), lo + RUN_BYTES + 1)  # the bytes around a piece tell whether a word goes on
        inside = ~IS_SPACE[data[from_:to]]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        at = breaks[(breaks >= from_) & (breaks < to)] - from_
        first[at] = inside[at]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        own = slice(lo - from_, lo - from_ + RUN_BYTES)
        starts.append(np.flatnonzero(first[own]) + lo)
        ends.append(np.flatnonzero(last[own]) + lo + 1)
    return np.concatenate(starts), np.concatenate(ends)


def word_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word, A-Z lower-cased."""
    starts, ends = words(data, breaks)
    return starts, range_hashes(data, starts, ends, LOWER)


def pieces(data: np.ndarray, is_end: np.ndarray = IS_SPACE, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a long text after bytes marked in ``is_end``, about every ``limit`` bytes; what has no such byte stays whole."""
    start, at = 0, limit
    while at < len(data):
        found = np.flatnonzero(is_end[data[at - 1 : at - 1 + limit]])
        if len(found):
            end = at + int(found[0])
            yield start, end
            start, at = end, end + limit
        else:
            at += limit
    yield start, len(data)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting is several times faster than NumPy's hash table here."""
    ranked = np.sort(values)
    return ranked[np.append(True, ranked[1:] != ranked[:-1])] if len(ranked) else ranked


def _joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k : k + len(out)]
    return mix(out)


def _short(hashes: np.ndarray) -> np.ndarray:
    """Hash of a whole word sequence as the only member of its set; none without words."""
    if not len(hashes):
        return hashes
    out = np.uint64(len(hashes)) * _LENGTH_SALT
    for h in hashes:
        out = out * _BASE + h
    return mix(np.array([out], np.uint64))


def _long_shingles(data: np.ndarray, size: int) -> np.ndarray:
    """`shingle_sets` of one long text, read piece by piece; a piece starts with the last words of the one before."""
    found, waiting, last = np.zeros(0, np.uint64), [], np.zeros(0, np.uint64)
    for lo, hi in pieces(data):
        hashes = np.concatenate([last, word_hashes(data[lo:hi], np.zeros(0, np.int64))[1]])
        waiting.append(distinct(_joined(hashes, size)))
        last = hashes[max(0, len(hashes) - size + 1) :]
        if sum(map(len, waiting)) > max(len(found), RUN_BYTES):
            found, waiting = distinct(np.concatenate([found, *waiting])), []
    found = distinct(np.concatenate([found, *waiting]))
    return found if len(found) else _short(last)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A shorter text has one hash of its whole word sequence; a text without
    words has none.
    """
    with np.errstate(over="ignore"):
        for lo, hi in runs(offsets):
            if offsets[hi] - offsets[lo] > RUN_BYTES:
                yield _long_shingles(data[offsets[lo] : offsets[hi]], size)
                continue
            bounds = offsets[lo : hi + 1] - offsets[lo]
            starts, hashes = word_hashes(data[offsets[lo] : offsets[hi]], bounds)
            first = np.searchsorted(starts, bounds)
            joined = _joined(hashes, size)
            for a, b in zip(first[:-1], first[1:]):
                yield distinct(joined[a : b - size + 1]) if b - a >= size else _short(hashes[a:b])
