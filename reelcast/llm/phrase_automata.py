"""Count transducers: weighted acyclic automata that read a phrase and tell how often it occurs.

A transducer is built from sorted word sequences of `DEPTH` words: a sequence
adds states only from the word on where it leaves the one before it.  Its
weights stand on the last arcs; the count of a shorter phrase is the sum below
its state.  Words are arcs' labels, numbered in byte order, so sorted paths are
a range of phrases and transducers can be cut and united range by range.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

DEPTH = 4


def ranked_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number (from 1) of every word among the distinct ones in byte order, and these."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    return rank[coded.indices.to_numpy()], coded.dictionary.take(pa.array(order))


def _ranked(values: np.ndarray) -> np.ndarray:
    """Number of every value among the distinct ones."""
    order = np.argsort(values)
    new = np.zeros(len(values), np.int64)
    ranked = values[order]
    new[1:] = ranked[1:] != ranked[:-1]
    out = np.empty(len(values), np.int64)
    out[order] = np.cumsum(new)
    return out


@dataclass
class CountTransducer:
    """``words`` in byte order; sorted distinct ``paths`` of their numbers (0 after the end of a piece) with ``weights``."""

    words: pa.Array
    paths: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, words: pa.Array, paths: np.ndarray, weights: np.ndarray) -> CountTransducer:
        """Sort the paths and add up the weights of equal ones."""
        size = np.int64(len(words) + 1)
        halves = _ranked(np.concatenate([paths[:, 0] * size + paths[:, 1], paths[:, 2] * size + paths[:, 3]]))
        key = halves[: len(paths)] * np.int64(2 * len(paths)) + halves[len(paths) :]
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        return cls(words, paths[order[first]], np.add.reduceat(weights[order], first) if len(first) else weights)

    @classmethod
    def union(cls, parts: list[CountTransducer]) -> CountTransducer:
        """One transducer whose counts are the sums of those of all ``parts``."""
        number, words = ranked_words(pa.concat_arrays([p.words for p in parts]))
        paths, at = [], 0
        for p in parts:
            paths.append(np.append(0, number[at : at + len(p.words)])[p.paths])
            at += len(p.words)
        return cls.build(words, np.concatenate(paths), np.concatenate([p.weights for p in parts]))

    def states(self, depth: int) -> np.ndarray:
        """First path of every state that ``depth`` words lead to."""
        changed = (self.paths[1:, :depth] != self.paths[:-1, :depth]).any(axis=1)
        return np.flatnonzero(np.append(True, changed)[: len(self.paths)])

    def cut(self, splits: list[list[bytes]]) -> list[tuple[int, CountTransducer]]:
        """The parts between sorted ``splits`` that hold paths, with their number; a path equal to a split is right of it."""
        known = np.array(self.words.to_pylist() or [b""], object)
        bounds, exact = np.zeros((len(splits), DEPTH), np.int64), np.ones(len(splits), bool)
        for k in range(DEPTH):
            word = np.array([s[k] if len(s) > k else None for s in splits], object)
            open_ = np.flatnonzero(exact & np.array([w is not None for w in word], bool))
            at = np.searchsorted(known, word[open_])
            bounds[open_, k] = at + 1
            exact[:] = False
            exact[open_] = known[np.minimum(at, len(known) - 1)] == word[open_]
        key = lambda rows: np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * DEPTH}").ravel()
        edges = np.concatenate([[0], np.searchsorted(key(self.paths), key(bounds)), [len(self.paths)]])
        return [(k, self._part(a, b)) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]

    def _part(self, a: int, b: int) -> CountTransducer:
        used = np.zeros(len(self.words) + 1, np.int64)
        used[self.paths[a:b]] = 1
        used[0] = 0
        return CountTransducer(self.words.take(pa.array(np.flatnonzero(used) - 1)), (np.cumsum(used) * used)[self.paths[a:b]], self.weights[a:b])

    def counts(self, least: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Phrases, their lengths and counts, from ``least`` on; those of the first and last path whatever their count.

        Parts of their counts can lie in the neighbouring ranges.
        """
        phrases, lengths, found = [], [], []
        for depth in range(1, DEPTH + 1):
            first = self.states(depth)
            total = np.add.reduceat(self.weights, first)
            wanted = total >= least
            wanted[[0, -1]] = True
            wanted &= self.paths[first, depth - 1] > 0
            rows = self.paths[first[wanted], :depth] - 1
            phrases.append(pc.binary_join_element_wise(*[self.words.take(pa.array(rows[:, k])) for k in range(depth)], b" "))
            lengths.append(np.full(len(rows), depth))
            found.append(total[wanted])
        return pa.concat_arrays(phrases), np.concatenate(lengths), np.concatenate(found)

    def to_bytes(self) -> bytes:
        """States level by level: the label of the arc that leads there and the number of arcs on, then the weights."""
        levels, firsts = [], [self.states(d) for d in range(1, DEPTH + 1)]
        for d, first in enumerate(firsts):
            ends = np.append(first[1:], len(self.paths))
            arcs = np.diff(np.searchsorted(firsts[d + 1], np.append(first, len(self.paths)))) if d + 1 < DEPTH else self.weights
            assert len(ends) == len(arcs)
            levels += [_packed(self.paths[first, d]), _packed(arcs)]
        words = self.words.cast(pa.binary())
        lengths = _packed(pc.binary_length(words).to_numpy(zero_copy_only=False))
        return zstandard.ZstdCompressor(level=1).compress(pickle.dumps((lengths, b"".join(words.to_pylist()), levels)))

    @classmethod
    def from_bytes(cls, data: bytes) -> CountTransducer:
        lengths, text, levels = pickle.loads(zstandard.ZstdDecompressor().decompress(data))
        ends = np.cumsum(np.append(0, _unpacked(lengths))).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(text)])
        levels = [_unpacked(x) for x in levels]
        paths = np.zeros((len(levels[-1]), DEPTH), np.int64)
        below = np.ones(len(levels[-1]), np.int64)  # paths below each state
        for d in range(DEPTH - 1, -1, -1):
            if d < DEPTH - 1:
                below = np.add.reduceat(below, np.cumsum(np.append(0, levels[2 * d + 1][:-1]))) if len(below) else below
            paths[:, d] = np.repeat(levels[2 * d], below)
        return cls(words, paths, levels[-1])


def _packed(values: np.ndarray) -> tuple[int, bytes]:
    """Integers as their lowest bytes, next lowest bytes and so on; equal high bytes then compress well."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return width, np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpacked(packed: tuple[int, bytes]) -> np.ndarray:
    width, data = packed
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<i8").ravel()
