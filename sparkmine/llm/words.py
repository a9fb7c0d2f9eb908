"""Vectorised word splitting and hashing over Arrow text columns.

Words are maximal runs of bytes other than space and TAB to CR, which in UTF-8
equals splitting at exactly those characters. All work is NumPy over whole
blocks of documents, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_CODES = np.random.Generator(np.random.PCG64(20011)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RADIX = 0x9E3779B97F4A7C15
_INVERSE_RADIX = pow(_RADIX, -1, 2**64)
_WINDOW_RADIX = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class _Powers:
    """Powers of the radix and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, radix in (("up", _RADIX), ("down", _INVERSE_RADIX)):
                steps = np.full(n, radix, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of a block of documents.

    ``data`` holds the block's text bytes, ``starts`` and ``ends`` the byte range
    of every word, ``documents`` where each document starts, and words ``first[d]`` to
    ``first[d + 1]`` are those of document d.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    documents: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, from its bytes alone."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            base = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, base + BLOCK_BYTES, "right")))
            span = self.data[base : self.ends[to - 1]]
            up, down = _POWERS.upto(len(span) + 1)
            sums = np.zeros(len(span) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[span] * up[: len(span)], out=sums[1:])
            s, e = self.starts[at:to] - base, self.ends[at:to] - base
            out[at:to] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
            at = to
        return out

    def text(self, a: int, b: int) -> bytes:
        """The bytes from the start of word ``a`` to the end of word ``b - 1``."""
        return self.data[self.starts[a] : self.ends[b - 1]].tobytes()


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Split a text column into words; null texts have none. ``lower`` maps A-Z to a-z."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    if lower:
        data = _LOWER[data]
    offsets = offsets - offsets[0]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~_SPACE[data]
    before = np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets[:-1])


def range_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each sequence hashes[first:last], in its order."""
    up, down = _POWERS.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive values (none when there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, run, width, radix = None, 0, hashes, 1, _WINDOW_RADIX
    while True:  # runs of doubling width; those in the binary form of size are joined
        if size & width:
            part = run[done : done + n]
            total = part if total is None else total * np.uint64(pow(_WINDOW_RADIX, width, 2**64)) + part
            done += width
        if done == size:
            return mix(total)
        run = run[:-width] * np.uint64(radix) + run[width:]
        width *= 2
        radix = radix * radix % 2**64


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingle hashes, sorted: of every ``size`` consecutive words, or of the
    whole sequence when it is shorter; empty without words."""
    if 0 < len(hashes) < size:
        return window_hashes(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(window_hashes(hashes, size))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts have about ``limit`` bytes together (one document at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        totals = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = totals[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(totals, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
