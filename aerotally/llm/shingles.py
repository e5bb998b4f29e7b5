"""Word shingles as sorted sets of 64-bit hashes, computed on whole Arrow batches.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return, with A-Z read as a-z.  All words
of a piece of text are hashed at once from prefix sums over its bytes, so no
Python code runs per word, and pieces bound the memory whatever a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a word longer than this is still hashed whole.
PIECE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _rng.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes of the words of UTF-8 bytes, in order."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _piece(self, raw: np.ndarray) -> np.ndarray:
        if len(self._up) < len(raw) + 1:
            size = max(PIECE_BYTES, len(raw)) + 1
            self._up, self._down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        space = np.ones(len(raw) + 2, dtype=bool)
        space[1:-1] = _SPACE[raw]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, dtype=np.uint64)
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[raw] * self._up[: len(raw)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        if len(raw) <= PIECE_BYTES:
            return self._piece(raw)
        parts, at = [], 0
        while at < len(raw):
            end = min(at + PIECE_BYTES, len(raw))
            if end < len(raw):
                gaps = np.flatnonzero(_SPACE[raw[at:end]])
                if len(gaps):
                    end = at + int(gaps[-1]) + 1
                else:
                    more = np.flatnonzero(_SPACE[raw[end:]])
                    end = end + int(more[0]) + 1 if len(more) else len(raw)
            parts.append(self._piece(raw[at:end]))
            at = end
        return np.concatenate(parts)


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every value, without copying; nulls are empty."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield raw[offsets[i] : offsets[i + 1]] if valid[i] else raw[:0]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, in order; fewer words make one
    shingle of them all, and no words make none."""
    if len(words) < size:
        size = len(words)
        if not size:
            return words
    count = len(words) - size + 1
    total = words[:count].copy()
    for k in range(1, size):
        total = mix(total + np.uint64(_BASE)) ^ words[k : k + count]
    return mix(total + np.uint64(size))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a text in ascending hash order."""
    return np.unique(shingle_hashes(words, size))
