"""Hashing every word and word window of a column of texts with numpy.

Words are maximal runs of anything but ASCII white space. Those bytes never
occur inside a UTF-8 character, so texts are cut and hashed as bytes, without
a Python string for any word: a polynomial over the bytes is summed up once,
and each word's hash is a difference of two sums, scaled back to the word's
start and mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Hashes of the words of rows ``first`` and on; row ``i`` has those from ``ends[i]`` to ``ends[i + 1]``."""
    first: int
    hashes: np.ndarray
    ends: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.ends) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xCF1BBCDCB7A56463)
    return x ^ (x >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. Sorting beats ``np.unique``, which hashes when asked for no more."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + (1 << 17)), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, byte offsets, bytes`` of runs of rows of about ``CHUNK_BYTES``; null is empty."""
    whole = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    whole = pc.fill_null(whole.cast(pa.large_string()), "")
    if not len(whole):
        return
    _, offsets, data = whole.buffers()
    at = np.frombuffer(offsets, np.int64)[whole.offset:whole.offset + len(whole) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(whole):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + CHUNK_BYTES, "right")) - 1)
        yield row, at[row:stop + 1] - at[row], raw[at[row]:at[stop]]
        row = stop


def word_bounds(offsets: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end."""
    space = _SPACE[raw]
    edge = np.ones(len(raw) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(~space & edge[:-1])
    edge[:-1] = space
    edge[offsets] = True
    return starts, np.flatnonzero(~space & edge[1:]) + 1


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool) -> Iterator[Words]:
    """The words of every row, in runs of rows; ``lower`` makes A-Z count as a-z."""
    table = _LOWER if lower else _BYTES
    for first, offsets, raw in text_chunks(texts):
        starts, stops = word_bounds(offsets, raw)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(table[raw] * _power(_BASE, len(raw)), out=sums[1:])
        hashes = mix((sums[stops] - sums[starts]) * _power(_INVERSE, len(raw) + 1)[starts])
        yield Words(first, hashes, np.searchsorted(starts, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of every window of ``size`` words that lies within one row."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = words.hashes[:n].copy()
    for i in range(1, size):
        hashes *= _WINDOW_BASE
        hashes += words.hashes[i:i + n]
    row_end = np.repeat(words.ends[1:], np.diff(words.ends))[:n]
    places = np.flatnonzero(np.arange(n) + size <= row_end)
    return places, mix(hashes[places])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's windows and where each row's begin; a shorter row is one shingle as a whole."""
    places, hashes = windows(words, size)
    lengths = np.diff(words.ends)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        whole = np.empty(len(short), np.uint64)
        for k, row in enumerate(short):
            total = np.uint64(lengths[row])
            for h in words.hashes[words.ends[row]:words.ends[row + 1]]:
                total = np.uint64((int(total) * int(_WINDOW_BASE) + int(h)) % (1 << 64))
            whole[k] = total
        at = np.searchsorted(places, words.ends[short])
        places, hashes = np.insert(places, at, words.ends[short]), np.insert(hashes, at, mix(whole))
    return hashes, np.searchsorted(places, words.ends)
