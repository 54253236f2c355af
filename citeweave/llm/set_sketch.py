"""SetSketch: registers of exponentially spaced truncated minima, for sets of 64-bit hashes.

A register holds the scale of the least of exponentially distributed hash
values. The union of sets has the greater of their registers, and two sets
agree in a register with a chance that is close to their Jaccard similarity.
Runs of registers (bands) therefore find similar sets, and all registers of
two sets together tell how likely each similarity is (Ertl, "SetSketch:
Filling the Gap between MinHash and HyperLogLog", 2021).
"""

from __future__ import annotations

import numpy as np

from citeweave.llm.hashing import mix

BANDS = 48
BAND = 6
REGISTERS = BANDS * BAND
BASE = 1.001
RATE = 20
TOP = (1 << 16) - 1

_random = np.random.default_rng(11)
_MASKS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(0, 1 << 63, BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_NUMBERS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
_SLICE = 1 << 15
_SIMILARITIES = np.linspace(0, 1, 26)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``REGISTERS`` numbers for each of the non-empty ``sets``."""
    least = np.full((REGISTERS, len(sets)), np.iinfo(np.uint64).max, np.uint64)
    ends = np.cumsum([len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    for start in range(0, len(values), _SLICE):
        part = values[start:start + _SLICE]
        first, last = np.searchsorted(ends, [start, start + len(part) - 1], "right")
        begins = np.maximum(np.concatenate([[0], ends[first:last]]) - start, 0)
        hashed = np.empty_like(part)
        for i in range(REGISTERS):
            np.bitwise_xor(part, _MASKS[i], out=hashed)
            np.multiply(hashed, _FACTORS[i], out=hashed)
            row = least[i, first:last + 1]
            np.minimum(row, np.minimum.reduceat(hashed, begins), out=row)
    drawn = -np.log1p(-(least.T + 1.0) / 2.0 ** 64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(drawn) / np.log(BASE)), 0, TOP).astype(np.uint16)


def band_keys(rows: np.ndarray) -> np.ndarray:
    """``BANDS`` keys for each row of registers; equal bands have equal keys."""
    bands = rows.reshape(len(rows), BANDS, BAND).astype(np.uint64)
    return mix((bands * _PLACES).sum(axis=2, dtype=np.uint64) ^ _BAND_NUMBERS)


def _more(share: np.ndarray) -> np.ndarray:
    """The chance that one set's register is greater, from the share of the union that only this set holds."""
    return np.clip(-np.log1p(-np.clip(share, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)


def may_reach(similarity: float, row: np.ndarray, size: int, rows: np.ndarray, sizes: np.ndarray,
              doubt: float = 16.0) -> np.ndarray:
    """Which of ``rows`` may be of a set with at least this similarity to the set of ``row``.

    The likelihood of each similarity follows from how many registers are
    greater, smaller and equal, and from the sets' sizes. A set is ruled out
    if every similarity from the bound up is ``exp(doubt)`` times less likely
    than the best one.
    """
    greater = np.count_nonzero(row > rows, axis=1)[:, None]
    smaller = np.count_nonzero(row < rows, axis=1)[:, None]
    share = (size / (size + sizes))[:, None]
    greatest = np.minimum(share / (1 - share), (1 - share) / share)
    guess = greatest * _SIMILARITIES
    guess = np.hstack([guess, np.minimum(greatest, similarity)])
    more, less = _more(share - (1 - share) * guess), _more(1 - share - share * guess)
    same = np.clip(1 - more - less, 1e-12, 1)
    likelihood = greater * np.log(more) + smaller * np.log(less) + (REGISTERS - greater - smaller) * np.log(same)
    reached = np.where(guess >= similarity - 1e-9, likelihood, -np.inf).max(axis=1)
    return reached >= likelihood.max(axis=1) - doubt
