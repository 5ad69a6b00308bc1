"""MinHash signatures of word shingles, and how early a comparison of two signatures may stop."""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa

from .words import range_hashes, shingle_hashes, text_slices, word_bounds

SHINGLE = 5
HASHES = 160
BAND_HASHES = 5
STEP = 32
_RANDOM = np.random.default_rng(5)
_FACTOR = _RANDOM.integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)


def text_shingles(texts: pa.Array, limit: int = 1 << 20):
    """(first row, end row, shingle hashes, their documents counted from the first row) for runs of texts."""
    for row, end, data, offsets in text_slices(texts, limit):
        starts, ends, docs = word_bounds(data, offsets)
        yield row, end, *shingle_hashes(range_hashes(data, starts, ends), docs, SHINGLE)


def signatures(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The documents that have shingles, and the low 16 bits of the smallest value under each hash function."""
    found, first = np.unique(docs, return_index=True)
    result = np.empty((len(found), HASHES), np.uint16)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    if len(found):
        for k in range(HASHES):
            result[:, k] = np.minimum.reduceat(short * _FACTOR[k] + _SHIFT[k], first).astype(np.uint16)
    return found, result


def needed_matches(threshold: float, tolerance: float) -> np.ndarray:
    """Fewest equal values among the first ``n`` for which a pair is still worth comparing.

    With a uniform prior, the similarity after ``m`` matches in ``n`` follows Beta(m + 1, n - m + 1).
    The chance that it reaches the threshold equals that of at most ``m`` successes in ``n + 1``
    trials; a pair is dropped once this chance is below ``tolerance``.
    """
    needed = np.zeros(HASHES + 1, np.int64)
    for n in range(1, HASHES + 1):
        chance, matches = (1 - threshold) ** (n + 1), 0
        while chance < tolerance:
            matches += 1
            chance += comb(n + 1, matches) * threshold**matches * (1 - threshold) ** (n + 1 - matches)
        needed[n] = matches
    return needed


def promising(a: np.ndarray, b: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Positions of the row pairs of ``a`` and ``b`` that survive comparing ``STEP`` more values at a time."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for low in range(0, HASHES, STEP):
        matches = matches + (a[alive, low:low + STEP] == b[alive, low:low + STEP]).sum(1)
        keep = matches >= needed[min(low + STEP, HASHES)]
        alive, matches = alive[keep], matches[keep]
    return alive


def first_shared_band(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first band in which two signatures agree, for row pairs that agree in one."""
    return (a == b).reshape(len(a), HASHES // BAND_HASHES, BAND_HASHES).all(2).argmax(1)
