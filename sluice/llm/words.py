"""Words and their hashes for whole Arrow columns of text at a time.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. All functions work on one flat byte array with document offsets, so
numpy handles thousands of documents per call and no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_CODE = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of about ``limit`` bytes: (first row, end row, bytes, offsets).

    A null counts as an empty text. A text longer than ``limit`` forms a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every word; words never cross documents."""
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, none
    space = _SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    after = np.concatenate((space[1:], [True]))
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = True
    after[offsets[1:][filled] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_LOW_BITS = 12
_UP, _DOWN = _powers(_BASE, 1 << _LOW_BITS), _powers(_INVERSE, 1 << _LOW_BITS)


@lru_cache
def _high_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every 4096th power. Any other is one of these times one of the first 4096, so no table grows with the text."""
    return tuple(_powers(pow(base, 1 << _LOW_BITS, 2**64), size) for base in (_BASE, _INVERSE))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``data[start:end]`` for every pair, equal for equal bytes."""
    blocks = (len(data) >> _LOW_BITS) + 1
    up, down = _high_powers(1 << blocks.bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_BYTE_CODE[data], np.multiply.outer(up[:blocks], _UP).ravel()[:len(data)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * (down[starts >> _LOW_BITS] * _DOWN[starts & ((1 << _LOW_BITS) - 1)]))


def shingle_hashes(hashes: np.ndarray, docs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``width`` words; a shorter text is one shingle of all its words."""
    if not len(hashes):
        return hashes, docs
    count = np.bincount(docs)
    short = np.flatnonzero((count > 0) & (count < width))
    padded = np.concatenate((hashes, np.zeros(width - 1, np.uint64)))
    total = np.zeros(len(hashes), np.uint64)
    same = np.zeros(len(hashes), np.int64)
    padded_docs = np.concatenate((docs, np.full(width - 1, -1)))
    for k in range(width):
        inside = padded_docs[k:k + len(docs)] == docs
        same += inside
        factor = np.uint64(pow(_BASE, k + 1, 2**64))
        total += np.where(inside, padded[k:k + len(docs)] * factor, np.uint64(0))
    keep = same == width
    if len(short):
        first = np.searchsorted(docs, short)
        keep[first] = True
    return mix(total[keep]), docs[keep]
