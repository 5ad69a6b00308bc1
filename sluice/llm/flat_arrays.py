"""Working on many rows of an Arrow column as one flat numpy array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indices ``start .. start + size`` behind one another."""
    shift = starts - np.concatenate(([0], np.cumsum(sizes)[:-1]))
    return np.repeat(shift, sizes) + np.arange(sizes.sum())


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold about ``limit`` bytes; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(ends):
        held = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, held + limit, "right")))
        yield row, end
        row = end
