"""Cutting Arrow batches of texts into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: pa.Array, limit: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts that together have at most ``limit`` bytes.

    A longer text is a slice of its own.
    """
    before = np.r_[0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(before, before[first] + limit, "right")) - 1)
        yield first, last - first
        first = last
