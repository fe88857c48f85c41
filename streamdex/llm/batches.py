"""Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_bytes(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose strings in ``column`` take about ``most`` bytes; a longer string comes alone."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, base = 0, 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(sizes, base + most, side="right")))
        yield batch.slice(start, end - start)
        start, base = end, int(sizes[end - 1])
