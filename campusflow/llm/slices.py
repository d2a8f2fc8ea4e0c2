"""Slices of Arrow batches that hold a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 1 << 20


def by_text_size(batches: Iterator[pa.RecordBatch], column: str | int = "text",
                 most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        part = (ends - sizes) // most + ends // most
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(batch)]
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if end > begin:
                yield batch.slice(begin, end - begin)
