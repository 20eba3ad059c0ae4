"""Arrow helpers shared by the text operators.

Spark hands a Python function batches by row count; texts differ in length
by orders of magnitude. ``slices`` re-cuts a batch by bytes, so the memory
of an operator follows the slice and not the rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs

SLICE_BYTES = 1 << 20


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``column`` in order as UTF-8 bytes, in slices of about ``limit`` bytes and one text at least.

    NULL becomes an empty text.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        part = pc.fill_null(column.slice(start, stop - start).cast(pa.large_binary()), b"")
        # Copied, since pyarrow's ascii_lower misreads an array that begins inside a shared buffer.
        yield pa.concat_arrays([part, part.slice(0, 0)])
        start = stop
    # Workers stay for later tasks; what this one no longer needs goes back to the machine.
    pa.default_memory_pool().release_unused()


def store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a shared folder, for binary files that tasks write."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))
