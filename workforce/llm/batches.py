"""Working through Arrow batches in parts of bounded size.

Spark bounds a batch by its rows, not by its bytes, and a single text can hold
megabytes.  Python objects take several times the bytes of the text they come
from, so a worker builds them for a part of the batch at a time.  Arrow keeps the
memory of a part for later use, where Python's own objects can't have it, so it is
given back after every part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 2_000_000


def part_bounds(texts: pa.Array, size: int | None = None) -> Iterator[tuple[int, int]]:
    """(first row, row after the last) of parts that hold less than ``size`` bytes after their first text."""
    size = size or PART_BYTES
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype("i8")
    numbers = np.cumsum(lengths) // size
    starts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(lengths)] if len(lengths) else []
    for bounds in zip(starts, starts[1:]):
        yield bounds
        pa.default_memory_pool().release_unused()


def text_parts(texts: pa.Array, size: int | None = None) -> Iterator[list[str]]:
    """The texts in lists of bounded size; a null text is empty."""
    for start, stop in part_bounds(texts, size):
        yield [text or "" for text in texts.slice(start, stop - start).to_pylist()]
