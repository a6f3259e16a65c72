"""Helpers for functions that run over Arrow batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once. Word lists take some twenty times the memory of the text they come from.
SLICE_BYTES = 1 << 20


def row_slices(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """The strings or lists in order, in slices of about ``limit`` bytes or items; a longer one comes alone."""
    sizes = np.diff(np.frombuffer(values.buffers()[1], np.int32, len(values) + 1, values.offset * 4)) if len(values) else []
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield values.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if start < len(values):
        yield values.slice(start)


def text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null as the empty text, in lists of bounded size."""
    for part in row_slices(texts, SLICE_BYTES):
        yield [t or "" for t in part.to_pylist()]


def ragged_take(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of the concatenated ranges ``starts[i] .. starts[i] + sizes[i]``."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Arrow offsets of lists or strings with these sizes."""
    out = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=out[1:])
    return out


def release_memory() -> None:
    """Give back what Arrow keeps for later batches. Python workers outlive their tasks and would hold it."""
    pa.default_memory_pool().release_unused()
