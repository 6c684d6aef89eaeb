"""Arrow text batches as flat numpy arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.Array], rows: int = 1000) -> Iterator[pa.Array]:
    """The batches in slices of few rows, so that a task holds little beside its input."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def text_bytes(batch: pa.Array, most: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts, and where each text starts and the last one ends.

    A piece holds about ``most`` bytes, or a single longer text; NULL counts as empty.
    """
    column = pc.fill_null(batch.cast(pa.large_string()), "")
    column = pa.concat_arrays([column])
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to
