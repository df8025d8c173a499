"""Bounded slices of Arrow batches for functions that handle whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows so that the texts of one slice take about ``slice_bytes``.

    A text is never cut: one longer than the limit stands in a slice with few
    others.  Empty batches are left out.
    """
    for batch in batches:
        yield from _slices(batch, pc.binary_length(batch.column(column)), slice_bytes)


def list_slices(batches: Iterable[pa.RecordBatch], position: int, slice_values: int = SLICE_BYTES // 4) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows so that the lists of one slice have about ``slice_values`` values; a list is never cut."""
    for batch in batches:
        yield from _slices(batch, pc.list_value_length(batch.column(position)), slice_values)


def _slices(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows:
        bins = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(bins)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; a null counts as the empty text."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list column from its flat values and the length of each row's list."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
