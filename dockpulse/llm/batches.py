"""Helpers for processing Arrow batches as flat NumPy arrays.

String and list columns are represented as ragged arrays, ``(values, offsets)``: the concatenated
values and ``n_rows + 1`` offsets. This lets tasks iterate over chunks instead of words or bytes.
"""

from collections.abc import Iterable, Iterator
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2**20

# Plain aliases are pickled with the task; ``type`` aliases would have to be imported on executors.
Batches = Iterable[pa.RecordBatch]
Ragged = tuple[np.ndarray, np.ndarray]


def flatten_bytes(column: pa.Array) -> Ragged:
    """Return the bytes and row offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array) -> Ragged:
    """Return the values and row offsets of a numeric list column that has no nulls."""
    return column.flatten().to_numpy(), sizes_to_offsets(
        column.value_lengths().to_numpy()
    )


def iter_numpy_rows(batches: Batches) -> Iterator[SimpleNamespace]:
    """Yield rows with numeric lists as NumPy arrays. Intended for tables with a few wide rows."""

    def convert_cell(cell: pa.Scalar) -> Any:
        return (
            cell.values.to_numpy() if isinstance(cell, pa.ListScalar) else cell.as_py()
        )

    for batch in batches:
        for cells in zip(*batch.columns):
            yield SimpleNamespace(
                **dict(zip(batch.column_names, map(convert_cell, cells)))
            )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw buffer of ``values``, split into rows at ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column from ``values``, split into rows at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def numbers(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a duplicated value."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def iter_row_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` values each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Batches, column: str, max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches by the byte size of ``column`` to bound the size of derived arrays."""
    for batch in filter(len, batches):
        for row_slice in iter_row_slices(flatten_bytes(batch[column])[1], max_bytes):
            yield batch[row_slice]


def rebatch_by_group(batches: Batches, *keys: str) -> Batches:
    """Rebatch input already sorted by ``keys`` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = int(run_offsets(*numbers(batch, *keys))[-2])
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for a 256-byte lookup table without upcasting the input bytes."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)
