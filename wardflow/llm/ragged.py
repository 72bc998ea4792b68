"""Helpers for ragged arrays, stored as a flat array of values plus ``n_rows + 1`` row boundary offsets."""

from collections.abc import Iterator

import numpy as np
import numpy.typing as npt
import pyarrow as pa


def lengths_to_offsets(lengths: npt.ArrayLike) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of every value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def iter_bounded_slices(lengths: np.ndarray, max_length: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total length of at most ``max_length``. A longer row gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_length, side="right"))
            - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each row as one binary value, so Spark can shuffle it without per-element overhead."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def unpack(
    column: pa.ChunkedArray, dtype: npt.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packed rows into values and offsets."""
    if len(column) == 0:
        return np.empty(0, dtype), lengths_to_offsets([])
    rows = pa.concat_arrays(column.cast(pa.large_binary()).chunks)
    offsets = (
        np.frombuffer(rows.buffers()[1], np.int64, len(rows) + 1)
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(rows.buffers()[2], dtype, offsets[-1]), offsets
