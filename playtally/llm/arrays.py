"""NumPy and Arrow helpers for the ragged arrays that tasks work on."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for every start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slices_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices of all items, each within ``budget`` but for its last item."""
    steps = sizes_to_offsets(sizes)[:-1] // budget
    bounds = [*np.flatnonzero(np.diff(steps, prepend=-1)).tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``values`` between consecutive offsets, without copying them."""
    positions = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, positions, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(runs: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary_runs``, for text or binary values that aren't null."""
    runs = runs.cast(pa.large_binary())
    width = np.dtype(kind).itemsize
    _, positions, data = runs.buffers()
    offsets = np.frombuffer(positions, np.int64, len(runs) + 1, 8 * runs.offset)
    values = np.frombuffer(
        data or b"", kind, (offsets[-1] - offsets[0]) // width, offsets[0]
    )
    return values, (offsets - offsets[0]) // width


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """``values`` cut into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
