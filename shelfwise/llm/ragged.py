"""Lists of unequal length inside tasks, held as one flat array and the offsets at which the lists begin and end."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists of these lengths: 0, then the end of each."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of numbers or matrix rows. Truth values are counted, and an empty list gives 0."""
    dtype = np.int64 if values.dtype.kind in "bi" else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return totals


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a run of items into slices whose cost exceeds ``budget`` by one item at most."""
    spent = lengths_to_offsets(costs)[:-1] // budget
    firsts = np.flatnonzero(np.diff(spent, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*firsts.tolist(), len(costs)])
    )


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an Arrow array of strings or binaries, without copying the bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The Arrow array of strings or binaries that lie between these byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_list_array(
    owner_numbers: np.ndarray, list_count: int, values: pa.Array
) -> pa.ListArray:
    """Values, sorted by the number of their list, as an Arrow column of lists."""
    offsets = np.searchsorted(owner_numbers, np.arange(list_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
