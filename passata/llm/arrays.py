"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, given the list lengths."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - lengths_to_offsets(lengths)[list_indices],
    )


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)``."""
    list_indices, positions = ragged_indices(stops - starts)
    return starts[list_indices] + positions


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers or booleans; 0 for an empty list."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent half-open spans within each group and return them sorted."""
    stride = int(stops.max(initial=0)) + 1
    order = np.argsort(groups * stride + starts, kind="stable")
    groups = groups[order]
    starts = groups * stride + starts[order]
    max_stops = np.maximum.accumulate(groups * stride + stops[order])
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_stops[:-1]
    return (
        groups[is_boundary[:-1]],
        starts[is_boundary[:-1]] % stride,
        max_stops[is_boundary[1:]] % stride,
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list column, which must not contain nulls."""
    return np.asarray(pc.list_flatten(list_array)), np.asarray(
        pc.list_value_length(list_array), np.int64
    )


def sum_by_key(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    """Concatenate the tables and sum the last column, grouped by all other columns."""
    *key_columns, value_column = column_names = tables[0].column_names
    sums = (
        pa.concat_tables(tables)
        .group_by(key_columns, use_threads=False)
        .aggregate([(value_column, "sum")])
    )
    return sums.rename_columns(column_names).to_batches()
