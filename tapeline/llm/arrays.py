"""NumPy helpers for ragged arrays, stored as flattened values with row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2 ** 64 divided by the golden ratio, for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def collapse_runs(
    values: np.ndarray, offsets: np.ndarray, value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Remove consecutive duplicates of ``value`` in each row; return the new values and offsets."""
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = (values[1:] == value) & (values[:-1] == value)
    is_duplicate[offsets] = False
    return values[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose size exceeds ``limit`` by at most their last row."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Wrap ragged values as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_by_key(
    key_col: str, keys: np.ndarray, **values: np.ndarray | pa.Array
) -> pa.Table:
    """Group values into one row of lists per key, preserving order, to reduce shuffle cost."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    offsets = np.append(group_starts, len(keys))
    lists = {
        name: to_list_array(column.take(order), offsets)
        for name, column in values.items()
    }
    return pa.table({key_col: keys[order[group_starts]].astype(np.int32), **lists})


def flatten_list_column(table: pa.Table, list_col: str) -> pa.Array:
    """Flatten a list column into a single array."""
    return pc.list_flatten(table[list_col]).combine_chunks()


def repeat_keys(table: pa.Table, key_col: str, list_col: str) -> np.ndarray:
    """Repeat each row's ``key_col`` value once per element of its ``list_col``."""
    return np.repeat(
        table[key_col].to_numpy(), pc.list_value_length(table[list_col]).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values evenly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View each sliding eight-byte window as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)
