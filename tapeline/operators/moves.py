"""Detect moves: rows whose value differs by a threshold percentage from the previous move's value.

Each move depends on the previous one (its anchor), but a long series can be processed in slices:

1. Regardless of the anchor, only a slice's early running highs and lows can be its first move. For
   each of these entry candidates, one pass computes the exit value (the slice's last move).
2. A sequential scan over only the candidates resolves each slice's actual starting anchor.
3. All slices then detect their moves in parallel.

Rows are processed in NumPy one Arrow batch at a time. Values are positive longs, compared exactly.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tapeline.operators.slices import SLICE, Slices

_Batches = Iterable[pa.RecordBatch]


def find_moves(df: DataFrame, slices: Slices, value: str, percent: int) -> DataFrame:
    """Keep each key's first row and each row at least ``percent`` away from the last one kept.

    Adds ``row_no``, the 1-based row number among all input rows with the same key.
    """
    group_cols = [*slices.keys, SLICE]
    sliced_df = slices.distribute(slices.label(df))
    entries_df = _map_groups(
        sliced_df,
        group_cols,
        slices.order,
        partial(_find_entry_candidates, value=value, percent=percent),
        adds=["exit", "rows"],
    )
    # One row per slice boundary that splits a key, so the slice count bounds the broadcast size.
    start_states_df = _map_groups(
        entries_df.repartition(*slices.keys),
        slices.keys,
        [SLICE, *slices.order],
        partial(_resolve_slice_start_states, value=value, percent=percent),
        adds=["anchor", "rows_before"],
    ).select(*group_cols, "anchor", "rows_before")
    moves_df = _map_groups(
        sliced_df.join(F.broadcast(start_states_df), group_cols, "left").fillna(
            0, ["anchor", "rows_before"]
        ),
        group_cols,
        slices.order,
        partial(_find_slice_moves, value=value, percent=percent),
        adds=["row_no"],
    )
    return moves_df.select(*df.columns, "row_no")


def _map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    func: Callable[[_Batches], _Batches],
    adds: Sequence[str],
) -> DataFrame:
    """Apply ``func``, which filters rows and appends long columns, to each group's sorted batches.

    All rows of a group must already be in the same partition.
    """

    def process_partition(batches: _Batches) -> Iterator[pa.RecordBatch]:
        for group_batches in _group_batches(batches, group_cols):
            yield from func(group_batches)

    schema = StructType(
        [*df.schema.toNullable(), *(StructField(n, LongType()) for n in adds)]
    )
    return df.sortWithinPartitions(*group_cols, *order_cols).mapInArrow(
        process_partition, schema
    )


def _group_batches(batches: _Batches, columns: Sequence[str]) -> Iterator[_Batches]:
    """Regroup sorted batches by the non-null values of ``columns``."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = np.stack(
                [batch[name].dictionary_encode().indices for name in columns]
            )
            boundaries = np.flatnonzero(np.diff(codes).any(axis=0)) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    groups = groupby(
        split_batches(), lambda chunk: [chunk[name][0] for name in columns]
    )
    return (chunks for _, chunks in groups)


def _append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | int
) -> pa.RecordBatch:
    for name, values in columns.items():
        batch = batch.append_column(
            name, pa.array(np.full(len(batch), values, np.int64))
        )
    return batch


def _find_entry_candidates(
    batches: _Batches, value: str, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that could be a slice's first move, each with its resulting exit value."""
    entries = []
    exits = np.empty(0, np.int64)
    row_count = 0
    high, low = 0, np.iinfo(np.int64).max
    for batch in batches:
        values = batch[value].to_numpy()
        highs = np.maximum.accumulate(np.append(high, values))
        lows = np.minimum.accumulate(np.append(low, values))
        # Once the running range exceeds any anchor's threshold band, a move must have occurred.
        within_band = highs[:-1] <= lows[:-1] * (
            (100 + percent) / (100 - percent) * (1 + 1e-9)
        )
        candidate_indices = np.flatnonzero(
            within_band & ((values > highs[:-1]) | (values < lows[:-1]))
        )
        batch_exits = values[_last_move_indices(values, percent)]
        first_indices = _first_move_indices(exits, values, percent)
        exits = np.where(
            first_indices < len(values),
            batch_exits[np.minimum(first_indices, len(values) - 1)],
            exits,
        )
        exits = np.append(exits, batch_exits[candidate_indices])
        entries.append(batch.take(candidate_indices))
        high = highs[-1]
        low = lows[-1]
        row_count = row_count + len(values)
    yield _append_columns(pa.concat_batches(entries), exit=exits, rows=row_count)


def _resolve_slice_start_states(
    entries: _Batches, value: str, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the starting anchor and row offset for each of a key's slices except the first."""
    anchor = rows_before = 0
    for slice_batches in _group_batches(entries, [SLICE]):
        batch = pa.concat_batches(list(slice_batches))
        if rows_before:
            yield _append_columns(batch[:1], anchor=anchor, rows_before=rows_before)
        first_index = _first_move_indices(anchor, batch[value].to_numpy(), percent)
        if first_index < len(batch):
            anchor = batch["exit"][first_index].as_py()
        rows_before += batch["rows"][0].as_py()


def _find_slice_moves(
    batches: _Batches, value: str, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield a slice's moves. A key's first slice has anchor 0, so its first row is a move."""
    anchor = rows_before = None
    for batch in batches:
        if anchor is None:
            anchor = batch["anchor"][0].as_py()
            rows_before = batch["rows_before"][0].as_py()
        values = batch[value].to_numpy()
        next_indices = _next_move_indices(values, percent)
        move_indices = []
        index = _first_move_indices(anchor, values, percent)
        while index < len(values):
            move_indices.append(index)
            anchor, index = values[index], next_indices[index]
        if move_indices:
            yield _append_columns(
                batch.take(move_indices),
                row_no=rows_before + 1 + np.array(move_indices),
            )
        rows_before += len(values)


def _threshold_bounds(
    anchors: np.ndarray | int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest values below and above each anchor that count as a move."""
    hundreds, remainder = np.divmod(anchors, 100)
    delta = hundreds * percent + (remainder * percent + 99) // 100
    return anchors - delta, anchors + delta


def _first_move_indices(
    anchors: np.ndarray | int, values: np.ndarray, percent: int
) -> np.ndarray:
    """Return the index of the first move from each anchor, or ``len(values)`` if there is none."""
    lower, upper = _threshold_bounds(anchors, percent)
    rise_indices = np.searchsorted(np.maximum.accumulate(values), upper)
    return np.minimum(
        rise_indices, np.searchsorted(np.maximum.accumulate(-values), -lower)
    )


def _next_move_indices(values: np.ndarray, percent: int) -> np.ndarray:
    """Return the index of the next move from each value, or an index past the end if there is none.

    The vectorized search skips aligned blocks that stay within the threshold band, first with
    increasing block sizes and then with decreasing ones.
    """
    lower, upper = _threshold_bounds(values, percent)
    indices = np.arange(len(values))
    levels = range(len(values).bit_length())
    for level in [*levels, *reversed(levels)]:
        starts = np.arange(0, len(values), 1 << level)
        block = np.minimum(indices, len(values) - 1) >> level
        highs = np.maximum.reduceat(values, starts)
        lows = np.minimum.reduceat(values, starts)
        within_band = (
            (indices < len(values)) & (highs[block] < upper) & (lows[block] > lower)
        )
        indices = np.where(within_band, (block + 1) << level, indices)
    return indices


def _last_move_indices(values: np.ndarray, percent: int) -> np.ndarray:
    """Return the index of the last move in the chain starting at each value, by pointer jumping."""
    next_indices = _next_move_indices(values, percent)
    last_indices = np.where(
        next_indices < len(values), next_indices, np.arange(len(values))
    )
    for _ in range(len(values).bit_length()):
        last_indices = last_indices[last_indices]
    return last_indices
