"""Window computations over keys that are too large for one task.

``Window.partitionBy("symbol")`` sends a symbol's whole history to a single task, and hourly or
daily windows only shift the skew to the busiest period. This module range-partitions the rows, at
sampled boundaries, into slices of roughly equal size. Windows run within each slice, and state from
other slices is supplied as one summary row or a few context rows. The boundaries affect only load
balancing, never the results.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, TimestampType

from tapeline.functions.columns import ColumnOrName, column, evaluate_once
from tapeline.functions.times import add_seconds

SLICE, CARRY = "_slice", "_carry"

# Session setting that fixes the number of slices instead of deriving it from the input size.
SLICES_CONFIG_KEY = "spark.tapeline.slices"
ROWS_PER_SLICE = 1_000_000
SAMPLES_PER_SLICE = 16
# Limits the size of the collected sample and the broadcast summaries.
MAX_SLICES = 65_536


class WindowFrame(Enum):
    """The window frame of a running aggregate within its key."""

    BEFORE = "the rows before this one"
    THROUGH = "the rows up to this one, with all that tie with it"
    WHOLE = "all rows"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate for :meth:`Slices.scan`; null if its frame has no non-null values."""

    value: Column
    span: WindowFrame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False


def running_sum(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Sum ``value`` over the window frame."""
    return RunningAggregate(
        column(value),
        frame,
        F.sum,
        lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def running_min(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Compute the minimum ``value`` in the window frame."""
    return RunningAggregate(column(value), frame, F.min, F.least)


def running_max(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Compute the maximum ``value`` in the window frame."""
    return RunningAggregate(column(value), frame, F.max, F.greatest)


def latest(
    value: ColumnOrName, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Select the last non-null ``value`` in the window frame, as needed for an as-of join."""
    return RunningAggregate(
        column(value), frame, lambda v: F.last(v, True), F.coalesce, needs_order=True
    )


def previous(value: ColumnOrName) -> RunningAggregate:
    """Select the last non-null ``value`` before the current row."""
    return latest(value, WindowFrame.BEFORE)


class Slices:
    """Range partition boundaries over ``keys`` and ``order``, in ascending order.

    Boundaries are sampled from ``source``, with ``shape`` applied to the sample if the columns must
    be derived first. The source is counted and scanned once, so if the rows to be sliced are
    expensive to compute, pass a stored table with a similar distribution instead.
    """

    def __init__(
        self,
        source: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        shape: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.keys, self.order = list(keys), list(order)
        row_count = source.count()
        slice_count = _choose_slice_count(source, row_count)
        fraction = min(1.0, slice_count * SAMPLES_PER_SLICE / max(row_count, 1))
        sample_df = shape(source.sample(fraction, seed=0))
        sort_keys_df = sample_df.select(
            *_to_sortable_columns(sample_df, self.keys + self.order)
        )
        self._position_type: StructType = sort_keys_df.schema
        sorted_keys = sorted(
            sort_keys_df.collect(), key=lambda row: [(v is not None, v) for v in row]
        )
        self._cuts = (
            [
                sorted_keys[len(sorted_keys) * n // slice_count]
                for n in range(1, slice_count)
            ]
            if sorted_keys
            else []
        )

    @property
    def window(self) -> WindowSpec:
        """Ordered window partitioned by slice and key."""
        return Window.partitionBy(SLICE, *self.keys).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """Ordered window over a key's summaries: one row per slice, so at most :data:`MAX_SLICES`.

        Without keys, all slices form one group, which avoids Spark's unpartitioned window warning.
        """
        return Window.partitionBy(*(self.keys or [F.col(SLICE) >= 0])).orderBy(SLICE)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the slice ID column :data:`SLICE`, which is non-decreasing in sort order."""
        sort_key = F.struct(*_to_sortable_columns(rows, self.keys + self.order))
        rows = rows.withColumns({"_position": sort_key, SLICE: F.lit(0)})
        # Binary search: each iteration splits every slice at its middle boundary.
        stride = len(self._cuts) + 1
        while stride > 1:
            midpoint = self._literal(self._cuts[stride // 2 - 1 :: stride])[
                F.col(SLICE)
            ]
            in_upper_half = (F.col("_position") >= midpoint).cast("int")
            rows = rows.withColumn(SLICE, F.col(SLICE) * 2 + in_upper_half)
            stride //= 2
        return rows.withColumn(SLICE, evaluate_once(F.col(SLICE))).drop("_position")

    def distribute(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition to one partition per slice; hash partitioning could cause collisions."""
        return labelled_df.repartitionById(len(self._cuts) + 1, F.col(SLICE))

    def of_cut_keys(self, labelled_df: DataFrame) -> DataFrame:
        """Keep the rows whose key matches the lower or upper boundary of their slice.

        All other keys are fully contained in one slice and need no cross-slice state.
        """
        if not self.keys:
            return labelled_df
        key = F.struct(*_to_sortable_columns(labelled_df, self.keys))
        boundary_keys = self._literal(self._cuts, len(self.keys))
        lower = F.get(boundary_keys, F.col(SLICE) - 1)
        upper = F.get(boundary_keys, F.col(SLICE))
        return labelled_df.filter((key == lower) | (key == upper))

    def hand_over(self, labelled_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
        """Join each row to the summary for its slice and key, added as the struct :data:`CARRY`.

        Summaries are broadcast. If built from :meth:`of_cut_keys`, each boundary has at most two.
        """
        carries_df = summaries_df.select(F.struct(*summaries_df.columns).alias(CARRY))
        join_conditions = [
            F.col(key).eqNullSafe(F.col(CARRY)[key]) for key in (SLICE, *self.keys)
        ]
        return labelled_df.join(F.broadcast(carries_df), join_conditions, "left")

    def scan(
        self, rows: DataFrame, costly: bool = False, **columns: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates, equivalent to a window partitioned only by key.

        Slice summaries need a second, column-pruned pass over ``rows``. Set ``costly`` to reuse the
        shuffle output instead of recomputing the input; the shuffle then includes every column.
        """
        labelled_df = self.label(rows)
        partitioned_df = self.distribute(labelled_df)
        if costly:
            # A generator blocks filter and projection pushdown, so both passes share one exchange.
            whole_row = F.inline(F.array(F.struct(*rows.columns)))
            labelled_df = partitioned_df = partitioned_df.select(SLICE, whole_row)
        frames = {
            WindowFrame.BEFORE: self.window.rowsBetween(Window.unboundedPreceding, -1),
            WindowFrame.THROUGH: self.window.rangeBetween(
                Window.unboundedPreceding, Window.currentRow
            ),
            WindowFrame.WHOLE: self.window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        partial_aggs_df = partitioned_df.withColumns(
            {
                name: agg.aggregate(agg.value).over(frames[agg.span])
                for name, agg in columns.items()
            }
        )
        final_aggs = {
            name: (
                F.coalesce(F.col(CARRY)[name], name)
                if agg.span is WindowFrame.WHOLE
                else agg.combine(F.col(name), F.col(CARRY)[name])
            )
            for name, agg in columns.items()
        }
        joined_df = self.hand_over(partial_aggs_df, self._carries(labelled_df, columns))
        return joined_df.withColumns(final_aggs).drop(SLICE, CARRY)

    def look_back(self, rows: DataFrame, max_lag: int, **columns: Column) -> DataFrame:
        """Add expressions over :attr:`window` that read at most ``max_lag`` preceding rows.

        The sort order must have no ties within a key.
        """
        labelled_df = self.label(rows)
        desc_window = Window.partitionBy(SLICE, *self.keys).orderBy(
            *map(F.desc, self.order)
        )
        ranked_df = self.of_cut_keys(labelled_df).withColumn(
            "_from_end", F.row_number().over(desc_window)
        )
        tails_df = ranked_df.filter(F.col("_from_end") <= max_lag)
        # Slices can have fewer than max_lag rows, so several may need the same context row.
        forward_window = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, max_lag)
        )
        target_slices = F.array_remove(
            F.collect_set(SLICE).over(forward_window), F.col(SLICE)
        )
        context_df = tails_df.withColumn("_reached", target_slices).select(
            *rows.columns,
            F.explode("_reached").alias(SLICE),
            F.lit(True).alias("_is_context"),
        )
        extended_df = labelled_df.withColumn("_is_context", F.lit(False)).unionByName(
            context_df
        )
        result_df = self.distribute(extended_df).withColumns(columns)
        return result_df.filter(~F.col("_is_context")).drop(SLICE, "_is_context")

    def look_ahead(
        self, rows: DataFrame, seconds: int, value: str, /, **columns: Column
    ) -> DataFrame:
        """Add window expressions that read ``value`` as of at most ``seconds`` after each row.

        The sort order must start with a timestamp and have no ties. As context, a slice receives
        the last row per timestamp in the look-ahead range and the last row of each of its keys.
        Context rows contain only the key columns, the sort columns and ``value``.
        """
        time_col, *tiebreakers = self.order
        labelled_df = self.label(rows)
        last_row = F.struct(*self.order, value).alias("_last")
        shifted_df = self.of_cut_keys(labelled_df).select(
            *self.keys,
            add_seconds(time_col, -seconds).alias(time_col),
            *(
                F.lit(None).cast(rows.schema[name].dataType).alias(name)
                for name in tiebreakers
            ),
            F.col(SLICE).alias("_own"),
            last_row,
        )
        # Rows out of range of all earlier slices share a group, used only for the key's last row.
        group_time = F.when(F.col(SLICE) < F.col("_own"), F.col("_last")[time_col])
        agg_exprs = [
            F.min(SLICE).alias(SLICE),
            *(F.max(name).alias(name) for name in ("_own", "_last")),
        ]
        last_per_time_df = (
            self.label(shifted_df)
            .groupBy(*self.keys, group_time.alias(time_col))
            .agg(*agg_exprs)
        )
        candidates_df = last_per_time_df.drop(time_col).union(
            last_per_time_df.groupBy(*self.keys).agg(*agg_exprs)
        )
        target_slices = F.array_remove(F.sequence(SLICE, "_own"), F.col("_own"))
        context_df = candidates_df.select(
            *self.keys, "_last.*", F.explode(target_slices).alias(SLICE)
        )
        extended_df = labelled_df.withColumn("_is_context", F.lit(False)).unionByName(
            context_df.withColumn("_is_context", F.lit(True)), allowMissingColumns=True
        )
        result_df = self.distribute(extended_df).withColumns(columns)
        return result_df.filter(~F.col("_is_context")).drop(SLICE, "_is_context")

    def _carries(
        self, labelled_df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the cross-slice aggregate state to carry into each slice of a key."""
        # Spark uses hash aggregation if the sort key is a plain column, else sort aggregation.
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        grouped = self.of_cut_keys(labelled_df).groupBy(SLICE, *self.keys)
        summaries_df = grouped.agg(
            *(
                (
                    F.max_by(agg.value, F.when(agg.value.isNotNull(), sort_key)).alias(
                        name
                    )
                    if agg.needs_order
                    else agg.aggregate(agg.value).alias(name)
                )
                for name, agg in columns.items()
            )
        )
        preceding_window = self.across.rowsBetween(Window.unboundedPreceding, -1)
        full_window = self.across.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry_exprs = [
            agg.aggregate(F.col(name))
            .over(full_window if agg.span is WindowFrame.WHOLE else preceding_window)
            .cast(summaries_df.schema[name].dataType)
            .alias(name)
            for name, agg in columns.items()
        ]
        return summaries_df.select(SLICE, *self.keys, *carry_exprs)

    def _literal(self, boundaries: list[Row], field_count: int | None = None) -> Column:
        """Build an array literal of ``boundaries``, or of their first ``field_count`` fields."""
        boundaries_json = json.dumps(
            [boundary.asDict() for boundary in boundaries], default=str
        )
        return F.from_json(
            F.lit(boundaries_json), ArrayType(self._position_type[:field_count])
        )


def _to_sortable_columns(rows: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return columns with timestamps as epoch microseconds, so time zones cannot affect sorting."""
    return [
        (
            F.unix_micros(name).alias(name)
            if rows.schema[name].dataType == TimestampType()
            else F.col(name)
        )
        for name in names
    ]


def _choose_slice_count(source: DataFrame, row_count: int) -> int:
    """Choose a power-of-two slice count that keeps slices small and uses all cores."""
    spark = source.sparkSession
    parallelism = min(
        2 * spark.sparkContext.defaultParallelism, row_count / SAMPLES_PER_SLICE
    )
    target_count = spark.conf.get(SLICES_CONFIG_KEY, None) or max(
        row_count / ROWS_PER_SLICE, parallelism, 2
    )
    return min(2 ** math.ceil(math.log2(float(target_count))), MAX_SLICES)
