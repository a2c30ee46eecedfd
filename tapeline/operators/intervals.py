"""Interval operators: gaps and islands, interval merging and range joins.

An interval is a row with inclusive bounds in the long columns ``low`` and ``high``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.functions.bitmaps import (
    bitmap_block_start,
    bitmask_agg,
    set_bit_positions,
)
from tapeline.operators.slices import CARRY, SLICE, Slices, previous

Measures = Mapping[str, Callable[[str], Column]]

# Grid cells for point lookups grow 16-fold from level to level, up to half the range of a long.
_CELL_BITS = (*range(3, 63, 4), 63)


def numbers_to_intervals(
    df: DataFrame, keys: Sequence[str], number_col: str
) -> DataFrame:
    """Collapse each key's distinct numbers into intervals, which may still be adjacent.

    Numbers are packed into bitmasks before the shuffle, so runs are split at block boundaries.
    """
    blocks_df = df.groupBy(*keys, bitmap_block_start(number_col)).agg(
        bitmask_agg(number_col)
    )

    def find_run_edges(shifted_mask: Column) -> Column:
        return F.col("mask").bitwiseAND(F.bitwise_not(shifted_mask))

    run_edges_df = blocks_df.withColumns(
        {
            "starts": find_run_edges(F.shiftleft("mask", 1)),
            "ends": find_run_edges(F.shiftrightunsigned("mask", 1)),
        }
    )
    runs = F.arrays_zip(
        set_bit_positions("starts").alias("first"),
        set_bit_positions("ends").alias("last"),
    )
    return run_edges_df.select(*keys, "block", F.inline(runs)).select(
        *keys,
        (F.col("block") + F.col("first")).alias("low"),
        (F.col("block") + F.col("last")).alias("high"),
    )


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    ``measures`` maps additional columns to their aggregate functions. The input is scanned
    several times, so it should be materialised or cached.
    """
    agg_funcs = {"high": F.max, **(measures or {})}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    slices = Slices(intervals_df, keys, ["low", "high"])
    chained_df = _assign_chain_start(
        slices.distribute(slices.label(intervals_df)), slices.window, max_gap
    )
    partial_df = chained_df.groupBy(SLICE, *keys, "low").agg(*agg_exprs)

    # After merging within a slice, only its last interval can extend into later slices.
    preceding_window = slices.across.rowsBetween(Window.unboundedPreceding, -1)
    last_bounds = {"low": F.max("low"), "high": F.max("high")}
    last_intervals = slices.of_cut_keys(partial_df).groupBy(SLICE, *keys)
    last_intervals = last_intervals.agg(
        *(bound.alias(name) for name, bound in last_bounds.items())
    )
    carry_df = _assign_chain_start(last_intervals, slices.across, max_gap).withColumns(
        {name: bound.over(preceding_window) for name, bound in last_bounds.items()}
    )
    carry = F.col(CARRY)
    low = F.when(_is_within_gap(carry["high"], max_gap), carry["low"]).otherwise(
        F.col("low")
    )
    return (
        slices.hand_over(partial_df, carry_df)
        .groupBy(*keys, low.alias("low"))
        .agg(*agg_exprs)
    )


def _assign_chain_start(
    intervals_df: DataFrame, window: WindowSpec, max_gap: int
) -> DataFrame:
    """Set each interval's ``low`` to the start of its chain of mergeable rows over ``window``."""
    prev_max_high = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chain_start = F.when(_is_within_gap(prev_max_high, max_gap), None).otherwise(
        F.col("low")
    )
    marked_df = intervals_df.withColumn("_opening", chain_start)
    return marked_df.withColumn("low", F.max("_opening").over(window)).drop("_opening")


def _is_within_gap(high: Column, max_gap: int) -> Column:
    return F.col("low").cast("decimal(20,0)") - high <= max_gap


def find_interval_gaps(disjoint_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gaps between each key's disjoint intervals."""
    lagged_df = Slices(disjoint_df, keys, ["low"]).scan(
        disjoint_df, before=previous("high")
    )
    gap_start = F.col("before") + 1
    return lagged_df.filter(gap_start < F.col("low")).select(
        *keys, gap_start.alias("low"), (F.col("low") - 1).alias("high")
    )


def gap_columns() -> list[Column]:
    """Return the columns that describe an id gap. ``missing`` is null on 64-bit overflow."""
    missing = F.try_add(F.try_subtract("high", "low"), F.lit(1)).alias("missing")
    return [F.col("low").alias("gap_start"), F.col("high").alias("gap_end"), missing]


def join_points_to_intervals(
    points_df: DataFrame, point_col: str, intervals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Range-join each point to the intervals with the same key that contain it.

    Each interval is indexed at the finest grid level where it spans at most two cells, and each
    point probes its own cell at every level. Points are therefore compared only with nearby
    intervals, regardless of interval length.
    """

    def get_cell(col_name: str, bits: Column) -> Column:
        return F.call_function("shiftright", F.col(col_name), bits)

    levels = F.lit(list(_CELL_BITS))
    finest_level = F.filter(
        levels, lambda bits: get_cell("high", bits) - get_cell("low", bits) <= 1
    )[0]
    level = F.col("_level")
    indexed_df = intervals_df.withColumn("_level", finest_level).withColumn(
        "_cell", F.explode(F.sequence(get_cell("low", level), get_cell("high", level)))
    )
    probes_df = points_df.withColumn("_level", F.explode(levels)).withColumn(
        "_cell", get_cell(point_col, level)
    )
    candidates_df = probes_df.join(indexed_df, [*keys, "_level", "_cell"])
    return candidates_df.filter(
        F.col(point_col).between(F.col("low"), F.col("high"))
    ).drop("_level", "_cell")
