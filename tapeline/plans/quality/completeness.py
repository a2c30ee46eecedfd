"""Find the trades and fills that are missing from the curated table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.intervals import (
    gap_columns,
    find_interval_gaps,
    numbers_to_intervals,
)
from tapeline.operators.lookups import broadcast_if_small
from tapeline.session import reliable_checkpoint

_RANGE_BITS = 12


def find_id_gaps(curated: DataFrame) -> DataFrame:
    """Return missing id ranges per symbol, with the trade times before and after each gap.

    Gaps are computed from intervals of consecutive ids rather than individual rows; a second scan
    looks up the trade times.
    """
    intervals = reliable_checkpoint(
        numbers_to_intervals(curated, ["symbol"], "agg_trade_id")
    )
    trade_id = F.col("agg_trade_id")
    low = F.col("low")
    high = F.col("high")
    gap_boundaries = reliable_checkpoint(
        find_interval_gaps(intervals, ["symbol"]).withColumn(
            "agg_trade_id", F.explode(F.array(low - 1, high + 1))
        )
    )
    return (
        curated.join(broadcast_if_small(gap_boundaries), ["symbol", "agg_trade_id"])
        .groupBy("symbol", *gap_columns())
        .agg(
            F.min(F.when(trade_id < low, F.col("trade_time"))).alias("time_before"),
            F.min(F.when(trade_id > high, F.col("trade_time"))).alias("time_after"),
        )
    )


def find_fill_range_breaks(curated: DataFrame) -> DataFrame:
    """Return trades whose fill range is reversed, overlaps the previous trade's or leaves a gap."""
    first_seen = F.min(F.struct("ingestion_time", "first_trade_id", "last_trade_id"))
    trades = curated.groupBy("agg_trade_id", "symbol").agg(
        first_seen["first_trade_id"].alias("first_trade_id"),
        first_seen["last_trade_id"].alias("last_trade_id"),
    )
    # The window is partitioned by id range, so copy each range's last id into the next for lag().
    trade_id = F.col("agg_trade_id")
    id_range = F.shiftright(trade_id, _RANGE_BITS)
    successor_range = F.shiftright(F.try_add(trade_id, F.lit(1)), _RANGE_BITS)
    bucketed = trades.withColumn(
        "id_range", F.explode(F.array_distinct(F.array(id_range, successor_range)))
    )
    window = Window.partitionBy("id_range", "symbol").orderBy(trade_id)
    is_adjacent = F.lag(trade_id).over(window) + 1 == trade_id
    lagged_last_id = F.when(is_adjacent, F.lag("last_trade_id").over(window))
    first_id = F.col("first_trade_id")
    previous_last_id = F.col("previous_last_id")
    problem = (
        F.when(first_id > F.col("last_trade_id"), "backwards")
        .when(first_id <= previous_last_id, "overlap")
        .when(first_id > previous_last_id + 1, "hole")
    )
    return (
        bucketed.withColumn("previous_last_id", lagged_last_id)
        .filter(F.col("id_range") == id_range)
        .select("symbol", "agg_trade_id", first_id, "last_trade_id", previous_last_id)
        .withColumn("problem", problem)
        .filter(F.isnotnull("problem"))
    )
