"""Correlation and clustering of symbols by their hourly returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.amounts import ratio
from tapeline.functions.times import HOUR
from tapeline.operators.correlation import pairwise_correlations
from tapeline.operators.graphs import connected_components
from tapeline.operators.slices import Slices, previous, running_sum
from tapeline.plans.market.trades import (
    clean_trades,
    closing_value,
    aggregate_by_period,
)
from tapeline.session import reliable_checkpoint

MIN_SHARED_HOURS = 24


def return_correlations(
    curated: DataFrame, min_hours: int = MIN_SHARED_HOURS
) -> DataFrame:
    """Correlate the hourly returns of each symbol pair that overlaps by at least ``min_hours``."""
    return _correlate_hourly_returns(_hourly_closes(curated), min_hours)


def group_correlated_symbols(
    curated: DataFrame, threshold: float = 0.5, min_hours: int = MIN_SHARED_HOURS
) -> DataFrame:
    """Group symbols linked, directly or transitively, by correlations of at least ``threshold``."""
    closes = _hourly_closes(curated)
    edges = _correlate_hourly_returns(closes, min_hours).filter(
        F.col("correlation") >= threshold
    )
    components = connected_components(
        edges.select("symbol_a", "symbol_b").toDF("a", "b")
    )
    members = (
        closes.select("symbol")
        .distinct()
        .join(components.withColumnRenamed("node", "symbol"), "symbol", "left")
        .select("symbol", F.coalesce("component", "symbol").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_id").select(
        "symbol", "group_id", "group_size"
    )


def _hourly_closes(curated: DataFrame) -> DataFrame:
    return reliable_checkpoint(
        aggregate_by_period(
            clean_trades(curated), HOUR, "hour_start", close=closing_value()
        )
    )


def _correlate_hourly_returns(closes: DataFrame, min_hours: int) -> DataFrame:
    num_symbols = closes.select("symbol").distinct().count()
    pairs = pairwise_correlations(_hourly_returns(closes), num_symbols)
    correlations = pairs.toDF("symbol_a", "symbol_b", "hours", "correlation")
    return correlations.filter(F.col("hours") >= min_hours)


def _hourly_returns(closes: DataFrame) -> DataFrame:
    """Compute each symbol's log returns over the hours in which any symbol traded.

    A series starts after the symbol's first traded hour and ends at its last. Hours in which the
    symbol itself has no trades get a return of 0.
    """
    hours = closes.select("hour_start").distinct()
    indexed_hours = Slices(closes, [], ["hour_start"]).scan(
        hours, traded_step=running_sum(F.lit(1))
    )
    lagged = Slices(closes, ["symbol"], ["hour_start"]).scan(
        closes.join(indexed_hours, "hour_start"),
        step_before=previous("traded_step"),
        close_before=previous("close"),
    )
    has_trades = F.col("step") == F.col("traded_step")
    return (
        lagged.filter(F.isnotnull("step_before"))
        .withColumn(
            "step", F.explode(F.sequence(F.col("step_before") + 1, "traded_step"))
        )
        .select(
            F.col("symbol").alias("series"),
            "step",
            F.when(has_trades, F.log(ratio("close", "close_before")))
            .otherwise(0.0)
            .alias("value"),
        )
    )
