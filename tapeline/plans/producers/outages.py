"""Find feed connection outages and match them to gaps in trade ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import millis_between
from tapeline.operators.intervals import join_points_to_intervals
from tapeline.operators.lookups import broadcast_if_small
from tapeline.operators.slices import Slices, running_min, running_sum
from tapeline.plans.producers.logs import parse_log_events
from tapeline.session import reliable_checkpoint

_GAP_KEY = ["symbol", "gap_start", "gap_end"]
# Tie-break order for equal timestamps in the reverse sweep; makes both outage bounds inclusive.
_GAP_END, _OUTAGE_EDGE, _GAP_START = range(3)


def find_connection_outages(logs: DataFrame) -> DataFrame:
    """Find each process's outages, from the first of consecutive closes to the next connection."""
    events = reliable_checkpoint(parse_log_events(logs, ["ws_closed", "ws_connected"]))
    is_close = F.col("event") == "ws_closed"
    connect_flag = (~is_close).cast("long")
    process_keys = ["process_id", "config_id"]
    with_counts = Slices(events, process_keys, ["logged_at", "line_id"]).scan(
        events, connections=running_sum(connect_flag)
    )
    episodes = with_counts.groupBy(
        *process_keys, F.col("connections") - connect_flag
    ).agg(
        F.min(F.when(is_close, F.struct("logged_at", "line_id"))).alias("first"),
        F.min(F.when(~is_close, F.col("logged_at"))).alias("up_at"),
        F.count_if(is_close).alias("closes"),
    )
    return episodes.filter(F.col("closes") > 0).select(
        "first.line_id",
        *process_keys,
        F.col("first.logged_at").alias("down_at"),
        "up_at",
        millis_between("first.logged_at", "up_at").alias("duration_ms"),
        "closes",
    )


def match_gaps_to_outages(
    gaps: DataFrame, outages: DataFrame, configs: DataFrame
) -> DataFrame:
    """Count the resolved outages of a symbol's subscribed producers that match each trade id gap.

    An outage matches if it starts at or before ``time_after`` and ends at or after ``time_before``.
    """
    symbol = F.explode(F.array_distinct("symbols")).alias("symbol")
    outage_intervals = reliable_checkpoint(
        outages.filter(F.isnotnull("up_at"))
        .join(broadcast_if_small(configs.select("config_id", symbol)), "config_id")
        .withColumns({"low": F.unix_micros("down_at"), "high": F.unix_micros("up_at")})
        .select("symbol", "low", "high")
    )
    before_us = F.unix_micros("time_before")
    after_us = F.unix_micros("time_after")
    gaps = reliable_checkpoint(
        gaps.select(*_GAP_KEY, before_us.alias("before"), after_us.alias("after"))
    )

    # If a gap's timestamps are reversed, an outage must cover both. The sweep cannot count those
    # matches, so use a range join.
    is_reversed = F.col("before") > F.col("after")
    reversed_matches = join_points_to_intervals(
        gaps.filter(is_reversed), "after", outage_intervals, ["symbol"]
    ).filter(F.col("high") >= F.col("before"))
    partial_counts = (
        _count_overlaps_by_sweep(gaps.filter(~is_reversed), outage_intervals)
        .union(reversed_matches.select(*_GAP_KEY, F.lit(1), "low"))
        .union(gaps.filter(is_reversed).select(*_GAP_KEY, F.lit(0), F.lit(None)))
    )
    outage_count = F.sum("outages")
    first_down_at = F.when(outage_count > 0, F.timestamp_micros(F.min("earliest")))
    return partial_counts.groupBy(*_GAP_KEY).agg(
        outage_count.alias("outages"), first_down_at.alias("first_down_at")
    )


def _count_overlaps_by_sweep(gaps: DataFrame, outage_intervals: DataFrame) -> DataFrame:
    """Count overlaps with a reverse sweep line, avoiding a join between gaps and outages.

    Returns two rows per gap that sum to its overlap count: the outages that end at or after the
    gap's start, minus those that begin after its end.
    """

    def event_columns(
        time_col: str, event_type: int, **columns: Column
    ) -> list[Column]:
        aliased = [expr.alias(name) for name, expr in columns.items()]
        return [
            (-F.col(time_col)).alias("backwards"),
            F.lit(event_type).alias("step"),
            *aliased,
        ]

    one, null = F.lit(1), F.lit(None).cast("long")
    outage_events = outage_intervals.select(
        "symbol",
        *event_columns(
            "high", _OUTAGE_EDGE, ends=one, begins=null, began_at=F.col("low")
        ),
    ).union(
        outage_intervals.select(
            "symbol",
            *event_columns("low", _OUTAGE_EDGE, ends=null, begins=one, began_at=null),
        )
    )
    gap_events = gaps.select(*_GAP_KEY, *event_columns("after", _GAP_END)).union(
        gaps.select(*_GAP_KEY, *event_columns("before", _GAP_START))
    )
    events = gap_events.unionByName(outage_events, allowMissingColumns=True)
    running_totals = Slices(
        events, ["symbol"], ["backwards", "step", "gap_start"]
    ).scan(
        events,
        ended=running_sum("ends"),
        begun=running_sum("begins"),
        earliest=running_min("began_at"),
    )
    partial_count = F.when(F.col("step") == _GAP_START, F.col("ended")).otherwise(
        -F.col("begun")
    )
    return running_totals.filter(F.col("step") != _OUTAGE_EDGE).select(
        *_GAP_KEY, F.coalesce(partial_count, F.lit(0)).alias("outages"), "earliest"
    )
