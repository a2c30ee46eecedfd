"""Latency and freshness checks for trades. All stored rows are counted, including duplicates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import (
    HOUR,
    millis_between,
    period_start,
    to_valid_timestamp,
)
from tapeline.operators.slices import Slices, WindowFrame, running_max, running_sum
from tapeline.plans.topic.records import decoded_trades

PERCENTILES = (50, 95, 99)


def compute_latency_percentiles(curated: DataFrame) -> DataFrame:
    """Compute percentiles of trade-to-ingestion latency per symbol and ingestion hour."""

    def select_delays(df: DataFrame) -> DataFrame:
        return df.select(
            "symbol",
            period_start("ingestion_time", HOUR).alias("hour_start"),
            (F.unix_millis("ingestion_time") - F.unix_millis("trade_time")).alias(
                "delay"
            ),
        )

    return _compute_delay_percentiles(curated, select_delays, ["symbol", "hour_start"])


def compute_publish_lag(records: DataFrame) -> DataFrame:
    """Compute percentiles of ingestion-to-publish lag per partition and publish hour.

    Records that fail to decode or have an implausible ingestion time are excluded.
    """

    def select_delays(df: DataFrame) -> DataFrame:
        valid_trades = decoded_trades(df).filter(
            to_valid_timestamp("ingestion_time").isNotNull()
        )
        return valid_trades.select(
            "partition_no",
            period_start("sent_at", HOUR).alias("hour_start"),
            (F.unix_millis("sent_at") - F.col("ingestion_time")).alias("delay"),
        )

    return _compute_delay_percentiles(
        records, select_delays, ["partition_no", "hour_start"]
    )


def _compute_delay_percentiles(
    source: DataFrame,
    select_delays: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``delay`` for each group.

    Uses a histogram whose cumulative count is computed in slices, so unlike with ``percentile``,
    no task has to hold an entire group.
    """
    histogram = Slices(source, keys, ["delay"], select_delays).scan(
        select_delays(source).groupBy(*keys, "delay").count(),
        rank=running_sum("count"),
        total=running_sum("count", WindowFrame.WHOLE),
    )
    delay = F.col("delay")
    percentiles = [
        F.min(F.when(F.col("rank") * 100 >= F.col("total") * p, delay)).alias(
            f"p{p}_ms"
        )
        for p in PERCENTILES
    ]
    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        *percentiles,
        F.max(delay).alias("max_ms"),
        _count_where(delay < 0).alias("negative_rows"),
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def compute_lateness_profile(
    curated: DataFrame, lateness_thresholds: Sequence[int] = (1, 30, 300, 3600)
) -> DataFrame:
    """Count the rows that a watermark would drop, for each allowed lateness in seconds.

    Lateness is how far a row's trade time lags the maximum trade time of previously ingested rows.
    """
    # Break ingestion time ties by trade time so rows ingested together never make each other late.
    arrival_order = ["ingestion_time", "trade_time", "symbol"]
    arrivals = Slices(curated, [], arrival_order).scan(
        curated.groupBy(*arrival_order).count(), frontier=running_max("trade_time")
    )
    lateness_ms = F.unix_millis("frontier") - F.unix_millis("trade_time")
    late_counts = [
        F.struct(
            F.lit(seconds).alias("allowed_seconds"),
            _count_where(lateness_ms > seconds * 1000).alias("late_rows"),
        )
        for seconds in lateness_thresholds
    ]
    symbol_stats = arrivals.groupBy("symbol").agg(
        F.sum("count").alias("row_count"),
        F.array(*late_counts).alias("late"),
        F.max(lateness_ms).alias("max_lateness_ms"),
    )
    return symbol_stats.select("*", F.inline("late")).select(
        "symbol", "allowed_seconds", "row_count", "late_rows", "max_lateness_ms"
    )


def check_subscription_freshness(
    curated: DataFrame, configs: DataFrame, stale_after_ms: int = 3_600_000
) -> DataFrame:
    """Classify each subscribed symbol as ``live``, ``stale`` or ``never`` (no trades received).

    Staleness is relative to the table's latest ingestion time, not the job's wall-clock time.
    """
    ingestions = curated.select(
        F.lower("symbol").alias("stream_symbol"), "ingestion_time"
    )
    with_previous = Slices(ingestions, ["stream_symbol"], ["ingestion_time"]).scan(
        ingestions.distinct(), before=running_max("ingestion_time", WindowFrame.BEFORE)
    )
    symbol_stats = with_previous.groupBy("stream_symbol").agg(
        F.max("ingestion_time").alias("last_ingested"),
        F.max(millis_between("before", "ingestion_time")).alias("longest_pause_ms"),
    )
    subscribed_symbols = F.array_distinct(
        F.transform(F.array_compact("symbols"), F.lower)
    )
    staleness_ms = millis_between(
        "last_ingested", curated.agg(F.max("ingestion_time")).scalar()
    )
    status = (
        F.when(F.isnull("last_ingested"), "never")
        .when(F.col("silent_ms") > stale_after_ms, "stale")
        .otherwise("live")
    )
    return (
        configs.select(
            "config_id", F.explode(subscribed_symbols).alias("stream_symbol")
        )
        .join(symbol_stats, "stream_symbol", "left")
        .withColumn("silent_ms", staleness_ms)
        .select(
            "config_id",
            "stream_symbol",
            "last_ingested",
            "silent_ms",
            "longest_pause_ms",
        )
        .withColumn("status", status)
    )
