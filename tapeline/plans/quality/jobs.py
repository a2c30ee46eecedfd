"""Batch jobs that run data quality checks on stored trades."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans.quality import completeness, stages, timeliness, values
from tapeline.sources.tables import read_table


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trades across pipeline stages to locate data loss and backlog."""
    return stages.reconcile(_sightings(spark, data_dir))


def stage_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose values differ between stages, to detect changes in transit."""
    return stages.find_value_conflicts(_sightings(spark, data_dir))


def gap_recovery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each id gap can be backfilled from upstream and how much to refetch."""
    return stages.summarize_gap_recovery(_sightings(spark, data_dir))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trade id ranges missing from the curated table so they can be refetched."""
    return completeness.find_id_gaps(read_table(spark, data_dir, "raw_trades"))


def fill_range_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trades whose fill range is not contiguous with the previous trade's."""
    return completeness.find_fill_range_breaks(
        read_table(spark, data_dir, "raw_trades")
    )


def curated_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid amounts, off-tick prices and implausible timestamps per symbol and day."""
    markets = read_table(spark, data_dir, "markets")
    return values.check_value_quality(
        read_table(spark, data_dir, "raw_trades"), markets
    )


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of trade-to-ingestion latency per symbol and hour."""
    return timeliness.compute_latency_percentiles(
        read_table(spark, data_dir, "raw_trades")
    )


def topic_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of ingestion-to-publish lag, to identify slow partitions."""
    return timeliness.compute_publish_lag(read_table(spark, data_dir, "topic_records"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades dropped at each allowed lateness, to decide when an hour is complete."""
    return timeliness.compute_lateness_profile(
        read_table(spark, data_dir, "raw_trades")
    )


def subscription_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribed symbols that are stale or have never delivered a trade."""
    configs = read_table(spark, data_dir, "producer_configs")
    return timeliness.check_subscription_freshness(
        read_table(spark, data_dir, "raw_trades"), configs
    )


def _sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ("feed_messages", "topic_records", "lake_rows", "raw_trades")
    return stages.union_stage_trades(
        *(read_table(spark, data_dir, name) for name in tables)
    )
