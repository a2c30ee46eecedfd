"""Batch jobs that analyse producer logs."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans.producers import logs, outages, reconnects
from tapeline.plans.quality.completeness import find_id_gaps
from tapeline.sources.tables import read_table


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of delivered, failed and dropped messages, with the most common error."""
    return logs.build_delivery_report(read_table(spark, data_dir, "producer_logs"))


def connection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the intervals in which each producer was disconnected from the feed."""
    return outages.find_connection_outages(read_table(spark, data_dir, "producer_logs"))


def reconnect_backoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each producer follows the expected backoff before reconnecting."""
    return reconnects.audit_backoff(read_table(spark, data_dir, "producer_logs"))


def gaps_during_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which trade id gaps overlap a connection outage and which are unexplained."""
    return outages.match_gaps_to_outages(
        find_id_gaps(read_table(spark, data_dir, "raw_trades")),
        connection_outages(spark, data_dir),
        read_table(spark, data_dir, "producer_configs"),
    )
