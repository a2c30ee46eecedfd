"""Batch jobs that process raw feed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.plans.feed import drift, parsing, subscriptions
from tapeline.schemas import TRADE
from tapeline.session import new_workspace_path
from tapeline.sources.tables import read_table


def feed_parse_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw feed messages into trade records, using processing time as the ingestion time."""
    parsed_df = parsing.parse_messages(read_table(spark, data_dir, "feed_messages"))
    return parsing.get_accepted_trades(parsed_df, F.current_timestamp()).select(
        "message_id", *TRADE.names
    )


def feed_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine messages the producer would drop, with the rejection reason, for later replay."""
    work_dir = work_dir or new_workspace_path(spark, "feed_rejects")
    parsed_df = parsing.parse_messages(read_table(spark, data_dir, "feed_messages"))
    quarantine = parsing.open_quarantine_folder(spark, f"{work_dir}/quarantine")
    quarantine.replace_all(parsing.get_rejected_messages(parsed_df))
    return quarantine.read().select("message_id", "reason", "field", "value")


def feed_subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages from streams that their producer subscribes to."""
    parsed_df = parsing.parse_messages(read_table(spark, data_dir, "feed_messages"))
    configs_df = read_table(spark, data_dir, "producer_configs")
    return subscriptions.filter_subscribed(parsed_df, configs_df).select(
        "message_id", "config_id", "stream"
    )


def subscription_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each producer's combined-stream URL from its symbols."""
    return subscriptions.build_combined_urls(
        read_table(spark, data_dir, "producer_configs")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's keys and types to detect drift that the record schema would miss."""
    return drift.profile_message_keys(read_table(spark, data_dir, "feed_messages"))
