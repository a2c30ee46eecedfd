"""Batch jobs that read, audit or seed a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.plans.topic import audits, records
from tapeline.schemas import TRADE
from tapeline.session import new_workspace_path
from tapeline.sources.lake import with_path_symbol
from tapeline.sources.tables import read_table
from tapeline.sources.topic import FolderTopic, format_records


def curated_republish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish the stored trades to seed a new topic or replay history to a consumer."""
    topic = FolderTopic(
        spark, f"{work_dir or new_workspace_path(spark, 'republish')}/topic"
    )
    trades = read_table(spark, data_dir, "raw_trades").withColumns(
        {column: F.unix_millis(column) for column in ("trade_time", "ingestion_time")}
    )
    topic.publish(records.encode_trades(trades), write_id="republish")
    return format_records(topic.read())


def topic_decode_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode retained topic records, keeping partition and offset, and quarantine corrupt ones."""
    work_dir = work_dir or new_workspace_path(spark, "topic_decode")
    decoded = records.decode_records(read_table(spark, data_dir, "topic_records"))
    quarantine = records.open_quarantine(spark, f"{work_dir}/quarantine")
    quarantine.replace_all(records.filter_corrupt_records(decoded))
    return decoded.select("partition_no", "offset_no", "status", *TRADE.names)


def topic_frame_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the magic bytes and schema ids in the topic, which the lake writer never validates."""
    return audits.count_records_by_header(read_table(spark, data_dir, "topic_records"))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load, missing offsets and most frequent key, to detect key skew."""
    return audits.compute_partition_health(read_table(spark, data_dir, "topic_records"))


def topic_key_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol has the correct key, a single partition and increasing ids."""
    return audits.audit_key_order(read_table(spark, data_dir, "topic_records"))


def codec_roundtrip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every trade in the lake is unchanged by an encode/decode round trip."""
    return audits.audit_roundtrip(
        with_path_symbol(read_table(spark, data_dir, "lake_rows"))
    )
