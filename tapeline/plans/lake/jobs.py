"""Batch jobs that audit, compact and backfill the lake."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans.lake import audits
from tapeline.plans.lake.backfill import backfill
from tapeline.plans.lake.compaction import TARGET_FILE_BYTES, Compaction
from tapeline.session import new_workspace_path
from tapeline.sources.lake import Lake
from tapeline.sources.tables import read_table


def lake_backfill_from_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write ``lake_rows`` as a lake, backfill missing trades from the topic and return them."""
    work_dir = work_dir or new_workspace_path(spark, "lake_backfill")
    Compaction(read_table(spark, data_dir, "lake_rows"), work_dir).run()
    return backfill(Lake(spark, work_dir), read_table(spark, data_dir, "topic_records"))


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the files in each lake folder and return per-folder statistics."""
    work_dir = work_dir or new_workspace_path(spark, "lake_compaction")
    lake_rows = read_table(spark, data_dir, "lake_rows")
    compaction = Compaction(lake_rows, work_dir, target_file_bytes)
    compaction.run()
    return compaction.report()


def lake_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each lake file's partition values and count rows in the wrong date or hour partition."""
    return audits.audit_layout(read_table(spark, data_dir, "lake_rows"))


def lake_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lake files, whose rows the curated loader would load twice."""
    return audits.find_duplicate_files(read_table(spark, data_dir, "lake_rows"))


def lake_file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which lake files have been loaded into the curated table and can be archived."""
    return audits.get_load_status(
        read_table(spark, data_dir, "lake_rows"),
        read_table(spark, data_dir, "raw_trades"),
    )
