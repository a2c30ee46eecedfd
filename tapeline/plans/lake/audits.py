"""Audits of lake files. The input has one row per record, with its ``file_path``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.bitmaps import bitmap_block_start, holds, bitmask_agg
from tapeline.functions.folders import extract_partition_value
from tapeline.functions.times import (
    HOUR,
    period_start,
    to_valid_timestamp,
    utc_date,
    utc_hour,
)
from tapeline.operators.lookups import broadcast_if_small, prepare_for_skew_join
from tapeline.schemas import LAKE_FILE
from tapeline.session import reliable_checkpoint
from tapeline.sources.lake import PARTITION_COLUMNS, with_path_symbol


def audit_layout(lake_rows: DataFrame) -> DataFrame:
    """List each file's partition values and count its undated and wrongly partitioned rows."""
    hour_start = period_start(to_valid_timestamp("trade_time"), HOUR).alias(
        "hour_start"
    )
    hourly_counts = lake_rows.groupBy("file_path", hour_start).count()
    partition_values = {
        f"path_{key}": F.nullif(extract_partition_value("file_path", key), F.lit(""))
        for key in PARTITION_COLUMNS
    }
    has_timestamp = F.isnotnull("hour_start")
    date_matches = F.col("path_date").eqNullSafe(utc_date("hour_start").cast("string"))
    hour_matches = F.col("path_hour").eqNullSafe(utc_hour("hour_start").cast("string"))
    return (
        hourly_counts.withColumns(partition_values)
        .groupBy("file_path", *partition_values)
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(~has_timestamp).alias("undated_rows"),
            _count_rows_where(has_timestamp & ~(date_matches & hour_matches)).alias(
                "misplaced_rows"
            ),
        )
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def find_duplicate_files(lake_rows: DataFrame) -> DataFrame:
    """Find files with the same symbol and rows; the path that sorts first is the original.

    Order-independent fingerprints identify candidate duplicates. Since a reported file is likely
    to be deleted, each candidate is then compared with its original row by row.
    """
    # Spark's hash skips nulls, so a null indicator for each column is hashed too.
    hash_columns = [*LAKE_FILE.names, *map(F.isnull, LAKE_FILE.names)]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_columns).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    fingerprints = lake_rows.groupBy("file_path").agg(
        F.count("*").alias("row_count"), F.array(*hash_sums).alias("fingerprint")
    )
    files = reliable_checkpoint(with_path_symbol(fingerprints))
    dedup_keys = ["symbol", "row_count", "fingerprint"]
    originals = files.groupBy(*dedup_keys).agg(
        F.min("file_path").alias("original_path")
    )
    candidates = reliable_checkpoint(
        files.join(prepare_for_skew_join(originals), dedup_keys)
        .filter(F.col("file_path") != F.col("original_path"))
        .select("file_path", "original_path", "row_count")
    )
    return candidates.join(
        _find_mismatched_files(lake_rows, candidates), "file_path", "left_anti"
    )


def _find_mismatched_files(lake_rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """List candidates in which a row occurs a different number of times than in the original."""
    row = F.struct(*LAKE_FILE.names).alias("row")
    candidate_rows = lake_rows.join(broadcast_if_small(candidates), "file_path")
    candidate_groups = candidate_rows.groupBy("file_path", "original_path", row)
    originals = candidates.select("original_path").distinct()
    original_groups = (
        lake_rows.withColumnRenamed("file_path", "original_path")
        .join(broadcast_if_small(originals), "original_path", "left_semi")
        .groupBy("original_path", row)
    )
    join_keys = ["original_path", "row", "count"]
    return (
        candidate_groups.count()
        .join(original_groups.count(), join_keys, "left_anti")
        .select("file_path")
    )


def get_load_status(lake_rows: DataFrame, curated: DataFrame) -> DataFrame:
    """Report each file's load status by counting its rows whose key is in the curated table."""
    loaded_id = F.coalesce("agg_trade_id", F.lit(0)).alias("agg_trade_id")
    lake_id_counts = lake_rows.groupBy("file_path", loaded_id).agg(
        F.count("*").alias("count"), F.max("ingestion_time").alias("ingestion_time")
    )
    curated_bitmaps = curated.groupBy("symbol", bitmap_block_start("agg_trade_id")).agg(
        bitmask_agg("agg_trade_id")
    )
    row_count = F.sum("count")
    found_rows = _count_rows_where(holds("mask", "agg_trade_id"))
    status = (
        F.when(found_rows == row_count, "loaded")
        .when(found_rows == 0, "pending")
        .otherwise("partial")
    )
    return (
        with_path_symbol(lake_id_counts)
        .withColumn("block", bitmap_block_start("agg_trade_id"))
        .join(prepare_for_skew_join(curated_bitmaps), ["symbol", "block"], "left")
        .groupBy("file_path", "symbol")
        .agg(
            row_count.alias("row_count"),
            found_rows.alias("found_rows"),
            status.alias("status"),
            F.max("ingestion_time").alias("newest_ingestion"),
        )
    )
