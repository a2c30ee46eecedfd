"""Batch jobs that write, merge into and read the curated table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.plans.curated import upkeep
from tapeline.schemas import CURATED
from tapeline.session import new_workspace_path
from tapeline.sources.curated import CuratedTable
from tapeline.sources.tables import read_table


def curated_range_read(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    symbol: str = "ORVAMUNT",
    start: datetime = datetime(2024, 12, 31, 12, tzinfo=UTC),
    end: datetime = datetime(2025, 1, 1, 2, tzinfo=UTC),
) -> DataFrame:
    """Read one symbol's trades in a time range, the query the table layout is optimized for."""
    table = _open_curated_table(
        spark, data_dir, work_dir or new_workspace_path(spark, "range_read")
    )
    return table.read_range(symbol, start, end)


def curated_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write deduplicated trades to a new table and report which have conflicting duplicates."""
    work_dir = work_dir or new_workspace_path(spark, "curated_dedup")
    table = CuratedTable(
        spark, f"{work_dir}/curated/trades", schema=upkeep.DEDUPLICATED_SCHEMA
    )
    table.replace_all(upkeep.deduplicate(read_table(spark, data_dir, "raw_trades")))
    return table.read().drop("trade_month")


def curated_upsert_from_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert lake rows into the curated table by trade key, quarantining incomplete rows."""
    work_dir = work_dir or new_workspace_path(spark, "curated_upsert")
    table = _open_curated_table(spark, data_dir, work_dir)
    lake_df = read_table(spark, data_dir, "lake_rows")
    changes_df = upkeep.merge_lake(table, lake_df, f"{work_dir}/quarantine")
    merged_df = table.read().join(changes_df, upkeep.TRADE_KEY, "left")
    return merged_df.select(
        *CURATED.names, F.coalesce("action", F.lit("kept")).alias("action")
    )


def _open_curated_table(
    spark: SparkSession, data_dir: str, work_dir: str
) -> CuratedTable:
    """Open the curated table in ``work_dir``, importing ``raw_trades`` on first use."""
    table = CuratedTable(spark, f"{work_dir}/curated/raw_trades")
    table.append(read_table(spark, data_dir, "raw_trades"), write_id="import")
    return table
