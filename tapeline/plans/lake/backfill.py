"""Replay a retained topic into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.bitmaps import bitmap_block_start, holds, bitmask_agg
from tapeline.functions.folders import escape_partition_value
from tapeline.plans.topic.records import decoded_trades
from tapeline.schemas import TRADE, RecordSchema
from tapeline.session import reliable_checkpoint
from tapeline.sources.lake import Lake, with_date_and_hour, with_path_symbol


def find_missing_trades(decoded: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Return the earliest ingested record of each decoded trade missing from the lake."""
    value_columns = [
        name for name in TRADE.names if name not in ("symbol", "agg_trade_id")
    ]
    ingestion_order = F.struct("ingestion_time", "partition_no", "offset_no")
    deduplicated = (
        decoded.groupBy("agg_trade_id", "symbol")
        .agg(
            F.min(
                F.struct(ingestion_order, F.struct(*value_columns).alias("trade"))
            ).alias("first")
        )
        .select("symbol", "agg_trade_id", "first.trade.*")
        .withColumns(
            {
                "folder": escape_partition_value("symbol"),
                "block": bitmap_block_start("agg_trade_id"),
            }
        )
    )
    lake_bitmaps = (
        with_path_symbol(lake_rows)
        .groupBy(F.col("symbol").alias("folder"), bitmap_block_start("agg_trade_id"))
        .agg(bitmask_agg("agg_trade_id"))
    )
    joined = deduplicated.join(lake_bitmaps, ["folder", "block"], "left")
    return joined.filter(~holds("mask", "agg_trade_id")).select(*TRADE.names)


def backfill(
    lake: Lake, records: DataFrame, schema: RecordSchema | None = None
) -> DataFrame:
    """Append the trades missing from ``lake`` and return them. The write is idempotent."""
    missing = reliable_checkpoint(
        find_missing_trades(decoded_trades(records, schema), lake.rows())
    )
    lake.append(missing)
    return with_date_and_hour(missing)
