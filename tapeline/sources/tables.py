"""Read tables from a data directory, each a Parquet file or directory named ``<table>.parquet``.

An ingestion root with the default layout also works as a data directory: its feed, topic, lake and
curated table are used as fallbacks when no such file exists.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeline import schemas
from tapeline.session import apply_defaults
from tapeline.settings import Settings
from tapeline.sources.curated import CuratedTable
from tapeline.sources.folder import file_stream_reader
from tapeline.sources.lake import LAKE_FOLDER, Lake
from tapeline.sources.storage import Storage

TABLES = {
    "feed_messages": schemas.FEED_MESSAGE,
    "topic_records": schemas.TOPIC_RECORD,
    "lake_rows": schemas.LAKE_ROW,
    "raw_trades": schemas.CURATED,
    "producer_logs": schemas.PRODUCER_LOG,
    "producer_configs": schemas.PRODUCER_CONFIG,
    "markets": schemas.MARKET,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole table with its declared schema."""
    ingested_path = _find_ingested_table_path(apply_defaults(spark), data_dir, name)
    if ingested_path and name == "lake_rows":
        return Lake(spark, data_dir).rows()
    if ingested_path and name == "raw_trades":
        return CuratedTable(spark, ingested_path).read().drop("trade_month")
    return spark.read.schema(TABLES[name]).parquet(
        ingested_path or f"{data_dir}/{name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, processing each file once."""
    ingested_path = _find_ingested_table_path(apply_defaults(spark), data_dir, name)
    if ingested_path and name == "lake_rows":
        return Lake(spark, data_dir).stream_rows()
    if ingested_path and name == "raw_trades":
        return CuratedTable(spark, ingested_path).stream().drop("trade_month")
    # The file source rejects the path of a single file but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        file_stream_reader(spark).schema(TABLES[name]).parquet(ingested_path or pattern)
    )


def _find_ingested_table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Return the table's ingestion directory if it exists and ``<name>.parquet`` does not."""
    settings = Settings(root)
    path = {
        "feed_messages": settings.feed_folder,
        "topic_records": settings.topic_folder,
        "lake_rows": f"{root}/{LAKE_FOLDER}",
        "raw_trades": settings.table_folder,
    }.get(name)
    storage = Storage(spark, root)
    if path and not storage.exists(f"{root}/{name}.parquet") and storage.exists(path):
        return path
    return None
