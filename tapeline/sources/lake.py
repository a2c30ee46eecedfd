"""The lake: every decoded record as Snappy Parquet under ``trades/symbol=/date=/hour=``."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tapeline.functions.folders import (
    DEFAULT_PARTITION,
    escape_partition_value,
    parent_folder,
    extract_partition_value,
    shorten_partition_value,
    unescaped,
)
from tapeline.functions.times import date_hour_columns, to_valid_timestamp
from tapeline.schemas import LAKE_FILE, LAKE_TRADE
from tapeline.sources.folder import (
    FULL_NAME,
    ParquetFolder,
    WriteResult,
    list_files,
    file_stream_reader,
    literal_path_reader,
)
from tapeline.sources.storage import Storage

PARTITION_COLUMNS = ("symbol", "date", "hour")
# Parent of the symbol partitions, relative to the storage root and as shown in ``file_path``.
LAKE_FOLDER = "lake/trades"
# Directories whose names cannot be stored go here as ``folder=<escaped name and trailing slash>``.
ESCAPED_FOLDER = "respelled"
# Marks a root that contains only lake files, including those outside the lake directory.
WHOLE_ROOT_MARKER = "_all_lake.json"
MANIFEST_SCHEMA = "paths array<string>, rows long"

_RECURSIVE_PARQUET_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.parquet",
}


class Lake:
    """The append-only lake in the :data:`LAKE_FOLDER` directory of ``root``.

    Each append writes a manifest of its new paths, so loaders do not have to list the whole lake.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._folder = ParquetFolder(
            spark, f"{root}/{LAKE_FOLDER}", LAKE_TRADE, PARTITION_COLUMNS
        )
        self._storage = self._folder.storage
        self.path = self._folder.path
        self.notice_folder = f"{self.path}/_notices/new"

    @property
    def _extent(self) -> str:
        return (
            self._root
            if self._storage.exists(f"{self._root}/{WHOLE_ROOT_MARKER}")
            else self.path
        )

    def append(self, trades: DataFrame, write_id: str | None = None) -> WriteResult:
        """Append ``trades``, idempotently per ``write_id``.

        Trades are partitioned by trade time, regardless of how late they arrive.
        """
        # These symbols share the null partition, and a task fails if it opens a partition twice.
        symbol = F.when(~F.col("symbol").isin("", DEFAULT_PARTITION), F.col("symbol"))
        rows = with_date_and_hour(trades).withColumn("symbol", symbol)
        result = self._folder.append(rows, write_id)
        if result.resumed:
            self.announce_all()
        elif result.paths:
            self._announce(result.paths, result.rows)
        return result

    def trades(self) -> DataFrame:
        """Read trades with symbol, date and hour as columns; filters on these prune partitions."""
        return self._folder.read()

    def rows(self, files: list[str] | None = None) -> DataFrame:
        """Read ``files``, or all files regardless of partition layout, and add ``file_path``."""
        return read_rows_with_paths(
            literal_path_reader(self._spark), self._root, files or [self._extent]
        )

    def stream_rows(self, max_files: int | None = None) -> DataFrame:
        """Stream :meth:`rows`, processing each file once. Every batch lists the whole lake."""
        return read_rows_with_paths(
            file_stream_reader(self._spark, max_files), self._root, [self._extent]
        )

    def files(self, paths: list[str]) -> DataFrame:
        """List the full path of each lake ``file`` at or under ``paths``."""
        reader = literal_path_reader(self._spark).options(**_RECURSIVE_PARQUET_OPTIONS)
        scan_root = self._extent
        scan_paths = (
            [scan_root]
            if scan_root in paths
            else list(filter(self._storage.exists, paths))
        )
        return (
            list_files(reader, scan_paths)
            .select(F.col("path").alias("file"))
            .distinct()
        )

    def stream_notices(self, max_manifests: int) -> DataFrame:
        """Stream the manifests. Spark archives processed ones, so it lists only new manifests."""
        reader = self._spark.readStream.schema(MANIFEST_SCHEMA).options(
            maxFilesPerTrigger=max_manifests,
            ignoreMissingFiles=True,
            cleanSource="archive",
            sourceArchiveDir=f"{self.path}/_notices/done",
        )
        self._storage.make_folder(self.notice_folder)
        return reader.json(self.notice_folder)

    def announce_all(self) -> None:
        """Write a manifest for the whole lake so that files from other writers are discovered."""
        self._announce([self._extent], 0)

    def _announce(self, paths: list[str], row_count: int) -> None:
        manifest_path = f"{self.notice_folder}/{uuid.uuid4().hex}.json"
        self._storage.write_json(manifest_path, {"paths": paths, "rows": row_count})


def with_date_and_hour(trades: DataFrame) -> DataFrame:
    """Add the UTC date and hour partition columns; both are null for an invalid trade time."""
    return trades.withColumns(date_hour_columns(to_valid_timestamp("trade_time")))


def read_rows_with_paths(
    reader: DataFrameReader | DataStreamReader,
    root: str,
    paths: list[str] | None = None,
) -> DataFrame:
    """Read all lake files in ``root``, or those at or under ``paths``.

    ``file_path`` is relative to the root, so no part of the root can be mistaken for a partition.
    Shortened or escaped directory names are restored to their original form.
    """
    schema = StructType([*LAKE_FILE, StructField(FULL_NAME, StringType())])
    df = (
        reader.schema(schema)
        .options(**_RECURSIVE_PARQUET_OPTIONS)
        .parquet(*(paths or [root]))
    )
    prefix = Storage(df.sparkSession, root).uri(root).rstrip("/") + "/"
    relative_path = unescaped(F.substr("_metadata.file_path", F.lit(len(prefix) + 1)))
    path = F.col("file_path")
    full_name = F.col(FULL_NAME)
    restored_path = F.replace(
        path, shorten_partition_value(full_name), escape_partition_value(full_name)
    )
    return (
        df.withColumn("file_path", relative_path)
        .withColumn(
            "file_path", F.when(full_name.isNull(), path).otherwise(restored_path)
        )
        .select(_unescape_path(path).alias("file_path"), *LAKE_FILE.names)
    )


def _unescape_path(path: Column) -> Column:
    prefix = f"{ESCAPED_FOLDER}/folder="
    directory = unescaped(F.substr(parent_folder(path), F.lit(len(prefix) + 1)))
    original_path = F.concat(directory, F.substring_index(path, "/", -1))
    return F.when(path.startswith(prefix), original_path).otherwise(path)


def with_path_symbol(lake_rows: DataFrame) -> DataFrame:
    """Add ``symbol`` from ``file_path``, or an empty string if the path has no symbol partition."""
    return lake_rows.withColumn(
        "symbol", extract_partition_value("file_path", "symbol")
    )
