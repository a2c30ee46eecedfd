"""Compact the small lake files written by micro-batches into fewer, larger files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tapeline.functions.bitmaps import bitmap_block_start, bitmask_agg
from tapeline.functions.folders import (
    MAX_NAME_BYTES,
    escape_partition_value,
    parent_folder,
    extract_partition_value,
    unescaped,
)
from tapeline.operators.lookups import broadcast_if_small
from tapeline.schemas import LAKE_FILE
from tapeline.session import reliable_checkpoint, new_workspace_path
from tapeline.sources.folder import ParquetFolder
from tapeline.sources.lake import (
    LAKE_FOLDER,
    PARTITION_COLUMNS,
    ESCAPED_FOLDER,
    WHOLE_ROOT_MARKER,
    Lake,
)
from tapeline.sources.storage import Storage

TARGET_FILE_BYTES = 256 * 2**20
# Number of sample rows written to estimate the lake's compression ratio.
TRIAL_SAMPLE_ROWS = 2**17
# Unencoded row size excluding the two strings: five longs, two string lengths and a boolean.
_FIXED_ROW_BYTES = 49

# A path segment that cannot escape the root, that Hadoop accepts and that Spark does not hide.
_VALID_NAME_PATTERN = r"\A[^._:\x00][^:\x00]*(?<!\._COPYING_)\z"
# Object stores allow 1,024 bytes for the root, the folder and the file name together.
_MAX_FOLDER_BYTES = 640


class Compaction:
    """Write a compacted copy of ``lake_rows`` to ``target``, preserving each row's folder.

    The source is never modified, and an interrupted run can be resumed by rerunning it with the
    same target. Compacting in place would make the curated loader ingest the rows again.
    Folder names that are invalid in storage are reversibly escaped, and
    :meth:`Lake.rows <tapeline.sources.lake.Lake.rows>` restores the original names on read.
    """

    def __init__(
        self,
        lake_rows: DataFrame,
        target: str,
        target_file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        self._spark = lake_rows.sparkSession
        self._storage = Storage(self._spark, target)
        self._target = self._storage.qualified(target)
        self._rows = lake_rows.withColumn("origin", parent_folder("file_path"))
        self._folders = self._plan(lake_rows, target_file_bytes)

    def run(self) -> None:
        """Write the compacted files."""
        if not self._storage.exists(f"{self._target}/{WHOLE_ROOT_MARKER}"):
            self._storage.write_json(f"{self._target}/{WHOLE_ROOT_MARKER}", {})
        self._write(self._folders.filter("in_layout"), LAKE_FOLDER, PARTITION_COLUMNS)
        nonstandard_folders = self._folders.filter(~F.col("in_layout"))
        if nonstandard_folders.isEmpty():
            return
        # Spark can only write key=value folders, so a folder outside the partition layout is
        # staged under its hash and then moved.
        is_movable = _is_valid_folder(F.col("origin"))
        digest = F.sha2("origin", 256)
        folder_name = F.when(is_movable, digest).otherwise(
            F.concat("origin", F.lit("/"))
        )
        self._write(
            nonstandard_folders.withColumn("folder", folder_name),
            ESCAPED_FOLDER,
            ["folder"],
        )
        for staged_name, origin in (
            nonstandard_folders.filter(is_movable)
            .select(digest, "origin")
            .toLocalIterator(True)
        ):
            destination = f"{self._target}/{origin}"
            self._storage.make_folder(destination)
            self._storage.merge_tree(
                f"{self._target}/{ESCAPED_FOLDER}/folder={staged_name}", destination
            )

    def report(self) -> DataFrame:
        """Return per-folder statistics of the compacted files, with the original file count."""
        compacted = Lake(self._spark, self._target).rows()
        # Count distinct ids with bitmaps to keep the shuffle far smaller than the lake.
        blocks = compacted.groupBy("file_path", bitmap_block_start("agg_trade_id")).agg(
            bitmask_agg("agg_trade_id"),
            F.count("*").alias("rows"),
            F.min("trade_time").alias("earliest"),
            F.max("trade_time").alias("latest"),
        )
        folder_blocks = blocks.withColumn("origin", parent_folder("file_path"))
        folder_stats = folder_blocks.groupBy("origin").agg(
            F.sum("rows").alias("row_count"),
            F.min("earliest").alias("min_trade_time"),
            F.max("latest").alias("max_trade_time"),
            F.count_distinct("file_path").alias("files_after"),
        )
        id_counts = (
            folder_blocks.groupBy("origin", "block")
            .agg(F.bit_count(F.bit_or("mask")).alias("ids"))
            .groupBy("origin")
            .agg(F.sum("ids").alias("trade_ids"))
        )
        metrics = [
            "row_count",
            "trade_ids",
            "min_trade_time",
            "max_trade_time",
            "files_after",
        ]
        summary = self._folders.join(folder_stats, "origin").join(id_counts, "origin")
        return summary.select(F.col("origin").alias("folder"), "files_before", *metrics)

    def _plan(self, lake_rows: DataFrame, target_file_bytes: int) -> DataFrame:
        """Determine the output file count and destination partition of each folder."""
        file_sizes = lake_rows.groupBy("file_path").agg(
            _uncompressed_bytes().alias("bytes")
        )
        folders = reliable_checkpoint(
            file_sizes.groupBy(parent_folder("file_path").alias("origin")).agg(
                F.count("*").alias("files_before"), F.sum("bytes").alias("bytes")
            )
        )
        max_bytes, largest_folder = folders.agg(
            F.max("bytes"), F.max_by("origin", "bytes")
        ).first()
        ratio = (
            self._compression(largest_folder)
            if (max_bytes or 0) > target_file_bytes
            else 1.0
        )
        estimated_file_count = F.ceil(F.col("bytes") * ratio / target_file_bytes)
        folders = folders.withColumn(
            "slots", F.least(estimated_file_count, "files_before")
        )
        folder = F.col("origin")
        segments = [
            F.concat(F.lit(f"{key}="), escape_partition_value(key))
            for key in PARTITION_COLUMNS
        ]
        canonical_path = F.concat_ws("/", F.lit(LAKE_FOLDER), *segments)
        # Only the first partition level allows any value; invalid subpaths count as nonstandard.
        subpath = F.substring_index(folder, "/", -2)
        is_valid_subpath = ~subpath.contains("%00") & (
            F.octet_length(subpath) <= MAX_NAME_BYTES
        )
        partition_values = {
            key: unescaped(extract_partition_value(folder, key))
            for key in PARTITION_COLUMNS
        }
        return folders.withColumns(partition_values).withColumn(
            "in_layout", (folder == canonical_path) & is_valid_subpath
        )

    def _compression(self, folder: str) -> float:
        """Estimate the ratio of Snappy Parquet size to uncompressed size by sampling ``folder``."""
        rows = self._rows.filter(F.col("origin") == folder).select(*LAKE_FILE.names)
        workspace = new_workspace_path(self._spark, "compaction_trial")
        storage = Storage(self._spark, workspace)
        with storage.own_folder(workspace) as sample_path:
            rows.limit(TRIAL_SAMPLE_ROWS).write.parquet(
                sample_path, compression="snappy"
            )
            (raw_bytes,) = (
                self._spark.read.parquet(sample_path).agg(_uncompressed_bytes()).first()
            )
            return storage.size(sample_path) / raw_bytes

    def _write(
        self, folders: DataFrame, root: str, partition_by: Sequence[str]
    ) -> None:
        schema = StructType(
            [*LAKE_FILE, *(StructField(key, StringType()) for key in partition_by)]
        )
        # Hash each folder's rows into "slots" buckets; a separate task writes each as one file.
        max_buckets = folders.agg(F.max("slots")).first()[0] or 1
        num_partitions = max(
            max_buckets, int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        bucket = F.pmod(F.xxhash64("file_path", *LAKE_FILE.names), "slots")
        partition_id = F.pmod(F.hash("origin") + bucket, F.lit(num_partitions)).cast(
            "int"
        )
        rows = self._rows.join(broadcast_if_small(folders), "origin").repartitionById(
            num_partitions, partition_id
        )
        output = ParquetFolder(
            self._spark, f"{self._target}/{root}", schema, partition_by, rebalance=False
        )
        output.append(rows, write_id="compaction")


def _uncompressed_bytes() -> Column:
    """Sum the size of lake rows in bytes, before encoding or compression."""
    return F.sum(
        F.octet_length(F.concat_ws("", "price", "quantity")) + _FIXED_ROW_BYTES
    )


def _is_valid_folder(folder: Column) -> Column:
    """Check whether a folder path can be written and read back without escaping."""
    segments = F.split(folder, "/")
    all_valid = F.forall(
        segments,
        lambda s: s.rlike(_VALID_NAME_PATTERN) & (F.octet_length(s) <= MAX_NAME_BYTES),
    )
    return (
        all_valid
        & (segments[0] != ESCAPED_FOLDER)
        & (F.octet_length(folder) <= _MAX_FOLDER_BYTES)
    )
