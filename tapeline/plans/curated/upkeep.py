"""Deduplicate, merge into and compact the curated table.

Duplicates are reduced with ``min`` over a struct rather than ranked in a window, so partial
aggregation reduces even a heavily duplicated trade to one row per task before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tapeline.functions.bitmaps import bitmap_block_start, bitmask_agg
from tapeline.plans.curated.conversion import is_lossless_conversion, to_curated
from tapeline.schemas import CURATED, LAKE_ROW
from tapeline.session import reliable_checkpoint
from tapeline.sources.curated import PARTITION_COLUMNS, CuratedTable
from tapeline.sources.folder import FILES_PER_STEP, ParquetFolder, iter_file_batches

SMALL_FILE_BYTES = 16 * 2**20

# The ID comes first because Spark's sort uses prefix comparison on the first key only.
TRADE_KEY = ["agg_trade_id", "symbol"]
DEDUPLICATED_SCHEMA = StructType(
    [*CURATED, StructField("copies", LongType()), StructField("versions", LongType())]
)

_VALUE_COLUMNS = [name for name in CURATED.names if name not in TRADE_KEY]
_INGESTION_COLUMNS = ["ingestion_time", "date", "hour"]
_CONTENT_COLUMNS = [name for name in _VALUE_COLUMNS if name not in _INGESTION_COLUMNS]


def deduplicate(curated_df: DataFrame) -> DataFrame:
    """Keep each trade's earliest ingested row, with its number of copies and distinct versions."""
    versions_df = (
        curated_df.groupBy(*TRADE_KEY, *_CONTENT_COLUMNS)
        .agg(
            F.min(F.struct(*_INGESTION_COLUMNS)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(*TRADE_KEY, *_CONTENT_COLUMNS, "first.*", "copies")
    )
    trades_df = versions_df.groupBy(*TRADE_KEY).agg(
        F.min(F.struct("ingestion_time", F.struct(*_VALUE_COLUMNS).alias("row"))).alias(
            "first"
        ),
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
    )
    return trades_df.select("*", "first.row.*").select(*DEDUPLICATED_SCHEMA.names)


def merge(
    table: CuratedTable, incoming_df: DataFrame, files_per_step: int = FILES_PER_STEP
) -> DataFrame:
    """Upsert curated rows into ``table``, keeping only the latest ingested row for each trade.

    Ties prefer the existing row, then the smallest by column values. Winning incoming rows are
    appended, then only files with superseded rows are rewritten, ``files_per_step`` at a time.
    An interrupted merge is safe to rerun. Returns the changed keys, with ``action`` set to
    ``inserted`` or ``updated``.
    """
    table.finish_rewrites()
    candidates_df = incoming_df.select(
        *CURATED.names, F.lit(None).cast("string").alias("file")
    )
    for files in iter_file_batches(
        _find_conflicting_files(table, incoming_df), files_per_step
    ):
        existing_df = table.read(files, with_file=True).select(*candidates_df.columns)
        candidates_df = candidates_df.union(reliable_checkpoint(existing_df))

    age = (-F.unix_micros("ingestion_time")).alias("age")
    is_incoming = F.isnull("file")
    sort_key = F.struct(
        age,
        is_incoming.alias("is_incoming"),
        F.struct(*_VALUE_COLUMNS).alias("row"),
        "file",
    )
    latest_df = reliable_checkpoint(
        candidates_df.groupBy(*TRADE_KEY)
        .agg(F.min(sort_key).alias("winner"), F.count("file").alias("stored"))
        .select(*TRADE_KEY, "winner.row.*", "winner.file", "stored")
        .filter(is_incoming | (F.col("stored") > 1))
    )
    table.append(latest_df.filter(is_incoming))
    _drop_superseded_rows(
        table, candidates_df, latest_df.filter(F.col("stored") > 0), files_per_step
    )
    action = F.when(F.col("stored") == 0, "inserted").otherwise("updated")
    return latest_df.filter(is_incoming).select(*TRADE_KEY, action.alias("action"))


def _drop_superseded_rows(
    table: CuratedTable,
    candidates_df: DataFrame,
    latest_df: DataFrame,
    files_per_step: int,
) -> None:
    """Rewrite the files containing duplicate or superseded rows of the trades in ``latest_df``."""
    counts_df = (
        candidates_df.filter(F.isnotnull("file")).groupBy(*TRADE_KEY, "file").count()
    )
    superseded_df = counts_df.join(
        latest_df.select(*TRADE_KEY, F.col("file").alias("home")), TRADE_KEY
    ).filter((F.col("count") > 1) | ~F.col("file").eqNullSafe(F.col("home")))
    for files in iter_file_batches(superseded_df, files_per_step):
        unaffected_df = (
            table.read(files)
            .join(latest_df, TRADE_KEY, "left_anti")
            .select(*CURATED.names)
        )
        retained_df = latest_df.filter(F.col("file").isin(files)).select(*CURATED.names)
        table.replace(unaffected_df.union(retained_df), files)


def _find_conflicting_files(table: CuratedTable, incoming_df: DataFrame) -> DataFrame:
    """Find files that overlap an ID block with duplicate IDs across existing and incoming rows."""
    block_key = ["symbol", "block"]
    existing_blocks_df = reliable_checkpoint(table.id_blocks())
    incoming_blocks_df = incoming_df.groupBy(
        "symbol", bitmap_block_start("agg_trade_id")
    ).agg(bitmask_agg("agg_trade_id"), F.count("*").alias("rows"))
    conflicting_blocks_df = (
        incoming_blocks_df.unionByName(existing_blocks_df.drop("file"))
        .groupBy(*block_key)
        .agg((F.sum("rows") > F.bit_count(F.bit_or("mask"))).alias("has_repeats"))
        .filter("has_repeats")
    )
    return existing_blocks_df.join(conflicting_blocks_df, block_key, "left_semi")


def merge_lake(
    table: CuratedTable, lake_df: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert lake rows with :func:`merge`, quarantining those with nulls or invalid timestamps."""
    quarantine = ParquetFolder(lake_df.sparkSession, quarantine_path, LAKE_ROW)
    quarantine.replace_all(lake_df.filter(~is_lossless_conversion()))
    return merge(table, to_curated(lake_df.filter(is_lossless_conversion())))


def compact(
    table: CuratedTable,
    small_file_bytes: int = SMALL_FILE_BYTES,
    files_per_step: int = FILES_PER_STEP,
) -> DataFrame:
    """Compact the small files that the loader's batches leave in each partition.

    Large files are never opened, and the loader can run concurrently. Rewrites are committed in
    batches of ``files_per_step``. Returns each partition's file count and size before and after.
    """
    partition_cols = list(PARTITION_COLUMNS)

    def aggregate_file_stats(files_df: DataFrame, suffix: str) -> DataFrame:
        return files_df.groupBy(*partition_cols).agg(
            F.count("*").alias(f"files_{suffix}"),
            F.sum("file_bytes").alias(f"bytes_{suffix}"),
        )

    table.finish_rewrites()
    initial_files_df = reliable_checkpoint(table.inventory())
    small_files_df = initial_files_df.filter(F.col("file_bytes") < small_file_bytes)
    fragmented_partitions_df = (
        small_files_df.groupBy(*partition_cols).count().filter(F.col("count") > 1)
    )
    for files in iter_file_batches(
        small_files_df.join(fragmented_partitions_df, partition_cols, "left_semi"),
        files_per_step,
    ):
        table.replace(table.read(files), files)
    return aggregate_file_stats(initial_files_df, "before").join(
        aggregate_file_stats(table.inventory(), "after"), partition_cols
    )
