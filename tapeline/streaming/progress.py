"""Compute throughput, backlog and lag warnings from each stage's batch history."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

from tapeline.operators.slices import Slices, WindowFrame, running_sum
from tapeline.session import reliable_checkpoint
from tapeline.sources.folder import list_files
from tapeline.sources.storage import Storage
from tapeline.streaming.stage import DEFAULT_TRIGGER_SECONDS, Stage

# Schema of Spark's file source metadata log, which lists the input files of each batch.
_SOURCE_LOG_SCHEMA = "path string, timestamp long, batchId long"


def count_file_arrivals(
    stage: Stage,
    source_dir: str,
    read_fn: Callable[[DataFrameReader, str], DataFrame] = DataFrameReader.parquet,
    weight_col: str | None = None,
) -> DataFrame:
    """Count the input rows of ``stage`` in ``source_dir`` by arrival time.

    Counts for processed files come from the stage's history, timestamped with each batch's latest
    file. Only unread files are opened, using ``read_fn``; ``weight_col`` optionally weights their rows.
    """
    spark = stage.spark
    log_dir = f"{stage.checkpoint}/sources/0"
    log_paths = [log_dir] if Storage(spark, log_dir).exists(log_dir) else []
    source_log = (
        spark.read.schema(_SOURCE_LOG_SCHEMA)
        .json(log_paths)
        .withColumnRenamed("batchId", "batch_id")
    )
    processed = source_log.join(stage.history(), "batch_id")
    batches = processed.groupBy("batch_id", "rows_read").agg(
        F.max("timestamp").alias("moment_ms")
    )
    arrivals = batches.select("moment_ms", "rows_read")

    def count_unread_rows(df: DataFrame, row_weight: Column) -> DataFrame:
        modified_ms = F.unix_millis("_metadata.file_modification_time").alias(
            "moment_ms"
        )
        return (
            df.groupBy(_strip_scheme("_metadata.file_path"), modified_ms)
            .agg(F.sum(row_weight).alias("rows"))
            .filter(F.col("moment_ms") >= stage.skipped_until_ms())
            .join(processed.select(_strip_scheme("path")), "file", "left_anti")
            .drop("file")
        )

    unread_files = count_unread_rows(list_files(spark.read, source_dir), F.lit(0))
    oldest_ms = unread_files.agg(F.min("moment_ms")).first()[0]
    if oldest_ms is not None:
        cutoff = (
            f"{datetime.fromtimestamp(oldest_ms // 1000 - 1, UTC):%Y-%m-%dT%H:%M:%S}"
        )
        reader = spark.read.options(
            modifiedAfter=cutoff, timeZone="UTC", ignoreMissingFiles=True
        )
        arrivals = arrivals.union(
            count_unread_rows(
                read_fn(reader, source_dir),
                F.col(weight_col) if weight_col else F.lit(1),
            )
        )
    return arrivals.select(F.lit(stage.name), "*").toDF("stage", "moment_ms", "arrived")


def _strip_scheme(uri_col: str) -> Column:
    return F.regexp_replace(uri_col, r"^[^/]*:/+", "").alias("file")


def count_upstream_arrivals(stage: Stage, upstream: Stage) -> DataFrame:
    """Count the input rows of ``stage`` by arrival time, from the batch history of ``upstream``."""
    upstream_writes = upstream.history().select(
        F.lit(stage.name), _finished_ms(), "rows_written"
    )
    arrivals = upstream_writes.toDF("stage", "moment_ms", "arrived")
    return arrivals.filter(F.col("moment_ms") >= stage.skipped_until_ms())


def _finished_ms() -> Column:
    return F.unix_millis("started_at") + F.col("duration_ms")


def build_progress_report(
    stages: Sequence[Stage],
    arrivals: Sequence[DataFrame],
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS,
) -> DataFrame:
    """Return one row per batch attempt (``status`` ``finished`` or ``failed``) and one per stage.

    ``backlog_rows`` counts rows that had arrived but were still unread when the batch ended. A
    finished batch is ``falling_behind`` if, at its throughput, the batch plus that backlog would
    take longer than one trigger interval. Failed batches are always flagged.

    Each stage's row has the status ``current`` and reports the current backlog and the age of its
    oldest row as ``waiting_seconds``. It is ``falling_behind`` once that age exceeds two trigger
    intervals, which also flags stages that have stalled or never started.
    """
    attempts = reduce(
        DataFrame.union, (s.history().union(s.failures()) for s in stages)
    )
    now_ms = round(datetime.now(UTC).timestamp() * 1000)
    status = F.when(F.isnull("error"), "finished").otherwise("failed")
    now_markers = attempts.sparkSession.range(1).select(
        F.explode(F.lit([stage.name for stage in stages])).alias("stage"),
        F.lit(now_ms).alias("moment_ms"),
    )
    batch_events = attempts.withColumns({"moment_ms": _finished_ms(), "status": status})
    event_dfs = [batch_events, now_markers, *arrivals]
    events = reliable_checkpoint(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), event_dfs)
    )
    timeline = Slices(events, ["stage"], ["moment_ms"]).scan(
        events.fillna(0, ["arrived"]).withColumn(
            "taken", F.coalesce("rows_read", F.lit(0))
        ),
        arrived_so_far=running_sum("arrived"),
        taken_so_far=running_sum("taken"),
        taken_by_now=running_sum("taken", WindowFrame.WHOLE),
    )

    backlog = F.greatest(F.col("arrived_so_far") - F.col("taken_so_far"), F.lit(0))
    duration_seconds = F.col("duration_ms") / 1000
    throughput = F.try_divide("rows_read", duration_seconds)
    catch_up_seconds = duration_seconds + F.coalesce(
        F.try_divide(backlog, throughput), F.lit(0)
    )
    batch_progress = timeline.filter(F.isnotnull("status")).select(
        *attempts.columns,
        "status",
        throughput.alias("rows_per_second"),
        backlog.alias("backlog_rows"),
        (F.isnotnull("error") | (catch_up_seconds > trigger_seconds)).alias(
            "falling_behind"
        ),
    )
    unread_count = F.col("arrived_so_far") - F.col("taken_by_now")
    lag_seconds = (now_ms - F.min(F.when(unread_count > 0, F.col("moment_ms")))) / 1000
    current_progress = timeline.groupBy("stage").agg(
        F.timestamp_millis(F.lit(now_ms)).alias("started_at"),
        F.lit("current").alias("status"),
        F.greatest(F.max(unread_count), F.lit(0)).alias("backlog_rows"),
        (lag_seconds > 2 * trigger_seconds).eqNullSafe(True).alias("falling_behind"),
        lag_seconds.alias("waiting_seconds"),
    )
    return batch_progress.unionByName(current_progress, allowMissingColumns=True)
