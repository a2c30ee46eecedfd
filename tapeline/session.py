"""Spark session defaults and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Legacy INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One symbol can skew any join; splitting skewed partitions is worth the extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Micro-batches are small but produce many files, so writes should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Live views never expire late data, so their state must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings that can only be applied when a session is created.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and cluster size come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply :data:`DEFAULTS` without overriding values already set on the session."""
    defaults = dict(DEFAULTS)
    cores = spark.sparkContext.defaultParallelism
    # By default Spark runs one listing task per path, and the task overhead exceeds the listing.
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        2 * cores
    )
    if _is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(cores)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named in ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tapeline-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for the output of one run."""
    return f"{get_shared_dir(spark)}/tapeline/{prefix}_{uuid.uuid4().hex[:12]}"


def workspace_database_name(work_dir: str) -> str:
    """Return the catalog database name for the tables in ``work_dir``, unique to that directory."""
    return f"tapeline_{uuid.uuid5(uuid.NAMESPACE_URL, work_dir).hex[:12]}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
