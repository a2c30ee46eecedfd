"""A plain Parquet directory with idempotent writes.

Each write goes to a hidden staging directory. A commit marker (``sealed.json``) then records the
attempt, and only committed files are published. A retry after a crash either starts a new attempt
or publishes the rest of the committed one, so no row is lost or duplicated. Unlike the output of
Spark's streaming file sink, the directory needs no commit log to be read: any engine can query it,
and batch jobs can append to it.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tapeline.functions.folders import (
    MAX_NAME_BYTES,
    LONG_VALUE_PREFIX,
    escaped_byte_length,
    shorten_partition_value,
    unescaped,
)
from tapeline.sources.storage import Storage

# Extra column that stores the original value in files whose partition value was shortened.
FULL_NAME = "full_name"
# Maximum number of file names held in memory per step.
FILES_PER_STEP = 10_000
# The fixed schema of Spark's binaryFile source.
_FILE_LISTING = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class WriteResult:
    """The row count of a write, and the files or directories published by this call.

    If the call ``resumed`` an earlier write, ``paths`` omits anything that was already published.
    """

    rows: int
    paths: list[str]
    resumed: bool = False


class WriteId(str):
    """A write id whose owner controls when its commit markers are cleaned up.

    Close ``receipts`` to delete the markers once the write can no longer be retried.
    """

    receipts: ExitStack

    def __new__(cls, name: str, cleanup_stack: ExitStack) -> "WriteId":
        write_id = super().__new__(cls, name)
        write_id.receipts = cleanup_stack
        return write_id

    def part(self, index: int) -> "WriteId":
        """Derive the id for one of several writes to the same directory."""
        return WriteId(f"{self}-{index}", self.receipts)


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each new file once, up to ``max_files`` per batch."""
    # By default Spark ignores files that arrive with a modification time over a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def literal_path_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader with path globbing disabled."""
    return spark.read.option("__globPaths__", False)


def list_files(reader: DataFrameReader, paths: str | list[str]) -> DataFrame:
    """List the ``path``, ``modificationTime`` and ``length`` of files without opening them."""
    return reader.format("binaryFile").schema(_FILE_LISTING).load(paths).drop("content")


def iter_file_batches(
    rows: DataFrame, batch_size: int = FILES_PER_STEP
) -> Iterator[list[str]]:
    """Yield the sorted, distinct values of ``file`` in batches of up to ``batch_size``."""
    paths = (
        row.file
        for row in rows.select("file").distinct().sort("file").toLocalIterator()
    )
    while batch := list(islice(paths, batch_size)):
        yield batch


class ParquetFolder:
    """Snappy Parquet under ``path``, partitioned by ``partition_by``, files sorted by ``sort_by``.

    Rows are rebalanced by partition before writing; disable ``rebalance`` if the caller has already
    distributed them. If the first partition column is a string, it can hold any value: one that is
    too long for a directory name is shortened in the path and stored in full inside the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.storage = Storage(spark, path)
        self.path = self.storage.qualified(path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.rebalance = rebalance
        has_string_key = (
            partition_by and self.schema[partition_by[0]].dataType == StringType()
        )
        self._named_by = partition_by[0] if has_string_key else None
        fields = (
            [*self.schema, StructField(FULL_NAME, StringType())]
            if has_string_key
            else self.schema
        )
        # Spark puts discovered partition columns last; use the same order for an empty directory.
        self.stored_schema = StructType(
            sorted(fields, key=lambda f: f.name in partition_by)
        )
        self.storage.make_folder(self.path)

    def read(
        self, paths: Sequence[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the directory's current contents, or only the files and subdirectories in ``paths``.

        ``with_file`` adds a ``file`` column with each row's source file path.
        """
        reader = (
            literal_path_reader(self.spark)
            .schema(self.stored_schema)
            .option("basePath", self.path)
        )
        df = reader.parquet(*([self.path] if paths is None else paths))
        file_column = {"file": unescaped("_metadata.file_path")} if with_file else {}
        df = df.withColumns(file_column) if file_column else df
        if self._named_by:
            # Use two scans so that partition pruning still applies to unshortened values.
            is_shortened = (
                F.col(self._named_by).startswith(LONG_VALUE_PREFIX).eqNullSafe(True)
            )
            df = df.filter(~is_shortened).union(self._restored(df.filter(is_shortened)))
        return df.select(*self.schema.names, *file_column)

    def read_partitions(self, values: Sequence[int | str]) -> DataFrame:
        """Read the top-level partitions with these path-encoded values, without listing others."""
        partition_dirs = (
            f"{self.path}/{self.partition_by[0]}={value}" for value in set(values)
        )
        return self.read(list(filter(self.storage.exists, partition_dirs)))

    def stream(self) -> DataFrame:
        """Stream the rows, processing each file once."""
        df = (
            file_stream_reader(self.spark).schema(self.stored_schema).parquet(self.path)
        )
        return (self._restored(df) if self._named_by else df).select(*self.schema.names)

    def _restored(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._named_by, F.coalesce(FULL_NAME, self._named_by))

    def files(self) -> list[str]:
        """List the fully qualified paths of the data files."""
        return [
            self.storage.qualified(unquote(uri)) for uri in self.read().inputFiles()
        ]

    def inventory(self) -> DataFrame:
        """List each data ``file`` with its partition values and ``file_bytes``.

        Only files with a shortened partition value are opened.
        """
        listing_schema = StructType.fromDDL(_FILE_LISTING)
        schema = StructType(
            [*listing_schema, *(self.schema[name] for name in self.partition_by)]
        )
        files = self.spark.read.format("binaryFile").schema(schema).load(self.path)
        size = F.col("length").alias("file_bytes")
        files = files.select(*self.partition_by, F.col("path").alias("file"), size)
        if not self._named_by:
            return files
        df = self.spark.read.schema(self.stored_schema).parquet(self.path)
        shortened_df = df.filter(F.col(self._named_by).startswith(LONG_VALUE_PREFIX))
        names = shortened_df.select(
            unescaped("_metadata.file_path").alias("file"), FULL_NAME
        )
        return self._restored(files.join(names.distinct(), "file", "left")).select(
            *files.columns
        )

    def append(self, rows: DataFrame, write_id: str | None = None) -> WriteResult:
        """Append ``rows``, idempotently per ``write_id``."""
        if write_id is None:
            with ExitStack() as cleanup_stack:
                return self.append(rows, WriteId(uuid.uuid4().hex, cleanup_stack))
        write_dir = f"{self.path}/_appends/{write_id}"
        if self.storage.exists(f"{write_dir}/sealed.json"):
            return replace(self._publish(write_dir), resumed=True)
        if isinstance(write_id, WriteId) and not self.storage.exists(write_dir):
            write_id.receipts.enter_context(self.storage.own_folder(write_dir))
        return self._write(rows, write_dir, supersedes=[])

    def replace(self, rows: DataFrame, old_files: Sequence[str]) -> WriteResult:
        """Replace ``old_files`` with ``rows``.

        The old files are backed up under ``_rewrites``, and concurrently appended files are kept.
        Call :meth:`finish_rewrites` before selecting the files to replace.
        """
        relative_paths = [
            self.storage.qualified(file).removeprefix(f"{self.path}/")
            for file in old_files
        ]
        write_dir = f"{self.path}/_rewrites/{uuid.uuid4().hex}"
        result = self._write(rows, write_dir, supersedes=relative_paths)
        self.storage.write_json(f"{write_dir}/finished.json", {})
        return result

    def replace_all(self, rows: DataFrame) -> WriteResult:
        """Overwrite the directory's data with ``rows``."""
        self.finish_rewrites()
        return self.replace(rows, self.files())

    def finish_rewrites(self) -> int:
        """Complete each :meth:`replace` that was interrupted after its commit; return the count."""
        rewrites_dir = f"{self.path}/_rewrites"
        names = (
            self.storage.children(rewrites_dir)
            if self.storage.exists(rewrites_dir)
            else ()
        )
        interrupted = [
            f"{rewrites_dir}/{name}"
            for name in names
            if not self.storage.exists(f"{rewrites_dir}/{name}/finished.json")
            and self.storage.exists(f"{rewrites_dir}/{name}/sealed.json")
        ]
        for write_dir in interrupted:
            self._publish(write_dir)
            self.storage.write_json(f"{write_dir}/finished.json", {})
        return len(interrupted)

    def _write(
        self, rows: DataFrame, write_dir: str, supersedes: list[str]
    ) -> WriteResult:
        with self.storage.own_folder(
            f"{write_dir}/attempt-{uuid.uuid4().hex}"
        ) as staging_dir:
            commit = {
                "attempt": staging_dir.removeprefix(f"{write_dir}/"),
                "rows": self._stage(rows, staging_dir),
                "supersedes": supersedes,
            }
            self.storage.write_json(f"{write_dir}/sealed.json", commit)
            return self._publish(write_dir)

    def _stage(self, rows: DataFrame, staging_dir: str) -> int:
        rows = rows.select(*self.schema.names)
        key = self._named_by
        if not key:
            return self._save(rows, staging_dir)
        max_bytes = MAX_NAME_BYTES - len(f"{key}=")
        # An escaped character takes at most five bytes, so most values skip the exact length check.
        too_long = (F.octet_length(key) > max_bytes // 5) & (
            escaped_byte_length(_escape_nul(key)) > max_bytes
        )
        observation = Observation()
        observed_df = rows.observe(observation, F.count_if(too_long).alias("rows"))
        regular_df = observed_df.filter(~too_long.eqNullSafe(True)).withColumn(
            key, _escape_nul(key)
        )
        row_count = self._save(regular_df, staging_dir)
        self._undo_double_escapes(staging_dir)
        # Spark may drop the observed metric from a plan whose shuffle turns out to be empty.
        if not row_count or observation.get["rows"]:
            shortened_df = rows.filter(too_long).withColumns(
                {FULL_NAME: F.col(key), key: shorten_partition_value(key)}
            )
            row_count += self._save(shortened_df, staging_dir)
        return row_count

    def _save(self, rows: DataFrame, staging_dir: str) -> int:
        if self.partition_by and self.rebalance:
            # Write few files per partition while letting AQE split skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("rows"))
        if self.partition_by or self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        rows.write.parquet(
            staging_dir, "append", self.partition_by, compression="snappy"
        )
        return observation.get["rows"]

    def _undo_double_escapes(self, staging_dir: str) -> None:
        """Rename directories in which Spark re-escaped the output of :func:`_escape_nul`."""
        # Rename shorter names first: one directory's final name can be another's staged name.
        for name in sorted(self.storage.children(staging_dir), key=len):
            if "%25" in name:
                self.storage.rename(
                    f"{staging_dir}/{name}", f"{staging_dir}/{name.replace('%25', '%')}"
                )

    def _publish(self, write_dir: str) -> WriteResult:
        commit = self.storage.read_json(f"{write_dir}/sealed.json")
        staging_dir = f"{write_dir}/{commit['attempt']}"
        # Spark writes a file even for zero rows; skip it so empty batches do not accumulate files.
        is_pending = commit["rows"] > 0 and self.storage.exists(staging_dir)
        paths = self.storage.merge_tree(staging_dir, self.path) if is_pending else []
        self.storage.move_files(
            commit["supersedes"], self.path, f"{write_dir}/backup-{uuid.uuid4().hex}"
        )
        return WriteResult(commit["rows"], paths)


def _escape_nul(name: str) -> Column:
    """Escape NUL, which Spark would leave unescaped in a directory name, failing the write."""
    return F.replace(
        F.replace(name, F.lit("%"), F.lit("%25")), F.lit("\0"), F.lit("%00")
    )
