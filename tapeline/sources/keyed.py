"""A merge-on-read table with one current row per key, used to store live view results."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tapeline.sources.folder import ParquetFolder


class KeyedTable:
    """Upserts on plain Parquet, at a cost that scales with the changes rather than the table size.

    Each upsert appends its rows with an increasing version, and readers see the latest row for each
    key. Rows are partitioned by ``shelf``, a coarse integer derived from the keys, such as the day.
    Every ``fold_every`` versions, the partitions written since the last compaction are compacted
    to remove obsolete rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        shelf: Column | None = None,
        fold_every: int = 100,
    ) -> None:
        metadata_types = {
            "version": LongType(),
            "retracted": BooleanType(),
            "shelf": LongType(),
        }
        stored_schema = StructType(
            [*schema, *(StructField(*field) for field in metadata_types.items())]
        )
        self._folder = ParquetFolder(spark, path, stored_schema, ["shelf"])
        self._columns = schema.names
        self._keys = list(keys)
        self._shelf = F.coalesce(F.lit(shelf), F.lit(0)).cast("long")
        self._fold_every = fold_every
        self._unfolded: set[str] = set()

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._current(self._folder.read()).select(*self._columns)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the current rows from only the partitions that ``rows`` map to."""
        partitions = [
            value for (value,) in rows.select(self._shelf).distinct().collect()
        ]
        return self._current(self._folder.read_partitions(partitions)).select(
            *self._columns
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int,
        write_id: str,
        retract: DataFrame | None = None,
    ) -> int:
        """Upsert ``rows`` and delete the keys in ``retract``, idempotently per ``write_id``.

        Returns the number of keys changed. Keys must be unique across both inputs.
        """
        changes = rows.withColumn("retracted", F.lit(False))
        if retract is not None:
            tombstones = retract.select(*self._keys, F.lit(True).alias("retracted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        metadata_columns = {
            "version": F.lit(version).cast("long"),
            "shelf": self._shelf,
        }
        result = self._folder.append(changes.withColumns(metadata_columns), write_id)
        prefix = f"{self._folder.path}/shelf="
        self._unfolded.update(
            path.removeprefix(prefix).split("/")[0] for path in result.paths
        )
        if (version + 1) % self._fold_every == 0:
            self._fold()
        return result.rows

    def _fold(self) -> None:
        self._folder.finish_rewrites()
        df = self._folder.read_partitions(sorted(self._unfolded))
        self._folder.replace(self._current(df), list(map(unquote, df.inputFiles())))
        self._unfolded.clear()

    def _current(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        latest = F.max_by(F.struct(*value_columns), "version").alias("newest")
        rows = df.groupBy(*self._keys).agg(latest).select(*self._keys, "newest.*")
        return rows.filter(~F.col("retracted"))
