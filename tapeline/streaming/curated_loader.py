"""Stage 3: load lake rows into the curated table."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline.plans.curated.conversion import to_curated
from tapeline.session import cached
from tapeline.sources.curated import CuratedTable
from tapeline.sources.folder import ParquetFolder, iter_file_batches
from tapeline.sources.lake import Lake
from tapeline.streaming.stage import Batch, Stage, BatchMetrics

DEFAULT_SWEEP_SECONDS = 3600
DEFAULT_MAX_MANIFESTS = 100
_LEDGER_SCHEMA = "file string, batch_id long, shelf int"


class CuratedLoader(Stage):
    """Appends each streamed lake row to the curated table exactly once."""

    name = "curated_loader"

    def __init__(
        self, lake_rows: DataFrame, table: CuratedTable, checkpoint: str
    ) -> None:
        super().__init__(lake_rows, checkpoint)
        self.table = table

    def process(self, batch: Batch) -> BatchMetrics:
        inserted_count = self.table.append(to_curated(batch.rows), batch.write_id).rows
        return BatchMetrics(inserted_count, inserted_count)


class LakeLoader(CuratedLoader):
    """Loads each lake file exactly once. Identical files at different paths are both loaded.

    A batch reads only the paths in new lake manifests and the partitions of the loaded-file ledger
    that cover the same hours, so its cost does not grow with the lake's history. Files from
    external writers are discovered by a full scan of the lake, which runs on every start and then
    every ``sweep_seconds``.
    """

    def __init__(
        self,
        lake: Lake,
        table: CuratedTable,
        checkpoint: str,
        sweep_seconds: float = DEFAULT_SWEEP_SECONDS,
        max_manifests: int | None = None,
    ) -> None:
        super().__init__(
            lake.stream_notices(max_manifests or DEFAULT_MAX_MANIFESTS),
            table,
            checkpoint,
        )
        self._lake = lake
        self._ledger = ParquetFolder(
            self.spark, f"{checkpoint}/ledger", _LEDGER_SCHEMA, ["shelf"]
        )
        self._sweep_seconds = sweep_seconds
        self._next_sweep = 0.0

    def tend(self) -> None:
        if time.monotonic() >= self._next_sweep:
            self._sweep()

    def process(self, batch: Batch) -> BatchMetrics:
        inserted_count = 0
        for index, files in enumerate(iter_file_batches(self._claim_files(batch))):
            sub_batch = Batch(
                self._lake.rows(files), batch.number, batch.write_id.part(index)
            )
            inserted_count += super().process(sub_batch).rows_written
        return BatchMetrics(inserted_count, inserted_count)

    def _claim_files(self, batch: Batch) -> DataFrame:
        """Record the batch's new files in the ledger and return them; retries get the same files."""
        paths = [path for manifest in batch.rows.collect() for path in manifest.paths]
        partition_expr = F.hash(F.regexp_extract("file", "/date=[^/]*/hour=[^/]*", 0))
        with cached(
            self._lake.files(paths).withColumn("shelf", partition_expr)
        ) as files:
            partitions = [
                row.shelf for row in files.select("shelf").distinct().collect()
            ]
            new_files = files.join(
                self._ledger.read_partitions(partitions), "file", "left_anti"
            )
            new_entries = new_files.withColumn(
                "batch_id", F.lit(batch.number).cast("long")
            )
            write_result = self._ledger.append(new_entries, batch.write_id)
        ledger_entries = self._ledger.read(
            None if write_result.resumed else write_result.paths
        )
        return ledger_entries.filter(F.col("batch_id") == batch.number)

    def _launch(self, **trigger: str | bool) -> StreamingQuery:
        self._sweep()
        return super()._launch(**trigger)

    def _sweep(self) -> None:
        self._lake.announce_all()
        self._next_sweep = time.monotonic() + self._sweep_seconds
