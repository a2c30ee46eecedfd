"""Stage 2: write topic records to the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.plans.topic.records import (
    filter_corrupt_records,
    decode_records,
    open_quarantine,
)
from tapeline.schemas import RecordSchema
from tapeline.session import cached
from tapeline.sources.folder import ParquetFolder
from tapeline.sources.lake import Lake
from tapeline.streaming.stage import Batch, Stage, BatchMetrics

_LEDGER_SCHEMA = "batch_id long, partition_no long, records long, first_offset long, last_offset long"


class MalformedRecordsError(ValueError):
    """Raised in strict mode when record values cannot be decoded as trades."""


class LakeWriter(Stage):
    """Decodes topic records and appends one lake row per record. Null values become null rows.

    Corrupt records are copied to the quarantine. In ``strict`` mode they then fail the batch
    before any of it is written to the lake; otherwise they also become null rows. The ``ledger``
    tracks the offset range that each batch loaded from each partition.
    """

    name = "lake_writer"

    def __init__(
        self,
        records: DataFrame,
        lake: Lake,
        quarantine: str,
        checkpoint: str,
        schema: RecordSchema | None = None,
        strict: bool = True,
        skip_backlog: bool = False,
    ) -> None:
        super().__init__(records, checkpoint, skip_backlog)
        self.lake = lake
        self.quarantine = open_quarantine(self.spark, quarantine)
        self.ledger = ParquetFolder(self.spark, f"{checkpoint}/ledger", _LEDGER_SCHEMA)
        self._schema = schema or RecordSchema.load()
        self._strict = strict

    def process(self, batch: Batch) -> BatchMetrics:
        decoded = decode_records(batch.rows, self._schema)
        # Only quarantined records need the raw bytes.
        corrupt_value = F.when(F.col("status") == "corrupt", F.col("value"))
        with cached(decoded.withColumn("value", corrupt_value)) as df:
            malformed_count = self.quarantine.append(
                filter_corrupt_records(df), batch.write_id
            ).rows
            if malformed_count and self._strict:
                raise MalformedRecordsError(
                    f"{malformed_count} in batch {batch.number}, copied to {self.quarantine.path}"
                )
            written_count = self.lake.append(df, batch.write_id).rows
            offset_ranges = df.groupBy("partition_no").agg(
                F.lit(batch.number).cast("long").alias("batch_id"),
                F.count("*").alias("records"),
                F.min("offset_no").alias("first_offset"),
                F.max("offset_no").alias("last_offset"),
            )
            self.ledger.append(offset_ranges, batch.write_id)
        return BatchMetrics(written_count, written_count, malformed_count)

    def commit_report(self, records: DataFrame) -> DataFrame:
        """Reconcile each partition's input ``records`` with its malformed and committed counts."""
        input_counts = records.groupBy("partition_no").agg(
            F.count("*").alias("records")
        )
        quarantined = self.quarantine.read().groupBy("partition_no")
        committed = self.ledger.read().groupBy("partition_no")
        malformed_aggs = [
            F.count("*").alias("malformed"),
            F.min("offset_no").alias("first_bad_offset"),
        ]
        return (
            input_counts.join(quarantined.agg(*malformed_aggs), "partition_no", "left")
            .join(
                committed.agg(F.sum("records").alias("rows_committed")),
                "partition_no",
                "left",
            )
            .fillna(0, ["malformed", "rows_committed"])
        )

    def loss_report(self, resumed_at_batch: int) -> DataFrame:
        """Report how many offsets were skipped in each partition when the writer resumed."""
        is_after_resume = F.col("batch_id") >= resumed_at_batch
        last_offset_before = F.max(F.when(~is_after_resume, F.col("last_offset")))
        first_offset_after = F.min(F.when(is_after_resume, F.col("first_offset")))
        by_partition = self.ledger.read().groupBy("partition_no")
        return by_partition.agg(
            F.sum("records").alias("records_loaded"),
            last_offset_before.alias("last_before"),
            first_offset_after.alias("first_after"),
            (first_offset_after - last_offset_before - 1).alias("skipped_offsets"),
        )
