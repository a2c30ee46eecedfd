"""The topic of encoded trades, backed by Kafka or by a directory that emulates it.

Both return records with the :data:`~tapeline.schemas.TOPIC_RECORD` schema, and neither fails a
stream when records expire before they are read.
"""

import json
from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapeline.schemas import TOPIC_RECORD
from tapeline.session import cached
from tapeline.sources.folder import ParquetFolder, file_stream_reader

FOLDER_PARTITIONS = 12
# Limits how many counts (one per task and partition) are collected to compute offsets.
MAX_PUBLISHING_TASKS = 16_384


class FolderTopic:
    """A Parquet-backed topic, hash-partitioned by key into :data:`FOLDER_PARTITIONS` partitions."""

    def __init__(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = ParquetFolder(spark, path, TOPIC_RECORD)
        self._storage = self._folder.storage
        self._max_files = max_files
        self.path = self._folder.path

    def publish(self, records: DataFrame, write_id: str | None = None) -> int:
        """Append binary ``key`` and ``value``, idempotently per ``write_id``; return the row count.

        Each partition gets contiguous offsets, assigned without a shuffle. Any extra columns set
        the record order within a task, and tasks are ordered by those columns' minimum values.
        """
        sort_columns = [
            name for name in records.columns if name not in ("key", "value")
        ]
        partition = F.coalesce(F.crc32("key") % FOLDER_PARTITIONS, F.lit(0))
        # A run is the sequence of records that one task writes to one topic partition.
        run_id = F.spark_partition_id() * FOLDER_PARTITIONS + F.col("partition_no")
        indexed_df = (
            records.coalesce(MAX_PUBLISHING_TASKS)
            .withColumn("partition_no", partition)
            .sortWithinPartitions("partition_no", *sort_columns)
            .withColumns({"_run": run_id, "_row": F.monotonically_increasing_id()})
        )
        with cached(indexed_df) as rows:
            aggs = [
                F.min("_row").alias("first"),
                F.count("*").alias("size"),
                *map(F.min, sort_columns),
            ]
            runs = rows.groupBy("_run", "partition_no").agg(*aggs).collect()
            if not runs:
                return 0
            counts = Counter()
            deltas = [0] * (max(run["_run"] for run in runs) + 1)
            for run in sorted(
                runs, key=lambda r: [(v is None, v) for v in (*r[4:], r.first)]
            ):
                deltas[run["_run"]] = counts[run.partition_no] - run.first
                counts[run.partition_no] += run.size
            start = F.lit(self._reserve_offsets(counts, write_id))[
                F.col("partition_no")
            ]
            delta = F.from_json(F.lit(json.dumps(deltas)), "array<long>")[F.col("_run")]
            metadata = {
                "offset_no": start + delta + F.col("_row"),
                "sent_at": F.current_timestamp(),
            }
            return self._folder.append(rows.withColumns(metadata), write_id).rows

    def _reserve_offsets(
        self, counts: dict[int, int], write_id: str | None
    ) -> list[int]:
        """Reserve and return each partition's starting offset; a retry gets the same offsets."""

        def log_path(index: int) -> str:
            return f"{self.path}/_offsets/{index}.json"

        # Offset log entries are numbered consecutively, so binary search avoids listing them.
        next_index = bisect_left(
            range(2**32), True, key=lambda n: not self._storage.exists(log_path(n))
        )
        last_reservation = (
            self._storage.read_json(log_path(next_index - 1)) if next_index else {}
        )
        if write_id and last_reservation.get("write_id") == write_id:
            return last_reservation["starts"]
        starts = last_reservation.get("ends", [0] * FOLDER_PARTITIONS)
        ends = [
            start + counts.get(partition, 0) for partition, start in enumerate(starts)
        ]
        reservation = {"write_id": write_id, "starts": starts, "ends": ends}
        self._storage.write_json(log_path(next_index), reservation)
        return starts

    def read(self) -> DataFrame:
        """Read all retained records."""
        return self._spark.read.schema(TOPIC_RECORD).parquet(self.path)

    def stream(self) -> DataFrame:
        """Stream the records, starting from the earliest one retained."""
        reader = file_stream_reader(self._spark, self._max_files).option(
            "ignoreMissingFiles", True
        )
        return reader.schema(TOPIC_RECORD).parquet(self.path)


class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    A stream without a checkpoint starts at ``start_from``: ``earliest`` or ``latest``.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str,
        start_from: str = "earliest",
        max_records: int | None = None,
    ) -> None:
        self._spark = spark
        self.write_options = {"kafka.bootstrap.servers": brokers, "topic": name}
        self.read_options = {
            "kafka.bootstrap.servers": brokers,
            "subscribe": name,
            "failOnDataLoss": "false",
            # Keying by symbol skews partitions; this splits a hot partition across several tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        self.stream_options = {**self.read_options, "startingOffsets": start_from}
        if max_records:
            self.stream_options["maxOffsetsPerTrigger"] = str(max_records)

    def publish(self, records: DataFrame, write_id: str | None = None) -> int:
        """Publish binary ``key`` and ``value``; return the row count.

        Spark's Kafka sink is at-least-once, so ``write_id`` cannot prevent duplicates here.
        """
        observation = Observation()
        observed_df = records.select("key", "value").observe(
            observation, F.count("*").alias("records")
        )
        observed_df.write.format("kafka").options(**self.write_options).save()
        return observation.get["records"]

    def read(self) -> DataFrame:
        """Read all retained records."""
        return from_kafka(
            self._spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self) -> DataFrame:
        """Stream the records."""
        reader = self._spark.readStream.format("kafka")
        return from_kafka(reader.options(**self.stream_options).load())


Topic = FolderTopic | KafkaTopic


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the topic record schema."""
    return records.select(
        F.col("offset").alias("offset_no"),
        F.col("partition").cast("long").alias("partition_no"),
        "key",
        "value",
        F.col("timestamp").alias("sent_at"),
    )


def format_records(records: DataFrame) -> DataFrame:
    """Format records for display, with the key as a string and the value in hex."""
    return records.select(
        F.col("key").cast("string"), F.hex("value").alias("value_hex")
    )
