"""Build the three ingestion stages and their storage from settings, and run them as a service."""

import threading
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans.curated import upkeep
from tapeline.plans.lake.backfill import backfill
from tapeline.schemas import RecordSchema
from tapeline.session import apply_defaults, workspace_database_name
from tapeline.settings import Settings
from tapeline.sources.curated import CuratedTable
from tapeline.sources.feed import landed_messages
from tapeline.sources.folder import file_stream_reader
from tapeline.sources.lake import MANIFEST_SCHEMA, Lake
from tapeline.sources.storage import Storage
from tapeline.sources.topic import FolderTopic, KafkaTopic, Topic
from tapeline.streaming.curated_loader import CuratedLoader, LakeLoader
from tapeline.streaming.lake_writer import LakeWriter
from tapeline.streaming.producer import Producer
from tapeline.streaming.progress import (
    count_file_arrivals,
    build_progress_report,
    count_upstream_arrivals,
)
from tapeline.streaming.stage import Stage

_POLL_INTERVAL_SECONDS = 0.2


class Ingestion:
    """The ingestion pipeline for a feed, topic, lake and curated table under one root.

    Stages share only this storage. Each reads its upstream store unless given another stream.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = apply_defaults(spark)
        self.settings = settings
        self._schema = RecordSchema.load(settings.schema_file)

    @classmethod
    def for_replay(
        cls, spark: SparkSession, root: str, **overrides: Any
    ) -> "Ingestion":
        """Configure a replay that starts from the earliest record and tolerates corrupt records."""
        settings = Settings(
            root,
            start_from="earliest",
            on_malformed="null_row",
            database=workspace_database_name(root),
        )
        return cls(spark, replace(settings, **overrides))

    @cached_property
    def feed_path(self) -> str:
        """The landing directory for feed messages."""
        path = self.settings.feed_folder
        Storage(self.spark, path).make_folder(path)
        return path

    @cached_property
    def topic(self) -> Topic:
        """The Kafka topic, or a file-backed topic if no brokers are configured."""
        settings = self.settings
        if settings.brokers:
            return KafkaTopic(
                self.spark,
                settings.brokers,
                settings.topic,
                settings.start_from,
                settings.batch_limit,
            )
        return FolderTopic(self.spark, settings.topic_folder, settings.batch_limit)

    @cached_property
    def lake(self) -> Lake:
        """The data lake under the configured root."""
        return Lake(self.spark, self.settings.root)

    @cached_property
    def table(self) -> CuratedTable:
        """The curated table, created in the catalog if it does not exist."""
        settings = self.settings
        return CuratedTable(
            self.spark, settings.table_folder, f"{settings.database}.{settings.table}"
        )

    def producer(self, messages: DataFrame | None = None) -> Producer:
        """Build the feed-to-topic stage."""
        settings = self.settings
        if messages is None:
            reader = file_stream_reader(self.spark, settings.batch_limit)
            messages = landed_messages(reader, self.feed_path, settings.feed_format)
        return Producer(
            messages,
            self.topic,
            quarantine=f"{settings.root}/quarantine/feed",
            checkpoint=self._checkpoint(Producer),
            schema=self._schema,
            schema_id=settings.schema_id,
            symbols=[
                symbol.strip()
                for symbol in settings.symbols.split(",")
                if symbol.strip()
            ],
        )

    def lake_writer(self, records: DataFrame | None = None) -> LakeWriter:
        """Build the topic-to-lake stage."""
        return LakeWriter(
            self.topic.stream() if records is None else records,
            self.lake,
            quarantine=f"{self.settings.root}/quarantine/topic",
            checkpoint=self._checkpoint(LakeWriter),
            schema=self._schema,
            strict=self.settings.on_malformed == "stop",
            skip_backlog=self.settings.start_from == "latest",
        )

    def curated_loader(self, lake_rows: DataFrame | None = None) -> CuratedLoader:
        """Build the lake-to-curated stage."""
        settings = self.settings
        checkpoint = self._checkpoint(CuratedLoader)
        if lake_rows is not None:
            return CuratedLoader(lake_rows, self.table, checkpoint)
        return LakeLoader(
            self.lake,
            self.table,
            checkpoint,
            settings.sweep_seconds,
            settings.batch_limit,
        )

    def stages(self, messages: DataFrame | None = None) -> list[Stage]:
        """Build all three stages, ordered from upstream to downstream."""
        return [self.producer(messages), self.lake_writer(), self.curated_loader()]

    def progress(self) -> DataFrame:
        """Report each stage's batch metrics and backlog, even if it runs in another process."""
        producer, lake_writer, loader = stages = self.stages()
        settings = self.settings
        manifest_dir = self.lake.notice_folder
        read_feed = partial(landed_messages, file_format=settings.feed_format)
        arrivals = [
            count_file_arrivals(producer, self.feed_path, read_feed),
            (
                count_upstream_arrivals(lake_writer, producer)
                if settings.brokers
                else count_file_arrivals(lake_writer, settings.topic_folder)
            ),
            count_file_arrivals(
                loader,
                manifest_dir,
                lambda r, path: r.json(path, MANIFEST_SCHEMA),
                "rows",
            ),
        ]
        return build_progress_report(stages, arrivals, settings.trigger_seconds)

    def backfill_lake(self) -> DataFrame:
        """Backfill the lake with missing trades still retained in the topic, and return them."""
        return backfill(self.lake, self.topic.read(), self._schema)

    def merge_curated(self) -> DataFrame:
        """Merge the lake into the curated table by trade key, and return the changed keys."""
        quarantine_path = f"{self.settings.root}/quarantine/lake"
        return upkeep.merge_lake(self.table, self.lake.rows(), quarantine_path)

    def compact_curated(self) -> DataFrame:
        """Compact the curated table's small files, and report partition stats before and after."""
        return upkeep.compact(self.table)

    def _checkpoint(self, stage_cls: type[Stage]) -> str:
        checkpoint_root = (
            self.settings.checkpoints or f"{self.settings.root}/checkpoints"
        )
        return f"{checkpoint_root}/{stage_cls.name}"


def run_until(
    stop: threading.Event, stages: Sequence[Stage], trigger_seconds: float
) -> None:
    """Run ``stages`` (ordered upstream first) until ``stop`` is set, then drain them in order.

    If a stage fails, the others are stopped and its error is raised.
    """
    try:
        # Start consumers first, so one that skips its backlog misses no records from this run.
        queries = [stage.start(trigger_seconds) for stage in reversed(stages)]
        while not stop.wait(_POLL_INTERVAL_SECONDS):
            for query in queries:
                if error := query.exception():
                    raise error
            for stage in stages:
                stage.tend()
        for stage in stages:
            stage.drain()
    finally:
        for stage in stages:
            if stage.query is not None:
                stage.query.stop()
