"""The lifecycle shared by all streaming jobs: start, resume, drain and batch history tracking."""

import json
import logging
import threading
import time
import uuid
from abc import ABC, abstractmethod
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeline.sources.folder import WriteId
from tapeline.sources.storage import Storage

DEFAULT_TRIGGER_SECONDS = 30
HISTORY_SCHEMA = (
    "stage string, batch_id long, started_at timestamp, duration_ms long, "
    "rows_read long, rows_written long, rows_rejected long, error string"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its ``write_id`` is stable across retries after a crash."""

    rows: DataFrame
    number: int
    write_id: WriteId


@dataclass(frozen=True)
class BatchMetrics:
    """Row counts for a batch. ``rows_read`` is ``None`` for jobs that see only aggregated rows."""

    rows_read: int | None
    rows_written: int
    rows_rejected: int = 0


class _StageStopping(Exception):
    """Raised to abort a batch that was scheduled while the stage was shutting down."""


class Stage(ABC):
    """A streaming job that saves its progress under ``checkpoint`` and resumes from there.

    With ``skip_backlog``, the first run skips any data already in the source.
    """

    name: str
    output_mode = "append"

    def __init__(
        self, source: DataFrame, checkpoint: str, skip_backlog: bool = False
    ) -> None:
        self.spark = source.sparkSession
        self.checkpoint = checkpoint
        self.query: StreamingQuery | None = None
        self._source = source
        self._skip_backlog = skip_backlog
        self._storage = Storage(self.spark, checkpoint)
        self._storage.make_folder(f"{checkpoint}/history")
        self._storage.make_folder(f"{checkpoint}/failures")
        self._first_start = f"{checkpoint}/first_start.json"
        self._writing = threading.Lock()
        self._draining = False

    @abstractmethod
    def process(self, batch: Batch) -> BatchMetrics:
        """Write one batch. Implementations must be idempotent."""

    def tend(self) -> None:
        """Run maintenance between batches. The service calls this often while the stage runs."""

    def start(self, trigger_seconds: float = DEFAULT_TRIGGER_SECONDS) -> StreamingQuery:
        """Process new data every ``trigger_seconds`` until :meth:`drain` is called."""
        self.query = self._launch(
            processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
        )
        return self.query

    def catch_up(self) -> None:
        """Process all currently available data, then return."""
        self.query = self._launch(availableNow=True)
        self.query.awaitTermination()

    def drain(self) -> None:
        """Stop gracefully: finish the in-flight batch, then flush the currently pending data.

        Unlike ``processAllAvailable``, this terminates even if the source keeps growing.
        """
        if self.query is not None:
            # Block new batches from writing, so stopping the query cannot interrupt a write.
            self._draining = True
            with self._writing:
                _log.info("%s is draining", self.name)
            self.query.stop()
        self.catch_up()

    def history(self) -> DataFrame:
        """Read the completed batches from all runs, with their row counts and durations."""
        return self.spark.read.schema(HISTORY_SCHEMA).json(f"{self.checkpoint}/history")

    def failures(self) -> DataFrame:
        """Read the failed batch attempts with their ``error``, in the :meth:`history` schema."""
        return self.spark.read.schema(HISTORY_SCHEMA).json(
            f"{self.checkpoint}/failures"
        )

    def skipped_until_ms(self) -> int:
        """Return the cutoff (epoch ms) before which the first run skipped all input, or 0."""
        if not self._storage.exists(self._first_start):
            return 0
        return self._storage.read_json(self._first_start)["skipped_until_ms"]

    def _launch(self, **trigger: str | bool) -> StreamingQuery:
        self._draining = False
        if not self._storage.exists(self._first_start):
            skipped_until_ms = 0
            if self._skip_backlog:
                skipped_until_ms = time.time_ns() // 1_000_000
                noop_writer = self._writer().foreachBatch(
                    lambda batch_df, batch_id: None
                )
                noop_writer.trigger(availableNow=True).start().awaitTermination()
            self._storage.write_json(
                self._first_start, {"skipped_until_ms": skipped_until_ms}
            )
        return self._writer().foreachBatch(self._run_batch).trigger(**trigger).start()

    def _writer(self) -> DataStreamWriter:
        writer = self._source.writeStream.outputMode(self.output_mode)
        return writer.option("checkpointLocation", self.checkpoint)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        history_path = f"{self.checkpoint}/history/{batch_id}.json"
        # A new checkpoint gets a new query ID, so a fresh start is not mistaken for a retry.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with self._writing:
            if self._storage.exists(history_path):
                return
            if self._draining:
                raise _StageStopping(f"batch {batch_id} is left for the final flush")
            write_id = WriteId(f"{query_id}-{batch_id}", ExitStack())
            started_at = datetime.now(UTC)
            try:
                metrics = self.process(Batch(batch_df, batch_id, write_id))
            except Exception as error:
                failure_path = f"{self.checkpoint}/failures/{uuid.uuid4().hex}.json"
                error_summary = f"{type(error).__name__}: {error}".splitlines()[0]
                self._record(failure_path, batch_id, started_at, error=error_summary)
                raise
            self._record(history_path, batch_id, started_at, **asdict(metrics))
            # A batch in the history is never rewritten, so its sinks can drop their commit markers.
            write_id.receipts.close()

    def _record(
        self, path: str, batch_id: int, started_at: datetime, **outcome: object
    ) -> None:
        entry = {
            "stage": self.name,
            "batch_id": batch_id,
            "started_at": started_at.isoformat(),
            "duration_ms": round(
                (datetime.now(UTC) - started_at).total_seconds() * 1000
            ),
            **outcome,
        }
        self._storage.write_json(path, entry)
        _log.info("%s", json.dumps(entry))


class LiveView(Stage):
    """A stage that maintains a materialized view, with its table and checkpoint under ``home``."""

    def __init__(self, source: DataFrame, home: str) -> None:
        super().__init__(source, f"{home}/checkpoint")
        self.table_path = f"{home}/table"

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the view as of the last completed batch."""
