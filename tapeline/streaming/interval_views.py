"""Live views of intervals that late data can extend or merge: trading bursts and trade ID ranges.

Spark's session windows require a watermark and process each key in a single task. These views keep
their state in a table instead: each batch is aggregated into intervals and merged with nearby
stored intervals, and only the changes are written. Intervals are stored as one segment per table
partition they span, so a batch reads only the partitions it affects. Segments are merged on read.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.functions.times import DAY, MICROS_PER_SECOND, period_index, period_start
from tapeline.operators.intervals import (
    Measures,
    gap_columns,
    find_interval_gaps,
    merge_intervals,
    numbers_to_intervals,
)
from tapeline.plans.topic.records import decoded_trades
from tapeline.session import cached, reliable_checkpoint
from tapeline.sources.keyed import KeyedTable
from tapeline.streaming.stage import Batch, LiveView, BatchMetrics

_INTERVAL_KEY = ["symbol", "low", "high"]
# ID ranges are hash-partitioned by symbol and ID >> _ID_RANGE_BITS into at most _ID_SHELVES buckets.
_ID_RANGE_BITS, _ID_SHELVES = 24, 2**16


class IntervalView(LiveView):
    """Maintains intervals per symbol, merging those that are at most ``max_gap`` apart."""

    measures: Measures = {}

    def __init__(
        self, source: DataFrame, home: str, max_gap: int, shelf: Column
    ) -> None:
        super().__init__(source, home)
        numeric_fields = ", ".join(
            f"{name} long" for name in ("low", "high", *self.measures)
        )
        schema = StructType.fromDDL(f"symbol string, {numeric_fields}")
        self._table = KeyedTable(
            self.spark, self.table_path, schema, _INTERVAL_KEY, shelf
        )
        self._reach, self._shelf = max_gap, shelf

    @abstractmethod
    def intervals_of(self, df: DataFrame) -> DataFrame:
        """Aggregate a batch into intervals with their measures; they need not be fully merged."""

    def process(self, batch: Batch) -> BatchMetrics:
        with (
            cached(
                self.intervals_of(batch.rows).withColumn("fresh", F.lit(True))
            ) as incoming,
            cached(
                self._stored_near(incoming).withColumn("fresh", F.lit(False))
            ) as existing,
            cached(self._merge(incoming.unionByName(existing))) as merged,
        ):
            upserts = merged.filter("fresh")
            deletes = existing.join(merged, _INTERVAL_KEY, "left_anti")
            return BatchMetrics(
                None, self._table.upsert(upserts, batch.number, batch.write_id, deletes)
            )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        measures = {**self.measures, "fresh": F.max}
        with_partition = intervals.withColumn("shelf", self._shelf)
        return merge_intervals(
            with_partition, ["symbol", "shelf"], self._reach, measures
        ).drop("shelf")

    def _stored_near(self, incoming: DataFrame) -> DataFrame:
        overflow_safe_type = "decimal(20,0)"
        bounds = incoming.groupBy(F.col("symbol").alias("fresh_symbol")).agg(
            (F.min("low").cast(overflow_safe_type) - self._reach).alias("start"),
            (F.max("high").cast(overflow_safe_type) + self._reach).alias("end"),
        )
        overlaps_bounds = (
            (F.col("symbol") == F.col("fresh_symbol"))
            & (F.col("high") >= F.col("start"))
            & (F.col("low") <= F.col("end"))
        )
        return self._table.read_beside(incoming).join(bounds, overlaps_bounds, "semi")


class TradingBursts(IntervalView):
    """Sessionizes each symbol's trades into bursts, splitting on gaps over ``max_gap_seconds``."""

    name = "trading_bursts"
    measures = {
        "row_count": F.sum,
        "taker_buys": F.sum,
        "min_id": F.min,
        "max_id": F.max,
    }

    def __init__(
        self, curated: DataFrame, home: str, max_gap_seconds: int = 30
    ) -> None:
        day = period_index(F.timestamp_micros("low"), DAY)
        super().__init__(curated, home, max_gap_seconds * MICROS_PER_SECOND, day)
        self._pause_seconds = max_gap_seconds

    def intervals_of(self, df: DataFrame) -> DataFrame:
        # Rows in a tumbling window as long as the maximum gap always belong to the same burst.
        period = period_start("trade_time", self._pause_seconds).alias("period")
        intervals = df.groupBy("symbol", period).agg(
            F.unix_micros(F.min("trade_time")).alias("low"),
            F.unix_micros(F.max("trade_time")).alias("high"),
            F.count("*").alias("row_count"),
            F.count_if(~F.col("is_buyer_maker")).alias("taker_buys"),
            F.min("agg_trade_id").alias("min_id"),
            F.max("agg_trade_id").alias("max_id"),
        )
        return intervals.drop("period")

    def read(self) -> DataFrame:
        """Read the bursts as of the last completed batch, including those still open."""
        segments = reliable_checkpoint(self._table.read())
        return merge_intervals(segments, ["symbol"], self._reach, self.measures).select(
            "symbol",
            F.timestamp_micros("low").alias("start_time"),
            F.timestamp_micros("high").alias("end_time"),
            *self.measures,
        )


class OpenGaps(IntervalView):
    """Tracks trade IDs missing from the topic by storing the contiguous ID ranges seen so far."""

    name = "open_gaps"

    def __init__(self, records: DataFrame, home: str) -> None:
        id_range = F.shiftright("low", _ID_RANGE_BITS)
        partition_expr = F.pmod(F.xxhash64("symbol", id_range), F.lit(_ID_SHELVES))
        super().__init__(records.select("value"), home, 1, partition_expr)

    def intervals_of(self, df: DataFrame) -> DataFrame:
        return numbers_to_intervals(decoded_trades(df), ["symbol"], "agg_trade_id")

    def read(self) -> DataFrame:
        """Read the gaps as of the last completed batch."""
        return find_interval_gaps(self._table.read(), ["symbol"]).select(
            "symbol", *gap_columns()
        )
