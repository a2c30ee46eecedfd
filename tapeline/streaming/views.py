"""Live views backed by Spark's state store: streaming aggregations and deduplication.

None of them sets a watermark, because late trades must never be dropped. Their state is therefore
unbounded and is stored in RocksDB.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import DAY, period_index, period_start
from tapeline.plans.feed.parsing import parse_messages
from tapeline.plans.market.trades import filter_valid_rows
from tapeline.plans.topic.records import decoded_trades
from tapeline.schemas import TRADE
from tapeline.session import cached
from tapeline.sources.folder import ParquetFolder
from tapeline.sources.keyed import KeyedTable
from tapeline.streaming.stage import Batch, LiveView, BatchMetrics


class StatefulView(LiveView):
    """Base class for views that persist the updated rows of a streaming aggregation."""

    output_mode = "update"

    def __init__(self, name: str, output: DataFrame, home: str) -> None:
        super().__init__(output, home)
        self.name = name

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # State only advances when a batch is evaluated, so force it even if it was already written.
        with cached(batch_df):
            batch_df.count()
            super()._run_batch(batch_df, batch_id)


class UpsertedView(StatefulView):
    """A streaming aggregation whose updated rows are upserted by ``keys`` in each micro-batch."""

    def __init__(
        self,
        name: str,
        output: DataFrame,
        home: str,
        keys: Sequence[str],
        shelf: Column | None = None,
    ) -> None:
        super().__init__(name, output, home)
        self._table = KeyedTable(
            self.spark, self.table_path, output.schema, keys, shelf
        )

    def process(self, batch: Batch) -> BatchMetrics:
        return BatchMetrics(
            None, self._table.upsert(batch.rows, batch.number, batch.write_id)
        )

    def read(self) -> DataFrame:
        return self._table.read()


class AppendedView(StatefulView):
    """A stream whose rows are final and are appended in each micro-batch."""

    def __init__(self, name: str, output: DataFrame, home: str) -> None:
        super().__init__(name, output, home)
        self._folder = ParquetFolder(self.spark, self.table_path, output.schema)

    def process(self, batch: Batch) -> BatchMetrics:
        return BatchMetrics(None, self._folder.append(batch.rows, batch.write_id).rows)

    def read(self) -> DataFrame:
        return self._folder.read()


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, taking the minimum of every other column.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A key is emitted only in the first batch that contains it.
    """
    min_aggs = [F.min(name).alias(name) for name in df.columns if name not in key_cols]
    return (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(*min_aggs, (F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*df.columns)
    )


def feed_health(
    messages: DataFrame, home: str, window_seconds: int = 30
) -> UpsertedView:
    """Count accepted and rejected messages per producer and tumbling ``received_at`` window."""
    window_start = period_start("received_at", window_seconds).alias("window_start")
    counts = (
        parse_messages(messages)
        .groupBy("config_id", window_start)
        .agg(
            F.count_if(F.isnull("reason")).alias("accepted"),
            F.count("reason").alias("rejected"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("value_bytes"),
        )
    )
    day = period_index("window_start", DAY)
    return UpsertedView("feed_health", counts, home, ["config_id", "window_start"], day)


def distinct_trades(records: DataFrame, home: str) -> AppendedView:
    """Deduplicate trades. Records that differ only in ingestion time count as duplicates."""
    key_cols = [name for name in TRADE.names if name != "ingestion_time"]
    trades = deduplicate_stream(decoded_trades(records).select(*TRADE.names), key_cols)
    return AppendedView("distinct_trades", trades, home)


def last_trades(records: DataFrame, home: str) -> UpsertedView:
    """Track each symbol's latest trade by id, so late or redelivered records cannot revert it."""
    trade_cols = ["agg_trade_id", "price", "quantity", "trade_time", "is_buyer_maker"]
    order_cols = ["agg_trade_id", "ingestion_time", "partition_no", "offset_no"]
    latest = F.max(F.struct(*order_cols, F.struct(*trade_cols).alias("trade"))).alias(
        "newest"
    )
    ticker = (
        decoded_trades(records)
        .groupBy("symbol")
        .agg(latest, F.count("*").alias("records"))
    )
    flattened_ticker = ticker.select("symbol", "newest.trade.*", "records")
    return UpsertedView("last_trades", flattened_ticker, home, ["symbol"])


def price_move_alerts(
    curated: DataFrame, home: str, percent: int = 1, window_minutes: int = 5
) -> UpsertedView:
    """Alert on each sliding window in which a symbol's high is ``percent`` or more above its low.

    A window's price range can only widen, so an alert may be updated but is never retracted.
    """
    window = F.window("trade_time", f"{window_minutes} minutes", "1 minute")
    aggregations = {
        "low": F.min("price"),
        "high": F.max("price"),
        "first_time": F.min("trade_time"),
        "last_time": F.max("trade_time"),
    }
    alerts = (
        filter_valid_rows(curated)
        .groupBy("symbol", window)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter(F.col("high") * 100 >= F.col("low") * (100 + percent))
        .select("symbol", F.col("window.start").alias("window_start"), *aggregations)
    )
    day = period_index("window_start", DAY)
    return UpsertedView(
        "price_move_alerts", alerts, home, ["symbol", "window_start"], day
    )
