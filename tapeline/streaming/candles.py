"""Incrementally update minute candles as lake files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import (
    DAY,
    MINUTE,
    period_index,
    period_start,
    to_valid_timestamp,
)
from tapeline.plans.market.trades import filter_valid_rows
from tapeline.schemas import VOLUME
from tapeline.session import cached
from tapeline.sources.keyed import KeyedTable
from tapeline.sources.lake import with_path_symbol
from tapeline.streaming.stage import Batch, BatchMetrics
from tapeline.streaming.views import StatefulView, deduplicate_stream

_TRADE_COLUMNS = ["symbol", "agg_trade_id", "trade_time", "price", "quantity"]
_CANDLE_KEY = ["symbol", "open_time"]


class MinuteCandles(StatefulView):
    """Minute candles built from deduplicated trades and updated when late trades arrive.

    Stateful deduplication emits only new trades, whose candles are merged into the stored ones.
    """

    def __init__(self, lake_rows: DataFrame, home: str) -> None:
        trades = (
            with_path_symbol(filter_valid_rows(lake_rows))
            .withColumn("trade_time", to_valid_timestamp("trade_time"))
            .select(*_TRADE_COLUMNS)
            .dropna()
        )
        super().__init__(
            "minute_candles", deduplicate_stream(trades, _TRADE_COLUMNS), home
        )
        schema = _build_candles(trades).schema
        day = period_index("open_time", DAY)
        self._table = KeyedTable(self.spark, self.table_path, schema, _CANDLE_KEY, day)

    def process(self, batch: Batch) -> BatchMetrics:
        with cached(_build_candles(batch.rows)) as updates:
            existing = self._table.read_beside(updates).join(
                updates, _CANDLE_KEY, "left_semi"
            )
            candles = _merge_candles(updates.unionByName(existing))
            return BatchMetrics(
                None, self._table.upsert(candles, batch.number, batch.write_id)
            )

    def read(self) -> DataFrame:
        prices = {name: F.col(name)["price"] for name in ("open", "close")}
        return self._table.read().withColumns(prices)


def _build_candles(trades: DataFrame) -> DataFrame:
    """Build candles whose open and close retain the trade's sort key for later merging."""
    tick = F.struct("trade_time", "agg_trade_id", "price")
    single_trade_candles = trades.select(
        "symbol",
        period_start("trade_time", MINUTE).alias("open_time"),
        tick.alias("open"),
        F.col("price").alias("high"),
        F.col("price").alias("low"),
        tick.alias("close"),
        F.col("quantity").cast(VOLUME).alias("volume"),
        F.lit(1).alias("trades"),
    )
    return _merge_candles(single_trade_candles)


def _merge_candles(candles: DataFrame) -> DataFrame:
    return candles.groupBy(*_CANDLE_KEY).agg(
        F.min("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("close").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
    )
