"""Candles by time and by volume, and series derived from minute candles.

Windows here run over minute rows partitioned by symbol and day, so a partition holds at most two
days of minutes regardless of trading volume.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.amounts import exact_sum, widen_for_sum, to_units
from tapeline.functions.columns import integer_divide
from tapeline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    add_seconds,
)
from tapeline.operators.slices import WindowFrame, running_sum
from tapeline.plans.market.trades import (
    clean_trades,
    closing_value,
    notional,
    opening_value,
    aggregate_by_period,
    trade_slices,
)
from tapeline.schemas import VOLUME

CANDLE_SECONDS = (MINUTE, 5 * MINUTE, HOUR, DAY)


def _ohlcv_aggregates() -> dict[str, Column]:
    return {
        "open": opening_value(),
        "high": F.max("price"),
        "low": F.min("price"),
        "close": closing_value(),
        "volume": exact_sum("quantity"),
    }


def minute_candles(curated: DataFrame) -> DataFrame:
    """Build a candle for each symbol and traded minute."""
    return aggregate_by_period(
        clean_trades(curated),
        MINUTE,
        "open_time",
        **_ohlcv_aggregates(),
        quote_volume=F.sum(notional()),
        trades=F.count("*"),
    )


def candles(curated: DataFrame, intervals: Sequence[int] = CANDLE_SECONDS) -> DataFrame:
    """Roll up minute candles to each of ``intervals``, given in seconds."""
    if any(seconds % MINUTE for seconds in intervals):
        raise ValueError("candle intervals must be whole minutes")
    minute_bars = minute_candles(curated).withColumnRenamed("open_time", "minute")
    interval = F.col("interval_seconds")
    return (
        minute_bars.withColumn("interval_seconds", F.explode(F.lit(list(intervals))))
        .groupBy(
            "symbol", interval, period_start("minute", interval).alias("open_time")
        )
        .agg(
            F.min_by("open", "minute").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "minute").alias("close"),
            *(F.sum(name).alias(name) for name in ("volume", "quote_volume", "trades")),
        )
    )


def gap_filled_minute_candles(curated: DataFrame) -> DataFrame:
    """Add the missing minutes between a day's first and last trade, forward-filling the close."""
    minute = period_index("open_time", MINUTE)
    day_window = Window.partitionBy("symbol", period_index("open_time", DAY)).orderBy(
        "open_time"
    )
    gap_minutes = F.coalesce(
        F.lead(minute).over(day_window) - minute - 1, F.lit(0)
    ).cast("int")
    idle_minutes = F.col("idle_minutes")
    return (
        minute_candles(curated)
        .withColumn("quiet_minutes", gap_minutes)
        .withColumn("idle_minutes", F.explode(F.sequence(F.lit(0), "quiet_minutes")))
        .select(
            "symbol",
            add_seconds("open_time", idle_minutes * MINUTE).alias("minute_start"),
            "close",
            F.when(idle_minutes == 0, F.col("volume"))
            .otherwise(0)
            .cast(VOLUME)
            .alias("volume"),
            F.when(idle_minutes == 0, F.col("trades")).otherwise(0).alias("trades"),
            idle_minutes,
        )
    )


def rolling_day_ticker(curated: DataFrame) -> DataFrame:
    """Compute rolling 24-hour statistics as of the end of every traded minute.

    Each window is split into the current day so far and the rest of the previous day. Both are
    expanding frames, which Spark computes in one pass; a sliding frame would aggregate 1,440
    candles for each row.
    """
    is_today = F.col("days_old") == 0
    minute_bars = (
        minute_candles(curated)
        .withColumn("days_old", F.explode(F.lit([0, 1])))
        .withColumn("day", period_index("open_time", DAY) + F.col("days_old"))
        .withColumn("clock", F.pmod(F.unix_seconds("open_time"), F.lit(DAY)))
    )
    day_window = Window.partitionBy("symbol", "day")
    today_window = day_window.orderBy("clock").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    yesterday_window = day_window.orderBy(F.desc("clock")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def partial_aggregates(
        aggregate: Callable[[Column], Column], value: Column
    ) -> tuple[Column, Column]:
        today_value = F.when(is_today, value)
        yesterday_value = F.when(~is_today, value)
        return aggregate(today_value).over(today_window), aggregate(
            yesterday_value
        ).over(yesterday_window)

    def rolling_sum(value: Column) -> Column:
        today_sum, yesterday_sum = partial_aggregates(F.sum, value)
        return today_sum + F.coalesce(yesterday_sum, F.lit(0))

    ticker = minute_bars.select(
        "symbol",
        add_seconds("open_time", MINUTE).alias("as_of"),
        F.least(*partial_aggregates(F.min, F.struct("open_time", "open")))[
            "open"
        ].alias("open"),
        F.col("close").alias("last_price"),
        F.greatest(*partial_aggregates(F.max, F.col("high"))).alias("high"),
        F.least(*partial_aggregates(F.min, F.col("low"))).alias("low"),
        rolling_sum(widen_for_sum("volume")).alias("volume"),
        rolling_sum(F.col("trades")).alias("trades"),
        "days_old",
    )
    return ticker.filter(is_today).drop("days_old")


def volume_bars(curated: DataFrame, num_bars: int = 200) -> DataFrame:
    """Build up to ``num_bars`` bars of about equal volume per symbol, without splitting trades."""
    quantity = to_units("quantity").cast("decimal(22,0)")
    with_totals = trade_slices(curated).scan(
        clean_trades(curated),
        before=running_sum(quantity, WindowFrame.BEFORE),
        overall=running_sum(quantity, WindowFrame.WHOLE),
    )
    bar_no = F.coalesce(
        integer_divide(F.col("before") * num_bars, F.col("overall")), F.lit(0)
    )
    return with_totals.groupBy("symbol", bar_no.cast("int").alias("bar_no")).agg(
        F.min("trade_time").alias("start_time"),
        F.max("trade_time").alias("end_time"),
        *(value.alias(name) for name, value in _ohlcv_aggregates().items()),
        F.count("*").alias("trades"),
    )
