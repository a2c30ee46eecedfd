"""Path-dependent price analyses over each symbol's full trade history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.amounts import from_units, ratio, to_units
from tapeline.functions.columns import integer_divide
from tapeline.operators.lookups import prepare_for_skew_join
from tapeline.operators.moves import find_moves
from tapeline.operators.slices import previous, running_max, running_sum
from tapeline.plans.market.trades import TRADE_ORDER, clean_trades, trade_slices
from tapeline.session import reliable_checkpoint


def flag_price_spikes(
    curated: DataFrame, lookback: int = 11, percent: int = 5
) -> DataFrame:
    """Return trades more than ``percent`` from the median price of the prior ``lookback`` trades."""
    slices = trade_slices(curated)
    prior_prices = F.collect_list("price").over(
        slices.window.rowsBetween(-lookback, -1)
    )
    trades = clean_trades(curated).select(
        "symbol", "agg_trade_id", "trade_time", "price"
    )
    median = F.col("median_price")
    return (
        slices.look_back(trades, lookback, before=prior_prices)
        .filter(F.size("before") == lookback)
        .withColumn("median_price", F.get(F.sort_array("before"), lookback // 2))
        .filter(F.abs(F.col("price") - median) * 100 > median * percent)
        .select(*trades.columns, median, ratio("price", median).alias("ratio"))
    )


def compute_max_drawdown(curated: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery times."""
    slices = trade_slices(curated)
    with_peak = slices.scan(clean_trades(curated), peak=running_max("price"))
    order_key = F.struct(*TRADE_ORDER)
    at_peak = F.col("price") == F.col("peak")
    # Only the trades at a running peak and the lowest trade below each peak are needed.
    extrema = reliable_checkpoint(
        with_peak.groupBy(
            "symbol", "peak", F.when(at_peak, F.col("agg_trade_id")).alias("visit")
        )
        .agg(F.min(F.struct("price", *TRADE_ORDER)).alias("lowest"))
        .select("symbol", "peak", "lowest.*")
    )
    deepest_trough = F.min_by(
        F.struct("peak", "price", order_key.alias("place")),
        F.struct(*_fraction_sort_keys("price", "peak"), order_key),
    )
    troughs = (
        extrema.filter(~at_peak).groupBy("symbol").agg(deepest_trough.alias("trough"))
    )
    peak_time = F.when(F.col("peak") == F.col("trough.peak"), F.col("trade_time"))
    recovery_time = F.when(order_key > F.col("trough.place"), F.col("trade_time"))
    return (
        extrema.filter(at_peak)
        .join(prepare_for_skew_join(troughs), "symbol")
        .groupBy("symbol", "trough")
        .agg(
            F.min(peak_time).alias("peak_time"),
            F.min(recovery_time).alias("recovered_time"),
        )
        .select(
            "symbol",
            F.col("trough.peak").alias("peak_price"),
            "peak_time",
            F.col("trough.price").alias("trough_price"),
            F.col("trough.place.trade_time").alias("trough_time"),
            ratio(F.col("trough.peak") - F.col("trough.price"), "trough.peak").alias(
                "drawdown"
            ),
            "recovered_time",
        )
    )


def _fraction_sort_keys(numerator: str, denominator: str) -> list[Column]:
    """Return 36 decimal places as two longs, enough to sort ratios of 18-digit values exactly."""
    scale = 10**18
    leading = to_units(numerator) * scale
    trailing = leading % to_units(denominator) * scale
    return [
        integer_divide(leading, to_units(denominator)),
        integer_divide(trailing, to_units(denominator)),
    ]


def price_move_events(curated: DataFrame, percent: int = 1) -> DataFrame:
    """Emit each symbol's first trade and each move of at least ``percent`` from the last event."""
    slices = trade_slices(curated)
    price_units = to_units("price").cast("long").alias("level")
    trades = clean_trades(curated).select("symbol", *TRADE_ORDER, price_units)
    events = slices.scan(
        reliable_checkpoint(find_moves(trades, slices, "level", percent)),
        count=running_sum(F.lit(1)),
        level_before=previous("level"),
        row_before=previous("row_no"),
    )
    direction = F.coalesce(F.signum(F.col("level") - F.col("level_before")), F.lit(0))
    return events.select(
        "symbol",
        (F.col("count") - 1).alias("event_no"),
        "agg_trade_id",
        "trade_time",
        from_units("level").alias("price"),
        direction.cast("int").alias("direction"),
        (F.col("row_no") - F.coalesce("row_before", F.lit(0))).alias("trades"),
    )
