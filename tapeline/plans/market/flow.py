"""Taker order flow analytics: imbalance, price impact, sweeps and markouts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.amounts import exact_sum, ratio, widen_for_sum
from tapeline.functions.times import MICROS_PER_SECOND, MINUTE, add_seconds
from tapeline.operators.slices import running_sum
from tapeline.plans.market.trades import (
    TRADE_ORDER,
    bought,
    clean_trades,
    closing_value,
    notional,
    opening_value,
    aggregate_by_period,
    period_slices,
    taker_sell_quantity,
    trade_slices,
)
from tapeline.schemas import AMOUNT


def taker_flow(curated: DataFrame, period_seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute taker buy and sell volume, imbalance and cumulative volume delta per period."""
    periods = aggregate_by_period(
        clean_trades(curated),
        period_seconds,
        "period_start",
        buy_volume=exact_sum(bought()),
        sell_volume=exact_sum(taker_sell_quantity()),
        buys=F.count(bought()),
        sells=F.count(taker_sell_quantity()),
    )
    buy_volume = widen_for_sum("buy_volume")
    sell_volume = widen_for_sum("sell_volume")
    return period_slices(curated, "period_start").scan(
        periods.withColumn(
            "imbalance", ratio(buy_volume - sell_volume, buy_volume + sell_volume)
        ),
        cumulative_delta=running_sum(widen_for_sum(buy_volume - sell_volume)),
    )


def price_impact(curated: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Regress one-minute log returns on taker volume imbalance for each symbol."""
    minute_stats = aggregate_by_period(
        clean_trades(curated),
        MINUTE,
        "minute_start",
        y=F.log(ratio(closing_value(), opening_value())),
        x=ratio(
            exact_sum(F.coalesce(bought(), -taker_sell_quantity())),
            exact_sum("quantity"),
        ),
    )
    fits = minute_stats.groupBy("symbol").agg(
        F.count("*").alias("minutes"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.when(F.min("y") < F.max("y"), F.regr_r2("y", "x")).alias("r_squared"),
        (F.min("x") < F.max("x")).alias("x_varies"),
    )
    return fits.filter((F.col("minutes") >= min_minutes) & F.col("x_varies")).drop(
        "x_varies"
    )


def taker_sweeps(curated: DataFrame) -> DataFrame:
    """Find runs of consecutive trade ids with the same time and side that span multiple prices."""
    side_keys = ["symbol", "is_buyer_maker"]
    numbered = trade_slices(curated, side_keys).scan(
        clean_trades(curated), count=running_sum(F.lit(1))
    )
    # Gaps and islands: id minus row number is constant within a run and increases at each gap.
    run_keys = [*side_keys, "trade_time", "run"]
    price_levels = (
        numbered.withColumn(
            "run", F.col("agg_trade_id").cast("decimal(20,0)") - F.col("count")
        )
        .groupBy(*run_keys, "price")
        .agg(
            F.min("agg_trade_id").alias("first_id"),
            F.max("agg_trade_id").alias("last_id"),
            exact_sum("quantity").alias("quantity"),
        )
    )
    price_move = F.max_by("price", "last_id") - F.min_by("price", "first_id")
    runs = price_levels.groupBy(*run_keys).agg(
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.count("*").alias("levels"),
        F.sum("quantity").alias("volume"),
        (F.sum(notional()) / F.sum("quantity")).alias("average_price"),
        price_move.cast(AMOUNT).alias("price_move"),
    )
    return runs.filter(F.col("levels") > 1).select(
        "symbol",
        "first_id",
        "last_id",
        "trade_time",
        F.when(F.col("is_buyer_maker"), "sell").otherwise("buy").alias("side"),
        "levels",
        "volume",
        "average_price",
        "price_move",
    )


def markouts(curated: DataFrame, horizons: Sequence[int] = (1, 10, 60)) -> DataFrame:
    """Compute daily taker markouts, marking trades to the last price ``horizons`` seconds later.

    Trades are sorted once, and each horizon is a window frame over that order. Horizons that end
    after the symbol's last trade are excluded.
    """
    slices = trade_slices(curated)
    time_window = slices.window.orderBy(F.unix_micros("trade_time"))
    latest_trade = F.max(F.struct(*TRADE_ORDER, "price"))

    def mark_at_horizon(seconds: int) -> Column:
        horizon_window = time_window.rangeBetween(
            Window.unboundedPreceding, seconds * MICROS_PER_SECOND
        )
        price = latest_trade.over(horizon_window)["price"]
        return F.struct(F.lit(seconds).alias("horizon_seconds"), price.alias("mark"))

    unbounded_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_marks = slices.look_ahead(
        clean_trades(curated),
        max(horizons),
        "price",
        marks=F.array(*map(mark_at_horizon, horizons)),
        last_traded=F.max("trade_time").over(unbounded_window),
    ).select("*", F.inline_outer("marks"))
    horizon = F.col("horizon_seconds")
    pnl = (F.col("mark") - F.col("price")).cast("double") * F.coalesce(
        bought(), -taker_sell_quantity()
    )
    return (
        with_marks.filter(add_seconds("trade_time", horizon) <= F.col("last_traded"))
        .groupBy("symbol", "date", horizon)
        .agg(
            F.count("*").alias("trades"),
            F.count_if(pnl > 0).alias("winners"),
            F.count_if(pnl < 0).alias("losers"),
            (10_000 * F.sum(pnl) / F.sum(notional())).alias("markout_bps"),
        )
    )
