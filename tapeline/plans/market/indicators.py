"""Indicators over each symbol's whole series of minute closes; untraded minutes are skipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.amounts import floor_quotient, to_units
from tapeline.functions.times import MINUTE
from tapeline.operators.slices import previous, running_sum
from tapeline.operators.smoothing import with_decayed_sums
from tapeline.plans.market.trades import (
    clean_trades,
    closing_value,
    aggregate_by_period,
    period_slices,
)

BAND_MINUTES = 20
EMA_SPANS = (12, 26)
RSI_SPAN = 14


def _minute_closes(curated: DataFrame) -> DataFrame:
    return aggregate_by_period(
        clean_trades(curated), MINUTE, "minute_start", close=closing_value()
    )


def moving_average_bands(curated: DataFrame) -> DataFrame:
    """Compute Bollinger Bands (20 closes, two standard deviations) and each close's position."""
    slices = period_slices(curated, "minute_start")
    rolling_window = slices.window.rowsBetween(1 - BAND_MINUTES, 0)
    price = F.col("level")
    rolling_stats = slices.look_back(
        _minute_closes(curated).withColumn("level", F.col("close").cast("double")),
        BAND_MINUTES - 1,
        average=F.avg(price).over(rolling_window),
        width=2 * F.stddev_pop(price).over(rolling_window),
        closes=F.collect_list("close").over(rolling_window),
    ).filter(F.size("closes") == BAND_MINUTES)

    average, width = F.col("average"), F.col("width")
    margin = F.abs(price - average) - width
    # Use exact integer arithmetic near a band, where floating-point error could change the result.
    direction = (
        F.when(
            F.abs(margin) <= 1e-9 * (average + width),
            _band_breakout_direction("close", "closes"),
        )
        .when(margin > 0, F.signum(price - average))
        .otherwise(0)
    )
    return rolling_stats.select(
        "symbol",
        "minute_start",
        "close",
        average,
        (average + width).alias("upper_band"),
        (average - width).alias("lower_band"),
        F.when(direction > 0, "above")
        .when(direction < 0, "below")
        .otherwise("inside")
        .alias("position"),
    )


def _band_breakout_direction(close: str, closes: str) -> Column:
    """Return 1 if ``close`` is above the upper band, -1 if below the lower band, otherwise 0.

    The bands are two standard deviations from the mean of the 20 ``closes``. With S the sum of the
    differences between ``close`` and each of them, and Q the sum of squared differences, a breakout
    means S^2 > 16 Q. Both sides can exceed 38 digits, so the test uses q and r in |S| = 4 q + r.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    diffs = F.transform(closes, lambda x: to_units(F.col(close) - x))
    sum_diffs = F.aggregate(diffs, zero, lambda acc, x: acc + x)
    sum_squares = F.aggregate(diffs, zero, lambda acc, x: acc + x * x)
    q = floor_quotient(F.abs(sum_diffs), 4)
    r = F.abs(sum_diffs) % 4
    is_breakout = sum_squares - q * q < floor_quotient(q * r * 8 + r * r + 15, 16)
    return F.when(is_breakout, F.signum(sum_diffs)).otherwise(0)


def ema_and_rsi(curated: DataFrame) -> DataFrame:
    """Compute exponential moving averages, seeded with the first close, and the RSI."""
    price = F.col("close").cast("double")
    series = period_slices(curated, "minute_start").scan(
        _minute_closes(curated), count=running_sum(F.lit(1)), before=previous("close")
    )
    change = F.coalesce((F.col("close") - F.col("before")).cast("double"), F.lit(0.0))

    terms = {}
    for span in EMA_SPANS:
        alpha = 2 / (span + 1)
        term = F.when(F.col("step") == 0, price).otherwise(price * alpha)
        terms[f"ema_{span}"] = (term, 1 - alpha)
    ema_columns = list(terms)
    for name, delta in (("gain", change), ("loss", -change)):
        terms[name] = (F.greatest(delta, F.lit(0.0)) / RSI_SPAN, 1 - 1 / RSI_SPAN)

    numbered = series.withColumn("step", F.col("count") - 1)
    smoothed = with_decayed_sums(numbered, ["symbol"], "step", terms)
    rsi = 100 * F.try_divide("gain", F.col("gain") + F.col("loss"))
    return smoothed.select(
        "symbol", "minute_start", "close", *ema_columns, rsi.alias(f"rsi_{RSI_SPAN}")
    )
