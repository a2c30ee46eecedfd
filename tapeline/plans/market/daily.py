"""Market metrics per symbol and UTC day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.amounts import (
    exact_sum,
    floor_quotient,
    ratio,
    widen_for_sum,
    to_units,
)
from tapeline.functions.columns import integer_divide
from tapeline.functions.times import DAY, MICROS_PER_SECOND, MINUTE, utc_date
from tapeline.operators.lookups import prepare_for_skew_join
from tapeline.operators.slices import previous, running_sum
from tapeline.plans.market.trades import (
    clean_trades,
    closing_value,
    notional,
    opening_value,
    aggregate_by_period,
    trade_slices,
)

SYMBOL_DAY_KEY = ["symbol", "date"]


def daily_summary(curated: DataFrame) -> DataFrame:
    """Compute each symbol's daily open, close, VWAP, TWAP and rank by relative price change.

    TWAP weights each price by the time until the next trade, or until midnight for the last one.
    """
    trades = clean_trades(curated).withColumn("micros", F.unix_micros("trade_time"))
    lagged = trade_slices(curated, SYMBOL_DAY_KEY).scan(
        trades, held=previous(F.col("price").cast("double")), since=previous("micros")
    )
    daily_stats = lagged.groupBy(*SYMBOL_DAY_KEY).agg(
        opening_value().alias("open"),
        closing_value().alias("close"),
        F.count("*").alias("trades"),
        exact_sum("quantity").alias("volume"),
        F.sum(notional()).alias("turnover"),
        F.sum(F.col("held") * (F.col("micros") - F.col("since"))).alias("until_close"),
        F.min("micros").alias("opened"),
        F.max("micros").alias("closed"),
    )
    day_end_micros = (F.unix_date("date").cast("long") + 1) * (DAY * MICROS_PER_SECOND)
    weighted_close = F.col("close").cast("double") * (day_end_micros - F.col("closed"))
    twap = (F.coalesce("until_close", F.lit(0)) + weighted_close) / (
        day_end_micros - F.col("opened")
    )
    # Round half up with integer arithmetic, since decimal division would round twice.
    scaled_ratio = floor_quotient(
        to_units("close") * 2_000_000 + to_units("open"), to_units("open") * 2
    )
    change_ratio = (scaled_ratio.cast("decimal(25,0)") / 1_000_000).cast(
        "decimal(38,6)"
    )
    summary = daily_stats.select(
        *SYMBOL_DAY_KEY,
        "open",
        "close",
        "trades",
        "volume",
        (F.col("turnover") / F.col("volume")).alias("vwap"),
        twap.alias("twap"),
        change_ratio.alias("change_ratio"),
    )
    rank_window = Window.partitionBy("date").orderBy(F.desc("change_ratio"))
    return summary.withColumn("mover_rank", F.rank().over(rank_window))


def running_vwap(curated: DataFrame) -> DataFrame:
    """Compute the day's cumulative volume and VWAP up to and including each trade."""
    with_totals = trade_slices(curated, SYMBOL_DAY_KEY).scan(
        clean_trades(curated),
        day_volume=running_sum(widen_for_sum("quantity")),
        day_turnover=running_sum(notional()),
    )
    vwap = (F.col("day_turnover") / F.col("day_volume")).alias("vwap")
    return with_totals.select(
        "symbol", "agg_trade_id", "trade_time", "price", "day_volume", vwap
    )


def volume_profile(curated: DataFrame, num_bins: int = 20) -> DataFrame:
    """Sum each day's volume in equal-width price bins and flag the highest-volume bin."""
    trades = clean_trades(curated)
    price_levels = trades.groupBy(*SYMBOL_DAY_KEY, "price").agg(
        exact_sum("quantity").alias("volume")
    )
    price_ranges = trades.groupBy(*SYMBOL_DAY_KEY).agg(
        F.min("price").alias("floor"), (F.max("price") - F.min("price")).alias("height")
    )
    raw_bin = integer_divide(
        (F.col("price") - F.col("floor")) * num_bins, F.col("height")
    )
    bin_no = F.when(
        F.col("height") > 0, F.least(raw_bin, F.lit(num_bins - 1))
    ).otherwise(0)
    # An inner join would add a null filter to one side and prevent shuffle reuse.
    profile = (
        price_levels.join(prepare_for_skew_join(price_ranges), SYMBOL_DAY_KEY, "left")
        .groupBy(*SYMBOL_DAY_KEY, bin_no.cast("int").alias("bin"))
        .agg(
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.sum("volume").alias("volume"),
        )
    )
    day_window = Window.partitionBy(*SYMBOL_DAY_KEY)
    return profile.withColumns(
        {
            "volume_share": ratio("volume", F.sum("volume").over(day_window)),
            "is_peak": F.row_number().over(day_window.orderBy(F.desc("volume"), "bin"))
            == 1,
        }
    )


def largest_trades(curated: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` trades per symbol and day by exact notional value.

    Spark applies the limit in every task before the shuffle, so even a busy day shuffles few rows.
    """
    trades = clean_trades(curated)
    exact_notional = F.col("price") * F.col("quantity")
    rank_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy(
        exact_notional.desc(), "agg_trade_id"
    )
    top_trades = trades.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    turnover = trades.groupBy(*SYMBOL_DAY_KEY).agg(F.sum(notional()).alias("turnover"))
    return top_trades.join(turnover, SYMBOL_DAY_KEY).select(
        *SYMBOL_DAY_KEY,
        "place",
        "agg_trade_id",
        "trade_time",
        "price",
        "quantity",
        "is_buyer_maker",
        exact_notional.cast("double").alias("notional"),
        (notional() / F.col("turnover")).alias("turnover_share"),
    )


def realized_volatility(
    curated: DataFrame, period_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute daily realized volatility from close-to-close log returns of traded periods."""
    closes = aggregate_by_period(
        clean_trades(curated), period_seconds, "start", close=closing_value()
    )
    day_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("start")
    log_return = F.col("move")
    return (
        closes.withColumn("date", utc_date("start"))
        .withColumn("move", F.log(ratio("close", F.lag("close").over(day_window))))
        .filter(log_return.isNotNull())
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.count("*").alias("returns"),
            F.sqrt(F.sum(log_return**2)).alias("volatility"),
            F.sqrt(F.sum(F.least(log_return, F.lit(0.0)) ** 2)).alias(
                "downside_volatility"
            ),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )
