"""Detect episodes in which a symbol deviates from its own trading baseline.

Each period's metrics are compared with quantiles over all of the symbol's periods. Unlike means and
standard deviations, quantiles are robust to the anomalies themselves. The fewer periods a symbol
has, the more its baseline is shrunk towards the market's, so every symbol can be scored.

``pump``
    High volume, mostly taker buys, with a price rise several times the typical move.
``wash_trading``
    High volume in matching buy and sell sizes, with little price change.
``broken_feed``
    Far more rows than usual are invalid, duplicated or have an implausible ingestion delay.
``silent_feed``
    No valid, on-time trade arrives for many times the symbol's typical gap. May still be ongoing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import MINUTE, period_index
from tapeline.operators.intervals import merge_intervals
from tapeline.operators.lookups import prepare_for_skew_join
from tapeline.operators.slices import Slices, previous
from tapeline.plans.market.trades import TRADE_ORDER, clean_trades
from tapeline.session import reliable_checkpoint

# Shrinkage weight of the market baseline, as an equivalent number of a symbol's own periods.
MARKET_WEIGHT = 4
MIN_TRADES = 6
HIGH_VOLUME_THRESHOLD = 2.0
PUMP_MOVE, PUMP_BUY_SHARE = 3.0, 0.7
WASH_MOVE, WASH_MIRRORED_SHARE = 1.0, 0.6
FAULT_EXCESS, FAULT_SHARE = 6.0, 0.3
SILENCE_THRESHOLD = 12.0
PLAUSIBLE_DELAY_MS = (-1_000, 60_000)

# For a normal distribution, the interquartile range and the 90th percentile of the absolute value
# are these multiples of the standard deviation.
_QUARTILE_RANGE, _NINTH_DECILE = 1.349, 1.645


def detect_anomalous_episodes(
    curated: DataFrame, period_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Merge consecutive anomalous periods into episodes. ``score`` is the peak robust z-score.

    For ``silent_feed``, it is the gap length as a multiple of the symbol's typical gap.
    """
    periods = reliable_checkpoint(_compute_period_metrics(curated, period_seconds))
    scores = F.explode(_anomaly_scores()).alias("kind", "score")
    flagged = reliable_checkpoint(
        periods.join(prepare_for_skew_join(_compute_baselines(periods)), "symbol")
        .select("*", scores)
        .filter(F.isnotnull("score"))
        .withColumns({"low": F.col("period"), "high": F.col("period")})
    )
    sum_cols = [
        "row_count",
        "faulty_rows",
        "trades",
        "volume",
        "bought",
        "mirrored",
        "move",
    ]
    episodes = merge_intervals(
        flagged,
        ["symbol", "kind"],
        1,
        {"score": F.max, **dict.fromkeys(sum_cols, F.sum)},
    )
    silences = _find_silences(periods).withColumns(dict.fromkeys(sum_cols, F.lit(0)))
    return episodes.unionByName(silences).select(
        "symbol",
        "kind",
        F.timestamp_seconds(F.col("low") * period_seconds).alias("start_time"),
        F.timestamp_seconds((F.col("high") + 1) * period_seconds).alias("end_time"),
        "score",
        "trades",
        "volume",
        F.expm1("move").alias("price_change"),
        F.try_divide("bought", "volume").alias("buy_share"),
        F.try_divide("mirrored", "volume").alias("mirrored_share"),
        F.try_divide("faulty_rows", "row_count").alias("faulty_share"),
    )


def _compute_period_metrics(curated: DataFrame, period_seconds: int) -> DataFrame:
    period = period_index("trade_time", period_seconds).alias("period")
    delay_ms = F.unix_millis("ingestion_time") - F.unix_millis("trade_time")
    tick = F.struct(*TRADE_ORDER, "price")
    size_metrics = (
        clean_trades(curated)
        .groupBy("symbol", period, F.col("quantity").cast("double").alias("size"))
        .agg(
            F.count_if(~F.col("is_buyer_maker")).alias("buys"),
            F.count_if("is_buyer_maker").alias("sells"),
            F.count_if(delay_ms.between(*PLAUSIBLE_DELAY_MS)).alias("sound"),
            F.min(tick).alias("first"),
            F.max(tick).alias("last"),
        )
    )
    size = F.col("size")
    buys = F.col("buys")
    sells = F.col("sells")
    trade_metrics = size_metrics.groupBy("symbol", "period").agg(
        F.sum(buys + sells).alias("trades"),
        F.sum("sound").alias("sound"),
        F.sum(size * (buys + sells)).alias("volume"),
        F.sum(size * buys).alias("bought"),
        F.sum(size * 2 * F.least(buys, sells)).alias("mirrored"),
        (F.log(F.max("last")["price"]) - F.log(F.min("first")["price"])).alias("move"),
    )
    return (
        curated.groupBy("symbol", period)
        .agg(F.count("*").alias("row_count"))
        .join(trade_metrics, ["symbol", "period"], "left")
        .fillna(0)
        .withColumn("faulty_rows", F.col("row_count") - F.col("sound"))
    )


def _compute_baselines(periods: DataFrame) -> DataFrame:
    """Estimate baseline volume, price move and fault rate per symbol, with floors for flat markets."""
    quartiles = F.percentile_approx(F.log("volume"), [0.25, 0.5, 0.75])
    p90_abs_move = F.percentile_approx(F.when(F.col("trades") > 1, F.abs("move")), 0.9)
    robust_std = (quartiles[2] - quartiles[0]) / _QUARTILE_RANGE
    metrics = {
        "usual_log_volume": quartiles[1],
        "log_volume_spread": F.greatest(robust_std, F.lit(0.25)),
        "usual_move": F.greatest(p90_abs_move / _NINTH_DECILE, F.lit(0.0005)),
        # Average the per-period rates so that one burst of faulty rows cannot dominate the baseline.
        "fault_rate": F.avg(F.col("faulty_rows") / F.col("row_count")) * 0.998 + 0.001,
    }
    return _aggregate_with_shrinkage(periods, metrics)


def _aggregate_with_shrinkage(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Compute aggregates for each symbol, and shrink them towards the median of all symbols."""
    aggregates = (expr.alias(name) for name, expr in metrics.items())
    per_symbol = reliable_checkpoint(
        df.groupBy("symbol").agg(F.count("*").alias("n"), *aggregates)
    )
    medians = per_symbol.agg(
        *(F.percentile_approx(name, 0.5).alias(name) for name in metrics)
    ).first()
    weight = F.col("n") / (F.col("n") + MARKET_WEIGHT)
    shrunk = {
        name: weight * F.col(name) + (1 - weight) * (medians[name] or 0)
        for name in metrics
    }
    return per_symbol.withColumns(shrunk).drop("n")


def _find_silences(periods: DataFrame) -> DataFrame:
    """Find unusually long gaps between a symbol's periods with valid, on-time trades.

    Includes the trailing gap, which runs through the latest such period of any symbol.
    """
    active_periods = periods.filter(F.col("sound") > 0).select("symbol", "period")
    lagged = Slices(active_periods, ["symbol"], ["period"]).scan(
        active_periods, before=previous("period")
    )
    gap_length = F.col("period") - F.col("before")
    p75_log_gap = F.percentile_approx(F.log(gap_length), 0.75)
    last_active = active_periods.groupBy("symbol").agg(F.max("period").alias("before"))
    end_period = (active_periods.agg(F.max("period")).first()[0] or 0) + 1
    gaps = reliable_checkpoint(
        lagged.unionByName(last_active.withColumn("period", F.lit(end_period))).dropna()
    )
    baselines = _aggregate_with_shrinkage(gaps, {"log_pause": p75_log_gap})
    return (
        gaps.join(baselines, "symbol")
        .select(
            "symbol",
            F.lit("silent_feed").alias("kind"),
            (F.col("before") + 1).alias("low"),
            (F.col("period") - 1).alias("high"),
            (gap_length / F.exp("log_pause")).alias("score"),
        )
        .filter(F.col("score") >= SILENCE_THRESHOLD)
    )


def _anomaly_scores() -> Column:
    """Map each anomaly type to the period's score, or to null if its thresholds are not met."""
    volume = F.col("volume")
    row_count = F.col("row_count")
    fault_rate = F.col("fault_rate")
    volume_z = (F.log(volume) - F.col("usual_log_volume")) / F.col("log_volume_spread")
    move_z = F.col("move") / F.col("usual_move")
    fault_z = (F.col("faulty_rows") - row_count * fault_rate) / F.sqrt(
        row_count * fault_rate * (1 - fault_rate)
    )

    is_high_volume = (volume_z >= HIGH_VOLUME_THRESHOLD) & (
        F.col("trades") >= MIN_TRADES
    )
    is_pump = (
        is_high_volume
        & (move_z >= PUMP_MOVE)
        & (F.col("bought") >= PUMP_BUY_SHARE * volume)
    )
    is_wash = (
        is_high_volume
        & (F.abs(move_z) <= WASH_MOVE)
        & (F.col("mirrored") >= WASH_MIRRORED_SHARE * volume)
    )
    is_broken_feed = (fault_z >= FAULT_EXCESS) & (
        F.col("faulty_rows") >= F.greatest(FAULT_SHARE * row_count, F.lit(MIN_TRADES))
    )
    return F.map_from_arrays(
        F.lit(["pump", "wash_trading", "broken_feed"]),
        F.array(
            F.when(is_pump, move_z),
            F.when(is_wash, volume_z),
            F.when(is_broken_feed, fault_z),
        ),
    )
