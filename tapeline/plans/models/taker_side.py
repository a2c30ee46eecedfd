"""Predict from a symbol's recent order flow whether its next trade is a taker sell."""

from datetime import datetime

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.plans.market.trades import TRADE_ORDER, clean_trades, trade_slices
from tapeline.plans.models.fitting import (
    BacktestResult,
    weighted_sum,
    with_feature_vector,
)
from tapeline.session import reliable_checkpoint

LOOKBACK = 8
_SIDE_FEATURES = [f"side_{lag}" for lag in range(1, LOOKBACK + 1)]
# Clip the log-odds to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 12.0


def backtest_taker_side(curated: DataFrame, train_until: datetime) -> BacktestResult:
    """Fit a logistic regression on the trades before ``train_until`` and score the rest.

    The features are the taker sides of the symbol's previous trades: 1 for a sell, -1 for a buy and
    0 if missing. All symbols share one model, so it also covers symbols not seen in training.
    """
    slices = trade_slices(curated)
    side = F.when(F.col("is_buyer_maker"), 1).otherwise(-1).cast("byte")
    lag_features = {
        name: F.lag(side, lag, 0).over(slices.window)
        for lag, name in enumerate(_SIDE_FEATURES, 1)
    }
    trades = clean_trades(curated).select("symbol", *TRADE_ORDER, "is_buyer_maker")
    examples = slices.look_back(trades, LOOKBACK, **lag_features).withColumn(
        "training", F.col("trade_time") < train_until
    )
    # Pre-aggregate to about a thousand patterns, so training and evaluation need not rescan trades.
    pattern_counts = reliable_checkpoint(
        examples.groupBy("training", *_SIDE_FEATURES).agg(
            F.count("*").alias("trades"), F.count_if("is_buyer_maker").alias("sales")
        )
    )
    train_df = pattern_counts.filter("training")
    test_df = pattern_counts.filter(~F.col("training"))
    probability = _fit(train_df)
    baseline_sell_rate = train_df.agg(F.sum("sales") / F.sum("trades")).scalar()
    return BacktestResult(
        predictions=examples.filter(~F.col("training")).select(
            "symbol", "agg_trade_id", "is_buyer_maker", probability.alias("probability")
        ),
        errors=test_df.withColumn("usual_share", baseline_sell_rate).agg(
            F.sum("trades").alias("scored_trades"),
            _log_loss(probability).alias("model_log_loss"),
            _log_loss(F.col("usual_share")).alias("baseline_log_loss"),
        ),
    )


def _fit(pattern_counts: DataFrame) -> Column:
    if pattern_counts.isEmpty():
        return F.lit(0.5)
    # Additive smoothing keeps the coefficients finite when trading is one-sided.
    sell_rate = (F.col("sales") + 0.01) / (F.col("trades") + 0.02)
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="trades", regParam=1e-3, tol=1e-3
    ).fit(
        with_feature_vector(
            pattern_counts.withColumn("label", sell_rate), _SIDE_FEATURES
        )
    )
    log_odds = weighted_sum(_SIDE_FEATURES, model.coefficients) + model.intercept
    clipped_log_odds = F.greatest(
        F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    return 1 / (1 + F.exp(-clipped_log_odds))


def _log_loss(probability: Column) -> Column:
    buys = F.col("trades") - F.col("sales")
    log_likelihood = F.col("sales") * F.log(probability) + buys * F.log(1 - probability)
    return -F.sum(log_likelihood) / F.sum("trades")
