"""Forecast each symbol's trade count one hour ahead."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import HOUR, period_index
from tapeline.plans.models.fitting import (
    BacktestResult,
    weighted_sum,
    with_feature_vector,
)
from tapeline.session import reliable_checkpoint

HISTORY_HOURS = 96
_RECENT_HOURS = 6
_IRLS_ITERATIONS = 3
_FEATURES = [
    "last_hour",
    "recent",
    "by_market_now",
    "by_market_usual",
    "by_market_clock",
]


def backtest_activity(
    curated: DataFrame, train_until: datetime, test_hours: int = 24
) -> BacktestResult:
    """Train on the hours before ``train_until``, then forecast each of the next ``test_hours``.

    Each one-step-ahead forecast combines the symbol's recent hourly counts with its share of three
    exchange-wide metrics: the previous hour's count, the hourly mean, and the mean for this hour
    of day. Features use earlier counts only, so there is no look-ahead.
    """
    cutoff_hour = int(train_until.timestamp()) // HOUR
    hourly_counts = reliable_checkpoint(
        curated.groupBy("symbol", period_index("trade_time", HOUR).alias("hour")).agg(
            F.count_distinct("agg_trade_id").alias("count")
        )
    )
    examples = reliable_checkpoint(_build_features(hourly_counts))
    forecast = _fit(
        examples.filter((F.col("hour") < cutoff_hour) & (F.col("by_market_usual") > 0))
    )

    history_count = F.when(
        F.col("hour") >= cutoff_hour - HISTORY_HOURS, F.col("count")
    ).otherwise(0)
    test_df = (
        hourly_counts.filter(F.col("hour") < cutoff_hour)
        .groupBy("symbol")
        .agg((F.sum(history_count) / HISTORY_HOURS).alias("training_mean"))
        .withColumn(
            "hour",
            F.explode(
                F.sequence(F.lit(cutoff_hour), F.lit(cutoff_hour + test_hours - 1))
            ),
        )
        .join(examples, ["symbol", "hour"], "left")
        .fillna(0)
    )

    def mean_absolute_error(prediction: Column) -> Column:
        return F.avg(F.abs(prediction - F.col("actual")))

    hour_start = F.timestamp_seconds(F.col("hour").cast("long") * HOUR).alias(
        "hour_start"
    )
    return BacktestResult(
        predictions=test_df.select(
            "symbol", hour_start, "actual", forecast.alias("forecast")
        ),
        errors=test_df.agg(
            mean_absolute_error(forecast).alias("model_error"),
            mean_absolute_error(F.col("last_hour")).alias("last_hour_error"),
            mean_absolute_error(F.col("training_mean")).alias("training_mean_error"),
        ),
    )


def _build_features(hourly_counts: DataFrame) -> DataFrame:
    """Build lag features per symbol and hour, omitting hours with no current or lagged counts."""
    lag, count = F.col("age"), F.col("count")

    def explode_lags(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_HOURS)))
        )
        return exploded.withColumn("hour", F.col("hour") + lag)

    def sum_counts(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    hourly_mean = F.avg(F.when(lag > 0, count))
    hour_of_day_mean = F.avg(F.when((lag > 0) & (lag % 24 == 0), count))
    market_features = (
        explode_lags(hourly_counts.groupBy("hour").agg(F.sum(count).alias("count")))
        .groupBy("hour")
        .agg(
            sum_counts(lag > 0).alias("market_history"),
            sum_counts(lag == 1).alias("market_now"),
            hourly_mean.alias("market_usual"),
            F.coalesce(hour_of_day_mean, hourly_mean).alias("market_clock"),
        )
    )
    symbol_features = (
        explode_lags(hourly_counts)
        .groupBy("symbol", "hour")
        .agg(
            sum_counts(lag == 0).alias("actual"),
            sum_counts(lag == 1).alias("last_hour"),
            (sum_counts(lag.between(1, _RECENT_HOURS)) / _RECENT_HOURS).alias("recent"),
            sum_counts(lag > 0).alias("history"),
        )
    )
    market_share = F.try_divide("history", "market_history")
    share_features = {
        f"by_{name}": market_share * F.col(name) for name in market_features.columns[2:]
    }
    features = symbol_features.join(market_features, "hour").withColumns(share_features)
    return features.select("symbol", "hour", "actual", *_FEATURES)


def _fit(train_df: DataFrame) -> Column:
    """Minimise absolute error using iteratively reweighted least squares (IRLS)."""
    forecast = (F.col("last_hour") + F.col("by_market_usual")) / 2
    if train_df.filter(F.col("actual") > 0).select("actual").distinct().count() < 2:
        return forecast
    regression = LinearRegression(
        labelCol="actual",
        weightCol="weight",
        fitIntercept=False,
        regParam=1e-3,
        solver="normal",
    )
    for _ in range(_IRLS_ITERATIONS):
        weight = 1 / F.greatest(F.abs(forecast - F.col("actual")), F.lit(1.0))
        weighted_df = train_df.withColumn("weight", weight)
        model = regression.fit(with_feature_vector(weighted_df, _FEATURES))
        forecast = F.greatest(weighted_sum(_FEATURES, model.coefficients), F.lit(0.0))
    return forecast
