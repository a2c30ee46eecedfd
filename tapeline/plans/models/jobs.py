"""Jobs that train and apply models on the ``raw_trades`` table of a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans.models.activity import backtest_activity
from tapeline.plans.models.anomalies import detect_anomalous_episodes
from tapeline.plans.models.regimes import cluster_market_regimes
from tapeline.plans.models.taker_side import backtest_taker_side
from tapeline.session import new_workspace_path
from tapeline.sources.tables import read_table

TRAIN_UNTIL = datetime(2024, 12, 31, tzinfo=UTC)


def next_taker_side_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Predict the probability that each held-out trade is a taker sell, and report the log loss."""
    backtest = backtest_taker_side(
        read_table(spark, data_dir, "raw_trades"), train_until
    )
    backtest.report(f"{work_dir or new_workspace_path(spark, 'taker_side')}/errors")
    return backtest.predictions


def hourly_activity_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Forecast hour-ahead trade counts per symbol for a day; report MAE against two baselines."""
    backtest = backtest_activity(read_table(spark, data_dir, "raw_trades"), train_until)
    backtest.report(f"{work_dir or new_workspace_path(spark, 'activity')}/errors")
    return backtest.predictions


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the markets' trading hours into four regimes by activity, price range and buy share."""
    markets = read_table(spark, data_dir, "markets")
    return cluster_market_regimes(read_table(spark, data_dir, "raw_trades"), markets)


def unusual_trading_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of suspected pumping, wash trading or feed failure."""
    return detect_anomalous_episodes(read_table(spark, data_dir, "raw_trades"))
