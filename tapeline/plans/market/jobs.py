"""Market analytics over the ``raw_trades`` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans.market import (
    candles,
    comovement,
    daily,
    flow,
    indicators,
    paths,
    rates,
    sketches,
)
from tapeline.session import new_workspace_path
from tapeline.sources.folder import ParquetFolder
from tapeline.sources.tables import read_table


def ohlcv_candles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the candle table for charts at four resolutions, overwriting any previous output."""
    work_dir = work_dir or new_workspace_path(spark, "candles")
    ohlcv = candles.candles(read_table(spark, data_dir, "raw_trades"))
    table = ParquetFolder(
        spark,
        f"{work_dir}/candles",
        ohlcv.schema,
        ["interval_seconds"],
        ["symbol", "open_time"],
    )
    table.replace_all(ohlcv)
    return table.read().select(*ohlcv.columns)


def candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled minute series for each symbol and trading day."""
    return candles.gap_filled_minute_candles(read_table(spark, data_dir, "raw_trades"))


def rolling_24h_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each symbol's 24-hour ticker as of the end of every traded minute."""
    return candles.rolling_day_ticker(read_table(spark, data_dir, "raw_trades"))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's trades into up to 200 bars of about equal volume."""
    return candles.volume_bars(read_table(spark, data_dir, "raw_trades"))


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's daily open, close, VWAP, TWAP and rank by relative price change."""
    return daily.daily_summary(read_table(spark, data_dir, "raw_trades"))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the running intraday VWAP to every trade as an execution benchmark."""
    return daily.running_vwap(read_table(spark, data_dir, "raw_trades"))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's volume by price bin and flag the highest-volume bin."""
    return daily.volume_profile(read_table(spark, data_dir, "raw_trades"))


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten trades by notional per symbol and day, with their share of turnover."""
    return daily.largest_trades(read_table(spark, data_dir, "raw_trades"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily volatility from five-minute returns."""
    return daily.realized_volatility(read_table(spark, data_dir, "raw_trades"))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-minute Bollinger Bands and flag the closes outside them."""
    return indicators.moving_average_bands(read_table(spark, data_dir, "raw_trades"))


def ema_rsi_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the relative strength index of the minute closes."""
    return indicators.ema_and_rsi(read_table(spark, data_dir, "raw_trades"))


def taker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker buy and sell volume per five-minute period, with the cumulative delta."""
    return flow.taker_flow(read_table(spark, data_dir, "raw_trades"))


def taker_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the taker orders that swept several price levels."""
    return flow.taker_sweeps(read_table(spark, data_dir, "raw_trades"))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker markouts at horizons of 1, 10 and 60 seconds."""
    return flow.markouts(read_table(spark, data_dir, "raw_trades"))


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the one-minute price impact of taker volume imbalance for each symbol."""
    return flow.price_impact(read_table(spark, data_dir, "raw_trades"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades that deviate more than 5% from the recent median as likely bad ticks."""
    return paths.flag_price_spikes(read_table(spark, data_dir, "raw_trades"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's maximum drawdown and when it recovered."""
    return paths.compute_max_drawdown(read_table(spark, data_dir, "raw_trades"))


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event each time the price moves 1% from the previous event's price."""
    return paths.price_move_events(read_table(spark, data_dir, "raw_trades"))


def turnover_in_home_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert turnover to the home asset to compare markets with different quote assets."""
    markets = read_table(spark, data_dir, "markets")
    return rates.compute_home_turnover(
        read_table(spark, data_dir, "raw_trades"), markets
    )


def triangular_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross-market trades with their implied prices, to find arbitrage or stale data."""
    markets = read_table(spark, data_dir, "markets")
    return rates.compute_triangular_gaps(
        read_table(spark, data_dir, "raw_trades"), markets
    )


def asset_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily price in the home asset via the shortest conversion path."""
    markets = read_table(spark, data_dir, "markets")
    return rates.find_conversion_routes(
        read_table(spark, data_dir, "raw_trades"), markets
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the hourly returns of each pair of symbols."""
    return comovement.return_correlations(read_table(spark, data_dir, "raw_trades"))


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated symbols to identify markets with shared risk exposure."""
    return comovement.group_correlated_symbols(
        read_table(spark, data_dir, "raw_trades")
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per symbol, by day and over all history."""
    return sketches.estimate_trade_size_quantiles(
        read_table(spark, data_dir, "raw_trades")
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trades without deduplicating the table."""
    return sketches.distinct_trades(read_table(spark, data_dir, "raw_trades"))


def approx_common_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent trade sizes, which suggest standard lots or trading bots."""
    return sketches.find_common_trade_sizes(read_table(spark, data_dir, "raw_trades"))
