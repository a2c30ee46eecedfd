"""Validate and deduplicate stored trades for downstream analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.amounts import is_valid_amount
from tapeline.functions.times import period_start, utc_date
from tapeline.operators.slices import Slices
from tapeline.schemas import AMOUNT

TRADE_ORDER = ("trade_time", "agg_trade_id")

# Deduplication keeps the earliest ingested row and breaks ties by the smallest stored values
# (price and quantity compare as strings).
_DEDUP_ORDER = (
    "ingestion_time",
    "price",
    "quantity",
    "first_trade_id",
    "last_trade_id",
    "trade_time",
    "is_buyer_maker",
)


def has_valid_amounts() -> Column:
    """Return whether a stored row's price and quantity are plain positive numbers."""
    return is_valid_amount("price") & is_valid_amount("quantity")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return valid rows, including duplicates, with price and quantity cast to decimals."""
    return _cast_amounts(df.filter(has_valid_amounts()))


def clean_trades(curated: DataFrame) -> DataFrame:
    """Return valid, deduplicated trades with decimal amounts and a UTC trade ``date``."""
    first_row = F.min(F.struct(*_DEDUP_ORDER)).alias("first")
    # Group by the id first because Spark's sort uses a prefix of the first key only.
    trades = (
        curated.filter(has_valid_amounts())
        .groupBy("agg_trade_id", "symbol")
        .agg(first_row)
    )
    flattened = trades.select("symbol", "agg_trade_id", "first.*")
    return _cast_amounts(flattened).withColumn("date", utc_date("trade_time"))


def _cast_amounts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.col(name).try_cast(AMOUNT) for name in ("price", "quantity")}
    )


def trade_slices(curated: DataFrame, keys: Sequence[str] = ("symbol",)) -> Slices:
    """Build slices partitioned by ``keys`` (symbol, or symbol and date) and sorted in trade order."""
    return Slices(curated.withColumn("date", utc_date("trade_time")), keys, TRADE_ORDER)


def period_slices(curated: DataFrame, start: str) -> Slices:
    """Build slices partitioned by symbol and ordered by the period start column ``start``."""
    return Slices(curated.withColumn(start, F.col("trade_time")), ["symbol"], [start])


def aggregate_by_period(
    trades: DataFrame, seconds: int, start: str, /, **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` per symbol and non-empty period; ``start`` names the start column."""
    grouped = trades.groupBy(period_start("trade_time", seconds).alias(start), "symbol")
    aggregated = grouped.agg(*(expr.alias(name) for name, expr in measures.items()))
    return aggregated.select("symbol", start, *measures)


def opening_value(col_name: str = "price") -> Column:
    """Return an aggregate that takes the column's value from the group's first trade."""
    return F.min_by(col_name, F.struct(*TRADE_ORDER))


def closing_value(col_name: str = "price") -> Column:
    """Return an aggregate that takes the column's value from the group's last trade."""
    return F.max_by(col_name, F.struct(*TRADE_ORDER))


def notional() -> Column:
    """Return a trade's value in its quote asset, as a double so that sums cannot overflow."""
    return F.col("price").cast("double") * F.col("quantity").cast("double")


def bought() -> Column:
    """Return the quantity for a taker buy, otherwise null."""
    return F.when(~F.col("is_buyer_maker"), F.col("quantity"))


def taker_sell_quantity() -> Column:
    """Return the quantity for a taker sell, otherwise null."""
    return F.when(F.col("is_buyer_maker"), F.col("quantity"))
