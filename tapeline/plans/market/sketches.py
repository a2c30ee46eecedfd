"""Single-pass approximate aggregates that shuffle a fixed-size sketch per group instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.amounts import from_units, to_units
from tapeline.functions.times import utc_date
from tapeline.plans.market.trades import filter_valid_rows

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketch sizes for a rank error of about 0.07%, a distinct count error of about 0.4% and a
# frequency error below 0.1% of the rows.
_KLL_K = 4_096
_HLL_LG_CONFIG_K = 16
_MAX_ITEMS_TRACKED = 3_000


def estimate_trade_size_quantiles(curated: DataFrame) -> DataFrame:
    """Estimate quantity quantiles per symbol and ``period`` (each day, plus ``all``).

    Quantities are sketched as integer units, so every estimate is an actual traded quantity.
    """
    daily_sketches = (
        filter_valid_rows(curated)
        .groupBy("symbol", utc_date("trade_time").alias("date"))
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint(to_units("quantity").cast("long"), _KLL_K).alias(
                "sketch"
            ),
            F.max("quantity").alias("largest"),
        )
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_K)
    estimates = [
        from_units(F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(rank))).alias(
            name
        )
        for name, rank in QUANTILES.items()
    ]
    return (
        daily_sketches.withColumn(
            "period", F.explode(F.array(F.col("date").cast("string"), F.lit("all")))
        )
        .groupBy("symbol", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *estimates,
            F.max("largest").alias("largest"),
        )
    )


def distinct_trades(curated: DataFrame) -> DataFrame:
    """Estimate distinct trade counts by symbol and date, by symbol, by date, and overall."""
    trade_hash = F.xxhash64("symbol", "agg_trade_id")
    daily_sketches = curated.groupBy(
        "symbol", utc_date("trade_time").alias("date")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(trade_hash, _HLL_LG_CONFIG_K).alias("sketch"),
    )
    grouping_levels = F.lit(["symbol_date", "symbol", "date", "all"])
    totals = daily_sketches.cube("symbol", "date").agg(
        grouping_levels[F.grouping_id().cast("int")].alias("level"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trades"),
    )
    return totals.select("level", "symbol", "date", "row_count", "trades")


def find_common_trade_sizes(curated: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find the quantities estimated to make up at least ``min_share`` of a symbol's valid rows."""
    top_k = F.call_function(
        "approx_top_k",
        to_units("quantity").cast("long"),
        F.lit(int(2 / min_share)),
        F.lit(_MAX_ITEMS_TRACKED),
    )
    by_symbol = filter_valid_rows(curated).groupBy("symbol")
    return (
        by_symbol.agg(F.count("*").alias("symbol_rows"), top_k.alias("top"))
        .select("symbol", "symbol_rows", F.inline("top").alias("size", "occurrences"))
        .filter(F.col("occurrences") >= min_share * F.col("symbol_rows"))
        .select(
            "symbol", from_units("size").alias("quantity"), "symbol_rows", "occurrences"
        )
    )
