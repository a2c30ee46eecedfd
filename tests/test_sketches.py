"""Estimates stay within error bounds on edge-case rows and groups far larger than the sketches."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tapeline.crosscheck import load_crosscheck_sql
from tapeline.plans.market import jobs
from tapeline.sources.tables import read_table
from tests.builders import DAY, START_MS
from tests.compare import sql_rows


@pytest.fixture(scope="module")
def crowded_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Write the edge-case trades plus a synthetic symbol with many sizes, a few of them frequent."""
    lot_size = F.floor(-8 * F.log(F.rand(1))) + 1
    size = F.when(F.rand(2) < 0.4, lot_size).otherwise(
        F.exp(2 * F.randn(3)).cast("decimal(18,8)")
    )
    synthetic_df = spark.range(150_000).select(
        F.lit("CROWD").alias("symbol"),
        F.floor(F.rand(4) * 200_000).alias("agg_trade_id"),
        F.lit("1").alias("price"),
        size.cast("string").alias("quantity"),
        F.timestamp_millis(F.floor(F.rand(5) * 3 * DAY) + START_MS).alias("trade_time"),
    )
    output_dir = tmp_path_factory.mktemp("crowded")
    trades_df = read_table(spark, awkward_dir, "raw_trades").unionByName(
        synthetic_df, allowMissingColumns=True
    )
    trades_df.write.parquet(str(output_dir / "raw_trades.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def sizes(crowded_dir) -> dict[tuple[str, str], list]:
    """Return the valid quantities for each symbol and period, in ascending order."""
    query = load_crosscheck_sql(jobs.approx_trade_size_quantiles, "usable_trade_sizes")
    groups = defaultdict(list)
    for symbol, day, quantity in sql_rows(query, crowded_dir):
        groups[symbol, day].append(quantity)
        groups[symbol, "all"].append(quantity)
    return {group: sorted(quantities) for group, quantities in groups.items()}


def test_quantiles_are_observed_sizes_within_rank_tolerance(spark, crowded_dir, sizes):
    estimates = jobs.approx_trade_size_quantiles(spark, crowded_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(sizes)
    for row in estimates:
        sorted_sizes = sizes[row.symbol, row.period]
        assert (row.row_count, row.largest) == (len(sorted_sizes), sorted_sizes[-1])
        assert row.p50 <= row.p90 <= row.p99
        tolerance = 0.002 * len(sorted_sizes) + 1
        for size, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = bisect_left(sorted_sizes, size) + 1
            max_rank = bisect_right(sorted_sizes, size)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_sizes)
                <= max_rank + tolerance
            )


def test_distinct_counts_are_within_three_percent(spark, crowded_dir):
    query = load_crosscheck_sql(jobs.approx_distinct_trades, "exact_distinct_trades")
    exact = {row[:3]: row[3:] for row in sql_rows(query, crowded_dir)}
    estimates = jobs.approx_distinct_trades(spark, crowded_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        row_count, distinct_count = exact[row[:3]]
        assert row.row_count == row_count
        assert abs(row.trades - distinct_count) <= max(0.03 * distinct_count, 2)


def test_common_sizes_include_frequent_and_exclude_rare_values(
    spark, crowded_dir, sizes
):
    estimates = {
        row[:2]: row
        for row in jobs.approx_common_trade_sizes(spark, crowded_dir).collect()
    }
    sizes_by_symbol = {
        symbol: quantities
        for (symbol, period), quantities in sizes.items()
        if period == "all"
    }
    for symbol, quantities in sizes_by_symbol.items():
        for quantity, count in Counter(quantities).items():
            if row := estimates.pop((symbol, quantity), None):
                assert row.symbol_rows == len(quantities)
                assert count >= 0.01 * len(quantities) >= abs(row.occurrences - count)
            else:
                assert count < 0.02 * len(quantities)
    assert estimates == {}
