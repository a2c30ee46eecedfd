"""Compare distributed operators with simple sequential reference implementations."""

import random
from itertools import combinations, pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeline.operators import graphs, intervals
from tapeline.operators.correlation import pairwise_correlations
from tapeline.operators.lookups import broadcast_if_small, prepare_for_skew_join
from tapeline.operators.moves import find_moves
from tapeline.operators.slices import SLICES_CONFIG_KEY, Slices
from tapeline.operators.smoothing import with_decayed_sums
from tests.builders import GREATEST_LONG, LEAST_LONG, create_df, collect_sorted
from tests.compare import physical_plan


def test_numbers_to_intervals_covers_each_number_once(spark):
    rng = random.Random(3)
    numbers = [
        LEAST_LONG,
        GREATEST_LONG,
        *range(-70, 200),
        *rng.choices(range(600), k=400),
    ]
    df = create_df(spark, "n long", [(number,) for number in numbers])
    ranges = collect_sorted(intervals.numbers_to_intervals(df, [], "n"))
    assert [n for low, high in ranges for n in range(low, high + 1)] == sorted(
        set(numbers)
    )


def test_merges_intervals_within_max_gap_and_finds_remaining_gaps(spark):
    rng = random.Random(4)
    lows = rng.choices(range(-3_000, 3_000), k=500)
    ranges = [(low, low + rng.choice([0, 1, 5] * 60 + [900])) for low in lows]
    ranges += [(LEAST_LONG, LEAST_LONG), (GREATEST_LONG, GREATEST_LONG)]
    expected = []
    for low, high in sorted(ranges):
        if expected and low - expected[-1][1] <= 3:
            prev_low, prev_high, count = expected.pop()
            expected.append((prev_low, max(prev_high, high), count + 1))
        else:
            expected.append((low, high, 1))

    df = create_df(spark, "low long, high long", ranges).withColumn("count", F.lit(1))
    merged = collect_sorted(intervals.merge_intervals(df, [], 3, {"count": F.sum}))
    assert merged == expected
    gaps_df = intervals.find_interval_gaps(
        create_df(spark, "low long, high long, count long", merged), []
    )
    assert collect_sorted(gaps_df) == [
        (lower[1] + 1, upper[0] - 1) for lower, upper in pairwise(expected)
    ]


def test_joins_points_to_containing_intervals_of_any_length(spark):
    rng = random.Random(5)
    points = [LEAST_LONG, GREATEST_LONG, *range(-300, 300, 7)]
    ranges = [(low, low + 2 ** rng.randrange(12) - 1) for low in range(-400, 300, 11)]
    ranges.append((LEAST_LONG, GREATEST_LONG))
    joined_df = intervals.join_points_to_intervals(
        create_df(spark, "point long", [(point,) for point in points]),
        "point",
        create_df(spark, "low long, high long", ranges),
        [],
    )
    expected = [
        (p, low, high) for p in points for low, high in ranges if low <= p <= high
    ]
    assert collect_sorted(joined_df, "point", "low", "high") == sorted(expected)


@pytest.mark.parametrize(("slice_count", "batch_rows"), [(2, 37), (32, 10_000)])
def test_find_moves_matches_sequential_scan(spark, configure, slice_count, batch_rows):
    configure(SLICES_CONFIG_KEY, slice_count)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(6)
    series = {
        "flat": [500] * 300,
        "tiny": rng.choices([1, 2], k=100),
        "on the edge": rng.choices([9_900, 9_901, 10_000, 10_099, 10_100], k=300),
        "creeping": [10**17 + step * 10**12 for step in range(1_500)],
        "wandering": [100_000],
    }
    for _ in range(2_000):
        series["wandering"].append(series["wandering"][-1] + rng.randrange(-150, 151))

    input_rows, expected = [], []
    for key, levels in series.items():
        anchor = 0
        for step, level in enumerate(levels):
            input_rows.append((key, step, level))
            if abs(level - anchor) * 100 >= anchor:
                anchor = level
                expected.append((key, step, level, step + 1))
    df = create_df(spark, "key string, step long, level long", input_rows)
    assert collect_sorted(
        find_moves(df, Slices(df, ["key"], ["step"]), "level", 1)
    ) == sorted(expected)


def test_decayed_sums_match_recurrence_across_long_run_of_zeros(spark):
    rng = random.Random(7)
    values = [rng.random() * 1e6 for _ in range(1_000)] + [0.0] * 4_000 + [1.0]
    decays = {"fast": 0.5, "slow": 0.9}
    df = create_df(spark, "step long, value double", enumerate(values))
    terms = {name: (F.col("value"), decay) for name, decay in decays.items()}
    actual = with_decayed_sums(df, [], "step", terms).orderBy("step").toPandas()
    for name, decay in decays.items():
        total = 0.0
        expected = [total := decay * total + value for value in values]
        assert list(actual[name]) == pytest.approx(expected, rel=1e-9, abs=1e-200)


def test_tiled_correlations_match_pandas(spark):
    rng = random.Random(8)
    points = [
        (f"series {i}", step, 0.1 if i == 0 else rng.gauss(step % 5, 1))
        for i in range(9)
        for step in range(i * 3, 60 + i * 5)
    ]
    pivoted = pd.DataFrame(points).pivot(index=1, columns=0, values=2)
    df = create_df(spark, "series string, step long, value double", points)
    actual = collect_sorted(
        pairwise_correlations(df, 9, series_per_tile=3, steps_per_tile=16)
    )

    assert [(a, b) for a, b, *_ in actual] == list(combinations(pivoted.columns, 2))
    for a, b, step_count, correlation in actual:
        assert step_count == len(pivoted[[a, b]].dropna())
        assert correlation == (
            None if a == "series 0" else pytest.approx(pivoted[a].corr(pivoted[b]))
        )


def test_connected_components_converge_on_long_chain(spark):
    chain = random.Random(9).sample(range(40), 40)
    edges_df = create_df(
        spark, "a long, b long", [*pairwise(chain), (51, 50), (50, 51)]
    )
    expected = [(node, 0) for node in range(40)] + [(50, 50), (51, 50)]
    assert collect_sorted(graphs.connected_components(edges_df)) == expected


def test_shortest_paths_use_fewest_hops_and_break_ties_by_edge_name(spark):
    edges = [
        ("far", "left", "b", 2.0),
        ("far", "right", "a", 3.0),
        ("left", "home", "c", 5.0),
        ("left", "right", "a", 11.0),
        ("right", "home", "z", 7.0),
        ("home", "far", "loop", 13.0),
        ("lost", "astray", "x", 17.0),
    ]
    paths_df = graphs.find_shortest_paths(
        create_df(spark, "node string, next string, name string, factor double", edges),
        create_df(spark, "node string", [("home",)]),
        [],
    )
    assert {
        row.node: (row.hops, row.route, row.rate) for row in paths_df.collect()
    } == {
        "home": (0, [], 1.0),
        "left": (1, ["c"], 5.0),
        "right": (1, ["z"], 7.0),
        "far": (2, ["a", "z"], 21.0),
    }


def test_broadcasts_lookup_only_within_size_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def get_join_plan(row_count: int) -> str:
        lookup_df = broadcast_if_small(
            spark.range(row_count), max_bytes=9 * len('{"id":0}')
        )
        return physical_plan(spark.range(99).join(lookup_df, "id"))

    assert "Broadcast" in get_join_plan(9)
    assert "Broadcast" not in get_join_plan(10)


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(40_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(800))
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("id"), F.max("count")
    )
    assert max(row[1] for row in partition_stats_df.collect()) <= 10_000
