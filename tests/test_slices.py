"""Sliced computations match unsliced window functions while splitting hot keys across tasks."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.operators import slices
from tapeline.operators.slices import SLICES_CONFIG_KEY, Slices, WindowFrame
from tests.builders import collect_sorted


def unsliced_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data: a hot key (half the rows, mostly tied on time) plus null and rare keys."""
    rng = random.Random(2)
    records = [
        {
            "key": rng.choice(
                ["hot", "hot", "hot", None, "😀", f"rare {row_id % 150}"]
            ),
            "time": rng.choice([5, 5, 5, rng.randrange(-20, 20)]),
            "id": row_id,
            "value": rng.choice([None, None, rng.randrange(-99, 99)]),
        }
        for row_id in range(3_000)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


@pytest.mark.parametrize("count", [2, 64])
def test_running_aggregates_match_unsliced_window(rows, configure, count):
    configure(SLICES_CONFIG_KEY, count)
    preceding_window = unsliced_window().rowsBetween(Window.unboundedPreceding, -1)
    actual_df = Slices(rows, ["key"], ["time", "id"]).scan(
        rows,
        total=slices.running_sum("value"),
        lowest=slices.running_min("value", WindowFrame.BEFORE),
        highest=slices.running_max("value", WindowFrame.WHOLE),
        latest=slices.latest("value"),
        previous=slices.previous("value"),
    )
    expected_columns = {
        "total": F.sum("value").over(unsliced_window()),
        "lowest": F.min("value").over(preceding_window),
        "highest": F.max("value").over(Window.partitionBy("key")),
        "latest": F.last("value", True).over(unsliced_window()),
        "previous": F.last("value", True).over(preceding_window),
    }
    assert collect_sorted(actual_df) == collect_sorted(
        rows.withColumns(expected_columns)
    )


def test_tied_rows_share_running_sum_without_partition_keys(rows):
    actual_df = Slices(rows, [], ["time"]).scan(rows, total=slices.running_sum("value"))
    expected_df = rows.withColumn("total", F.sum("value").over(Window.orderBy("time")))
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


@pytest.mark.parametrize("depth", [1, 150])
def test_look_back_spans_multiple_slices(rows, configure, depth):
    configure(SLICES_CONFIG_KEY, 64)
    slicer = Slices(rows, ["key"], ["time", "id"])
    actual_df = slicer.look_back(
        rows, depth, earlier=F.lag("id", depth).over(slicer.window)
    )
    assert collect_sorted(actual_df) == collect_sorted(
        rows.withColumn("earlier", F.lag("id", depth).over(unsliced_window()))
    )


def test_hot_key_is_split_across_partitions(rows, configure):
    configure(SLICES_CONFIG_KEY, 16)
    slicer = Slices(rows, ["key"], ["time", "id"])
    partition_counts_df = (
        slicer.distribute(slicer.label(rows)).groupBy(F.spark_partition_id()).count()
    )
    assert (
        max(row["count"] for row in partition_counts_df.collect())
        < 2 * rows.count() / 16
    )


def test_scan_is_correct_with_boundaries_from_empty_source(rows):
    slicer = Slices(rows.limit(0), ["key"], ["time", "id"])
    expected_df = rows.withColumn("total", F.sum("value").over(unsliced_window()))
    assert collect_sorted(
        slicer.scan(rows, total=slices.running_sum("value"))
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("count", [2, 64])
def test_look_ahead_matches_unsliced_window_across_gaps_and_tied_timestamps(
    rows, configure, count
):
    configure(SLICES_CONFIG_KEY, count)
    timestamped_df = rows.withColumn(
        "time", F.timestamp_seconds(F.col("time") * F.abs("time"))
    )

    def build_look_ahead_columns(window: WindowSpec) -> dict:
        time_window = window.orderBy(F.unix_seconds("time"))
        start = Window.unboundedPreceding
        latest_row = F.max(F.struct("time", "id", "value"))
        horizons = {"now": 0, "soon": 24, "final": Window.unboundedFollowing}
        return {
            f"{name}_{field}": latest_row.over(time_window.rangeBetween(start, end))[
                field
            ]
            for name, end in horizons.items()
            for field in ("id", "value")
        }

    slicer = Slices(timestamped_df, ["key"], ["time", "id"])
    actual_df = slicer.look_ahead(
        timestamped_df, 24, "value", **build_look_ahead_columns(slicer.window)
    )
    assert collect_sorted(actual_df) == collect_sorted(
        timestamped_df.withColumns(build_look_ahead_columns(unsliced_window()))
    )
