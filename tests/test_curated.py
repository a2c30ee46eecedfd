"""Tests for the curated table's partition layout, catalog registration, merge and compaction."""

import uuid

import pyarrow.parquet as pq
import pytest

from tapeline.plans.curated import jobs, upkeep
from tapeline.schemas import CURATED
from tapeline.sources.curated import CuratedTable
from tapeline.sources.tables import read_table
from tests.builders import (
    DAY,
    START_MS,
    add_rows,
    curated_row,
    list_data_files,
    frame,
    lake_row,
    from_epoch_ms,
    collect_sorted,
    values,
)
from tests.crashes import crash_before


@pytest.fixture
def table(spark, tmp_path) -> CuratedTable:
    return CuratedTable(spark, str(tmp_path))


def curated(spark, *rows: dict):
    return frame(spark, "raw_trades", rows)


def test_append_round_trips_rows_and_sorts_partitions(
    spark, table, tmp_path, awkward_dir
):
    input_df = read_table(spark, awkward_dir, "raw_trades")
    table.append(input_df)
    assert collect_sorted(table.read(), *CURATED.names) == collect_sorted(input_df)
    for path in list_data_files(tmp_path):
        columns = pq.ParquetFile(path).read().to_pydict()
        sort_keys = list(zip(columns["trade_time"], columns["agg_trade_id"]))
        assert sort_keys == sorted(sort_keys)
        assert {f"trade_month={trade_time:%Y%m}" for trade_time, _ in sort_keys} == {
            path.parent.name
        }
        assert path.parent.parent.name.startswith("symbol=")


def test_read_range_prunes_symbol_and_month_partitions(spark, table, tmp_path):
    days = [-40, -1, 0, 2, 3, 50]
    rows = [curated_row(day, trade_time=START_MS + day * DAY) for day in days]
    table.append(curated(spark, *rows, curated_row(symbol="aaamunt")))
    for path in list_data_files(tmp_path):
        if "=AAAMUNT" not in str(path) or not path.parent.name.endswith(
            ("202412", "202501")
        ):
            path.write_text("made-up damage that would fail any read")
    result_df = table.read_range(
        "AAAMUNT", from_epoch_ms(START_MS), from_epoch_ms(START_MS + 3 * DAY)
    )
    assert values(result_df, "agg_trade_id") == [0, 2]


def test_read_range_handles_edge_case_partition_values(spark, table):
    symbols = ["", "~", "007", "x=y:{z}*[?] ä/%", "L" * 300]
    table.append(curated(spark, *(curated_row(symbol=symbol) for symbol in symbols)))
    time_range = from_epoch_ms(START_MS), from_epoch_ms(START_MS + 1)
    for symbol in symbols:
        assert values(table.read_range(symbol, *time_range), "symbol") == [symbol]
    assert table.read_range("7", *time_range).isEmpty()


def test_catalog_table_reflects_every_append_after_reopening(spark, tmp_path):
    table_name = f"test_{uuid.uuid4().hex}.trades"
    path = str(tmp_path / "trades")
    for count, symbol in enumerate(["A", "A", "B"], start=1):
        CuratedTable(spark, path, table_name).append(
            curated(spark, curated_row(symbol=symbol))
        )
        assert spark.table(table_name).count() == count


def test_merge_is_idempotent_and_skips_unaffected_partitions(spark, table, tmp_path):
    table.append(
        curated(spark, curated_row(1), curated_row(2), curated_row(9, symbol="QUIET"))
    )
    unaffected_files = list_data_files(tmp_path / "symbol=QUIET")
    source_df = curated(
        spark,
        curated_row(1, price="newer", ingestion_time=START_MS + DAY, trade_time=0),
        curated_row(2, price="0 but tied"),
        curated_row(3),
    )
    expected = [(1, "newer"), *((trade_id, "100.00000000") for trade_id in (2, 3, 9))]

    changes_df = upkeep.merge(table, source_df)
    assert collect_sorted(changes_df, "agg_trade_id", "action") == [
        (1, "updated"),
        (3, "inserted"),
    ]
    assert collect_sorted(table.read(), "agg_trade_id", "price") == expected
    assert upkeep.merge(table, source_df).isEmpty()
    assert collect_sorted(table.read(), "agg_trade_id", "price") == expected
    assert list_data_files(tmp_path / "symbol=QUIET") == unaffected_files


def test_upsert_recovers_from_crash_and_quarantines_invalid_rows(spark, tmp_path):
    path = "lake/trades/symbol=AAAMUNT/a.parquet"
    updated_row = lake_row(path, 1, price="newer", ingestion_time=START_MS + DAY)
    add_rows(tmp_path, "raw_trades", [curated_row(1), curated_row(1)])
    add_rows(tmp_path, "lake_rows", [updated_row, lake_row(path, 2, quantity=None)])
    job_args = (spark, str(tmp_path), str(tmp_path / "work"))

    with crash_before("backup-"):
        jobs.curated_upsert_from_lake(*job_args)
    merged_df = jobs.curated_upsert_from_lake(*job_args)
    assert collect_sorted(merged_df, "agg_trade_id", "price") == [(1, "newer")]
    assert values(
        spark.read.parquet(str(tmp_path / "work/quarantine")), "agg_trade_id"
    ) == [2]


def test_compaction_combines_small_files_and_preserves_rows(spark, table, tmp_path):
    table.append(curated(spark, curated_row(2, symbol=""), curated_row(symbol="ALONE")))
    table.append(curated(spark, curated_row(1, symbol=""), curated_row(2, symbol="")))
    rows_before = collect_sorted(table.read())
    unaffected_files = list_data_files(tmp_path / "symbol=ALONE")
    columns = ["symbol", "files_before", "files_after"]

    noop_report_df = upkeep.compact(table, small_file_bytes=1)
    assert collect_sorted(noop_report_df, *columns) == [("", 2, 2), ("ALONE", 1, 1)]
    assert collect_sorted(upkeep.compact(table), *columns) == [
        ("", 2, 1),
        ("ALONE", 1, 1),
    ]
    assert collect_sorted(table.read()) == rows_before
    assert list_data_files(tmp_path / "symbol=ALONE") == unaffected_files


def test_catalog_table_returns_original_symbols_without_partition_recovery(
    spark, tmp_path, monkeypatch
):
    table_name = f"test_{uuid.uuid4().hex}.trades"
    path = str(tmp_path / "trades")
    symbols = sorted(
        ["", "~", "__HIVE_DEFAULT_PARTITION__", "long-1", "a'/%\0", "L" * 300]
    )
    CuratedTable(spark, path, table_name)
    monkeypatch.delattr(type(spark.catalog), "recoverPartitions")
    table = CuratedTable(spark, path, table_name)
    for time_ms in (0, START_MS):
        table.append(
            curated(
                spark, *(curated_row(symbol=s, trade_time=time_ms) for s in symbols)
            )
        )
    assert collect_sorted(spark.table(table_name)) == collect_sorted(table.read())
    for df in (table.read(), table.inventory()):
        assert values(df, "symbol") == sorted(symbols * 2)


def test_merge_rewrites_only_files_with_superseded_rows(spark, table, tmp_path):
    files = []
    for trade_ids in ([1, 2], [3, 4], [5, 6]):
        table.append(curated(spark, *map(curated_row, trade_ids)))
        files += set(list_data_files(tmp_path)) - set(files)
    assert upkeep.merge(table, curated(spark, *map(curated_row, range(1, 7)))).isEmpty()
    assert list_data_files(tmp_path) == sorted(files)

    updated_row = curated_row(3, ingestion_time=START_MS + DAY)
    upkeep.merge(table, curated(spark, curated_row(1), updated_row, curated_row(7)))
    assert [path.exists() for path in files] == [True, False, True]
    assert values(table.read(), "agg_trade_id") == [1, 2, 3, 4, 5, 6, 7]


def test_merge_and_compaction_process_files_in_batches(spark, table):
    for trade_ids in ([1, 1, 2], [2, 3], [3, 4], [5]):
        table.append(curated(spark, *map(curated_row, trade_ids)))
    report_df = upkeep.compact(table, files_per_step=2)
    assert collect_sorted(report_df, "files_before", "files_after") == [(4, 2)]
    assert upkeep.merge(table, curated(spark), files_per_step=1).isEmpty()
    assert values(table.read(), "agg_trade_id") == [1, 2, 3, 4, 5]
