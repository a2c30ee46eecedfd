"""Tests for the lake's partition layout, backfill and compaction."""

import random

import pyarrow.parquet as pq

from tapeline.crosscheck import load_crosscheck_sql
from tapeline.plans.lake import jobs
from tapeline.plans.lake.backfill import backfill
from tapeline.schemas import LAKE_FILE, TRADE
from tapeline.sources.lake import Lake, read_rows_with_paths, with_path_symbol
from tapeline.sources.tables import read_table
from tests.builders import (
    GREATEST_LONG,
    add_rows,
    list_data_files,
    frame,
    lake_row,
    topic_record,
    trade,
    collect_sorted,
    values,
)
from tests.compare import find_differences, run_sql
from tests.crashes import crash_before


def test_partition_columns_are_stored_only_in_path(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    trades = [trade(symbol="007"), trade(symbol="A/B", trade_time=-1)]
    trades.append(trade(symbol="", trade_time=GREATEST_LONG))
    lake.append(spark.createDataFrame(trades, TRADE))

    default_partition = "__HIVE_DEFAULT_PARTITION__"
    assert [
        str(path.parent.relative_to(tmp_path)) for path in list_data_files(tmp_path)
    ] == [
        "lake/trades/symbol=007/date=2024-12-30/hour=0",
        "lake/trades/symbol=A%2FB/date=1969-12-31/hour=23",
        f"lake/trades/symbol={default_partition}/date={default_partition}/hour={default_partition}",
    ]
    for parquet_file in map(pq.ParquetFile, list_data_files(tmp_path)):
        assert parquet_file.schema.names == LAKE_FILE.names
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    assert values(lake.trades(), "symbol") == ["007", "A/B", None]


def test_symbols_with_nul_or_percent_round_trip_through_partition_paths(
    spark, tmp_path
):
    escaped_by_symbol = {"\0": "%00", "%": "%25", "%00": "%2500", "%2500": "%252500"}
    lake = Lake(spark, str(tmp_path))
    lake.append(
        spark.createDataFrame(
            [trade(symbol=symbol) for symbol in escaped_by_symbol], TRADE
        )
    )
    assert values(lake.trades(), "symbol") == list(escaped_by_symbol)
    assert values(with_path_symbol(lake.rows()), "symbol") == list(
        escaped_by_symbol.values()
    )


def test_file_path_is_relative_to_root(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "symbol=DECOY" / "a b"))
    lake.append(spark.createDataFrame([trade(symbol="A/B c")], TRADE))
    (path,) = values(lake.rows(), "file_path")
    assert path.startswith("lake/trades/symbol=A%2FB c/date=2024-12-30/hour=0/")


def test_backfill_adds_each_missing_trade_once(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(spark.createDataFrame([trade(1), trade(1)], TRADE))
    payloads = [
        trade(1),
        trade(2),
        trade(2, price="earlier", ingestion_time=0),
        None,
        b"junk",
    ]
    payloads += [trade(3, symbol=""), trade(4, symbol="A/B+ä")]
    topic_df = frame(
        spark, "topic_records", [topic_record(*item) for item in enumerate(payloads)]
    )

    added_rows = collect_sorted(backfill(lake, topic_df), "agg_trade_id", "price")
    assert added_rows == [(2, "earlier"), (3, "100.00000000"), (4, "100.00000000")]
    assert backfill(lake, topic_df).isEmpty()
    assert values(lake.trades(), "agg_trade_id") == [1, 1, 2, 3, 4]


def test_compaction_preserves_rows_and_partitions_after_crash(
    spark, data_dir, tmp_path
):
    with crash_before("symbol=", spared=3):
        jobs.lake_compaction(spark, data_dir, str(tmp_path))
    report_df = jobs.lake_compaction(spark, data_dir, str(tmp_path))

    sql = load_crosscheck_sql(jobs.lake_compaction, "folders_as_one_file_each")
    assert find_differences(report_df, run_sql(sql, data_dir)) == []
    compacted_df = read_rows_with_paths(spark.read, str(tmp_path))
    input_df = read_table(spark, data_dir, "lake_rows")
    assert collect_sorted(compacted_df, *LAKE_FILE.names) == collect_sorted(
        input_df, *LAKE_FILE.names
    )


def test_compaction_splits_partition_exceeding_target_file_size(spark, tmp_path):
    folder = "lake/trades/symbol=A/date=2024-12-30/hour=0"
    rows = [
        lake_row(f"{folder}/{trade_id % 50}.parquet", trade_id)
        for trade_id in range(9_000)
    ]
    add_rows(tmp_path, "lake_rows", rows)
    jobs.lake_compaction(spark, str(tmp_path), str(tmp_path / "whole"))
    (single_file,) = (tmp_path / "whole" / folder).glob("*.parquet")
    target_bytes = int(single_file.stat().st_size / 5.5)
    report_df = jobs.lake_compaction(
        spark, str(tmp_path), target_file_bytes=target_bytes
    )
    (stats,) = report_df.collect()
    assert (stats.files_before, stats.row_count) == (50, 9_000)
    assert stats.files_after == 6


def test_compaction_writes_files_near_target_size_for_wide_rows(spark, tmp_path):
    folder = "lake/trades/symbol=A/date=2024-12-30/hour=0"
    rng = random.Random(3)
    target_bytes = 2**18
    prices = (str(rng.getrandbits(1_000)) for _ in range(4_000))
    rows = [
        lake_row(f"{folder}/{n % 50}.parquet", n, price=p) for n, p in enumerate(prices)
    ]
    add_rows(tmp_path, "lake_rows", rows)
    jobs.lake_compaction(
        spark, str(tmp_path), str(tmp_path / "compacted"), target_bytes
    )
    sizes = [
        file.stat().st_size
        for file in (tmp_path / "compacted" / folder).glob("*.parquet")
    ]
    assert 0.7 * target_bytes < min(sizes) and max(sizes) < 1.15 * target_bytes


EDGE_CASE_FOLDERS = [
    f"lake/trades/{'x' * 82}/symbol=AAAMUNT",
    "/".join(["lake", *"abcdefghij", "symbol=AAAMUNT"]),
    "lake/trades/_old/symbol=AAAMUNT",
    "lake/trades/symbol=AAAMUNT/date=2024-12-30/hour=00:00",
    "restored/symbol=AAAMUNT",
    f"{'y' * 300}/symbol=AAAMUNT",
    "/../a%2Fb//{c}+/symbol=AAAMUNT",
    "respelled/folder=z/symbol=AAAMUNT",
]


def test_rows_in_edge_case_folders_remain_readable_and_are_not_backfilled(
    spark, tmp_path
):
    folders = [
        *EDGE_CASE_FOLDERS,
        "",
        f"lake/trades/symbol={'L' * 300}/date=2024-12-30/hour=0",
    ]
    add_rows(
        tmp_path,
        "lake_rows",
        [lake_row(f"{f}/a.parquet", n) for n, f in enumerate(folders)],
    )
    topic_trades = [
        *map(trade, range(len(EDGE_CASE_FOLDERS))),
        trade(9, symbol="L" * 300),
        trade(99),
    ]
    add_rows(
        tmp_path,
        "topic_records",
        [topic_record(*item) for item in enumerate(topic_trades)],
    )
    job_args = (spark, str(tmp_path), str(tmp_path / "work"))

    assert values(jobs.lake_compaction(*job_args), "folder") == sorted(folders)
    stored_rows = collect_sorted(
        Lake(spark, job_args[2]).rows(), "agg_trade_id", "file_path"
    )
    assert [path.rpartition("/")[0] for _, path in stored_rows] == folders
    assert all(
        list_data_files(tmp_path / "work" / folder) for folder in EDGE_CASE_FOLDERS[:2]
    )
    assert values(jobs.lake_backfill_from_topic(*job_args), "agg_trade_id") == [99]
    assert jobs.lake_backfill_from_topic(*job_args).isEmpty()
