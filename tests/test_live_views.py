"""Live views end the same however their input is cut into batches, and whenever they crash."""

import shutil
from pathlib import Path

import pytest

from tapeline.crosscheck import load_crosscheck_sql
from tapeline.streaming import jobs
from tests.builders import (
    DAY,
    SECOND,
    START_MS,
    add_rows,
    curated_row,
    corrupt_files,
    list_data_files,
    feed_message,
    feed_json,
    lake_row,
    topic_record,
    trade,
    collect_sorted,
)
from tests.compare import find_differences, run_sql, sql_rows
from tests.crashes import crash_before_batch_commit

INPUTS = {
    jobs.stream_feed_health: ["feed_messages"],
    jobs.stream_minute_candles: ["lake_rows"],
    jobs.stream_last_trade: ["topic_records"],
    jobs.stream_price_move_alerts: ["raw_trades"],
    jobs.stream_trading_bursts: ["raw_trades"],
    jobs.stream_open_gaps: ["topic_records"],
    jobs.stream_delivery_match: ["feed_messages", "topic_records"],
}


def run_in_two_batches(spark, job, tables: list[str], source: str, folder: Path):
    """Give the job one file of each table, then the other, and crash it in the second batch."""

    def arrive(index: int) -> None:
        for name in tables:
            landing = folder / f"{name}.parquet"
            landing.mkdir(exist_ok=True)
            shutil.copy(sorted(Path(source, landing.name).iterdir())[index], landing)

    arguments = (spark, str(folder), str(folder / "work"))
    arrive(0)
    job(*arguments)
    arrive(1)
    with crash_before_batch_commit():
        job(*arguments)
    return job(*arguments)


@pytest.mark.parametrize("job", INPUTS, ids=lambda job: job.__name__)
def test_batches_and_crashes_do_not_change_the_result(
    spark, awkward_dir, tmp_path, job
):
    result = run_in_two_batches(spark, job, INPUTS[job], awkward_dir, tmp_path)
    assert (
        find_differences(result, run_sql(load_crosscheck_sql(job), awkward_dir)) == []
    )


def test_repeated_trades_are_dropped_across_batches_and_crashes(
    spark, awkward_dir, tmp_path
):
    job = jobs.stream_dedup_trades
    result = run_in_two_batches(spark, job, ["topic_records"], awkward_dir, tmp_path)

    expected = sql_rows(
        load_crosscheck_sql(job, "trades_with_all_receipts"), awkward_dir
    )
    receipts = {row[:-1]: row[-1] for row in expected}
    for row in collect_sorted(result):
        assert row[-1] in receipts.pop(row[:-1])
    assert receipts == {}


def test_late_ids_split_shrink_and_close_a_gap(spark, tmp_path):
    def gaps_after(*ids: int) -> list[tuple]:
        add_rows(tmp_path, "topic_records", [topic_record(n, trade(n)) for n in ids])
        gaps = jobs.stream_open_gaps(spark, str(tmp_path), str(tmp_path / "work"))
        return collect_sorted(gaps, "gap_start", "gap_end")

    assert gaps_after(60, 67) == [(61, 66)]
    assert gaps_after(62, 66) == [(61, 61), (63, 65)]
    assert gaps_after(61, 63, 64, 65, 67) == []


def test_a_late_trade_bridges_two_bursts(spark, tmp_path):
    def bursts_after(*seconds: int) -> list[tuple]:
        rows = [
            curated_row(second, trade_time=START_MS + second * SECOND)
            for second in seconds
        ]
        add_rows(tmp_path, "raw_trades", rows)
        bursts = jobs.stream_trading_bursts(
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return collect_sorted(bursts, "min_id", "max_id", "row_count")

    assert bursts_after(0, 60, 91) == [(0, 0, 1), (60, 60, 1), (91, 91, 1)]
    assert bursts_after(30) == [(0, 60, 3), (91, 91, 1)]


def test_a_burst_across_midnight_is_one_burst(spark, tmp_path):
    for second in (-20, 5):
        row = curated_row(second, trade_time=START_MS + second * SECOND)
        add_rows(tmp_path, "raw_trades", [row])
        bursts = jobs.stream_trading_bursts(
            spark, str(tmp_path), str(tmp_path / "work")
        )
    assert collect_sorted(bursts, "min_id", "max_id", "row_count") == [(-20, 5, 2)]


ROW_FACTORIES = {
    jobs.stream_minute_candles: lambda ms: lake_row(
        "symbol=A/a.parquet", ms, trade_time=ms
    ),
    jobs.stream_trading_bursts: lambda ms: curated_row(ms, trade_time=ms),
    jobs.stream_open_gaps: lambda ms: topic_record(ms, trade(ms)),
    jobs.stream_delivery_match: lambda ms: feed_message(ms, feed_json(trade()), ms),
}


@pytest.mark.parametrize("job", ROW_FACTORIES, ids=lambda job: job.__name__)
def test_a_row_from_1969_opens_none_of_the_days_in_between(spark, tmp_path, job):
    def run(*times: int):
        add_rows(tmp_path, INPUTS[job][0], map(ROW_FACTORIES[job], times))
        return job(spark, str(tmp_path), str(tmp_path / "work"))

    add_rows(tmp_path, "topic_records", [])
    before = run(*(START_MS + day * DAY for day in range(10))).count()
    history = corrupt_files(list_data_files(tmp_path / "work"))
    with crash_before_batch_commit():
        run(-1, START_MS + 10 * DAY)
    for path, content in history.items():
        path.write_bytes(content)
    assert run().count() == before + 2
