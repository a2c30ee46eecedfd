"""Tests for shutdown, crash recovery and progress reporting in the three ingestion stages."""

import json
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tapeline.plans.curated.jobs import curated_dedup
from tapeline.plans.topic.jobs import topic_partition_health
from tapeline.plans.topic.records import decoded_trades
from tapeline.schemas import TRADE, RecordSchema
from tapeline.streaming import jobs
from tapeline.streaming.ingestion import Ingestion, run_until
from tests.builders import (
    add_rows,
    encode_avro_record,
    corrupt_files,
    list_data_files,
    feed_message,
    feed_json,
    lake_row,
    write_table_file,
    topic_record,
    trade,
    collect_sorted,
    values,
    wait_until,
)
from tests.crashes import crash_before, crash_before_batch_commit


@pytest.fixture
def started(spark, tmp_path):
    """Return a factory that builds a new Ingestion in ``tmp_path``, simulating a process restart."""
    return lambda **settings: Ingestion.for_replay(spark, str(tmp_path), **settings)


def write_feed_messages(root: Path, *trade_ids: int) -> Path:
    messages = [
        feed_message(trade_id, feed_json(trade(trade_id))) for trade_id in trade_ids
    ]
    return write_table_file(root / "feed", "feed_messages", messages)


def publish(root: Path, *offsets: int) -> Path:
    records = [topic_record(offset, trade(offset)) for offset in offsets]
    return write_table_file(root / "topics" / "trades", "topic_records", records)


def test_producer_delivers_exactly_once_after_crash(started, tmp_path):
    write_feed_messages(tmp_path, 1, 1, 2)
    write_table_file(
        tmp_path / "feed", "feed_messages", [feed_message(9, "made-up junk")]
    )
    with crash_before_batch_commit():
        started().producer().catch_up()
    write_feed_messages(tmp_path, 3)
    (producer := started().producer()).catch_up()

    assert values(decoded_trades(producer.topic.read()), "agg_trade_id") == [1, 1, 2, 3]
    assert collect_sorted(producer.rejects.read(), "value", "reason") == [
        ("made-up junk", "not_json")
    ]
    counts = collect_sorted(
        producer.history(), "batch_id", "rows_read", "rows_written", "rows_rejected"
    )
    assert counts == [(0, 4, 3, 1), (1, 1, 1, 0)]


def test_producer_filters_text_feed_to_subscribed_symbols(started, tmp_path):
    lines = [feed_json(trade(1)), feed_json(trade(2, symbol="OTHER")), "pong"]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "landed.txt").write_text("\n".join(lines))
    (
        producer := started(feed_format="text", symbols="aaaMunt, B").producer()
    ).catch_up()

    assert values(producer.topic.read(), "key") == [b"AAAMUNT"]
    assert values(producer.rejects.read(), "reason") == ["not_json", "unsubscribed"]


def test_producer_and_lake_writer_share_schema_override(started, tmp_path):
    default_schema = RecordSchema.load()
    fields = [
        {"name": name, "type": dtype}
        for name, dtype in zip(default_schema.names, default_schema.kinds)
    ]
    fields.append({"name": "venue", "type": ["null", "string"]})
    (tmp_path / "reversed.avsc").write_text(json.dumps({"fields": fields[::-1]}))
    ingestion = started(schema_file=str(tmp_path / "reversed.avsc"), schema_id=7)
    write_feed_messages(tmp_path, 1)
    ingestion.producer().catch_up()
    ingestion.lake_writer().catch_up()

    payload = b"\x00" + encode_avro_record(dict(reversed(trade(1).items())))
    assert values(ingestion.topic.read(), "value") == [
        b"\x00\x00\x00\x00\x07" + payload
    ]
    assert collect_sorted(ingestion.lake.trades(), *TRADE.names) == [
        tuple(trade(1).values())
    ]


def test_lake_writer_resumes_after_crash_without_modifying_existing_files(
    started, tmp_path
):
    publish(tmp_path, 1, 2)
    with crash_before_batch_commit():
        started().lake_writer().catch_up()
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in list_data_files(tmp_path / "lake")
    }
    publish(tmp_path, 3)
    for _ in range(2):
        started().lake_writer().catch_up()

    assert values(started().lake.trades(), "agg_trade_id") == [1, 2, 3]
    assert initial_mtimes and initial_mtimes == {
        path: path.stat().st_mtime_ns for path in initial_mtimes
    }


def test_start_from_latest_skips_backlog_only_on_first_run(started, tmp_path):
    publish(tmp_path, 1)
    started(start_from="latest").lake_writer().catch_up()
    publish(tmp_path, 2)
    started(start_from="latest").lake_writer().catch_up()
    assert values(started().lake.trades(), "agg_trade_id") == [2]


def test_lake_writer_resumes_when_planned_batch_records_have_expired(started, tmp_path):
    publish(tmp_path, 1, 2)
    started().lake_writer().catch_up()
    expiring_file = publish(tmp_path, 3, 4, 5)
    with crash_before("sealed.json"):
        started().lake_writer().catch_up()
    expiring_file.unlink()
    publish(tmp_path, 6)
    (writer := started().lake_writer()).catch_up()

    assert values(writer.lake.trades(), "agg_trade_id") == [1, 2, 6]
    assert collect_sorted(writer.loss_report(resumed_at_batch=1)) == [(0, 3, 2, 6, 3)]


def test_strict_lake_writer_does_not_commit_batch_with_malformed_records(
    started, tmp_path
):
    publish(tmp_path, 1)
    write_table_file(
        tmp_path / "topics" / "trades",
        "topic_records",
        [topic_record(2, b"made-up junk")],
    )
    with pytest.raises(StreamingQueryException, match="MalformedRecordsError"):
        run_until(threading.Event(), [started(on_malformed="stop").lake_writer()], 1)
    assert list_data_files(tmp_path / "lake") == []
    assert list(tmp_path.glob("checkpoints/lake_writer/commits/[0-9]*")) == []

    (writer := started(on_malformed="null_row").lake_writer()).catch_up()
    assert values(writer.lake.trades(), "agg_trade_id") == [1, None]
    assert collect_sorted(writer.quarantine.read(), "offset_no", "value") == [
        (2, b"made-up junk")
    ]


def test_strict_lake_writer_accepts_null_values(spark, tmp_path):
    add_rows(
        tmp_path, "topic_records", [topic_record(1, trade()), topic_record(2, None)]
    )
    assert collect_sorted(jobs.topic_to_lake_strict(spark, str(tmp_path))) == [
        (0, 2, 0, None, 2)
    ]


def test_loader_ingests_each_file_path_exactly_once_after_crash(
    spark, started, tmp_path
):
    started().lake.append(spark.createDataFrame([trade(1), trade(2)], TRADE))
    with crash_before_batch_commit():
        started().curated_loader().catch_up()
    (original_file,) = list_data_files(tmp_path / "lake")
    (tmp_path / "lake" / "trades" / "stray copy.parquet").write_bytes(
        original_file.read_bytes()
    )
    for _ in range(2):
        started().curated_loader().catch_up()

    loaded_rows = collect_sorted(started().table.read(), "symbol", "agg_trade_id")
    assert loaded_rows == [("", 1), ("", 2), ("AAAMUNT", 1), ("AAAMUNT", 2)]


def test_skewed_partition_is_written_by_multiple_tasks(started, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.files.minPartitionNum", 8)
    for start_offset in range(0, 20_000, 5_000):
        publish(tmp_path, *range(start_offset, start_offset + 5_000))
    started().lake_writer().catch_up()

    files = list_data_files(tmp_path / "lake")
    assert len({path.parent for path in files}) == 1 < len(files)
    assert started().lake.trades().count() == 20_000


def test_stages_process_trades_end_to_end_and_drain_on_shutdown(
    spark, started, tmp_path
):
    ingestion = started(start_from="latest")
    stop_event = threading.Event()
    write_feed_messages(tmp_path, 1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_until, stop_event, ingestion.stages(), 0.5)
        try:
            wait_until(
                lambda: future.done() or list(tmp_path.glob("curated/*/symbol=*"))
            )
            write_feed_messages(tmp_path, 2)
        finally:
            stop_event.set()
        future.result()
    assert values(ingestion.table.read(), "agg_trade_id") == [1, 2]
    assert spark.streams.active == []


def test_progress_reports_remaining_backlog_per_batch(started, tmp_path):
    for first_id in (10, 20, 30):
        write_feed_messages(tmp_path, first_id, first_id + 1)
    started(batch_limit=1).producer().catch_up()

    columns = ["stage", "batch_id", "rows_written", "backlog_rows", "falling_behind"]
    assert collect_sorted(started(trigger_seconds=3_600).progress(), *columns) == [
        ("curated_loader", None, None, 0, False),
        ("lake_writer", None, None, 6, False),
        ("producer", 0, 2, 4, False),
        ("producer", 1, 2, 2, False),
        ("producer", 2, 2, 0, False),
        ("producer", None, None, 0, False),
    ]
    short_trigger_df = (
        started(trigger_seconds=0.001).progress().filter("status = 'finished'")
    )
    assert values(short_trigger_df, "falling_behind") == [True] * 3


def test_progress_flags_failed_and_stalled_stages_without_reading_old_input(
    started, tmp_path
):
    processed_file = write_feed_messages(tmp_path, 1, 2, 3)
    started().producer().catch_up()
    started().lake_writer().catch_up()
    write_feed_messages(tmp_path, *range(10, 60))
    with crash_before("sealed.json"):
        started().producer().catch_up()
    corrupt_files(
        [
            processed_file,
            *list_data_files(tmp_path / "topics"),
            *list_data_files(tmp_path / "lake"),
        ]
    )

    report_df = started(trigger_seconds=0.01).progress().filter("status <> 'finished'")
    assert collect_sorted(
        report_df, "stage", "status", "error", "backlog_rows", "falling_behind"
    ) == [
        ("curated_loader", "current", None, 3, True),
        ("lake_writer", "current", None, 0, False),
        ("producer", "current", None, 50, True),
        ("producer", "failed", "Crash: made-up crash", 50, True),
    ]


def test_published_offsets_are_sequential_and_stable_on_replay(
    spark, started, tmp_path
):
    for first_id in (1, 4):
        write_feed_messages(tmp_path, first_id + 2)
        write_feed_messages(tmp_path, first_id, first_id + 1)
        with crash_before("topics/trades/part-"):
            started().producer().catch_up()
        started().producer().catch_up()
    trades_df = decoded_trades(started().topic.read())
    assert collect_sorted(trades_df, "offset_no", "agg_trade_id") == [
        (n, n + 1) for n in range(6)
    ]

    health_df = topic_partition_health(spark, str(tmp_path))
    assert collect_sorted(health_df, "records", "max_offset", "missing_offsets") == [
        (6, 5, 0)
    ]
    assert values(
        jobs.topic_to_lake_strict(spark, str(tmp_path)), "rows_committed"
    ) == [6]


def test_shutdown_with_backlog_sends_no_duplicates_to_non_idempotent_topic(
    started, tmp_path
):
    for trade_id in range(4):
        write_feed_messages(tmp_path, trade_id)
    producer = started(batch_limit=1).producer()
    sent_ids = []
    sent_during_shutdown = []

    def publish_without_dedup(records, write_id):
        sent_ids.extend(values(records, "message_id"))
        return 1

    producer.topic = SimpleNamespace(publish=publish_without_dedup)
    query = producer.start(trigger_seconds=0)

    def stop_with_delay(original_stop=query.stop):
        initial_count = len(sent_ids)
        wait_until(
            lambda: not query.isActive
            or len(sent_ids) > initial_count
            or len(sent_ids) == 4
        )
        sent_during_shutdown.extend(sent_ids[initial_count:])
        original_stop()

    query.stop = stop_with_delay
    wait_until(lambda: sent_ids)
    producer.drain()
    assert (sorted(sent_ids), sent_during_shutdown) == ([0, 1, 2, 3], [])


def test_all_stages_handle_symbols_exceeding_folder_name_limit(
    spark, started, tmp_path
):
    escaped_by_symbol = {
        "/" * 60: "%2F" * 60,
        "A": "A",
        "L" * 300: "L" * 300,
        "é%" * 99: "é%25" * 99,
    }
    messages = [
        feed_message(n, feed_json(trade(symbol=s)))
        for n, s in enumerate(escaped_by_symbol)
    ]
    write_table_file(tmp_path / "feed", "feed_messages", messages)
    for stage in (ingestion := started()).stages():
        stage.catch_up()

    assert values(ingestion.lake.trades(), "symbol") == list(escaped_by_symbol)
    assert values(ingestion.table.read(), "symbol") == list(escaped_by_symbol.values())
    for job in (jobs.lake_to_curated, curated_dedup):
        assert values(job(spark, str(tmp_path)), "symbol") == list(
            escaped_by_symbol.values()
        )
    assert list(tmp_path.rglob("_appends/*")) == []


def test_running_loader_lists_full_lake_only_during_periodic_scan(
    spark, started, tmp_path
):
    ingestion = started(sweep_seconds=0)
    loader = ingestion.curated_loader()
    query = loader.start(trigger_seconds=0)

    def process_and_collect_ids() -> list[int]:
        query.processAllAvailable()
        return values(loader.table.read(), "agg_trade_id")

    try:
        assert process_and_collect_ids() == []
        write_table_file(
            tmp_path / "lake" / "trades" / "foreign", "lake_rows", [lake_row("", 9)]
        )
        ingestion.lake.append(spark.createDataFrame([trade(1)], TRADE))
        assert process_and_collect_ids() == [1]
        loader.tend()
        assert process_and_collect_ids() == [1, 9]
    finally:
        query.stop()
    wait_until(lambda: len(list(tmp_path.glob("lake/trades/_notices/new/*.json"))) <= 1)
