"""Test audits on small synthetic datasets with hand-computed expected results."""

import json

import pytest

from tapeline.plans.feed.parsing import parse_messages
from tapeline.plans.producers.reconnects import audit_backoff
from tapeline.plans.quality import completeness, stages
from tapeline.plans.quality import jobs as quality
from tapeline.plans.topic.jobs import topic_key_order_audit
from tests.builders import (
    START_MS,
    curated_row,
    feed_message,
    feed_json,
    frame,
    lake_row,
    from_epoch_ms,
    topic_record,
    trade,
    collect_sorted,
)
from tests.compare import physical_plan


def retry_log(process_id: int, retries: list[tuple]) -> list[dict]:
    """Build reconnect log rows from (preceding attempt duration, backoff, wait), in seconds."""
    rows, clock_ms = [], START_MS
    for attempt_seconds, backoff, wait_seconds in retries:
        clock_ms += round(1000 * attempt_seconds)
        entry = {"event": "ws_reconnect", "backoff": backoff, "retry_in": wait_seconds}
        line = json.dumps(
            entry | {"timestamp": f"{from_epoch_ms(clock_ms):%Y-%m-%dT%H:%M:%S.%fZ}"}
        )
        rows.append(
            {
                "line_id": clock_ms,
                "process_id": process_id,
                "config_id": 1,
                "line": line,
            }
        )
        clock_ms += round(1000 * wait_seconds)
    return rows


def test_flags_missing_backoff_but_not_valid_reset(spark):
    valid_retries = [
        (0.1, 1, 1.3),
        (0.1, 2, 2.9),
        (0.1, 4, 4.0),
        (5, 1, 1.5),
        (0.1, 2, 2.2),
        (9, 4, 5),
    ]
    logs = retry_log(1, valid_retries) + retry_log(2, [(0.1, 1, 1.0)] * 50)
    logs += retry_log(
        3, [(0.1, 1, 1.3), (0.1, 2, 3.5), (4.9, 1, 1.2), (0.1, "soon", 2.1)]
    )
    audit_df = audit_backoff(frame(spark, "producer_logs", logs))
    columns = [
        "process_id",
        "reconnects",
        "off_schedule",
        "bad_jitter",
        "fixed_jitter",
        "unreadable",
    ]
    assert collect_sorted(audit_df, *columns) == [
        (1, 6, 0, 0, False, 0),
        (2, 50, 49, 0, True, 0),
        (3, 4, 1, 1, False, 1),
    ]


def build_stage_trades(spark, feed=(), topic=(), lake=(), curated=()):
    return stages.union_stage_trades(
        frame(spark, "feed_messages", [feed_message(1, feed_json(t)) for t in feed]),
        frame(spark, "topic_records", [topic_record(1, t) for t in topic]),
        frame(
            spark,
            "lake_rows",
            [lake_row("symbol=AAAMUNT/a.parquet", **t) for t in lake],
        ),
        frame(spark, "raw_trades", [curated_row(**t) for t in curated]),
    )


def test_missing_ids_are_recovered_from_nearest_upstream_stage(spark):
    ids_by_stage = {
        "feed": [3, 4, 200],
        "topic": [2, 3, 64],
        "lake": [0, 2, 2, 65, 999],
    }
    ids_by_stage["curated"] = [1, 6, 7, 63, 256, 257]
    recovery_df = stages.summarize_gap_recovery(
        build_stage_trades(spark, **{k: map(trade, v) for k, v in ids_by_stage.items()})
    )
    assert collect_sorted(recovery_df.drop("symbol")) == [
        (2, 5, 4, 1, 1, 1, 1),
        (8, 62, 55, 0, 0, 0, 55),
        (64, 255, 192, 1, 1, 1, 189),
    ]


def test_only_versions_missing_from_a_stage_are_conflicts(spark):
    shared_versions = [trade(3, price="1"), trade(3, price="2")]
    stage_trades_df = build_stage_trades(
        spark,
        topic=[
            trade(1),
            trade(2),
            *shared_versions,
            trade(4, price="8"),
            trade(4, price="9"),
        ],
        lake=[trade(1, price="7"), trade(2), trade(2), *shared_versions],
        curated=[trade(1, price="7")],
    )
    conflicts_df = stages.find_value_conflicts(stage_trades_df)
    assert collect_sorted(
        conflicts_df, "agg_trade_id", "price", "held_by", "lacking_in"
    ) == [
        (1, "100.00000000", "topic", "lake,curated"),
        (1, "7", "lake,curated", "topic"),
    ]


def test_detects_fill_range_breaks_across_id_range_boundary(spark):
    fills = {4095: (1, 5), 4096: (7, 8), 4097: (8, 9), 4099: (20, 21), 4100: (22, 21)}
    rows = [
        curated_row(n, first_trade_id=a, last_trade_id=b) for n, (a, b) in fills.items()
    ]
    breaks_df = completeness.find_fill_range_breaks(frame(spark, "raw_trades", rows))
    assert collect_sorted(breaks_df, "agg_trade_id", "problem") == [
        (4096, "hole"),
        (4097, "overlap"),
        (4100, "backwards"),
    ]


@pytest.mark.parametrize("job", [topic_key_order_audit, quality.fill_range_breaks])
def test_audit_scans_table_once(spark, sample_dir, job):
    result_df = job(spark, sample_dir)
    result_df.collect()
    assert physical_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1


def test_messages_exceeding_json_parser_limits_are_quarantined(spark):
    extras = ["9" * 1000, "[" * 990 + "]" * 990, "9" * 1001, "[" * 1001 + "]" * 1001]
    payloads = [
        feed_json(trade(), unused="?").replace('"?"', extra) for extra in extras
    ]
    messages_df = frame(
        spark, "feed_messages", [feed_message(*item) for item in enumerate(payloads)]
    )
    reasons = [
        reason
        for _, reason in collect_sorted(
            parse_messages(messages_df), "message_id", "reason"
        )
    ]
    assert reasons == [None, None, "not_json", "not_json"]
