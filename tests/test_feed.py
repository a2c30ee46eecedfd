"""Tests that feed message validation matches a strict JSON parser with type checks."""

import json
import random
import time
from collections import Counter

import pytest

from tapeline.crosscheck import load_crosscheck_sql
from tapeline.plans.feed import drift, jobs, subscriptions
from tapeline.plans.feed.parsing import FEED_FIELDS, get_accepted_trades, parse_messages
from tapeline.schemas import TRADE
from tests.awkward import MALFORMED_MESSAGES, VALID_EDGE_CASE_MESSAGES
from tests.builders import (
    GREATEST_LONG,
    LEAST_LONG,
    feed_message,
    feed_json,
    frame,
    trade,
    collect_sorted,
)
from tests.compare import find_differences, run_sql

EXPECTED_TYPES = (
    dict.fromkeys("spq", "string") | dict.fromkeys("aflT", "integer") | {"m": "boolean"}
)
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
NOT_JSON = object()


def strictly_parsed(text: str | None) -> object:
    try:
        # json.loads accepts NaN and Infinity by default; parse_constant=int rejects them.
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return NOT_JSON


def json_type_name(value: object) -> str:
    if type(value) is int and LEAST_LONG <= value <= GREATEST_LONG:
        return "integer"
    return TYPE_NAMES.get(type(value), "number")


def verdict(text: str | None) -> tuple:
    """Return the rejection reason and invalid field, or the eight trade values if valid."""
    document = strictly_parsed(text)
    if document is NOT_JSON:
        return "not_json", None
    if (
        json_type_name(document) != "object"
        or json_type_name(data := document.get("data")) != "object"
    ):
        return "no_data", None
    for key in FEED_FIELDS:
        if key not in data:
            return "missing_field", key
    for key in FEED_FIELDS:
        if json_type_name(data[key]) != EXPECTED_TYPES[key]:
            return "wrong_type", key
    return tuple(data[key] for key in FEED_FIELDS)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return synthetic messages, most of them fuzzed with one or two random edits."""
    rng = random.Random(1)
    tokens = [*'{}[]":,\\ -+.0129eEsapTmä\n\x00', "", "", '"a":1,', "null", "9" * 18]
    fuzzed = []
    for _ in range(6_000):
        text = feed_json(trade(rng.choice([0, 7, GREATEST_LONG, LEAST_LONG])))
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randrange(2) :]
            )
        fuzzed.append(text)
    return [*VALID_EDGE_CASE_MESSAGES, *MALFORMED_MESSAGES, *fuzzed]


@pytest.fixture(scope="module")
def messages(spark, texts):
    return frame(
        spark, "feed_messages", [feed_message(*item) for item in enumerate(texts)]
    )


def test_valid_messages_map_to_trade_schema(spark):
    trades = [trade(1), trade(2, symbol="BBBMUNT", price="0.50", is_buyer_maker=True)]
    messages_df = frame(
        spark,
        "feed_messages",
        [feed_message(0, feed_json(record)) for record in trades],
    )
    trades_df = get_accepted_trades(parse_messages(messages_df)).select(*TRADE.names)
    assert trades_df.schema == TRADE
    assert collect_sorted(trades_df) == [tuple(record.values()) for record in trades]


def test_parse_messages_matches_reference_parser(messages, texts):
    actual = {
        texts[row.message_id]: (
            (row.reason, row.field)
            if row.reason
            else tuple(row[name] for name in FEED_FIELDS.values())
        )
        for row in parse_messages(messages).collect()
    }
    assert actual == {text: verdict(text) for text in texts}


def test_key_profile_matches_reference_parser(messages, texts):
    expected = Counter()
    for document in map(strictly_parsed, texts):
        if json_type_name(document) == "object":
            data = (
                document["data"]
                if json_type_name(document.get("data")) == "object"
                else {}
            )
            expected.update(
                ("envelope", key, json_type_name(value))
                for key, value in document.items()
            )
            expected.update(
                ("data", key, json_type_name(value)) for key, value in data.items()
            )
    assert {
        row[:3]: row.messages for row in drift.profile_message_keys(messages).collect()
    } == expected


def test_batch_job_sets_current_ingestion_time_on_valid_messages(spark, data_dir):
    start_ms = time.time_ns() // 1_000_000
    trades_df = jobs.feed_parse_batch(spark, data_dir)
    ingestion_times = {row.ingestion_time for row in trades_df.collect()}
    assert (
        start_ms
        <= min(ingestion_times)
        <= max(ingestion_times)
        <= time.time_ns() // 1_000_000
    )
    sql = load_crosscheck_sql(jobs.feed_parse_batch, "trades_without_stamp")
    assert (
        find_differences(trades_df.drop("ingestion_time"), run_sql(sql, data_dir)) == []
    )


def test_stream_urls_preserve_symbol_order_and_duplicates(spark):
    configs = [
        {
            "config_id": 1,
            "base_url": "wss://feed.invalid",
            "symbols": ["B", None, " Ä", "b"],
        },
        {"config_id": 2, "base_url": "wss://feed.invalid", "symbols": []},
    ]
    assert collect_sorted(
        subscriptions.build_combined_urls(frame(spark, "producer_configs", configs))
    ) == [
        (1, "wss://feed.invalid?streams=b@aggTrade/ ä@aggTrade/b@aggTrade", 3),
        (2, "wss://feed.invalid?streams=", 0),
    ]
