"""Tests for the framing, encoding and decoding column expressions and both topic backends."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapeline.functions import wire
from tapeline.plans.topic import jobs, records
from tapeline.schemas import TOPIC_RECORD, TRADE, RecordSchema
from tapeline.sources.topic import KafkaTopic, from_kafka
from tests.builders import add_rows, frame, framed, topic_record, trade, collect_sorted


def test_strips_header_without_validation(spark):
    messages = [
        b"\x00\x00\x00\x00\x01body",
        b"\xff\xff\xff\xff\xfe",
        b"\x00\x01",
        b"",
        None,
    ]
    df = spark.createDataFrame(enumerate(messages), "place int, value binary").select(
        "place",
        wire.strip_header("value"),
        wire.header_magic("value"),
        wire.header_schema_id("value"),
    )
    assert collect_sorted(df) == [
        (0, b"body", 0, 1),
        (1, b"", 255, 2**32 - 2),
        (2, b"", None, None),
        (3, b"", None, None),
        (4, None, None, None),
    ]


def test_trades_are_keyed_by_symbol_and_framed_with_schema_id(spark):
    input_trade = trade(symbol="ÄÖ")
    encoded_df = records.encode_trades(
        spark.createDataFrame([input_trade], TRADE), schema_id=0x01020304
    )
    assert collect_sorted(encoded_df) == [
        ("ÄÖ".encode(), b"\x00\x01\x02\x03\x04" + framed(input_trade)[5:])
    ]


def test_encode_rejects_trade_with_missing_field(spark):
    incomplete_df = spark.createDataFrame([trade(price=None)], TRADE)
    with pytest.raises(PySparkException, match="lacks a field"):
        records.encode_trades(incomplete_df).collect()


def test_decode_sets_status_and_never_returns_partial_records(spark):
    payloads = [trade(7), None, b"", framed(trade(8))[:-1]]
    topic_df = frame(
        spark, "topic_records", [topic_record(*item) for item in enumerate(payloads)]
    )
    nulls = [None] * len(TRADE)
    assert collect_sorted(
        records.decode_records(topic_df), "offset_no", "status", *TRADE.names
    ) == [
        (0, "ok", *trade(7).values()),
        (1, "no_value", *nulls),
        (2, "corrupt", *nulls),
        (3, "corrupt", *nulls),
    ]


def test_corrupt_records_are_quarantined_once_with_raw_bytes(spark, tmp_path):
    payloads = [trade(), None, b"made-up junk"]
    add_rows(
        tmp_path, "topic_records", [topic_record(*item) for item in enumerate(payloads)]
    )
    for _ in range(2):
        jobs.topic_decode_quarantine(spark, str(tmp_path), str(tmp_path / "work"))
    quarantine_df = spark.read.parquet(str(tmp_path / "work" / "quarantine"))
    assert collect_sorted(quarantine_df, "partition_no", "offset_no", "value") == [
        (0, 2, b"made-up junk")
    ]


def test_packaged_avro_schema_matches_trade_schema():
    assert RecordSchema.load().struct == TRADE


def test_rejects_schema_with_unsupported_type(tmp_path):
    path = tmp_path / "union.avsc"
    path.write_text(
        json.dumps({"fields": [{"name": "note", "type": ["long", "string"]}]})
    )
    with pytest.raises(ValueError, match="field note"):
        RecordSchema.load(str(path))


def test_kafka_stream_sets_starting_offsets_and_tolerates_data_loss(spark):
    topic = KafkaTopic(
        spark, "broker.invalid:1", "trades", start_from="latest", max_records=500
    )
    expected_options = {
        "subscribe": "trades",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected_options.items() <= topic.stream_options.items()
    assert "startingOffsets" not in topic.read_options


def test_from_kafka_returns_topic_record_schema(spark):
    schema = "key binary, value binary, partition int, offset long"
    kafka_df = spark.createDataFrame([], schema).withColumn(
        "timestamp", F.current_timestamp()
    )
    assert from_kafka(kafka_df).schema.toNullable() == TOPIC_RECORD
