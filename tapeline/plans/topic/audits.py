"""Audits of topic records: framing, partition load, keys and ordering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions import wire
from tapeline.operators.intervals import numbers_to_intervals
from tapeline.operators.slices import Slices, previous
from tapeline.plans.topic.records import DEFAULT_SCHEMA_ID, decoded_trades
from tapeline.schemas import RecordSchema
from tapeline.session import reliable_checkpoint


def count_records_by_header(records: DataFrame) -> DataFrame:
    """Count records and payload bytes by framing status and header."""
    frame_status = (
        F.when(F.isnull("value"), "no_value")
        .when(F.length("value") < wire.HEADER_BYTES, "short")
        .otherwise("framed")
    )
    header = F.when(
        frame_status == "framed", F.substring("value", 1, wire.HEADER_BYTES)
    )
    payload_size = F.greatest(F.length("value") - wire.HEADER_BYTES, F.lit(0)).cast(
        "long"
    )
    header_stats = records.groupBy(
        frame_status.alias("frame"), header.alias("header")
    ).agg(
        F.count("*").alias("records"),
        F.sum(payload_size).alias("payload_bytes"),
        F.max(payload_size).alias("max_payload_bytes"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    return header_stats.select(
        "frame",
        wire.header_magic("header").alias("magic"),
        wire.header_schema_id("header").alias("schema_id"),
        *header_stats.columns[2:],
    )


def compute_partition_health(records: DataFrame) -> DataFrame:
    """Compute each partition's load, missing offsets and most frequent key."""
    per_key = records.groupBy("partition_no", "key").agg(
        F.count("*").alias("records"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("value_bytes"),
    )
    key_rank = F.when(
        F.isnotnull("key"), F.struct((-F.col("records")).alias("shortfall"), "key")
    )
    totals = [F.sum(name).alias(name) for name in ("records", "value_bytes")]
    partition_load = reliable_checkpoint(
        per_key.groupBy("partition_no").agg(*totals, F.min(key_rank).alias("top"))
    )
    return partition_load.join(
        _compute_offset_coverage(records), "partition_no"
    ).select(
        "partition_no",
        "records",
        (F.col("records") / partition_load.select(F.sum("records")).scalar()).alias(
            "record_share"
        ),
        "value_bytes",
        "min_offset",
        "max_offset",
        "missing_offsets",
        "offset_gaps",
        F.hex("top.key").alias("top_key_hex"),
        F.coalesce(-F.col("top.shortfall"), F.lit(0)).alias("top_key_records"),
    )


def _compute_offset_coverage(records: DataFrame) -> DataFrame:
    """Compute each partition's offset range, missing offsets and gap count without sorting.

    Except for the first interval, a gap precedes every interval with no adjacent predecessor.
    """
    intervals = reliable_checkpoint(
        numbers_to_intervals(records, ["partition_no"], "offset_no")
    )
    next_offsets = intervals.select(
        "partition_no",
        F.try_add("high", F.lit(1)).alias("low"),
        F.lit(True).alias("continues"),
    )
    offset_count = F.sum(F.col("high") - F.col("low") + 1)
    return (
        intervals.join(next_offsets, ["partition_no", "low"], "left")
        .groupBy("partition_no")
        .agg(
            F.min("low").alias("min_offset"),
            F.max("high").alias("max_offset"),
            (F.max("high") - F.min("low") - offset_count + 1).alias("missing_offsets"),
            (F.count_if(F.isnull("continues")) - 1).alias("offset_gaps"),
        )
    )


def audit_key_order(records: DataFrame) -> DataFrame:
    """Count mismatched keys, partitions used, and out-of-order or repeated ids per symbol."""
    slices = Slices(
        records, ["partition_no", "symbol"], ["offset_no"], shape=decoded_trades
    )
    trades = decoded_trades(records).select(
        "partition_no",
        "symbol",
        "offset_no",
        "agg_trade_id",
        (~F.col("key").eqNullSafe(F.col("symbol").cast("binary"))).alias("wrong_key"),
    )
    per_partition = (
        slices.scan(trades, costly=True, previous_id=previous("agg_trade_id"))
        .groupBy("symbol", "partition_no")
        .agg(
            F.count("*").alias("records"),
            F.count_if("wrong_key").alias("wrong_keys"),
            F.lit(1).alias("partitions"),
            F.count_if(F.col("agg_trade_id") < F.col("previous_id")).alias(
                "id_regressions"
            ),
            F.count_if(F.col("agg_trade_id") == F.col("previous_id")).alias(
                "id_repeats"
            ),
        )
    )
    count_columns = per_partition.columns[2:]
    return per_partition.groupBy("symbol").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def audit_roundtrip(trades: DataFrame, schema: RecordSchema | None = None) -> DataFrame:
    """Encode and decode every trade, and count rejected and unchanged trades per symbol."""
    schema = schema or RecordSchema.load()
    encoded = trades.withColumn(
        "value", wire.framed(wire.encode_record(schema), DEFAULT_SCHEMA_ID)
    )
    decoded = encoded.withColumn(
        "returned", wire.decoded(wire.strip_header("value"), schema)
    )
    return decoded.groupBy("symbol").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("refused"),
        F.count_if(F.col("returned") == F.struct(*schema.names)).alias("identical"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).alias("frame_bytes"),
    )
