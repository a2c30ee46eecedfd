"""Convert between trades and topic records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions import wire
from tapeline.functions.columns import evaluate_once
from tapeline.schemas import TOPIC_RECORD, RecordSchema
from tapeline.sources.folder import ParquetFolder

DEFAULT_SCHEMA_ID = 1


def encode_trades(
    trades: DataFrame,
    schema: RecordSchema | None = None,
    schema_id: int = DEFAULT_SCHEMA_ID,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Encode each trade as a binary ``key`` and ``value``, retaining ``passthrough_columns``.

    Missing fields are filled with null, which fails the job unless the field is optional.
    """
    schema = schema or RecordSchema.load()
    for field in schema.struct:
        if field.name not in trades.columns:
            trades = trades.withColumn(field.name, F.lit(None).cast(field.dataType))
    payload = F.coalesce(
        wire.encode_record(schema),
        F.raise_error("a trade lacks a field that the record schema requires"),
    )
    key = F.col("symbol").cast("binary")
    value = wire.framed(payload, schema_id)
    return trades.select(key.alias("key"), value.alias("value"), *passthrough_columns)


def decode_records(records: DataFrame, schema: RecordSchema | None = None) -> DataFrame:
    """Add the decoded trade fields and a ``status``: ``ok``, ``no_value`` or ``corrupt``.

    The header is not validated. All trade fields are null unless the status is ``ok``, so
    partially decoded records are never exposed.
    """
    trade = wire.decoded(wire.strip_header("value"), schema or RecordSchema.load())
    status = (
        F.when(F.isnull("value"), "no_value")
        .when(F.isnull("_trade"), "corrupt")
        .otherwise("ok")
    )
    decoded = records.withColumn("_trade", evaluate_once(trade))
    return decoded.select(*records.columns, status.alias("status"), "_trade.*")


def decoded_trades(records: DataFrame, schema: RecordSchema | None = None) -> DataFrame:
    """Return the records that decode successfully, with the trade fields added."""
    return (
        decode_records(records, schema).filter(F.col("status") == "ok").drop("status")
    )


def filter_corrupt_records(decoded: DataFrame) -> DataFrame:
    """Return the rows from :func:`decode_records` whose non-null value failed to decode."""
    return decoded.filter(F.col("status") == "corrupt")


def open_quarantine(spark: SparkSession, path: str) -> ParquetFolder:
    """Open a quarantine that stores corrupt records with their partition, offset and raw bytes."""
    return ParquetFolder(spark, path, TOPIC_RECORD)
