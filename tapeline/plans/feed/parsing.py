"""Validate feed messages and map them to trade records.

A message is valid if it is a strict JSON object whose ``data`` object has all of
:data:`FEED_FIELDS` with the expected JSON types. Keys are case-sensitive, duplicate keys use the
last value, and unknown keys are ignored. Strings are never trimmed or coerced to numbers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.columns import evaluate_once
from tapeline.functions.strict_json import member, variant_as_type, with_parsed_json
from tapeline.schemas import TRADE
from tapeline.sources.folder import ParquetFolder

# Maps the exchange's one-letter keys to trade columns, in the order the keys are sent.
FEED_FIELDS = {
    "s": "symbol",
    "a": "agg_trade_id",
    "p": "price",
    "q": "quantity",
    "f": "first_trade_id",
    "l": "last_trade_id",
    "T": "trade_time",
    "m": "is_buyer_maker",
}
_SQL_TYPES = {
    key: TRADE[name].dataType.simpleString() for key, name in FEED_FIELDS.items()
}

# Fast path: nearly all messages are compact, in the exchange's key order and free of escapes. One
# regex validates them and captures their values at a fraction of the cost of a JSON parser.
_TEXT = r'[^"\\\x00-\x1F]*+'
_INTEGER = r"-?(?:0|[1-9][0-9]{0,17}+)"
_CAPTURE_PATTERNS = {
    "string": f'"({_TEXT})"',
    "bigint": f"({_INTEGER})",
    "boolean": "(true|false)",
}
_UNUSED_FIELD_PATTERN = (
    rf'"(?![{"".join(FEED_FIELDS)}]")\w++":(?:"{_TEXT}"|{_INTEGER}|true|false)'
)
_FAST_PATH_PATTERN = (
    rf'\{{"stream":"({_TEXT})","data":\{{(?:{_UNUSED_FIELD_PATTERN},){{0,8}}+'
    + ",".join(
        f'"{key}":{_CAPTURE_PATTERNS[sql_type]}' for key, sql_type in _SQL_TYPES.items()
    )
    + rf"(?:,{_UNUSED_FIELD_PATTERN}){{0,8}}+\}}\}}"
)


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``stream``, the trade columns and, for invalid messages, ``reason`` and ``field``.

    ``reason`` is the first failed check among ``not_json``, ``no_data``, ``missing_field`` and
    ``wrong_type``. For the last two, ``field`` holds the first offending key.
    """
    fast_path_values = F.col("_usual")
    data = F.col("_data")
    is_fast_path = fast_path_values[len(FEED_FIELDS)] != ""
    data_type = f"struct<{', '.join(f'{key}: variant' for key in FEED_FIELDS)}>"

    df = messages_df.withColumn(
        "_usual", evaluate_once(_extract_fast_path_values(F.col("value")))
    )
    df = with_parsed_json(df, F.when(~is_fast_path, F.col("value")), "_document")
    df = df.withColumn("_data", F.try_variant_get("_document", "$.data", data_type))

    def extract_value(index: int, variant: Column, sql_type: str) -> Column:
        return F.when(is_fast_path, fast_path_values[index].cast(sql_type)).otherwise(
            variant_as_type(variant, sql_type)
        )

    values = {"stream": extract_value(0, member("_document", "stream"), "string")}
    for index, (key, name) in enumerate(FEED_FIELDS.items(), start=1):
        values[name] = extract_value(index, data[key], _SQL_TYPES[key])

    missing_key = F.coalesce(*(F.when(data[key].isNull(), key) for key in FEED_FIELDS))
    wrong_type_key = F.coalesce(
        *(F.when(F.isnull(name), key) for key, name in FEED_FIELDS.items())
    )
    reason = (
        F.when(is_fast_path, None)
        .when(F.isnull("_document"), "not_json")
        .when(data.isNull(), "no_data")
        .when(missing_key.isNotNull(), "missing_field")
        .when(wrong_type_key.isNotNull(), "wrong_type")
    )
    invalid_field = F.when(data.isNotNull(), F.coalesce(missing_key, wrong_type_key))
    return (
        df.withColumns(values)
        .withColumns({"reason": reason, "field": invalid_field})
        .drop("_usual", "_document", "_data")
    )


def _extract_fast_path_values(value: Column) -> Column:
    """Extract the stream name and eight field values, or nine empty strings if the regex fails."""
    replacement = '"'.join(f"${group}" for group in range(1, len(FEED_FIELDS) + 2))
    return F.split(
        F.regexp_replace(value, rf"(?s)\A(?:{_FAST_PATH_PATTERN}\z|.*)", replacement),
        '"',
    )


def get_accepted_trades(
    parsed_df: DataFrame, timestamp: Column | None = None
) -> DataFrame:
    """Keep valid messages and add ``ingestion_time`` from ``timestamp``, else ``received_at``."""
    ingestion_ms = F.unix_millis("received_at" if timestamp is None else timestamp)
    return parsed_df.filter(F.isnull("reason")).withColumn(
        "ingestion_time", ingestion_ms
    )


def get_rejected_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation."""
    return parsed_df.filter(F.isnotnull("reason"))


def open_quarantine_folder(spark: SparkSession, path: str) -> ParquetFolder:
    """Open the quarantine folder for rejected messages, with all columns needed to replay them."""
    message_schema = (
        "message_id long, config_id long, received_at timestamp, value string"
    )
    return ParquetFolder(spark, path, f"{message_schema}, reason string, field string")
