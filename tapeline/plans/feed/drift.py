"""Profile the keys and JSON types in feed messages to detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.strict_json import json_type, with_parsed_json
from tapeline.plans.feed.parsing import FEED_FIELDS


def profile_message_keys(messages_df: DataFrame) -> DataFrame:
    """Count messages by key and JSON type, in both the envelope and ``data``.

    Messages are first grouped by their text with literals masked, so only a few strings are parsed.
    """
    templates_df = messages_df.groupBy(
        _mask_literals(F.col("value")).alias("shape")
    ).agg(
        F.count("*").alias("messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    fields_by_level = F.create_map(
        F.lit("envelope"),
        F.try_variant_get("document", "$", "map<string, variant>"),
        F.lit("data"),
        F.try_variant_get("document", "$.data", "map<string, variant>"),
    )
    stat_cols = ["messages", "first_seen", "last_seen"]
    fields_df = (
        with_parsed_json(templates_df, "shape", "document")
        .select(*stat_cols, F.explode(fields_by_level).alias("level", "members"))
        .select(*stat_cols, "level", F.explode("members").alias("field", "member"))
        .withColumn("schema", F.schema_of_variant("member"))
    )
    return (
        fields_df.groupBy(
            "level", "field", json_type(F.col("schema")).alias("json_type")
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "mapped", (F.col("level") == "data") & F.col("field").isin(*FEED_FIELDS)
        )
    )


def _mask_literals(value: Column) -> Column:
    """Mask plain strings and short integers, preserving keys, types and syntax errors.

    In JSON, a quote that follows a letter or digit always closes a string, so both patterns can
    match only right after a key.
    """
    masked = F.regexp_replace(value, r'":"(?<=\w":")[^"\\\x00-\x1F]*+"', '":""')
    return F.regexp_replace(masked, r'":(?<=\w":)[1-9][0-9]{0,17}+(?=[,}])', '":0')
