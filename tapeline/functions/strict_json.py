"""Strict, typed JSON parsing using Spark's VARIANT type.

``from_json`` is too permissive for validation: it coerces the number 1.50 to the string "1.5" and
cannot distinguish a missing key from a null. A variant preserves each value's original type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.columns import ColumnOrName, evaluate_once


def with_parsed_json(df: DataFrame, text: ColumnOrName, output_col: str) -> DataFrame:
    """Parse ``text`` into the variant column ``output_col``; null unless it is a single JSON value.

    For duplicate keys the last value is used, which requires the session config set here.
    As the JSON standard allows, Spark's parser rejects numbers with over 1,000 digits and nesting
    that is 1,000 levels deep; these inputs also produce null.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the text in an
    # array with its own hash as a sentinel, then check that the sentinel is the second element.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_valid = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    document = F.when(is_valid, F.try_variant_get("_sealed", "$[0]", "variant"))
    return (
        df.withColumn("_sealed", evaluate_once(F.try_parse_json(wrapped)))
        .withColumn(output_col, evaluate_once(document))
        .drop("_sealed")
    )


def member(document: ColumnOrName, key: str) -> Column:
    """Return the field ``key`` as a variant; null if missing or ``document`` is not an object."""
    return F.try_variant_get(document, f"$.{key}", "variant")


def variant_as_type(value: ColumnOrName, sql_type: str) -> Column:
    """Extract a ``string``, ``bigint`` or ``boolean`` from a variant; null on a type mismatch."""
    return F.when(
        F.schema_of_variant(value) == sql_type.upper(),
        F.try_variant_get(value, "$", sql_type),
    )


def variant_as_double(value: ColumnOrName) -> Column:
    """Convert a numeric variant to a double; null for any other type."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def json_type(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type name."""
    return (
        F.when(variant_schema == "VOID", "null")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BIGINT", "integer")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.startswith("OBJECT"), "object")
        .otherwise("number")
    )
