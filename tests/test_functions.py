"""Tests for time, amount and partition path functions. The session time zone is far from UTC."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions import amounts, folders, times
from tests.awkward import INVALID_AMOUNTS, EXTREME_AMOUNTS, EDGE_CASE_SYMBOLS
from tests.builders import DAY, GREATEST_LONG, START_MS


def evaluate(spark, sql_type: str, inputs: list, *expressions: Column) -> dict:
    """Evaluate ``expressions`` with ``inputs`` as column ``x`` and return results keyed by input."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {sql_type}")
    return {row[0]: row[1:] for row in df.select("x", *expressions).collect()}


def test_epoch_ms_converts_to_utc_date_hour_and_month(spark):
    year_1900 = -2_208_988_800_000
    year_2300 = 10_413_792_000_000
    expected = {
        START_MS + 2 * DAY - 1: (date(2024, 12, 31), 23, 202412),
        START_MS + 2 * DAY: (date(2025, 1, 1), 0, 202501),
        -1: (date(1969, 12, 31), 23, 196912),
        year_1900: (date(1900, 1, 1), 0, 190001),
        year_2300 - 1: (date(2299, 12, 31), 23, 229912),
        **dict.fromkeys(
            [year_1900 - 1, year_2300, GREATEST_LONG, None], (None, None, None)
        ),
    }
    timestamp = times.to_valid_timestamp("x")
    expressions = [
        times.utc_date(timestamp),
        times.utc_hour(timestamp),
        times.utc_month(timestamp),
    ]
    assert evaluate(spark, "long", list(expected), *expressions) == expected


def test_is_valid_amount_accepts_only_plain_positive_numbers(spark):
    expected = dict.fromkeys(INVALID_AMOUNTS, (False,)) | dict.fromkeys(
        EXTREME_AMOUNTS, (True,)
    )
    assert (
        evaluate(spark, "string", list(expected), amounts.is_valid_amount("x"))
        == expected
    )


def test_amounts_round_trip_through_integer_units(spark):
    expected = {
        Decimal(text): (Decimal(text).scaleb(8), Decimal(text))
        for text in EXTREME_AMOUNTS
    }
    units = amounts.to_units("x")
    round_tripped = amounts.from_units(amounts.to_units("x"))
    assert (
        evaluate(spark, "decimal(18,8)", list(expected), units, round_tripped)
        == expected
    )


def test_partition_value_escaping_matches_spark(spark, tmp_path):
    ascii_chunks = [
        "".join(map(chr, range(start, start + 43))) for start in (1, 44, 87)
    ]
    symbols = [
        symbol for symbol in EDGE_CASE_SYMBOLS if symbol != folders.DEFAULT_PARTITION
    ]
    df = spark.createDataFrame(enumerate(symbols + ascii_chunks), "place int, x string")
    df.write.partitionBy("x").parquet(str(tmp_path / "written"))
    written_values = {
        path.name.removeprefix("x=") for path in tmp_path.glob("written/x=*")
    }
    assert {
        row[0] for row in df.select(folders.escape_partition_value("x")).collect()
    } == written_values
    round_tripped = folders.unescaped(folders.escape_partition_value("x"))
    assert [
        row.x for row in df.filter(~round_tripped.eqNullSafe(F.col("x"))).collect()
    ] == [""]


def test_extracts_first_partition_value_and_parent_folder(spark):
    expected = {
        "a/symbol=A%2FB/symbol=C/f.parquet": ("A%2FB", "a/symbol=A%2FB/symbol=C"),
        "symbol=/f.parquet": ("", "symbol="),
        "f.parquet": ("", ""),
    }
    expressions = [
        folders.extract_partition_value("x", "symbol"),
        folders.parent_folder("x"),
    ]
    assert evaluate(spark, "string", list(expected), *expressions) == expected
