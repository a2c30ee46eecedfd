"""Convert lake rows to the curated table schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import date_hour_columns, to_valid_timestamp
from tapeline.schemas import CURATED, LAKE_FILE
from tapeline.sources.lake import with_path_symbol

TIMESTAMP_COLUMNS = ("trade_time", "ingestion_time")


def to_curated(lake_df: DataFrame) -> DataFrame:
    """Extract the symbol from the path, convert both timestamps and recompute date and hour.

    The table holds no nulls: they are filled with 0, an empty string or false. Invalid timestamps
    default to the Unix epoch.
    """
    epoch = F.timestamp_millis(F.lit(0))
    return (
        with_path_symbol(lake_df)
        .withColumns(
            {
                name: F.coalesce(to_valid_timestamp(name), epoch)
                for name in TIMESTAMP_COLUMNS
            }
        )
        .withColumns(date_hour_columns("trade_time"))
        .select(*CURATED.names)
        .fillna(0)
        .fillna("")
        .fillna(False)
    )


def is_lossless_conversion() -> Column:
    """Return a predicate matching lake rows that :func:`to_curated` converts without defaults."""
    values = [
        to_valid_timestamp(name) if name in TIMESTAMP_COLUMNS else F.col(name)
        for name in LAKE_FILE.names
    ]
    return F.least(*map(F.isnotnull, values))
