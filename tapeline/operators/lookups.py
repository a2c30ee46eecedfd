"""Helpers for joining large tables to listings, configuration tables and their own aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if its size as JSON is at most ``max_bytes``.

    Larger tables use a shuffle join, where adaptive query execution (AQE) splits skewed keys.
    """
    total_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return (
        F.broadcast(lookup_df)
        if total_bytes <= max_bytes
        else prepare_for_skew_join(lookup_df)
    )


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping keys, which may be skewed on the other side.

    AQE splits a skewed key only if both sides come directly from a shuffle. Passing the rows
    through a generator hides their partitioning, which forces the join to reshuffle them.
    """
    return agg_df.select(F.inline(F.array(F.struct(*agg_df.columns))))
