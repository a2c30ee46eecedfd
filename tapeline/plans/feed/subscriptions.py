"""Build stream URLs and filter messages based on producer subscriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.operators.lookups import broadcast_if_small

# Suffix of the exchange's aggregate trade stream names.
STREAM_SUFFIX = "@aggTrade"


def to_stream_names(symbols: Column) -> Column:
    """Map an array of symbols to stream names, keeping order and duplicates but dropping nulls."""
    non_null_symbols = F.array_compact(symbols)
    return F.transform(
        non_null_symbols, lambda symbol: F.concat(F.lower(symbol), F.lit(STREAM_SUFFIX))
    )


def build_combined_urls(configs_df: DataFrame) -> DataFrame:
    """Build one combined-stream URL per config, covering all of its streams."""
    stream_names = to_stream_names(F.col("symbols"))
    url = F.concat("base_url", F.lit("?streams="), F.array_join(stream_names, "/"))
    return configs_df.select(
        "config_id", url.alias("url"), F.size(stream_names).alias("streams")
    )


def filter_subscribed(parsed_df: DataFrame, configs_df: DataFrame) -> DataFrame:
    """Keep the parsed messages from streams that their producer config subscribes to."""
    subscriptions_df = configs_df.select(
        "config_id", F.explode(to_stream_names(F.col("symbols"))).alias("stream")
    )
    return parsed_df.join(
        broadcast_if_small(subscriptions_df), ["config_id", "stream"], "left_semi"
    )
