"""Count values that pass the producer's type check but are invalid for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.amounts import is_valid_amount
from tapeline.functions.times import DAY, add_seconds, utc_date
from tapeline.operators.lookups import broadcast_if_small
from tapeline.schemas import AMOUNT


def check_value_quality(curated: DataFrame, markets: DataFrame) -> DataFrame:
    """Count violations of each quality rule per symbol and day. A row can violate several rules."""
    market_lookup = markets.select("symbol", "tick_size", F.lit(True).alias("listed"))
    tick_size = F.col("tick_size")
    ingestion_time = F.col("ingestion_time")
    is_valid_price = is_valid_amount("price")
    violations = {
        "bad_price": ~is_valid_price,
        "bad_quantity": ~is_valid_amount("quantity"),
        "off_tick": F.when(
            is_valid_price & (tick_size > 0),
            F.col("price").try_cast(AMOUNT) % tick_size != 0,
        ),
        "ingested_early": ingestion_time < F.col("trade_time"),
        "ingested_day_late": ingestion_time > add_seconds("trade_time", DAY),
    }
    return (
        curated.join(broadcast_if_small(market_lookup), "symbol", "left")
        .fillna(False, ["listed"])
        .groupBy("symbol", utc_date("trade_time").alias("date"), "listed")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(cond).alias(name) for name, cond in violations.items())
        )
    )
