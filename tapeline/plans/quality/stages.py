"""Reconcile trades across the feed, the topic, the lake and the curated table.

Sets of stages are encoded as bitmasks, so duplicates aggregate to one row before a shuffle.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.bitmaps import (
    bitmap_block_start,
    holds,
    bitmask_agg,
    set_bit_positions,
)
from tapeline.functions.folders import escape_partition_value
from tapeline.operators.lookups import broadcast_if_small, prepare_for_skew_join
from tapeline.operators.slices import Slices, previous
from tapeline.plans.feed.parsing import get_accepted_trades, parse_messages
from tapeline.plans.topic.records import decoded_trades
from tapeline.schemas import TRADE
from tapeline.session import reliable_checkpoint
from tapeline.sources.lake import with_path_symbol

STAGES = ("feed", "topic", "lake", "curated")

_TRADE_KEY = ["symbol", "agg_trade_id"]
_VALUE_COLUMNS = [
    name for name in TRADE.names if name not in (*_TRADE_KEY, "ingestion_time")
]


def union_stage_trades(
    messages: DataFrame, records: DataFrame, lake_rows: DataFrame, curated: DataFrame
) -> DataFrame:
    """Union the trades from all stages, tagging each row with its stage's bit in ``stages``.

    Symbols are escaped as partition values to match the lake and the curated table.
    """
    escaped_symbol = escape_partition_value("symbol")
    trades_by_stage = {
        "feed": get_accepted_trades(parse_messages(messages)).withColumn(
            "symbol", escaped_symbol
        ),
        "topic": decoded_trades(records).withColumn("symbol", escaped_symbol),
        "lake": with_path_symbol(lake_rows).filter(F.isnotnull("agg_trade_id")),
        "curated": curated.withColumn("trade_time", F.unix_millis("trade_time")),
    }
    tagged_dfs = [
        trades_by_stage[stage].select(
            *_TRADE_KEY, *_VALUE_COLUMNS, F.lit(1 << bit).alias("stages")
        )
        for bit, stage in enumerate(STAGES)
    ]
    return reduce(DataFrame.union, tagged_dfs)


def reconcile(stage_trades: DataFrame) -> DataFrame:
    """Count each symbol's trades by the combination of stages that contain them."""
    blocks = _aggregate_id_bitmasks(stage_trades)
    # An id matches a combination if it is set in the masks of exactly those stages.
    stage_masks = [
        F.when(_has_stage("stages", stage), F.col(stage)).otherwise(
            F.bitwise_not(stage)
        )
        for stage in STAGES
    ]
    return (
        blocks.withColumn("stages", F.explode(F.lit(list(range(1, 2 ** len(STAGES))))))
        .withColumn("mask", reduce(lambda acc, mask: acc.bitwiseAND(mask), stage_masks))
        .filter(F.col("mask") != 0)
        .withColumn("places", set_bit_positions("mask"))
        .groupBy(
            "symbol",
            *(_has_stage("stages", stage).alias(f"in_{stage}") for stage in STAGES),
        )
        .agg(
            F.sum(F.size("places")).alias("trades"),
            F.min(F.col("block") + F.array_min("places")).alias("min_id"),
            F.max(F.col("block") + F.array_max("places")).alias("max_id"),
        )
    )


def find_value_conflicts(stage_trades: DataFrame) -> DataFrame:
    """Return each version of a trade that is missing from a stage containing another version.

    Values are compared only for ids present in at least two stages, and only in blocks whose
    per-stage checksums (sums of row hashes) differ.
    """
    row_hash = F.xxhash64(
        *_TRADE_KEY, *_VALUE_COLUMNS, *map(F.isnull, _VALUE_COLUMNS)
    ).cast("decimal(20,0)")
    checksums = F.array(
        *(F.sum(F.when(_has_stage("stages", stage), row_hash)) for stage in STAGES)
    )
    shared_masks = (
        F.col(left).bitwiseAND(F.col(right)) for left, right in combinations(STAGES, 2)
    )
    mismatched_blocks = reliable_checkpoint(
        _aggregate_id_bitmasks(stage_trades, checksums.alias("sums"))
        .filter(F.array_min("sums") != F.array_max("sums"))
        .select(
            "symbol",
            "block",
            reduce(lambda a, b: a.bitwiseOR(b), shared_masks).alias("shared"),
        )
        .filter(F.col("shared") != 0)
    )
    versions = reliable_checkpoint(
        stage_trades.withColumn("block", bitmap_block_start("agg_trade_id"))
        .join(broadcast_if_small(mismatched_blocks), ["symbol", "block"])
        .filter(holds("shared", "agg_trade_id"))
        .groupBy(*_TRADE_KEY, *_VALUE_COLUMNS)
        .agg(F.bit_or("stages").alias("stages"))
    )
    conflicts = (
        versions.groupBy(*_TRADE_KEY)
        .agg(
            F.bit_or("stages").alias("any_version"),
            F.bit_and("stages").alias("all_versions"),
        )
        .filter(F.col("any_version") != F.col("all_versions"))
    )
    return (
        versions.join(prepare_for_skew_join(conflicts), _TRADE_KEY)
        .withColumn("others", F.col("any_version") - F.col("stages"))
        .filter(F.col("others") != 0)
        .withColumns(
            {"held_by": _stage_names("stages"), "lacking_in": _stage_names("others")}
        )
        .select(*_TRADE_KEY, *_VALUE_COLUMNS, "held_by", "lacking_in")
    )


def summarize_gap_recovery(stage_trades: DataFrame) -> DataFrame:
    """Count the trades in each curated id gap by the nearest upstream stage that still has them.

    ``to_refetch`` counts trades available only from the exchange. Like ``missing``, it is null on
    64-bit overflow.
    """
    blocks = reliable_checkpoint(_aggregate_id_bitmasks(stage_trades))
    max_curated_id = F.col("block") + F.array_max(set_bit_positions("curated"))
    with_previous = Slices(blocks, ["symbol"], ["block"]).scan(
        blocks, earlier=previous(max_curated_id)
    )

    # Split each gap into one segment per block it spans, from a bit position to the next curated
    # id. Every block also starts with a segment, which may be empty and only mark the end of a gap.
    curated_mask = F.col("curated")
    bit_position = F.col("place")
    segment_starts = (
        F.shiftleft(curated_mask, 1)
        .bitwiseAND(F.bitwise_not(curated_mask))
        .bitwiseOR(1)
    )
    shifted_mask = F.call_function("shiftrightunsigned", curated_mask, bit_position)
    decremented = F.coalesce(
        F.try_subtract(shifted_mask, F.lit(1)), F.bitwise_not(shifted_mask)
    )
    segment_mask = F.call_function(
        "shiftleft", decremented.bitwiseAND(F.bitwise_not(shifted_mask)), bit_position
    )
    start_id = F.col("block") + bit_position
    previous_id = F.col("below")
    next_id = F.min("above")
    segments = with_previous.withColumn(
        "place", F.explode(set_bit_positions(segment_starts))
    ).withColumns(
        {
            "piece": segment_mask,
            "below": F.when(bit_position > 0, start_id - 1).otherwise(F.col("earlier")),
            "above": F.when(shifted_mask != 0, start_id + F.bit_count(segment_mask)),
        }
    )

    remaining_mask, counts = F.col("piece"), {}
    for stage in ("lake", "topic", "feed"):
        counts[f"from_{stage}"] = F.sum(
            F.bit_count(remaining_mask.bitwiseAND(F.col(stage)))
        )
        remaining_mask = remaining_mask.bitwiseAND(F.bitwise_not(stage))
    missing_count = F.try_subtract(next_id, F.try_add(previous_id, F.lit(1)))
    recovery_plan = segments.groupBy("symbol", previous_id).agg(
        F.try_add(previous_id, F.lit(1)).alias("gap_start"),
        F.try_subtract(next_id, F.lit(1)).alias("gap_end"),
        missing_count.alias("missing"),
        *(count.alias(name) for name, count in counts.items()),
        (missing_count - sum(counts.values())).alias("to_refetch"),
    )
    return recovery_plan.filter(F.col("gap_start") <= F.col("gap_end")).drop("below")


def _aggregate_id_bitmasks(stage_trades: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ids by symbol and ``block`` into one bitmask per stage, plus ``extra_aggs``."""
    masks = [
        bitmask_agg(F.when(_has_stage("stages", stage), F.col("agg_trade_id")), stage)
        for stage in STAGES
    ]
    return stage_trades.groupBy("symbol", bitmap_block_start("agg_trade_id")).agg(
        *masks, *extra_aggs
    )


def _has_stage(mask: str, stage: str) -> Column:
    return F.getbit(mask, F.lit(STAGES.index(stage))) == 1


def _stage_names(mask: str) -> Column:
    return F.concat_ws(
        ",", *(F.when(_has_stage(mask, stage), stage) for stage in STAGES)
    )
