"""Exponentially decaying sums without a sequential pass."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.columns import integer_divide

# Weights in a block may reach e**200, well within double range; below e**-745 they underflow to 0.
_MAX_GROWTH_EXPONENT = 200
_UNDERFLOW_EXPONENT = 745


def with_decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    terms: Mapping[str, tuple[Column, float]],
) -> DataFrame:
    """Add, for each ``name: (value, decay)``, the series ``s[n] = decay * s[n - 1] + value[n]``.

    ``step_col`` must number each key's rows from 0 without gaps. Within a block of steps, the
    recurrence is a running sum of values scaled to the block's start. Each block's total propagates
    to later blocks until its weight underflows to zero, so there is no truncation error.
    """
    decay_rates = [-math.log(decay) for _, decay in terms.values()]
    block_size = max(int(_MAX_GROWTH_EXPONENT / max(decay_rates)), 1)
    max_blocks_ahead = math.ceil(_UNDERFLOW_EXPONENT / (min(decay_rates) * block_size))
    offset = F.col("_offset")
    blocks_ahead = F.col("_ahead")

    indexed_df = df.withColumns(
        {
            "_block": integer_divide(F.col(step_col), block_size),
            "_offset": F.col(step_col) % block_size,
        }
    )
    scaled_df = indexed_df.withColumns(
        {name: value * F.pow(decay, -offset) for name, (value, decay) in terms.items()}
    )
    carries_df = (
        scaled_df.groupBy(*keys, "_block")
        .agg(*(F.sum(name).alias(name) for name in terms))
        .withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(max_blocks_ahead))))
        .select(
            *keys,
            (F.col("_block") + blocks_ahead).alias("_block"),
            F.lit(-1).alias("_offset"),
            *(
                (F.col(name) * F.pow(decay, blocks_ahead * block_size)).alias(name)
                for name, (_, decay) in terms.items()
            ),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(offset)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        n: F.sum(n).over(running_window) * F.pow(decay, offset)
        for n, (_, decay) in terms.items()
    }
    return (
        scaled_df.unionByName(carries_df, allowMissingColumns=True)
        .withColumns(sums)
        .filter(offset >= 0)
        .drop("_block", "_offset")
    )
