"""Pairwise Pearson correlations between many series, using tiled matrix multiplication."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES_PER_TILE = 128
STEPS_PER_TILE = 4_096

# Variance up to this fraction of the mean square is treated as rounding error in a constant series.
_ZERO_VARIANCE_TOLERANCE = 1e-13
_MOMENTS = ("n", "x", "y", "xx", "yy", "xy")


def pairwise_correlations(
    points_df: DataFrame,
    num_series: int,
    series_per_tile: int = SERIES_PER_TILE,
    steps_per_tile: int = STEPS_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series over their shared steps.

    ``points_df`` has a string ``series``, a non-negative ``step`` and a ``value``. The result has
    series ``a`` < ``b``, their shared ``steps`` and a ``correlation``, null if either is constant.

    A self-join would produce a row for every pair at every step. Instead, each task processes two
    tiles of bounded size and returns only the partial sums for their pairs.
    """
    num_bands = max(math.ceil(num_series / series_per_tile), 1)
    band = F.pmod(F.xxhash64("series"), F.lit(num_bands))
    other_band = F.col("partner")
    tiled_df = points_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    ).select(
        "series",
        "step",
        "value",
        band.alias("band"),
        F.least(band, other_band).alias("left"),
        F.greatest(band, other_band).alias("right"),
        F.floor(F.col("step") / steps_per_tile).alias("stretch"),
    )
    schema = "a string, b string, " + ", ".join(f"{name} double" for name in _MOMENTS)
    moments_df = (
        tiled_df.groupBy("left", "right", "stretch")
        .applyInPandas(_compute_tile_moments, schema)
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in _MOMENTS))
    )

    def comoment(left_col: str, right_col: str) -> Column:
        return F.col(left_col + right_col) - F.col(left_col) * F.col(right_col) / F.col(
            "n"
        )

    has_variance = [
        comoment(name, name) > _ZERO_VARIANCE_TOLERANCE * F.col(name + name)
        for name in "xy"
    ]
    pearson = comoment("x", "y") / F.sqrt(comoment("x", "x") * comoment("y", "y"))
    clamped = F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    return moments_df.select(
        "a",
        "b",
        F.col("n").cast("long").alias("steps"),
        F.when(has_variance[0] & has_variance[1], clamped).alias("correlation"),
    )


def _compute_tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
    pivoted = tile.pivot(
        index=["series", "band"], columns="step", values="value"
    ).sort_index()
    names, bands = (
        pivoted.index.get_level_values(level).to_numpy() for level in ("series", "band")
    )
    present = pivoted.notna().to_numpy(float)
    values = pivoted.fillna(0.0).to_numpy()
    counts = present @ present.T
    sums = values @ present.T
    square_sums = values**2 @ present.T
    # To avoid double counting, emit same-band pairs only when the band is paired with itself.
    pair_mask = (bands[:, None] != bands) | (
        tile["left"].iloc[0] == tile["right"].iloc[0]
    )
    a, b = np.nonzero(np.triu(pair_mask & (counts > 0), 1))
    matrices = (counts, sums, sums.T, square_sums, square_sums.T, values @ values.T)
    moments = {name: matrix[a, b] for name, matrix in zip(_MOMENTS, matrices)}
    return pd.DataFrame({"a": names[a], "b": names[b], **moments})
