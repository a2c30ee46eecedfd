"""Shared utilities for the supervised models."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.sources.folder import ParquetFolder

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """A model's out-of-sample predictions and a single row of error metrics."""

    predictions: DataFrame
    errors: DataFrame

    def report(self, path: str) -> None:
        """Overwrite ``path`` with the error metrics and log them."""
        folder = ParquetFolder(self.errors.sparkSession, path, self.errors.schema)
        folder.replace_all(self.errors)
        _log.info("errors in %s: %s", path, folder.read().first().asDict())


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into the ``features`` vector column that Spark ML expects."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def weighted_sum(feature_cols: Sequence[str], weights: Iterable[float]) -> Column:
    """Apply linear coefficients as a native column expression, so it stays in Spark's codegen."""
    return sum(
        (F.col(name) * float(w) for name, w in zip(feature_cols, weights)), F.lit(0.0)
    )
