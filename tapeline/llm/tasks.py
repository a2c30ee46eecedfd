"""Helpers for passing texts and models to Python workers with bounded memory use."""

import math
import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.texts import iter_text_blocks

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


class _PickleByValue:
    """Wrapper that unpickles as the wrapped model, even on executors without this package."""

    def __init__(self, model: object) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model so that each worker loads it once. The caller must bound its size.

    Also caps the Arrow batch size to leave memory for models, unless the session already sets it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return spark.sparkContext.broadcast(_PickleByValue(model))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    text_col: Column,
    return_type: str,
    block_bytes: int,
) -> Column:
    """Apply a kernel that returns one value per text, in blocks of about ``block_bytes``."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [kernel(block) for block in iter_text_blocks(texts, block_bytes)]
        )
        # Workers are reused, so release pooled Arrow memory that the next job may need for NumPy.
        pa.default_memory_pool().release_unused()
        return results

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(text_col)


def group_into_bins(df: DataFrame, bin_bytes: int) -> tuple[GroupedData, int]:
    """Hash rows by ``doc_id`` and ``text`` into bins of about ``bin_bytes`` of text.

    Returns the rows grouped by a new ``bin`` column, and the number of bins. Lookups are
    deduplicated per bin: each distinct word or passage is requested once, and the responses are
    cogrouped with the bin. All passes of a query reuse the same shuffle of the texts.
    """
    total_bytes = (
        df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 1
    )
    num_bins = math.ceil(
        total_bytes / bin_bytes / _get_shuffle_partitions(df)
    ) * _get_shuffle_partitions(df)
    bin_id = F.pmod(F.hash("doc_id", "text"), F.lit(num_bins))
    return group_round_robin(df.withColumn("bin", bin_id), "bin"), num_bins


def group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group rows by bin or shard id, partitioning round-robin to avoid the skew of hashing."""
    return df.repartitionById(_get_shuffle_partitions(df), F.col(id_col)).groupBy(
        id_col
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
