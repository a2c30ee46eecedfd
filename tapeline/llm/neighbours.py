"""Approximate nearest neighbours by cosine similarity: multi-index hashing, then exact reranking.

Vectors are hash-partitioned into shards and queries into blocks. Each (shard, block) pair is one
group of bounded size, which indexes the shard's codes, retrieves those within the Hamming radius of
each query and scores their float vectors. Each group emits only the top results per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.arrays import parent_row_indices, concat_ranges
from tapeline.llm.binary_codes import CODE_BITS, MultiIndex, Quantiser

_NUM_CALIBRATION_QUERIES = 512
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    sample_rows: int = 4096,
    shard_rows: int = 2**15,
    block_rows: int = 2**12,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an ``embedding``; other columns are ignored. The score is the
    exact cosine similarity, ties go to the smaller id, and a query's own id is excluded. The codes
    and the radius for the target ``recall`` are fitted on ``sample_rows`` vectors; all rows are
    indexed. The radius grows for a query with too few candidates, so it gets ``k`` if available.

    Rows with a null id, and vectors that are null, zero or have a null or non-finite component,
    are filtered out. Shorter vectors are zero-padded. Duplicate ids count once, with their best
    score. The result is empty if there are no queries or no other vectors.
    """
    queries = _filter_valid_embeddings(queries)
    vectors = _filter_valid_embeddings(vectors)
    shape_aggs = [F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))]
    n_queries, query_dim = queries.agg(*shape_aggs).first()
    n_vectors, vector_dim = vectors.agg(*shape_aggs).first()
    sample = (
        vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(sample_rows).toArrow()
    )
    search = _Search.fit(
        _normalise_embeddings(sample, max(vector_dim, query_dim)), k, recall
    )

    n_shards = math.ceil(n_vectors / shard_rows) or 1
    n_blocks = math.ceil(n_queries / block_rows) or 1
    vector_groups = _partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    query_groups = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        lambda block, shard: search.run(block, shard),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    # Re-alias the columns to avoid an ambiguous cogroup when both sides come from the same table.
    return valid_df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition rows by ``vec_id`` and replicate them for each partition of the other side."""
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    return df.select(
        "*", partition_id.alias(partition_col), replica_id.alias(replica_col)
    )


def _normalise_embeddings(table: pa.Table, dim: int) -> np.ndarray:
    """Return the embeddings as a matrix of doubles with L2-normalised rows."""
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    matrix = np.zeros((len(table), dim))
    indices = parent_row_indices(lengths), concat_ranges(0, lengths)
    matrix[indices] = pc.list_flatten(table["embedding"]).to_numpy()
    # Rescale first, since squaring a very large or small component would overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _Search:
    quantiser: Quantiser
    radius: int
    k: int

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, recall: float) -> "_Search":
        """Fit the quantiser and calibrate the Hamming radius to reach ``recall`` on the sample.

        Neighbours in the full table are no farther than those in a sample of it.
        """
        quantiser = Quantiser.fit(sample if len(sample) else np.eye(sample.shape[1]))
        if len(sample) <= k:
            return cls(quantiser, CODE_BITS, k)
        codes = quantiser.encode(sample)
        cosines = sample[:_NUM_CALIBRATION_QUERIES] @ sample.T
        np.fill_diagonal(cosines, -np.inf)
        nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
        distances = np.bitwise_count(codes[nearest] ^ codes[: len(nearest), None])
        return cls(quantiser, int(np.quantile(distances, recall, method="higher")), k)

    def run(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        """Search a shard for the top ``k`` neighbours of each query in a block."""
        queries, vectors = (
            _normalise_embeddings(table, len(self.quantiser.centre))
            for table in (block, shard)
        )
        ids = shard["vec_id"].to_numpy()
        index = MultiIndex(self.quantiser.encode(vectors))
        # Over-fetch so that k distinct ids remain even if every duplicate id is retrieved.
        min_candidates = self.k + len(ids) - len(np.unique(ids))
        results = [_NEIGHBOURS_SCHEMA.empty_table()]
        for query_id, query, code in zip(
            block["vec_id"].to_numpy(), queries, self.quantiser.encode(queries)
        ):
            for radius in range(self.radius, CODE_BITS + 1):
                candidates = index.within(code, radius)
                candidates = candidates[ids[candidates] != query_id]
                if len(candidates) >= min_candidates:
                    break
            # Unlike a matrix product, this gives equal vectors exactly equal scores.
            scores = np.einsum("vd,d->v", vectors.take(candidates, axis=0), query)
            top_indices = _top_k_indices(scores, ids[candidates], min_candidates)
            columns = [
                np.full(len(top_indices), query_id),
                ids[candidates[top_indices]],
                scores[top_indices],
            ]
            results.append(pa.table(columns, schema=_NEIGHBOURS_SCHEMA))
        pairs = pa.concat_tables(results).group_by(
            ["query_id", "vec_id"], use_threads=False
        )
        return pairs.aggregate([("score", "max")]).rename_columns(
            _NEIGHBOURS_SCHEMA.names
        )


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, with ties going to the smaller id."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= threshold)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
