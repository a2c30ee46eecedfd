"""Test multi-index hashing against brute-force nearest neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from tapeline.llm.binary_codes import MultiIndex, Quantiser
from tapeline.llm.neighbours import nearest_neighbours
from tapeline.llm.queries import embedding_neighbours


@pytest.mark.parametrize("size", [0, 1, 40, 3000])
def test_index_returns_exactly_the_codes_within_hamming_radius(size):
    rng = np.random.default_rng(size)
    codes = np.packbits(rng.random((size, 64)) < rng.random((size, 1))).view(np.uint64)
    index = MultiIndex(codes)
    for code in [np.uint64(0), *codes[:3]]:
        for radius in range(65):
            expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
            assert np.array_equal(index.within(code, radius), expected)


def test_learned_rotation_has_lower_quantisation_error_than_pca():
    sample = np.random.default_rng(1).normal(size=(500, 64)) * np.linspace(0.1, 3, 64)
    quantiser = Quantiser.fit(sample)
    assert np.allclose(quantiser.projection.T @ quantiser.projection, np.eye(64))
    assert np.abs(sample @ quantiser.projection).sum() > 1.1 * np.abs(sample).sum()


@pytest.mark.parametrize("width", [16, 64, 96])
def test_recall_across_multiple_shards_and_blocks(spark, width):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(3000, width)).astype(np.float32)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(matrix)})
    )
    rows = nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        sample_rows=1000,
        shard_rows=1000,
        block_rows=80,
    ).collect()

    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    cosines = unit_vectors[::20] @ unit_vectors.T
    ground_truth = np.argsort(-cosines, axis=1)[:, 1:6]
    assert len(rows) == ground_truth.size
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id // 20] for row in rows]) >= 0.9
    )
    assert all(
        abs(row.score - cosines[row.query_id // 20, row.vec_id]) < 1e-12 for row in rows
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, odd_corpus):
    rows = sorted(embedding_neighbours(spark, odd_corpus).collect())
    assert {row.query_id for row in rows} == {300, 350, 400, 450, 500}
    assert [row[1:] for row in rows if row.query_id == 350] == [
        (1, 300, 1.0),
        (2, 400, 1.0),
        (3, 450, 0.0),
        (4, 500, -1.0),
    ]
    assert [row.vec_id for row in rows if row.query_id == 450] == [300, 350, 400, 500]
