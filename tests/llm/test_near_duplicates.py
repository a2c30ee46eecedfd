"""Test Odd Sketch estimates and near-duplicate clusters against exact pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tapeline.llm.near_duplicates import group_near_duplicates
from tapeline.llm.odd_sketches import (
    SimilarityConfig,
    compute_text_features,
    estimate_similarity,
)
from tests.llm.corpora import collect_by_id, documents, generate_text, words_of


def shingles(text: str) -> set[tuple]:
    words = words_of(text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = str(rng.random())
    return " ".join(words)


def brute_force_clusters(texts: list[str], percent: int) -> list[int]:
    sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(("edits", "tolerance"), [(0, 0), (2, 0.025), (10, 0.05)])
def test_sketch_error_decreases_as_similarity_increases(edits, tolerance):
    rng = random.Random(edits)
    originals = [generate_text(500, seed) for seed in range(50)]
    copies = [apply_random_edits(text, edits, rng) for text in originals]
    sketches = (
        compute_text_features(pa.array(originals + copies), 5)["sketch"]
        .flatten()
        .to_numpy()
    )
    bit_diffs = np.bitwise_count(
        np.bitwise_xor(*sketches.view(np.uint64).reshape(2, 50, -1))
    )
    pairs = zip(map(shingles, originals), map(shingles, copies))
    jaccard = [len(a & b) / len(a | b) for a, b in pairs]
    assert (
        np.quantile(np.abs(estimate_similarity(bit_diffs.sum(axis=1)) - jaccard), 0.9)
        <= tolerance
    )


@pytest.mark.parametrize(("percent", "tile_shingles"), [(85, 2**18), (80, 4000)])
def test_clusters_near_threshold_match_brute_force(spark, percent, tile_shingles):
    rng = random.Random(percent)
    edit_chain = [generate_text(100, 0)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    variants = [
        apply_random_edits(generate_text(120, 1), rng.choice([1, 2, 2, 2, 3]), rng)
        for _ in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_text(60, 2)} {generate_text(rng.randrange(2, 30), 10 + n)}"
        for n in range(60)
    ]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *["a b", "A  b", "a b c", ""] * 5,
    ]
    rng.shuffle(texts)
    clusters_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(percent), tile_shingles
    )
    expected = brute_force_clusters(texts, percent)
    assert 20 < len(set(expected)) < 200
    assert collect_by_id(clusters_df, "component_id") == expected


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_text(104, 1).split()
    words_b = generate_text(105, 2).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:89], words_b, words_b[:89])
    ]
    clusters_df = group_near_duplicates(documents(spark, texts), SimilarityConfig(85))
    assert sorted(clusters_df.collect()) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 101, 2, True),
        (3, 85, 3, True),
    ]


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="50%"):
        SimilarityConfig(50)
