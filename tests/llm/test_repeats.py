"""Test the FM-index and duplicate span removal against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm.fm_index import FmIndex, WaveletTree
from tapeline.llm.repeats import remove_duplicate_spans
from tests.llm.corpora import collect_by_id, documents, generate_text, words_of

PASSAGES = st.lists(
    st.tuples(st.integers(-2, 3), st.text("abc", min_size=1)), min_size=1
)


@pytest.mark.parametrize("size", [1, 63, 64, 65, 300])
def test_wavelet_tree_ranks_every_symbol_at_every_position(size):
    symbols = np.random.default_rng(size).integers(0, 11, size)
    tree = WaveletTree(symbols)
    for symbol in range(symbols.max() + 1):
        expected = np.sum(symbols < symbol) + np.cumsum([0, *(symbols == symbol)])
        assert np.array_equal(
            tree.sorted_rank(np.array(symbol), np.arange(size + 1)), expected
        )


@settings(deadline=None, max_examples=150)
@given(PASSAGES, PASSAGES)
def test_matching_statistics_return_longest_matches_in_lower_id_documents(
    indexed, queries
):
    def to_arrays(passages):
        ids, texts = zip(*passages)
        words = np.array([ord(letter) - ord("a") for letter in "".join(texts)])
        return words, np.array(list(map(len, texts))), np.array(ids)

    def longest_match_length(doc_id, text):
        earlier_text = " ".join(
            other for other_id, other in indexed if other_id < doc_id
        )
        return max(size for size in range(len(text) + 1) if text[:size] in earlier_text)

    indexed = [*indexed, (3, "abc")]
    expected = [
        longest_match_length(doc_id, text[i:])
        for doc_id, text in queries
        for i in range(len(text))
    ]
    assert (
        FmIndex(*to_arrays(indexed)).matching_statistics(*to_arrays(queries)).tolist()
        == expected
    )


def brute_force_remove_repeats(texts: list[str], window: int) -> list[str]:
    seen, cleaned = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        drop_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        cleaned.append(
            " ".join(word for i, word in enumerate(words) if i not in drop_indices)
        )
        seen.update(ngrams)
    return cleaned


@pytest.mark.parametrize(
    ("window", "hot_passages"), [(13, 2000), (13, 4), (4, 30), (1, 2000)]
)
def test_span_removal_matches_brute_force_regardless_of_partitioning(
    spark, window, hot_passages
):
    rng = random.Random(window)
    shared_words = generate_text(200, 1).split()
    texts = [
        " ".join(rng.choices("ab", [5, 1], k=rng.randrange(60))) for _ in range(30)
    ]
    for seed in range(120):
        start = rng.choice([0, rng.randrange(200)])
        excerpt = shared_words[start : start + rng.randrange(10, 30)]
        texts.append(
            "\n".join(
                [
                    generate_text(seed % 3, 10 + seed),
                    *excerpt,
                    generate_text(seed % 5, 900 + seed),
                ]
            )
        )
    cleaned_df = remove_duplicate_spans(
        documents(spark, texts), window, 4096, hot_passages
    )
    assert collect_by_id(cleaned_df, "text") == brute_force_remove_repeats(
        texts, window
    )


def test_reports_removed_spans_and_keeps_intra_document_repeats(spark):
    texts = ["a b c x a b c", "a b c y z b c x", "a b c", "y z b"]
    rows = sorted(remove_duplicate_spans(documents(spark, texts), window=3).collect())
    assert [row[1:] for row in rows] == [
        (7, 0, [], texts[0]),
        (8, 6, [(0, 3), (5, 8)], "y z"),
        (3, 3, [(0, 3)], ""),
        (3, 3, [(0, 3)], ""),
    ]


def test_corpus_without_duplicate_spans_is_unchanged(spark):
    texts = [generate_text(30, seed) for seed in range(5)]
    assert (
        collect_by_id(remove_duplicate_spans(documents(spark, texts)), "text") == texts
    )
