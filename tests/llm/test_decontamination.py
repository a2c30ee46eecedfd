"""Test the q-gram filter and banded alignment against brute-force alignment."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tapeline.llm.decontamination import (
    BenchmarkIndex,
    MatchTolerance,
    find_contamination,
)
from tapeline.llm.queries import benchmark_leaks, read_corpus_table
from tests.llm.corpora import LEAKED_ITEM, collect_by_id, documents, generate_text


def min_edit_distance(passage: str, text: str) -> int:
    text_chars = np.array(list(text), "U1")
    gap_costs = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        next_row = row + 1
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + (text_chars != char))
        row = np.minimum.accumulate(next_row - gap_costs) + gap_costs
    return row.min()


def brute_force_leaks(
    text: str, items: list[str], tolerance: MatchTolerance
) -> list[dict]:
    matches = []
    for item_id, item in enumerate(items):
        size = min(len(item), tolerance.passage_chars)
        starts = {*range(0, len(item) - size, tolerance.stride), len(item) - size}
        edits = min(
            min_edit_distance(item[start : start + size], text) for start in starts
        )
        if size >= tolerance.min_chars and edits <= tolerance.edits(size):
            matches.append({"item_id": item_id, "edits": edits})
    return matches


def search(
    texts: list[str], items: list[str], tolerance: MatchTolerance = MatchTolerance()
) -> list:
    index = BenchmarkIndex(pa.array(range(len(items))), pa.array(items), tolerance)
    return index.search(pa.array(texts)).to_pylist()


@pytest.mark.parametrize(
    "tolerance", [MatchTolerance(), MatchTolerance(30, 7, 0.15, 12, 4)]
)
def test_filter_has_no_false_negatives_within_max_edit_distance(tolerance):
    rng = random.Random(4)

    def random_text(size: int) -> str:
        return "".join(rng.choices("abcdéš", k=size))

    items = [random_text(size) for size in (9, 32, 40, 99, 100, 101, 150)]
    texts = []
    for _ in range(120):
        edited = rng.choice(items)
        for _ in range(rng.randrange(1 + len(edited) // 5)):
            pos = rng.randrange(len(edited))
            edited = (
                edited[:pos]
                + random_text(rng.randrange(3))
                + edited[pos + rng.randrange(3) :]
            )
        texts.append(
            random_text(rng.choice([0, 17])) + edited + random_text(rng.choice([0, 5]))
        )
    expected = [brute_force_leaks(text, items, tolerance) for text in texts]
    assert 30 < sum(map(bool, expected)) < 110
    assert search(texts, items, tolerance) == expected


def test_matches_ignore_case_and_punctuation_but_do_not_span_documents():
    obfuscated = LEAKED_ITEM.upper().replace(" ", "!!\n")
    matches = search([obfuscated, LEAKED_ITEM[:44], LEAKED_ITEM[44:]], [LEAKED_ITEM])
    assert matches == [[{"item_id": 0, "edits": 0}], [], []]


def test_millions_of_hits_are_processed_in_chunks():
    assert search(["a" * 12_000, "b"], ["a" * 110]) == [
        [{"item_id": 0, "edits": 0}],
        [],
    ]


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="smaller q"):
        MatchTolerance(error_rate=0.2)


def test_large_benchmark_is_searched_in_blocks(spark):
    items = [generate_text(15, seed) for seed in range(6)]
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    docs = documents(spark, [" ".join(items), generate_text(90, 9), None])
    docs = docs.withColumns(dict.fromkeys(["leaks", "digest", "row"], docs["doc_id"]))
    matches = collect_by_id(
        find_contamination(docs, benchmark, index_chars=400), "leaks"
    )
    assert matches == [[(item_id, 0) for item_id in range(6)], [], []]


def test_empty_benchmark_yields_no_matches(spark, empty_corpus):
    benchmark = read_corpus_table(spark, empty_corpus, "benchmark")
    assert collect_by_id(
        find_contamination(documents(spark, [LEAKED_ITEM]), benchmark), "leaks"
    ) == [[]]


def test_edge_case_documents_and_items_yield_no_false_positives(spark, odd_corpus):
    rows = benchmark_leaks(spark, odd_corpus).collect()
    assert len(rows) == read_corpus_table(spark, odd_corpus, "documents").count()
    assert [row for row in rows if row.contaminated is not False] == [
        (13, True, [(1, 0)])
    ]
