"""Test that corpus queries match their reference SQL and handle empty tables."""

import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tapeline.crosscheck import load_crosscheck_sql
from tapeline.llm import queries
from tests.compare import find_differences, physical_plan

QUERIES_WITH_SQL = [
    queries.texts_without_boilerplate,
    queries.url_verdicts,
    queries.repeated_passage_digests,
    queries.near_duplicate_groups,
]
SINGLE_SCAN_QUERIES = [
    queries.document_languages,
    queries.benchmark_leaks,
    queries.document_licenses,
    queries.document_tokens,
]
OTHER_QUERIES = [queries.embedding_neighbours, queries.language_model_scores]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        ids = {
            str(row[0])
            for row in connection.sql("SELECT doc_id FROM documents").fetchall()
        }
        checksums = {doc_id: zlib.crc32(doc_id.encode()) for doc_id in ids}
        connection.execute(f"CREATE MACRO crc32(text) AS (MAP {checksums})[text]")
        return connection.sql(statement).to_arrow_table()


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, corpus, query):
    assert (
        find_differences(
            query(spark, corpus), run_sql(load_crosscheck_sql(query), corpus)
        )
        == []
    )


def test_unigram_scores_match_reference_sql(spark, corpus):
    result_df = queries.language_model_scores(spark, corpus).cache()
    expected = run_sql(
        load_crosscheck_sql(queries.language_model_scores, "unigram_scores"), corpus
    )
    assert find_differences(result_df.drop("score", "bits_per_byte"), expected) == []
    assert all(-1e9 < row.score < 0 < row.bits_per_byte for row in result_df.collect())
    result_df.unpersist()


@pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL + SINGLE_SCAN_QUERIES + OTHER_QUERIES
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", [*SINGLE_SCAN_QUERIES, queries.url_verdicts])
def test_row_wise_queries_do_not_shuffle(spark, empty_corpus, query):
    assert "Exchange" not in physical_plan(query(spark, empty_corpus))


@pytest.mark.parametrize(
    "query", [queries.repeated_passage_digests, queries.language_model_scores]
)
def test_multi_pass_queries_reuse_one_text_shuffle(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    result_df.collect()
    plan = physical_plan(result_df).split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "ENSURE_REQUIREMENTS" not in plan, plan
