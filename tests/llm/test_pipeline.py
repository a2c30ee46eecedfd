"""Test that each pipeline stage drops or modifies only the documents it targets."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tapeline.llm.queries import read_corpus_table
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text


def test_each_stage_drops_only_expected_documents(
    spark, odd_corpus, tmp_path, model_path
):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    input_dtypes, rows, dropped = docs_df.dtypes, docs_df.collect(), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, odd_corpus).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        prev_rows, rows = rows, docs_df.collect()
        dropped[name] = Counter(row.doc_id for row in prev_rows) - Counter(
            row.doc_id for row in rows
        )
        assert docs_df.dtypes == input_dtypes

    assert dropped == {
        "language_id": Counter([4, 5, 6, 7, None]),
        "line_dedup": Counter([15]),
        "near_dedup": Counter([1, 2, 3, 11, 2**63 - 1]),
        "decontamination": Counter([13]),
    }
    assert all(
        "Subscribe" not in row.text and row.n_chars == len(row.text) for row in rows
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}

    reference = SentencePieceProcessor(model_file=str(model_path))
    tokens = corpus_pipeline.tokenize(spark, docs_df, odd_corpus).collect()
    assert sorted(row.token_ids for row in tokens) == sorted(
        reference.encode(r.text) for r in rows
    )


def test_line_dedup_and_near_dedup_keep_one_copy_of_duplicates(spark):
    articles = [
        f"{generate_text(20, n)}\n{generate_text(20, 100 + n)}" for n in range(8)
    ]
    texts = [f"{article}\nBack to the top" for article in articles + articles[-1:] * 10]
    rows = [(doc_id, text, "site", len(text)) for doc_id, text in enumerate(texts)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_chars long"
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs_df, "")
    deduped_df = corpus_pipeline.keep_one_of_each_group(
        spark, stripped_df.checkpoint(), ""
    )
    assert sorted(deduped_df.select("doc_id", "text").collect()) == list(
        enumerate(articles)
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert result_df.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
    assert result_df.collect() == []


def test_stages_after_language_id_keep_null_and_empty_texts(spark, odd_corpus):
    blank_df = read_corpus_table(spark, odd_corpus, "documents").filter(
        "coalesce(n_chars, 0) < 4"
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert {row.doc_id for row in stage(spark, blank_df, odd_corpus).collect()} == {
            4,
            5,
            6,
            None,
        }
