"""Queries that run each corpus operator with standard settings on a table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.boilerplate import remove_boilerplate
from tapeline.llm.context_mixing import fit_mixing_model, score_with_mixing_model
from tapeline.llm.decontamination import find_contamination
from tapeline.llm.language import fit_language_model, identify_language
from tapeline.llm.licenses import scan_licenses
from tapeline.llm.near_duplicates import group_near_duplicates
from tapeline.llm.neighbours import nearest_neighbours
from tapeline.llm.odd_sketches import SimilarityConfig
from tapeline.llm.repeats import remove_duplicate_spans
from tapeline.llm.tokenization import encode_pieces, load_piece_model
from tapeline.llm.unigrams import fit_unigram_model, score_with_unigram_model
from tapeline.llm.urls import ALLOW, BLOCK, RuleTrie, UrlRule, apply_url_rules
from tapeline.session import apply_defaults

PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold; null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest embeddings for every vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the boilerplate lines repeated across its source."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "cleaned.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a quarter of them out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, 4)
    return identify_language(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark passages and list the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    contaminated = (F.size("leaks") > 0).alias("contaminated")
    return find_contamination(docs, benchmark).select("doc_id", contaminated, "leaks")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with context-mixing and unigram models, holding 10% out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(0, 10)
    unigram_model = fit_unigram_model(docs.filter(~held_out))
    mixing_model = fit_mixing_model(docs.filter(~held_out))
    return score_with_unigram_model(
        score_with_mixing_model(docs, mixing_model), unigram_model, keep=["code"]
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "unigrams.n_tokens",
        "unigrams.n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        F.col("unigrams.log10_probability").alias("base_score"),
        F.col("code.log10_probability").alias("score"),
        "code.bits_per_byte",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences detected in each document, with the matched sentence ids as evidence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs).select("doc_id", "licensing.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :data:`URL_RULES` to every page's URL; URLs that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(pages, RuleTrie(URL_RULES)).select("page_id", "judgement.*")


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document and hash the remaining text."""
    cleaned = remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively at 85% Jaccard similarity of their five-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(85)
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document and check that decoding reproduces the original text."""
    return tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), model_path
    )


def tokenize_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return the ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip`` of every row.

    The default model is :data:`PIECE_MODEL_FILE` in the ``$TOKENIZER_DIR`` directory.
    """
    model = load_piece_model(
        model_path or Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    return encode_pieces(docs, model).select(
        "doc_id",
        F.size("pieces.ids").alias("n_tokens"),
        F.col("pieces.ids").alias("token_ids"),
        "pieces.round_trip",
    )
