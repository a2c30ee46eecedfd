"""Convert raw documents to token ids for training, using five stages from ``tapeline.llm``.

Each stage takes the session, the output of the previous stage, and the data directory.
All but the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.boilerplate import remove_boilerplate
from tapeline.llm.decontamination import find_contamination
from tapeline.llm.language import fit_language_model, identify_language
from tapeline.llm.near_duplicates import drop_near_duplicates
from tapeline.llm.queries import read_corpus_table, tokenize_documents
from tapeline.session import new_workspace_path, apply_defaults

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language identification score is below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own ``lang`` labels. Null texts and texts without
    letters are dropped. If no document has a label, the result is empty.
    """
    apply_defaults(spark)
    model = fit_language_model(docs)
    prediction_col = _unused_column_name(docs)
    scored_df = identify_language(docs, model, output=prediction_col)
    return scored_df.filter(F.col(prediction_col)["score"] >= MIN_LANGUAGE_SCORE).drop(
        prediction_col
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    Duplicate documents count as one page and are left for the next stage to deduplicate.
    ``n_chars`` is recomputed where the text changes. Null and empty texts pass through unchanged.
    """
    result_col = _unused_column_name(docs)
    text = F.col(result_col)["text"]
    changed = F.col(result_col)["n_lines_removed"] > 0
    n_chars = F.when(changed, F.length(text)).otherwise(F.col("n_chars"))
    return (
        remove_boilerplate(docs, output=result_col, count_copies=False)
        .filter(~changed | text.rlike(r"\S"))
        .withColumns({"text": text, "n_chars": n_chars})
        .drop(result_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first.

    Texts without words never match other texts and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage; null and empty texts are kept."""
    matches_col = _unused_column_name(docs)
    checked_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), output=matches_col
    )
    return checked_df.filter(F.size(matches_col) == 0).drop(matches_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids for each row; null and empty texts produce no tokens."""
    return tokenize_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    workspace = new_workspace_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs


def _unused_column_name(docs: DataFrame) -> str:
    """Return a name longer than any existing column name, so it cannot collide."""
    return "_" * (1 + max(map(len, docs.columns)))
