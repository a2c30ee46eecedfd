"""Remove boilerplate lines that appear on too large a fraction of a host's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.operators.lookups import prepare_for_skew_join

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate(
    pages_df: DataFrame,
    host: str = "source",
    max_share: float = 0.01,
    min_pages: int = 5,
    output: str = "cleaned",
    count_copies: bool = True,
) -> DataFrame:
    """Remove each line of ``text`` that appears on more than ``max_share`` of its host's pages.

    The ``output`` column is a struct of the cleaned ``text``, ``n_lines`` and ``n_lines_removed``.
    A line must also appear on at least ``min_pages`` pages, so small sites keep their content.
    Lines are split on line feeds, trimmed and compared by 64-bit hash. Blank lines are kept.
    A line is counted once per page, but all its occurrences are removed. If ``count_copies`` is
    false, a host's pages with the same lines count as one, so that a heavily duplicated article
    is not mistaken for boilerplate.

    Every row counts as a page, including duplicates and rows with null or empty text. Null and
    empty texts are unchanged, and a null text has zero lines. Pages with a null host are unchanged.
    All rows, including duplicates, and all other columns are preserved.
    Long texts are not truncated, and empty input produces empty output.
    """
    keyed_df = pages_df.select(
        F.struct("*").alias("row"),
        F.col(host).alias("host"),
        F.xxhash64("doc_id", "text").alias("page"),
    )
    lines = F.split("row.text", "\n")
    page_lines_df = keyed_df.filter(F.col("host").isNotNull()).select(
        "host", "page", lines.alias("lines")
    )
    boilerplate_df = _find_boilerplate_lines(
        page_lines_df, max_share, min_pages, count_copies
    )
    removals_df = (
        page_lines_df.select(
            "host", "page", F.posexplode_outer("lines").alias("position", "line")
        )
        .select("host", "page", "position", _hash_line(F.col("line")).alias("line"))
        .join(prepare_for_skew_join(boilerplate_df), ["host", "line"])
        .groupBy("host", "page")
        .agg(F.collect_set("position").alias("cuts"))
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "cuts"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda i: F.col("lines")[i]), "\n"
    )
    result = F.struct(
        F.when(F.isnull("cuts"), F.col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("cuts"), F.lit(0)).alias("n_lines_removed"),
    )
    joined_df = keyed_df.join(
        prepare_for_skew_join(removals_df), ["host", "page"], "left"
    ).withColumn("lines", lines)
    return joined_df.select(F.inline(F.array(F.col("row").withField(output, result))))


def _hash_line(line: Column) -> Column:
    """Hash a line after trimming whitespace; null for a blank line."""
    trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_lines(
    page_lines_df: DataFrame, max_share: float, min_pages: int, count_copies: bool
) -> DataFrame:
    """Return the ``host`` and ``line`` hash of each line frequent enough to be boilerplate."""
    hashes_df = page_lines_df.select(
        "host", F.array_distinct(F.transform("lines", _hash_line)).alias("keys")
    )
    if not count_copies:
        hashes_df = hashes_df.withColumn("keys", F.array_compact("keys")).distinct()
    host_totals_df = hashes_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    # A plain explode adds a filter for empty arrays, which would compute the hashes twice.
    return (
        hashes_df.select("host", F.explode_outer("keys").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
        .join(prepare_for_skew_join(host_totals_df), "host")
        .filter(F.col("pages") / F.col("host_pages") > max_share)
        .select("host", "line")
    )
