"""Tests for boilerplate removal based on each line's document frequency within its host."""

from tapeline.llm.boilerplate import remove_boilerplate
from tests.llm.corpora import collect_by_id


def test_line_frequency_counts_pages_per_host(spark):
    pages = [
        ("small", "menu\nfirst\n\n menu \r", "first\n"),
        ("small", "menu\nsecond\n", "second\n"),
        ("small", "echo\necho\necho", "echo\necho\necho"),
        ("large", "menu\nthird", "menu\nthird"),
        ("large", "menu", "menu"),
        ("large", None, None),
        ("large", "", ""),
        ("single", "menu", "menu"),
        ("copies", "all there is", ""),
        ("copies", "all there is", ""),
        (None, "menu", "menu"),
        (None, "menu", "menu"),
    ]
    rows = [(doc_id, host, text) for doc_id, (host, text, _) in enumerate(pages)]
    docs = spark.createDataFrame(rows, "doc_id long, site string, text string")
    cleaned = remove_boilerplate(docs, host="site", max_share=0.5, min_pages=2)
    assert cleaned.columns == [*docs.columns, "cleaned"]
    assert collect_by_id(cleaned, "cleaned.text") == [
        expected for *_, expected in pages
    ]


def test_duplicate_pages_can_count_once_in_line_frequency_and_host_total(spark):
    texts = ["story", "story", " story\n\n", "story", "menu\none", "menu\ntwo"]
    rows = [(doc_id, "site", text) for doc_id, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    cleaned = remove_boilerplate(docs, max_share=0.5, min_pages=2, count_copies=False)
    assert collect_by_id(cleaned, "cleaned.text") == [*texts[:4], "one", "two"]
