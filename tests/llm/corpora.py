"""Small test corpora. All texts, URLs and vectors are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": ["ka", "mo", "ri", "tu", "sen"],
    "bb": ["él", "pou", "vai", "gne", "oz"],
}
LEAKED_ITEM = (
    "Which of the seven lighthouse keepers counted the most ships in the storm?"
)
# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "bin shard row host page lines line cuts cleaned draw place before language leaks code unigrams"
    " licensing judgement pieces pivot digest kept held_out score rank block path n_tokens count _"
).split()


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    """Generate random pseudo-words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    texts = list(texts)
    table = pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    return spark.createDataFrame(table, "doc_id long, text string").coalesce(2)


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def write_edge_case_corpus(corpus_dir: Path, row_slice: slice = slice(None)) -> None:
    """Write ``row_slice`` of tables with nulls, duplicates, extremes and column name collisions."""
    shared_text = generate_text(60, 1)
    footer = "\n  Subscribe to our letter \r"
    regular_doc_langs = enumerate(["aa", "bb"] * 6, start=100)
    docs = [
        *(
            (n, generate_text(40, n, lang) + footer, lang, "site")
            for n, lang in regular_doc_langs
        ),
        (1, shared_text, "aa", "site"),
        (1, shared_text, "aa", "site"),
        (2, shared_text.upper(), "aa", None),
        (3, f"{generate_text(9, 2)}\t{shared_text}\x0b\n\n", None, "other"),
        (4, None, "aa", "site"),
        (5, "", "bb", "site"),
        (6, " \t\n", "bb", "site"),
        (7, "12 + 34 = 46", "aa", "site"),
        (8, generate_text(30_000, 3), "aa", "site"),
        (9, "ka" * 20_000, "aa", "site"),
        (10, "mo " * 5_000, "aa", "site"),
        (11, "mo " * 20, "aa", "site"),
        (12, "kamo\x00rise\u00a0n ▁ 😀 ka\u2003mo", "aa", "site"),
        (
            13,
            f"{generate_text(50, 4)} {LEAKED_ITEM} Released under the MIT License.",
            "aa",
            "site",
        ),
        (14, generate_text(20, 5), "aa", "site"),
        (14, generate_text(20, 6), "aa", "site"),
        (15, footer, "aa", "site"),
        (-(2**63), generate_text(20, 7), "aa", "site"),
        (2**63 - 1, generate_text(20, 7), "aa", "site"),
        (None, shared_text, "aa", "site"),
        (None, None, None, None),
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "x://",
        "http://com",
        "HTTP://WWW.Example.COM/en/É?q#r",
    ]
    urls += [
        "http://é.net/es/",
        "http://a.net?u=b://c.com/",
        "a://" + "x." * 9_000 + "com/",
    ] * 2
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    vectors += [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0], [0.0, 1.0], [-1.0]]
    tables = {
        "documents": (
            {
                "doc_id": pa.int64(),
                "text": pa.string(),
                "lang": pa.string(),
                "source": pa.string(),
            }
            | {"n_chars": pa.int64()},
            [(*doc, None if doc[1] is None else len(doc[1])) for doc in docs],
        ),
        "benchmark": (
            {"item_id": pa.int64(), "text": pa.string()},
            [(1, LEAKED_ITEM), (1, LEAKED_ITEM), (2, None), (3, ""), (None, "kamo")],
        ),
        "pages": (
            {"page_id": pa.int64(), "url": pa.string()},
            [*enumerate(urls), (None, urls[5])],
        ),
        "embeddings": (
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
            [
                *((50 * n, v) for n, v in enumerate(vectors)),
                (350, [2.0, 0.0]),
                (None, [1.0, 0.0]),
            ],
        ),
    }
    for name, (column_types, rows) in tables.items():
        table = pa.table(list(map(list, zip(*rows))), schema=pa.schema(column_types))
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table[row_slice], corpus_dir / f"{name}.parquet")
