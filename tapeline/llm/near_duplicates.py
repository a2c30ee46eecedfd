"""Group near-duplicate documents with MinHash LSH bands and odd sketches.

Documents that share a band are candidates. Candidates are filtered with odd sketches, then verified
against the full shingle sets. No step materialises all pairs in a group:

1. Documents with identical shingle sets are deduplicated to a representative, the smallest id.
2. The documents in an LSH bucket are compared with its pivot, the smallest id. Buckets with the
   same pivot form a candidate group. This resolves any number of close copies in linear time.
3. Members not yet known to be connected to most of their candidate group are compared with the
   whole group, in tiles of bounded size. Each tile emits its connected components as star graphs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.arrays import lengths_to_offsets, chunk_by_size, concat_ranges
from tapeline.llm.odd_sketches import (
    SimilarityConfig,
    compute_text_features,
    estimate_similarity,
)
from tapeline.operators.graphs import connected_components
from tapeline.operators.lookups import broadcast_if_small, prepare_for_skew_join
from tapeline.session import reliable_checkpoint

_BLOCK_BYTES = 2**19
# Fixed cost per document, added to its text size or shingle count when sizing chunks and tiles.
_ROW_OVERHEAD = 128
_FEATURE_TYPES = {
    "n_shingles": "long",
    "digest": "long",
    "shingles": "array<long>",
    "bands": "array<long>",
    "sketch": "array<long>",
}


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 2**18,
) -> DataFrame:
    """Return the ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Shingles are word n-grams, split on ASCII whitespace with A-Z lower-cased and stored as 64-bit
    hashes. A pair exactly at the threshold is missed about once in a million times.

    Null text or text without words has no shingles and no edges. Rows with the same id form one
    node with the union of their edges. A row with a null id has no edges and a null component, and
    is kept. Other columns are ignored. ``tile_shingles`` affects only how work is partitioned.
    Long texts are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    features = reliable_checkpoint(
        _extract_features(texts, similarity, "n_shingles", "digest", "bands")
    )
    valid_docs = features.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    ).select(
        "doc_id", "bands", "digest", F.xxhash64("n_shingles", "bands").alias("check")
    )
    representatives = valid_docs.groupBy("digest", "check", "bands").agg(
        F.min("doc_id").alias("first")
    )
    exact_matches = valid_docs.drop("bands").join(
        representatives.drop("bands"), ["digest", "check"]
    )

    candidates = reliable_checkpoint(
        _find_candidate_buckets(representatives.select("first", "bands"), similarity)
    )
    candidate_ids = candidates.select(
        F.explode(F.array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    ).distinct()
    shingle_sets = reliable_checkpoint(
        _extract_features(candidate_texts, similarity, "shingles", "sketch")
    )
    comparisons = reliable_checkpoint(
        _compare_with_pivots(candidates, shingle_sets, similarity)
    )

    edges = (
        exact_matches.select("doc_id", "first")
        .union(comparisons.filter("linked").select("doc_id", "pivot"))
        .union(
            _compare_in_tiles(
                _assign_tiles(comparisons, tile_shingles), shingle_sets, similarity
            )
        )
        .toDF("a", "b")
    )
    components = connected_components(
        reliable_checkpoint(edges.filter(F.col("a") != F.col("b")))
    )
    labelled = features.join(
        components, features["doc_id"] == components["node"], "left"
    )
    component = F.coalesce("component", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are also deduplicated.
    """
    duplicate_ids = (
        group_near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    retained_docs = docs.join(duplicate_ids, "doc_id", "left_anti").select(docs["*"])
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _extract_features(
    texts: DataFrame, similarity: SimilarityConfig, *feature_names: str
) -> DataFrame:
    """Return each row's ``doc_id`` and the named features from :func:`compute_text_features`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_OVERHEAD
            )
            for chunk in chunk_by_size(sizes, _BLOCK_BYTES):
                features = compute_text_features(
                    batch["text"][chunk], similarity.shingle_words
                )
                columns = [
                    batch["doc_id"][chunk],
                    *(features[name] for name in feature_names),
                ]
                yield pa.record_batch(columns, ["doc_id", *feature_names])

    schema = ", ".join(
        ["doc_id long", *(f"{name} {_FEATURE_TYPES[name]}" for name in feature_names)]
    )
    return texts.mapInArrow(process_batches, schema)


def _find_candidate_buckets(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``doc_id`` with the ``pivot`` of every bucket that it shares with other documents.

    A document that shares too few bands with all other documents combined cannot match and is
    filtered out. This prunes buckets caused by a single common passage.
    """
    doc_bands = representatives.select(
        F.col("first").alias("doc_id"), F.explode("bands").alias("band")
    )
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n")
    )
    return (
        doc_bands.join(
            prepare_for_skew_join(buckets.filter(F.col("n") > 1).drop("n")), "band"
        )
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared_bands"), F.collect_set("pivot").alias("pivots"))
        .filter(F.col("shared_bands") >= similarity.min_shared_bands)
        .select(F.explode("pivots").alias("pivot"), "doc_id")
        .filter(F.col("pivot") != F.col("doc_id"))
    )


def _compare_with_pivots(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return whether each candidate matches its pivot (``linked``) and its cost (``load``)."""
    pivots = shingle_sets.toDF("pivot", "pivot_set", "pivot_sketch")
    pairs = candidates.join(shingle_sets, "doc_id").join(pivots, "pivot")
    xor_popcounts = F.zip_with(
        "sketch", "pivot_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = F.aggregate(xor_popcounts, F.lit(0), lambda acc, x: acc + x)
    passes_sketch = estimate_similarity(hamming_distance) >= similarity.min_estimate
    intersection_size, size, pivot_size = (
        F.size(shingles).cast("long")
        for shingles in (
            F.array_intersect("shingles", "pivot_set"),
            "shingles",
            "pivot_set",
        )
    )
    is_match = passes_sketch & similarity.holds(intersection_size, size, pivot_size)
    load = size + _ROW_OVERHEAD
    return pairs.select("pivot", "doc_id", is_match.alias("linked"), load.alias("load"))


def _assign_tiles(comparisons: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign candidates to tiles that cover every pair involving an outlier within a group.

    A candidate's ``label`` is the smallest pivot it matches, or else its own id. Outliers lack
    their group's dominant label by load. They fill the group's first blocks and the others fill the
    rest. A tile pairs an outlier block (``low``) with itself or with a later block (``high``).
    """
    label = F.min(F.when(F.col("linked"), F.col("pivot")).otherwise(F.col("doc_id")))
    candidates = comparisons.join(
        comparisons.groupBy("doc_id").agg(label.alias("label")), "doc_id"
    )
    tile_plans = (
        candidates.groupBy("pivot", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("load", "label"))["label"].alias("main_label"),
            F.ceil(F.max("load") / tile_shingles).alias("main_blocks"),
            F.ceil((F.sum("load") - F.max("load")) / tile_shingles).alias(
                "stray_blocks"
            ),
        )
        .filter(F.col("stray_blocks") > 0)
    )
    is_outlier = F.col("label") != F.col("main_label")
    doc_hash = F.xxhash64("doc_id")
    outlier_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    block = F.when(is_outlier, F.pmod(doc_hash, outlier_blocks)).otherwise(
        outlier_blocks + F.pmod(doc_hash, main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks) - 1,
    )
    return candidates.join(prepare_for_skew_join(tile_plans), "pivot").select(
        "pivot",
        "doc_id",
        "label",
        block.alias("block"),
        paired_blocks.alias("partners"),
    )


def _compare_in_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return (
        tiles.join(shingle_sets, "doc_id")
        .withColumn("partners", F.explode("partners"))
        .withColumns(
            {
                "low": F.least("block", "partners"),
                "high": F.greatest("block", "partners"),
            }
        )
        .groupBy("pivot", "low", "high")
        .applyInArrow(lambda tile: _connect_tile(tile, similarity), "a long, b long")
    )


def _connect_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's two blocks and link each label to the smallest label in its component."""
    labels = tile["label"].to_numpy()
    block = tile["block"].to_numpy()
    component = labels.copy()
    sketches = (
        pc.list_flatten(tile["sketch"])
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tile), -1)
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    encoded = pc.dictionary_encode(pc.list_flatten(tile["shingles"]).combine_chunks())
    shingles = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    shingle_mask = np.zeros(len(encoded.dictionary), np.uint8)

    low_rows, high_rows = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    high_sketches = np.ascontiguousarray(sketches[high_rows].T)
    min_estimate = similarity.min_estimate
    for row in low_rows:
        hamming_distances = np.bitwise_count(
            high_sketches ^ sketches[row, :, None]
        ).sum(0, np.uint16)
        candidates = high_rows[estimate_similarity(hamming_distances) >= min_estimate]
        is_new_pair = (candidates > row) | (block[candidates] != block[row])
        candidates = candidates[is_new_pair & (component[candidates] != component[row])]
        if not len(candidates):
            continue
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        shingle_mask[row_shingles] = 1
        is_shared = shingle_mask.take(
            shingles.take(concat_ranges(offsets[candidates], sizes[candidates]))
        )
        shingle_mask[row_shingles] = 0
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            similarity.holds(intersection_sizes, sizes[row], sizes[candidates])
        ]
        merged_components = np.unique(component[np.append(matches, row)])
        component[np.isin(component, merged_components)] = merged_components[0]
    return pa.table({"a": labels, "b": component}).group_by(["a", "b"]).aggregate([])
