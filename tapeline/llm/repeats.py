"""Remove word spans that already occur in an earlier document, using an FM-index per shard.

Querying every shard with every document would be quadratic, so data is sharded by content. The
anchor of a word window is its minimizer (the short n-gram with the smallest hash), which identical
windows share. A passage is a run of windows with the same anchor. There are four steps:

1. Each bin of documents emits its anchor counts, which are aggregated to find repeated anchors.
2. Passages with a repeated anchor go to that anchor's shard. No others can have a duplicate window.
3. Each shard indexes its passages, queries the index with them, and emits the intervals whose
   matching statistics reach the window length. This compares the words themselves, not hashes.
4. Each bin removes those intervals from its documents.

To avoid skew, the windows of a hot anchor are each routed by their own hash, and a bin sends a
passage to its target shard only from the first document that contains it. Later duplicates are
matched against that first occurrence in the bin's own shard.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.arrays import (
    to_list_array,
    repeat_keys,
    lengths_to_offsets,
    parent_row_indices,
    pack_by_key,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
    mix64,
    flatten_list_column,
)
from tapeline.llm.fm_index import FmIndex
from tapeline.llm.tasks import group_round_robin, group_into_bins
from tapeline.llm.texts import hash_ngrams, hash_words, join_words, split_words

_STREAMED_WORDS = 2**18
_ANCHORS_SCHEMA = "shard int, bin int, anchors array<long>, counts array<int>"
_SHARED_ANCHORS_SCHEMA = "bin int, anchors array<long>, hot array<boolean>"
_PASSAGES_SCHEMA = "shard int, bin int, starts array<long>, doc_id long, text string"
_INTERVALS_SCHEMA = "bin int, starts array<long>, lengths array<int>"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " removed array<struct<start: long, end: long>>, text string"
)


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = 13,
    bin_bytes: int = 4 * 2**20,
    hot_passages: int = 2000,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and not normalised. Windows are matched against the original
    input. Each output row has ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans (0-based
    word positions, end exclusive) and the ``text`` of the remaining words, joined by single spaces.

    Null text has no words. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Other columns are ignored. ``bin_bytes`` and
    ``hot_passages``, the count at which an anchor becomes hot, affect only how work is partitioned.
    Long texts are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    bins, n_shards = group_into_bins(
        docs.select(F.col("doc_id").cast("long"), "text"), bin_bytes
    )
    steps = _SpanDedupSteps(window, n_shards, hot_passages)
    anchor_counts = group_round_robin(
        bins.applyInArrow(lambda rows: steps.anchors(rows), _ANCHORS_SCHEMA), "shard"
    )
    shared_anchors = group_round_robin(
        anchor_counts.applyInArrow(
            lambda rows: steps.shared(rows), _SHARED_ANCHORS_SCHEMA
        ),
        "bin",
    )
    passages = bins.cogroup(shared_anchors).applyInArrow(
        lambda rows, anchor_rows: steps.passages(rows, anchor_rows), _PASSAGES_SCHEMA
    )
    intervals = group_round_robin(passages, "shard").applyInArrow(
        lambda rows: steps.search(rows), _INTERVALS_SCHEMA
    )
    return bins.cogroup(group_round_robin(intervals, "bin")).applyInArrow(
        _remove_intervals, _RESULT_SCHEMA
    )


class _TokenizedBin:
    """The words of a bin's documents in deterministic order, so positions agree across steps."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["bin"].to_numpy()[0]
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.words, self.offsets = split_words(rows["text"].combine_chunks())

    def anchored_runs(self, hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
        """Return the start position, window count and anchor of every passage."""
        ngram_size = min(window, window // 3 + 1)
        ngrams_per_window = window - ngram_size + 1
        anchors = hash_ngrams(hashes, ngram_size)
        for _ in range(ngrams_per_window - 1):
            anchors = np.minimum(anchors[:-1], anchors[1:])
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        counts = np.maximum(np.diff(self.offsets) - window + 1, 0) * has_id
        starts = concat_ranges(self.offsets[:-1], counts)
        anchors = anchors[starts]
        indices = np.arange(len(starts))
        is_run_start = run_start_mask(anchors) | run_start_mask(starts - indices)
        # Split longer runs, which occur only in periodic text, to bound the passage length.
        first_windows = np.flatnonzero(
            (indices - np.maximum.accumulate(indices * is_run_start))
            % ngrams_per_window
            == 0
        )
        window_counts = np.diff(first_windows, append=len(starts))
        return (
            starts[first_windows],
            window_counts,
            mix64(anchors[first_windows]).view(np.int64),
        )

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ChunkedArray:
        """Return the text of each word span."""
        text_chunks = []
        for chunk in chunk_by_size(lengths, _STREAMED_WORDS):
            words = self.words.take(concat_ranges(starts[chunk], lengths[chunk]))
            text_chunks.append(join_words(words, lengths_to_offsets(lengths[chunk])))
        return pa.chunked_array(text_chunks, pa.string())


@dataclass(frozen=True)
class _SpanDedupSteps:
    window: int
    shards: int
    hot_passages: int

    def anchors(self, rows: pa.Table) -> pa.Table:
        """Count a bin's passages by anchor."""
        doc_bin = _TokenizedBin(rows)
        *_, anchors = doc_bin.anchored_runs(hash_words(doc_bin.words), self.window)
        anchors, counts = np.unique(anchors, return_counts=True)
        table = pack_by_key(
            "shard", anchors % self.shards, anchors=anchors, counts=counts.astype("i4")
        )
        return table.append_column("bin", pa.repeat(doc_bin.number, len(table)))

    def shared(self, anchor_counts: pa.Table) -> pa.Table:
        """Return this shard's repeated anchors for each bin, flagging those that are hot."""
        anchors = flatten_list_column(anchor_counts, "anchors").to_numpy()
        bins = repeat_keys(anchor_counts, "bin", "anchors")
        _, anchor_ids = np.unique(anchors, return_inverse=True)
        totals = np.bincount(
            anchor_ids, flatten_list_column(anchor_counts, "counts").to_numpy()
        )[anchor_ids]
        is_shared = totals > 1
        is_hot = totals[is_shared] >= self.hot_passages
        return pack_by_key(
            "bin", bins[is_shared], anchors=anchors[is_shared], hot=is_hot
        )

    def passages(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Route a bin's passages with a shared anchor to their shards."""
        doc_bin = _TokenizedBin(rows)
        hashes = hash_words(doc_bin.words)
        starts, window_counts, anchors = doc_bin.anchored_runs(hashes, self.window)
        anchor_indices = pc.index_in(
            anchors, flatten_list_column(shared_anchors, "anchors")
        )
        hot_flags = flatten_list_column(shared_anchors, "hot").take(anchor_indices)
        is_hot, is_cold = (
            np.asarray(flag.fill_null(False))
            for flag in (hot_flags, pc.invert(hot_flags))
        )
        hot_starts = concat_ranges(starts[is_hot], window_counts[is_hot])
        starts = np.concatenate([starts[is_cold], hot_starts])
        lengths = (
            np.concatenate([window_counts[is_cold], np.ones_like(hot_starts)])
            + self.window
            - 1
        )
        window_hashes = hash_ngrams(hashes, self.window)[hot_starts].view(np.int64)
        target_shards = (
            np.concatenate([anchors[is_cold], window_hashes]) % self.shards
        ).astype(np.int32)

        texts = doc_bin.excerpts(starts, lengths).combine_chunks()
        text_ids = pc.dictionary_encode(texts).indices.to_numpy()
        first_occurrence = np.unique(text_ids, return_index=True)[1][text_ids]
        doc_ids = doc_bin.doc_ids.take(
            np.searchsorted(doc_bin.offsets, starts, "right") - 1
        ).to_numpy()
        is_later_doc = doc_ids > doc_ids[first_occurrence]
        # Emit one row for a passage's occurrences in its first document, and one for all later ones.
        group_keys = 2 * text_ids + is_later_doc
        representatives = np.unique(group_keys, return_index=True)[1]
        shard_ids = np.where(
            is_later_doc[representatives],
            doc_bin.number,
            target_shards[representatives],
        )
        replicated_groups = np.flatnonzero(is_later_doc[representatives]) - 1
        output_groups = np.concatenate(
            [np.arange(len(representatives)), replicated_groups]
        )
        return pa.table(
            {
                "shard": np.concatenate(
                    [shard_ids, np.full(len(replicated_groups), doc_bin.number)]
                ),
                "bin": np.full(len(output_groups), doc_bin.number),
                "starts": pack_by_key("kind", group_keys, starts=starts)["starts"].take(
                    output_groups
                ),
                "doc_id": doc_ids[representatives[output_groups]],
                "text": texts.take(representatives[output_groups]),
            }
        )

    def search(self, passages: pa.Table) -> pa.Table:
        """Index a shard's passages and return the maximal matches of at least ``window`` words."""
        texts = pc.dictionary_encode(passages["text"].combine_chunks())
        text_ids = texts.indices.to_numpy()
        doc_ids = passages["doc_id"].to_numpy()
        words, offsets = split_words(texts.dictionary)
        symbols = pc.dictionary_encode(words).indices.to_numpy()
        lengths = np.diff(offsets)
        min_doc_ids = np.full(len(lengths), doc_ids.max())
        np.minimum.at(min_doc_ids, text_ids, doc_ids)
        index = FmIndex(symbols, lengths, min_doc_ids)

        # All later duplicates of a passage have the same matching statistics, so query only one.
        group_keys = 2 * text_ids + (doc_ids > min_doc_ids[text_ids])
        _, query_rows, query_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        starts, sizes = offsets[text_ids[query_rows]], lengths[text_ids[query_rows]]
        match_lengths = np.concatenate(
            [
                index.matching_statistics(
                    symbols[concat_ranges(starts[chunk], sizes[chunk])],
                    sizes[chunk],
                    doc_ids[query_rows[chunk]],
                )
                for chunk in chunk_by_size(sizes, _STREAMED_WORDS)
            ]
        )
        is_match_start = match_lengths >= np.maximum(
            np.roll(match_lengths, 1), self.window
        )
        match_starts = np.flatnonzero(is_match_start)
        query_offsets = lengths_to_offsets(sizes)
        match_offsets = np.searchsorted(match_starts, query_offsets)
        query_ids = np.repeat(
            query_ids, pc.list_value_length(passages["starts"]).to_numpy()
        )
        counts = np.diff(match_offsets)[query_ids]
        row = parent_row_indices(counts)
        match = match_starts[concat_ranges(match_offsets[query_ids], counts)]
        starts = (
            flatten_list_column(passages, "starts").to_numpy()[row]
            + match
            - query_offsets[query_ids[row]]
        )
        bins = repeat_keys(passages, "bin", "starts")[row]
        return pack_by_key("bin", bins, starts=starts, lengths=match_lengths[match])


def _remove_intervals(rows: pa.Table, intervals: pa.Table) -> pa.Table:
    """Remove the words covered by the intervals from a bin's documents."""
    doc_bin = _TokenizedBin(rows)
    size = len(doc_bin.words) + 1
    starts = flatten_list_column(intervals, "starts").to_numpy()
    ends = starts + flatten_list_column(intervals, "lengths").to_numpy()
    is_covered = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )
    retained_positions = np.flatnonzero(~is_covered[:-1])
    retained_offsets = np.searchsorted(retained_positions, doc_bin.offsets)

    is_boundary = run_start_mask(is_covered)
    is_boundary[doc_bin.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1][is_covered[boundaries[:-1]]]
    ends = boundaries[1:][is_covered[boundaries[:-1]]]
    span_offsets = np.searchsorted(starts, doc_bin.offsets)
    doc_starts = np.repeat(doc_bin.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_bin.doc_ids,
            "n_words": np.diff(doc_bin.offsets),
            "n_removed": np.diff(doc_bin.offsets - retained_offsets),
            "removed": to_list_array(spans, span_offsets),
            "text": join_words(
                doc_bin.words.filter(~is_covered[:-1]), retained_offsets
            ),
        }
    )
