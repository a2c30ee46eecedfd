"""Find approximate matches of benchmark passages in documents (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a passage of ``n`` characters that occurs with ``k`` edits leaves at least
``n - q + 1 - k * q`` of its q-grams intact, all within ``k + 1`` adjacent diagonals of the
alignment matrix. Shared q-grams are counted in overlapping diagonal bands, and only regions that
reach this threshold are aligned. The filter has no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sliding_uint64_view,
    lengths_to_offsets,
    parent_row_indices,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
)
from tapeline.llm.tasks import apply_text_kernel, broadcast_model
from tapeline.llm.texts import normalise_to_utf8, from_utf8, to_utf8
from tapeline.operators.lookups import prepare_for_skew_join
from tapeline.session import reliable_checkpoint

_BLOCK_BYTES = 2**20
_SLOT_BITS = 22
_HITS_AT_ONCE, _ALIGNMENTS_AT_ONCE = 2**18, 2**13


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item.

    Each item is split into passages of ``passage_chars`` characters, one every ``stride``, with the
    last aligned to the item's end; a shorter item is a single passage. A match may have up to
    ``error_rate`` edits per character, rounded down. Items shorter than ``min_chars`` are skipped
    because they would match by chance. ``q`` affects only performance.
    """

    passage_chars: int = 100
    stride: int = 20
    error_rate: float = 0.1
    min_chars: int = 32
    q: int = 8

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= 8
            and self.min_chars <= self.passage_chars
            and self.stride > 0
        ):
            raise ValueError(
                "need 1 <= q <= 8, min_chars <= passage_chars and a positive stride"
            )
        if (
            self.intact_grams(np.arange(self.min_chars, self.passage_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                "so many edits can destroy every q-gram; choose a smaller q"
            )

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def intact_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for each passage length."""
        return lengths - self.q + 1 - self.q * self.edits(lengths)


class _CandidateRegions(NamedTuple):
    """Benchmark passages, each paired with the diagonal band of a text where it may match."""

    text: np.ndarray
    item: np.ndarray
    passage_start: np.ndarray
    text_start: np.ndarray


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of lower-cased texts with single spaces between words.

    Non-alphanumeric ASCII characters are treated as word separators.
    """
    normalised = pc.ascii_trim(from_utf8(*normalise_to_utf8(texts, str.isalnum)), " ")
    code_points = np.frombuffer(
        to_utf8(normalised)[0].tobytes().decode().encode("utf-32-le"), np.int32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(normalised).to_numpy())


class BenchmarkIndex:
    """An inverted index from hashed q-grams to their positions in benchmark items."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, tolerance: MatchTolerance
    ) -> None:
        self._ids, self._tolerance = item_ids, tolerance
        self._points, self._offsets = normalise(texts)
        self._lengths = np.diff(self._offsets)
        self._passage_lengths = np.minimum(self._lengths, tolerance.passage_chars)
        self._needed = tolerance.intact_grams(self._passage_lengths)
        # A two-lane band starts at every lane, so any k + 1 adjacent diagonals fit in one band.
        self._lane_bits = int(tolerance.edits(tolerance.passage_chars)).bit_length()
        counts = np.where(
            self._lengths >= tolerance.min_chars, self._lengths - tolerance.q + 1, 0
        )
        item_idx = parent_row_indices(counts)
        item_pos = concat_ranges(0, counts)
        grams = self._grams(self._points)[self._offsets[item_idx] + item_pos]
        order = np.argsort(grams, kind="stable")
        self._gram = grams[order]
        self._item = item_idx[order]
        self._place = item_pos[order]
        slot_counts = np.bincount(self._slots(grams), minlength=2**_SLOT_BITS)
        self._occupied = slot_counts > 0
        self._slot_offsets = lengths_to_offsets(slot_counts).astype(np.int32)

    def _grams(self, code_points: np.ndarray) -> np.ndarray:
        """Hash each q-gram by its characters' low bytes; collisions only add candidate hits."""
        multiplier = np.uint64(
            (int(GOLDEN_RATIO_64) << (64 - 8 * self._tolerance.q)) % 2**64
        )
        return sliding_uint64_view(code_points.astype(np.uint8)) * multiplier

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (grams >> (64 - _SLOT_BITS)).view(np.int64)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's matching items, with the minimum edit distance over their passages."""
        code_points, offsets = normalise(texts)
        match_batches = [np.empty((0, 3), np.int64)]
        for text_pos, entry_idx in self._hits(code_points):
            regions = self._regions(text_pos, entry_idx, offsets)
            for chunk in chunk_by_size(np.ones_like(regions.item), _ALIGNMENTS_AT_ONCE):
                batch = _CandidateRegions(*(values[chunk] for values in regions))
                edits = self._align(batch, code_points, offsets)
                is_match = edits <= self._tolerance.edits(
                    self._passage_lengths[batch.item]
                )
                matches = np.stack([batch.text, batch.item, edits], axis=1)[is_match]
                match_batches.append(np.unique(matches, axis=0))
        text_idx, item_idx, edits = np.unique(np.concatenate(match_batches), axis=0).T
        is_best = run_start_mask(text_idx) | run_start_mask(item_idx)
        fields = [self._ids.take(item_idx[is_best]), edits[is_best].astype(np.int32)]
        leaks = pa.StructArray.from_arrays(fields, ["item_id", "edits"])
        return to_list_array(
            leaks, np.searchsorted(text_idx[is_best], np.arange(len(texts) + 1))
        )

    def _hits(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and index entries that share a q-gram, in overlapping chunks."""
        grams = self._grams(code_points)
        positions = np.flatnonzero(self._occupied.take(self._slots(grams)))
        slots = self._slots(grams[positions])
        slot_starts = self._slot_offsets[slots]
        counts = self._slot_offsets[slots + 1] - slot_starts
        for chunk in chunk_by_size(counts, _HITS_AT_ONCE):
            overlap_end = positions[chunk.stop - 1] + 2 * self._tolerance.passage_chars
            chunk = slice(chunk.start, np.searchsorted(positions, overlap_end))
            text_pos = np.repeat(positions[chunk], counts[chunk])
            entry_idx = concat_ranges(slot_starts[chunk], counts[chunk])
            is_hit = self._gram[entry_idx] == grams[text_pos]
            yield text_pos[is_hit], entry_idx[is_hit]

    def _regions(
        self, text_pos: np.ndarray, entry_idx: np.ndarray, offsets: np.ndarray
    ) -> _CandidateRegions:
        """Return the bands, and the passages within them, that meet the shared q-gram threshold."""
        item_idx = self._item[entry_idx]
        item_pos = self._place[entry_idx]
        margin = int(self._lengths.max()) + (1 << self._lane_bits)
        num_lanes = (int(offsets[-1] + margin) >> self._lane_bits) + 2
        lane = item_idx * num_lanes + (
            (text_pos - item_pos + margin) >> self._lane_bits
        )
        # Prefilter on the per-item count, a cheaper upper bound on each passage's count.
        bands, counts = np.unique(lane, return_counts=True)
        counts[:-1] += counts[1:] * (np.diff(bands) == 1)
        bands = bands[counts >= self._needed[bands // num_lanes]]
        lower_hits, upper_hits = (
            _matching_indices(lane, bands + shift) for shift in (0, 1)
        )
        hit_idx = np.concatenate([lower_hits, upper_hits])
        band = np.concatenate([lane[lower_hits], lane[upper_hits] - 1])
        gram_idx, passage_start = self._passages_holding(
            item_idx[hit_idx], item_pos[hit_idx]
        )
        text_idx = np.searchsorted(offsets, text_pos[hit_idx], side="right") - 1
        hits = pa.table(
            {"text": text_idx[gram_idx], "band": band[gram_idx], "start": passage_start}
        )
        hit_counts = hits.group_by(hits.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        text_idx, band, start, count = (
            column.to_numpy() for column in hit_counts.columns
        )
        is_candidate = count >= self._needed[band // num_lanes]
        text_idx = text_idx[is_candidate]
        band = band[is_candidate]
        start = start[is_candidate]
        diagonal = (band % num_lanes << self._lane_bits) - margin
        return _CandidateRegions(text_idx, band // num_lanes, start, start + diagonal)

    def _passages_holding(
        self, item_idx: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Pair the index of each q-gram with the start of every passage that contains it."""
        stride = self._tolerance.stride
        length = self._passage_lengths[item_idx]
        final_start = self._lengths[item_idx] - length
        first = -(-np.maximum(item_pos + self._tolerance.q - length, 0) // stride)
        last = np.where(
            item_pos >= final_start, -(-final_start // stride), item_pos // stride
        )
        counts = np.maximum(last - first + 1, 0)
        gram_idx = parent_row_indices(counts)
        return gram_idx, np.minimum(
            concat_ranges(first, counts) * stride, final_start[gram_idx]
        )

    def _align(
        self, regions: _CandidateRegions, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each passage's minimum banded edit distance to a substring of its text."""
        width = 2 << self._lane_bits
        lengths = self._passage_lengths[regions.item]
        text_pos = regions.text_start + np.arange(lengths.max() + width)[:, None]
        in_bounds = (text_pos >= offsets[regions.text]) & (
            text_pos < offsets[regions.text + 1]
        )
        text_chars = np.where(in_bounds, code_points.take(text_pos, mode="clip"), -1)
        starts = self._offsets[regions.item] + regions.passage_start
        passages = self._points.take(
            starts + np.arange(lengths.max())[:, None], mode="clip"
        )
        gap_costs = np.arange(width, dtype=np.int32)[:, None]
        dp_row = np.zeros((width, len(lengths)), np.int32)
        min_edits = np.empty(passages.shape, np.int32)
        for i, passage_char in enumerate(passages):
            costs = dp_row + (text_chars[i : i + width] != passage_char)
            np.minimum(costs[:-1], dp_row[1:] + 1, out=costs[:-1])
            dp_row = np.minimum.accumulate(costs - gap_costs) + gap_costs
            min_edits[i] = dp_row.min(axis=0)
        return min_edits[lengths - 1, np.arange(len(lengths))]


def _matching_indices(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        pc.is_in(values, pa.array(targets)).to_numpy(zero_copy_only=False)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    output: str = "leaks",
    index_chars: int = 2**22,
) -> DataFrame:
    """Set column ``output`` to the ``benchmark`` items found in each document's ``text``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The result is a sorted array of
    ``item_id`` and ``edits``, the minimum edit distance over the item's passages. Case, ASCII
    punctuation and whitespace are ignored. Null and empty texts on either side never match, and
    benchmark items are deduplicated. All rows and all other columns are preserved; an empty
    benchmark gives empty arrays.
    Long texts are not truncated, duplicate rows are kept, and empty input gives empty output.

    A benchmark of up to ``index_chars`` characters is broadcast, which avoids shuffling the
    documents. A larger one is split into shards of about that size, with one broadcast and scan per
    shard, and the matches are joined back to the documents.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items_df = items_df.filter(F.length("text") > 0).distinct()
    num_shards = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 1) / index_chars
    )
    if num_shards == 1:
        return docs.withColumn(
            output, F.sort_array(_search_index(_broadcast_index(items_df, tolerance)))
        )

    digest = F.sha2("text", 256).alias("digest")
    shard_matches = []
    for shard in range(num_shards):
        index = _broadcast_index(
            items_df.filter(F.pmod(F.hash("*"), F.lit(num_shards)) == shard), tolerance
        )
        shard_matches.append(
            reliable_checkpoint(
                docs.select(digest, F.explode(_search_index(index)).alias("leak"))
            )
        )
        index.unpersist()
    by_digest = reduce(DataFrame.union, shard_matches).groupBy("digest")
    leaks_df = prepare_for_skew_join(
        by_digest.agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )
    joined_df = docs.select(F.struct("*").alias("row"), digest).join(
        leaks_df, "digest", "left"
    )
    row = F.col("row").withField(output, F.coalesce("leaks", F.array()))
    return joined_df.select(F.inline(F.array(row)))


def _broadcast_index(items_df: DataFrame, tolerance: MatchTolerance) -> Broadcast:
    ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    return broadcast_model(items_df.sparkSession, BenchmarkIndex(ids, texts, tolerance))


def _search_index(index: Broadcast) -> Column:
    return apply_text_kernel(
        lambda block: index.value.search(block),
        F.make_valid_utf8("text"),
        "array<struct<item_id: long, edits: int>>",
        _BLOCK_BYTES,
    )
