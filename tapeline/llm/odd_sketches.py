"""Shingle sets, MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit of a bitmap for each MinHash value. Values that two documents share
cancel in the XOR of their bitmaps, so its population count measures only how they differ. The
estimate is most precise at high similarity.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from tapeline.llm.texts import hash_ngrams, hash_words, split_words

NUM_MINHASHES = 256
MINHASHES_PER_BAND = 5
NUM_BANDS = NUM_MINHASHES // MINHASHES_PER_BAND
SKETCH_BITS = 1024
# The probability that the band filter, or the sketch filter, rejects a pair exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-6

NumericLike = float | np.ndarray | Column


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard threshold (``percent``) and shingle size (``shingle_words``) for a match."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.min_shared_bands < 1:
            raise ValueError(
                f"the bands cannot find a similarity of {self.percent}% reliably"
            )

    @property
    def min_shared_bands(self) -> int:
        """A high-probability lower bound on the number of bands that matching documents share."""
        return _binomial_lower_bound(
            NUM_BANDS, (self.percent / 100) ** MINHASHES_PER_BAND
        )

    @property
    def min_estimate(self) -> float:
        """A high-probability lower bound on the sketch similarity of matching documents."""
        # Each MinHash value in which two documents differ flips at most two bits.
        return estimate_similarity(
            2
            * (NUM_MINHASHES - _binomial_lower_bound(NUM_MINHASHES, self.percent / 100))
        )

    def holds(
        self, intersection_size: NumericLike, size: NumericLike, other_size: NumericLike
    ) -> NumericLike:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def _binomial_lower_bound(trials: int, p_success: float) -> int:
    """Return the largest k with P(X < k) <= :data:`FALSE_NEGATIVE_RATE` for a binomial X."""
    p_failure = 1 - p_success
    pmf = (
        math.comb(trials, k) * p_success**k * p_failure ** (trials - k)
        for k in range(trials)
    )
    return sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))


def estimate_similarity(hamming_distance: NumericLike) -> NumericLike:
    """Estimate the Jaccard similarity from the Hamming distance between two sketches.

    The logarithm corrects for bit flips that have cancelled each other.
    """
    # At most half of the bits can differ, so adding 1 to the denominator keeps the logarithm finite.
    log = F.log if isinstance(hamming_distance, Column) else np.log
    return 1 + SKETCH_BITS / (4 * NUM_MINHASHES) * log(
        1 - 2 * hamming_distance / (SKETCH_BITS + 1)
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets.

    A-Z is lower-cased. A text with too few words has its whole sequence as the only shingle.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    starts = offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(offsets[-1] + shingle_words * len(texts), np.uint64)
    padded[concat_ranges(starts, lengths)] = hash_words(words)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    shingles = hash_ngrams(padded, shingle_words)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's MinHash values, hashed with their seeds; empty sets share one signature."""
    seeds = np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[nonempty_rows]
    permuted = np.empty_like(values)
    minhashes = np.zeros((len(offsets) - 1, NUM_MINHASHES), np.uint64)
    for i, multiplier in enumerate(mix64(seeds).astype(np.uint32) | 1):
        minhashes[nonempty_rows, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, permuted), starts
        )
    return mix64(minhashes | seeds << 32)


def compute_text_features(texts: pa.Array, shingle_words: int) -> dict[str, pa.Array]:
    """Return each text's ``n_shingles``, ``digest``, ``shingles``, ``bands`` and ``sketch``."""
    shingles, offsets = compute_shingle_sets(texts, shingle_words)
    minhashes = compute_minhashes(shingles, offsets)
    row_offsets = np.arange(len(texts) + 1)
    bands = (
        minhashes[:, : NUM_BANDS * MINHASHES_PER_BAND]
        .reshape(-1, MINHASHES_PER_BAND)
        .sum(axis=1)
    )
    bit_indices = (minhashes % SKETCH_BITS).view(np.int64) + row_offsets[
        :-1, None
    ] * SKETCH_BITS
    parities = np.bincount(bit_indices.ravel(), minlength=len(texts) * SKETCH_BITS) & 1
    return {
        "n_shingles": pa.array(np.diff(offsets)),
        "digest": pa.array(
            np.diff(lengths_to_offsets(shingles.view(np.int64))[offsets])
        ),
        "shingles": to_list_array(shingles.view(np.int64), offsets),
        "bands": to_list_array(bands.view(np.int64), row_offsets * NUM_BANDS),
        "sketch": to_list_array(
            np.packbits(parities).view(np.int64), row_offsets * (SKETCH_BITS // 64)
        ),
    }
