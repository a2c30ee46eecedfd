"""A compressed FM-index over words that computes matching statistics by backward search.

The index follows Ferragina and Manzini (2000), and the search Ohlebusch, Gog and Kügel (2010).
Neither the text nor its suffix array is stored. All operations are vectorised over positions.
"""

import numpy as np

from tapeline.llm.arrays import parent_row_indices


class WaveletTree:
    """A sequence stored as a pointerless wavelet matrix, with one bit per symbol per level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = np.cumsum(
                np.bitwise_count(words), dtype=int
            ) - np.bitwise_count(words)
            self._levels.append(
                (words, ones_before, len(bits) - np.count_nonzero(bits))
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the count of all smaller symbols plus equal symbols before each position.

        The levels form a radix sort, least significant bit first, so mapping a position through
        every level gives exactly this count.
        """
        for level, (words, ones_before, num_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            mask = ((1 << (positions & 63)) - 1).view(np.uint64)
            rank1 = ones_before.take(word_idx) + np.bitwise_count(
                words.take(word_idx) & mask
            )
            positions = positions - rank1
            positions += (symbols >> level & 1) * (num_zeros + rank1 - positions)
        return positions


class _RangeMinTree:
    """A segment tree for range minimum queries over non-empty, half-open ranges."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[: len(values) - 1 : 2], values[1::2])
            self._levels.append(values)

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each range."""
        result = self._levels[0][low]
        rows = np.arange(len(low))
        for values in self._levels:
            result[rows] = np.minimum(
                result[rows], np.minimum(values[low], values[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
            rows, low, high = rows[low < high], low[low < high], high[low < high]
            if not len(rows):
                break
        return result


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    All symbols must be less than the text length, and the last symbol must be unique.
    """
    size = len(text)
    ranks = [text.astype(np.int32)]
    num_distinct = 0
    while num_distinct < size:
        width = 1 << (len(ranks) - 1)
        pairs = ranks[-1].astype(np.int64) * size
        pairs[: size - width] += ranks[-1][width:]
        classes, rank = np.unique(pairs, return_inverse=True)
        ranks.append(rank.astype(np.int32))
        num_distinct = len(classes)
    suffix_array = np.empty(size, np.int32)
    suffix_array[ranks.pop()] = np.arange(size)
    lcp = np.zeros(size - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]).astype(
            np.int32
        ) << level
    return suffix_array, lcp


def _nearest_smaller_indices(values: np.ndarray, direction: int) -> np.ndarray:
    """Return the index of the nearest smaller value in ``direction`` for each interior position.

    The first and last values must be smaller than all interior values.
    """
    nearest = np.arange(len(values), dtype=np.int32) + direction
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class FmIndex:
    """An FM-index over passages of dense word IDs, each tagged with its document ID."""

    def __init__(
        self, words: np.ndarray, lengths: np.ndarray, documents: np.ndarray
    ) -> None:
        # Each passage ends in a unique separator; all map to 0 in the Burrows-Wheeler transform.
        text = np.insert(
            words + len(lengths), np.cumsum(lengths), np.arange(len(lengths))
        )
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(
            np.maximum(text[suffix_array - 1] - len(lengths) + 1, 0)
        )
        self._documents, doc_rank = np.unique(documents, return_inverse=True)
        self._oldest = _RangeMinTree(
            doc_rank.astype(np.int32)[parent_row_indices(lengths + 1)[suffix_array]]
        )
        lcp_dtype = np.min_scalar_type(-int(lengths.max()) - 1)
        self._shared = np.pad(lcp, 1, constant_values=-1).astype(lcp_dtype)
        self._parent = np.stack(
            [_nearest_smaller_indices(self._shared, direction) for direction in (-1, 1)]
        )

    def matching_statistics(
        self, words: np.ndarray, lengths: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word in any lower-ID document.

        Query passages must use the index's word IDs and are scanned right to left. Each word
        extends the current match by one backward search step. If that leaves no occurrence in a
        lower-ID document, the match falls back to its parent interval and the word is retried.
        """
        statistics = np.zeros(len(words), np.int32)
        position = np.cumsum(lengths) - 1
        start = position + 1 - lengths
        doc_rank = np.searchsorted(self._documents, documents)
        interval = np.repeat([[0], [self._size]], len(lengths), axis=1)
        match_len = np.zeros(len(lengths), np.int32)
        while (active := position >= start).any():
            position = position[active]
            start = start[active]
            doc_rank = doc_rank[active]
            match_len = match_len[active]
            interval = interval[:, active]
            next_interval = self._transform.sorted_rank(words[position] + 1, interval)
            can_extend = next_interval[0] < next_interval[1]
            can_extend[can_extend] = (
                self._oldest.least(*next_interval[:, can_extend]) < doc_rank[can_extend]
            )
            needs_retry = ~can_extend & (match_len > 0)
            interval = np.where(can_extend, next_interval, interval)
            match_len += can_extend
            statistics[position] = match_len
            position -= ~needs_retry
            interval[:, needs_retry], match_len[needs_retry] = self._widen(
                *interval[:, needs_retry]
            )
        return statistics

    def _widen(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each suffix interval, and its LCP value."""
        boundary = np.where(self._shared[low] >= self._shared[high], low, high)
        return self._parent[:, boundary], self._shared[boundary]
