"""Iterative quantization (Gong and Lazebnik, 2011) and multi-index hashing (Norouzi et al., 2012).

Each binary code is split into substrings, each with its own hash table. By the pigeonhole
principle, two codes within a Hamming radius are within a fraction of that radius in at least one
substring, so probing each table with the reduced radius retrieves every match.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tapeline.llm.arrays import lengths_to_offsets, concat_ranges

CODE_BITS = 64
_ROTATION_STEPS = 30


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes using the signs of a centred, rotated projection."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Quantiser":
        """Project onto the principal axes, then learn a rotation to minimize quantization error."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        projected = centred @ axes
        cross_covariance = np.random.default_rng(0).normal(
            size=(axes.shape[1], CODE_BITS)
        )
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            cross_covariance = projected.T @ np.sign(projected @ rotation)
        return cls(centre, axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return one 64-bit code per row."""
        signs = (vectors - self.centre) @ self.projection > 0
        return np.packbits(signs).view(np.uint64)


class _SubstringTable:
    """Indexes codes by the value of one substring."""

    def __init__(self, codes: np.ndarray, shift: int, bits: int) -> None:
        self._shift, self._bits = shift, bits
        values = self._substring(codes)
        self._rows = np.argsort(values, kind="stable")
        self._counts = np.bincount(values, minlength=2**bits)
        self._starts = lengths_to_offsets(self._counts)
        popcounts = np.bitwise_count(np.arange(2**bits))
        self._flips = np.argsort(popcounts)
        self._within = np.cumsum(np.bincount(popcounts))

    def _substring(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> self._shift & (2**self._bits - 1)).astype(np.int64)

    def probe(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the row indices in all buckets within ``radius`` of the code's substring."""
        buckets = (
            self._substring(code) ^ self._flips[: self._within[min(radius, self._bits)]]
        )
        return self._rows.take(
            concat_ranges(self._starts.take(buckets), self._counts.take(buckets))
        )


class MultiIndex:
    """Finds all codes within a Hamming radius, using tables sized for about one code per bucket."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        n_tables = math.ceil(CODE_BITS / min(max(len(codes).bit_length(), 4), 16))
        bounds = [CODE_BITS * i // n_tables for i in range(n_tables + 1)]
        self._tables = [
            _SubstringTable(codes, low, high - low) for low, high in pairwise(bounds)
        ]

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted row indices of codes within Hamming distance ``radius`` of ``code``."""
        base_radius, remainder = divmod(radius, len(self._tables))
        candidates = np.concatenate(
            [
                table.probe(code, probe_radius)
                for i, table in enumerate(self._tables)
                if (probe_radius := base_radius - (i > remainder)) >= 0
            ]
        )
        is_match = np.zeros(len(self._codes), bool)
        is_match[
            candidates[np.bitwise_count(self._codes.take(candidates) ^ code) <= radius]
        ] = True
        return np.flatnonzero(is_match)
