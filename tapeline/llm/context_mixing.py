"""Score texts by online logistic context mixing (Mahoney, 2005).

Each bit of a text is predicted from the previous one, two, three and four bytes, using hashed
context counts from the whole training corpus. A gate selects the weights that mix the predicted
logits, and an adaptive map refines the result. The weights and map are updated online, only from
bits that have already been scored, and are reset for each text. The total is therefore a true code
length and does not depend on how the texts are partitioned.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sliding_uint64_view,
    parent_row_indices,
    chunk_by_size,
    concat_ranges,
)
from tapeline.llm.tasks import apply_text_kernel, broadcast_model
from tapeline.llm.texts import iter_text_blocks, to_utf8

MAX_ORDER = 4
# Number of bytes between updates of the weights and the adaptive map.
STEP_BYTES = 128
# Start and end markers, using bytes that never occur in UTF-8.
START, END = b"\xfe", b"\xff"
# Logits are quantised to integer multiples of this unit.
LOGIT_UNIT = 0.1
# Thresholds on the highest-order logit's magnitude that separate zero, low and high confidence.
GATE_LIMITS = (1, 40)
INITIAL_WEIGHTS = ((0.2, 0.3, 0.4, 0.0), (0.0, 0.05, 0.2, 0.75), (0.0, 0.05, 0.2, 0.75))
MIXER_RATE, MAP_RATE, DAMPING = 0.1, 0.3, 1000.0
MAX_LOGIT = 14
_GATE_BOUNDS = np.array([0, *GATE_LIMITS, 128], np.uint8)[:, None]
_PRIOR_COUNT = 0.2
_NUM_STRIPES = 1024
_NUM_LANES = 48
_GRAM_MASK = np.uint64(256 ** (MAX_ORDER + 1) - 1)
_SLAB_BYTES, _BLOCK_BYTES = 2**20, 16 * 2**20


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case texts, add start and end markers, and pack each byte and context into a uint64."""
    lowered = pc.ascii_lower(texts).cast(pa.binary()).fill_null(b"")
    data, offsets = to_utf8(
        pc.binary_join_element_wise(START * MAX_ORDER, lowered, END, b"")
    )
    return sliding_uint64_view(np.pad(data, (0, STEP_BYTES))), offsets


def _predicted_byte(grams: np.ndarray) -> np.ndarray:
    return (grams >> 8 * MAX_ORDER).astype(np.uint8)


def _cell_indices(
    grams: np.ndarray, order: int, table_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the table indices of each byte's high and low nibbles, given its hashed context.

    A slot has one cell per nibble value. The high nibble uses the context's slot, and the low
    nibble uses one of the next sixteen. Callers must wrap indices past the end of the table.
    """
    context = grams & np.uint64(256**MAX_ORDER - 256 ** (MAX_ORDER - order))
    hashed = (context | np.uint64(order << 8 * MAX_ORDER)) * GOLDEN_RATIO_64
    slot = (hashed >> (68 - table_bits) << 4).view(np.int64)
    byte = _predicted_byte(grams)
    return slot + (byte >> 4), slot + 16 + byte


def count_contexts(texts: pa.Array, counts: np.ndarray) -> None:
    """Add the texts' context counts to ``counts`` in place; its size must be a power of two."""
    for block in iter_text_blocks(texts, 2 * _SLAB_BYTES):
        grams, offsets = _grams(block)
        grams = grams[: offsets[-1] - MAX_ORDER] & _GRAM_MASK
        grams, gram_counts = np.unique(grams, return_counts=True)
        gram_counts[_predicted_byte(grams) == START[0]] = 0
        for order in range(1, MAX_ORDER + 1):
            for cells in _cell_indices(grams, order, len(counts).bit_length() - 1):
                np.add.at(counts, cells & (len(counts) - 1), gram_counts)


def compute_bit_logits(counts: np.ndarray) -> np.ndarray:
    """Return, for each cell, the packed logits of a 1 at each of its nibble's four bits."""
    slots = counts.reshape(-1, 16)
    logits = np.empty((len(slots), 16, 4), np.int8)
    for depth in range(4):
        bit_counts = (
            slots.reshape(len(slots), 2**depth, 2, -1).sum(axis=3) + _PRIOR_COUNT
        )
        quantised = np.rint(
            np.log(bit_counts[..., 1] / bit_counts[..., 0]) / LOGIT_UNIT
        ).clip(-127, 127)
        logits[..., depth] = np.repeat(quantised, 16 >> depth, axis=1)
    return logits.view(np.uint32).ravel()


class _AdaGradParameters:
    """Per-text copies of a parameter vector, trained with AdaGrad."""

    def __init__(self, initial: np.ndarray, texts: int, rate: float) -> None:
        self.values = np.repeat(initial.astype(np.float32)[None], texts, axis=0)
        self._squares = np.full_like(self.values, DAMPING)
        self._rate = rate

    def learn(self, texts: slice, gradient: np.ndarray) -> None:
        """Apply one AdaGrad update to the parameters of the selected texts."""
        self._squares[texts] += gradient * gradient
        self.values[texts] -= self._rate * gradient / np.sqrt(self._squares[texts])


class _Mixer:
    """Per-text gated mixing weights and adaptive maps for a batch of texts."""

    def __init__(self, texts: int) -> None:
        self._weights = _AdaGradParameters(np.ravel(INITIAL_WEIGHTS), texts, MIXER_RATE)
        self._map = _AdaGradParameters(np.zeros(2 * MAX_LOGIT + 1), texts, MAP_RATE)
        self._centres = (np.arange(_NUM_LANES, dtype=np.float32)[:, None] + 0.5) * (
            2 * MAX_LOGIT + 1
        )

    def step(self, texts: slice, inputs: np.ndarray) -> np.ndarray:
        """Return each text's code length for one step of bits, and update the parameters.

        The inputs are logits of the incorrect bit values. The mixer and map are odd functions, so
        flipping the input signs only flips the output: a bit never leaks into its own prediction.
        """
        error_logits = ((self._weights.values[texts, None] * LOGIT_UNIT) @ inputs)[:, 0]
        error_logits.clip(-MAX_LOGIT, MAX_LOGIT, out=error_logits)
        corrections = self._map.values[texts]
        cell = (np.rint(error_logits) + self._centres[: len(inputs)]).astype(np.intp)
        error_logits += corrections.take(cell, mode="clip")
        odds = np.exp(error_logits, out=error_logits)
        inverse_prob = odds + 1
        error = np.divide(odds, inverse_prob, out=odds)

        self._weights.learn(texts, (inputs @ error[..., None])[..., 0] * LOGIT_UNIT)
        cell_errors = np.bincount(cell.ravel(), error.ravel(), corrections.size)
        cell_errors = cell_errors.reshape(corrections.shape)
        self._map.learn(texts, cell_errors - cell_errors[:, ::-1])
        return np.log2(inverse_prob, out=inverse_prob).sum(axis=1)


class MixingModel:
    """A table of bit-prediction logits that are mixed to compute code lengths."""

    def __init__(self, logits: np.ndarray) -> None:
        self._logits = logits

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and size in bytes, both including the end marker.

        Texts of similar size are batched and processed in lockstep. Predictions are looked up once
        per distinct (context, byte) pair in each slab of steps.
        """
        grams, offsets = _grams(texts)
        windows = sliding_window_view(grams, STEP_BYTES)
        sizes = np.diff(offsets) - MAX_ORDER
        longest_first = np.argsort(-sizes)
        step_counts = -(-sizes[longest_first] // STEP_BYTES)
        lane = parent_row_indices(step_counts)
        step_offset = concat_ranges(0, step_counts) * STEP_BYTES
        order = np.lexsort((step_offset, lane // _NUM_LANES))
        lane, step_offset, text_idx = (
            lane[order],
            step_offset[order],
            longest_first[lane[order]],
        )
        bounds = np.append(np.flatnonzero(lane % _NUM_LANES == 0), len(lane))

        mixer = _Mixer(len(texts))
        costs = np.zeros(len(lane))
        for slab in chunk_by_size(np.diff(bounds), _SLAB_BYTES // STEP_BYTES):
            rows = slice(bounds[slab.start], bounds[slab.stop])
            slab_grams = (
                windows[offsets[text_idx[rows]] + step_offset[rows]] & _GRAM_MASK
            )
            gram_ids, unique_grams = pd.factorize(slab_grams.ravel(), size_hint=2**16)
            predictions = self._predictions(unique_grams)
            in_bounds = (
                np.arange(STEP_BYTES)
                < (sizes[text_idx[rows]] - step_offset[rows])[:, None]
            )
            gram_ids = np.where(
                in_bounds, gram_ids.reshape(slab_grams.shape), len(unique_grams)
            )
            for start, end in pairwise(bounds[slab.start : slab.stop + 1].tolist()):
                logits = predictions.take(
                    gram_ids[start - rows.start : end - rows.start], axis=0
                )
                costs[start:end] = mixer.step(
                    slice(lane[start], lane[end - 1] + 1), _apply_gates(logits)
                )
        # Subtract the padding: its inputs are all zero, so each padding bit costs exactly one bit.
        return (
            np.bincount(text_idx, costs, len(texts)) - 8 * (-sizes % STEP_BYTES),
            sizes,
        )

    def _predictions(self, grams: np.ndarray) -> np.ndarray:
        """Return each gram's eight error logits as one uint64 per order, plus a final zero row."""
        table_bits = len(self._logits).bit_length() - 1
        signs = 1 - 2 * np.unpackbits(_predicted_byte(grams)).view(np.int8)
        predictions = np.zeros((len(grams) + 1, MAX_ORDER), np.uint64)
        for order in range(1, MAX_ORDER + 1):
            cells = np.stack(_cell_indices(grams, order, table_bits), axis=1).ravel()
            logits = self._logits.take(cells, mode="wrap").view(np.int8) * signs
            predictions[:-1, order - 1] = logits.view(np.uint64)
        return predictions


def _apply_gates(predictions: np.ndarray) -> np.ndarray:
    """Build mixer inputs of shape (texts, gates * orders, bits), with zeros for inactive gates."""
    logits = np.ascontiguousarray(predictions.transpose(0, 2, 1)).view(np.int8)
    confidence = np.abs(logits[:, -1:]).view(np.uint8)
    is_active = (confidence >= _GATE_BOUNDS[:-1]) & (confidence < _GATE_BOUNDS[1:])
    inputs = is_active.view(np.int8)[:, :, None] * logits[:, None]
    return inputs.reshape(len(inputs), -1, inputs.shape[-1]).astype(np.float32)


def fit_mixing_model(training_df: DataFrame, table_bits: int = 23) -> MixingModel:
    """Fit a model by counting contexts in the ``text`` column, treating nulls as empty strings.

    Each task counts into a table of ``2 ** table_bits`` cells, and the tables are summed by stripe
    across the cluster. The model uses four bytes per cell regardless of corpus size. With no
    training rows, all logits are zero and each byte costs about eight bits.
    """
    cells_per_stripe = 2**table_bits // _NUM_STRIPES
    if cells_per_stripe < 16:
        raise ValueError("table_bits must be at least 14")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**table_bits, np.int64)
        for batch in batches:
            count_contexts(batch["text"], counts)
        nonzero_cells = np.flatnonzero(counts != 0)
        stripes, stripe_starts = np.unique(
            nonzero_cells // cells_per_stripe, return_index=True
        )
        offsets = np.append(stripe_starts, len(nonzero_cells))
        cells = to_list_array(
            (nonzero_cells % cells_per_stripe).astype(np.int32), offsets
        )
        columns = [stripes, cells, to_list_array(counts[nonzero_cells], offsets)]
        yield pa.record_batch(columns, ["stripe", "cells", "counts"])

    def merge_stripe(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells_per_stripe, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                *(batch[name].flatten().to_numpy() for name in ("cells", "counts"))
            )
        logits = compute_bit_logits(counts).tobytes()
        yield pa.record_batch({"stripe": [key[0].as_py()], "logits": [logits]})

    stripes_df = (
        training_df.select("text")
        .mapInArrow(
            count_partition, "stripe long, cells array<int>, counts array<long>"
        )
        .groupBy("stripe")
        .applyInArrow(merge_stripe, "stripe long, logits binary")
    )
    logits = np.zeros((_NUM_STRIPES, cells_per_stripe), np.uint32)
    for stripe, logit_bytes in stripes_df.collect():
        logits[stripe] = np.frombuffer(logit_bytes, np.uint32)
    return MixingModel(logits.ravel())


def score_with_mixing_model(
    docs: DataFrame, model: MixingModel, output: str = "code"
) -> DataFrame:
    """Set column ``output`` to a struct of ``bits``, ``bits_per_byte`` and ``log10_probability``.

    Scores cover the whole ``text`` as UTF-8 with A-Z lower-cased, plus a one-byte end marker.
    Null texts are scored as empty strings. All rows and all other columns are preserved.
    Long texts are not truncated, duplicate rows are kept, and empty input gives empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_texts(texts: pa.Array) -> pa.Array:
        bits, sizes = model_broadcast.value.code_lengths(texts)
        metrics = [bits, bits / sizes, -bits * math.log10(2)]
        return pa.StructArray.from_arrays(
            metrics, ["bits", "bits_per_byte", "log10_probability"]
        )

    schema = "bits double, bits_per_byte double, log10_probability double"
    return docs.withColumn(
        output, apply_text_kernel(score_texts, F.col("text"), schema, _BLOCK_BYTES)
    )
