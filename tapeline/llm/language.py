"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample, using the
sample's suffix automaton. Larger samples yield fewer phrases, so each phrase costs the bits needed
to encode its position in the sample and its terminating byte. This estimates the cross entropy, and
the language with the lowest estimate is selected. Prediction takes a single scan with no shuffle.
"""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.arrays import parent_row_indices, concat_ranges
from tapeline.llm.tasks import apply_text_kernel, broadcast_model
from tapeline.llm.texts import normalise_to_utf8
from tapeline.operators.lookups import broadcast_if_small
from tapeline.session import reliable_checkpoint

UNDETERMINED = "und"
# Every segment starts a new phrase, so that all segments of a text can be parsed in parallel.
SEGMENT_BYTES = 512
_BLOCK_BYTES = 2 * 2**20
_PADDING_COLUMN, _UNSEEN_COLUMN = 0, 1


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case texts, collapse runs of ASCII non-letters to a space; return bytes and offsets."""
    return normalise_to_utf8(texts, str.isalpha)


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Build the sample's minimal suffix automaton and return the transitions of each state."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][symbol]
        if depth[target] > depth[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


class CrossParser:
    """A sample's suffix automaton as a dense transition table; a mismatch starts a new phrase.

    The automaton's rows are followed by one row for each byte that can start a phrase, so a single
    lookup both advances the match and detects a phrase boundary.
    """

    def __init__(self, sample: bytes) -> None:
        byte_to_column = {
            byte: column for column, byte in enumerate(sorted(set(sample)), 2)
        }
        byte_to_column[0] = _PADDING_COLUMN
        transitions = build_suffix_automaton(sample)
        width = len(byte_to_column) + 1
        table = np.tile(
            len(transitions) + np.arange(width, dtype=np.int32),
            (len(transitions) + width, 1),
        )
        for state in range(1, len(transitions)):
            for byte, target in transitions[state].items():
                table[state, byte_to_column[byte]] = target
        for byte, target in transitions[0].items():
            table[len(transitions) + byte_to_column[byte]] = table[target]
        table[:, _PADDING_COLUMN] = 0
        self._columns = bytes(
            byte_to_column.get(byte, _UNSEEN_COLUMN) for byte in range(256)
        )
        self._next_row = (table * width).ravel()
        self._first_opening_row = len(transitions) * width

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a zero-padded byte matrix."""
        columns = np.frombuffer(segments.tobytes().translate(self._columns), np.uint8)
        row = np.zeros(segments.shape[1], np.int32)
        phrase_counts = np.zeros_like(row)
        for column in columns.reshape(segments.shape):
            row = self._next_row.take(row + column)
            phrase_counts += row >= self._first_opening_row
        return phrase_counts


class LanguageModel:
    """A language classifier with one cross parser per sampled language."""

    def __init__(
        self, samples: Mapping[str, Iterable[str]], sample_bytes: int = 2**16
    ) -> None:
        self.languages = sorted(samples)
        joined = (
            pa.array([" ".join(["", *samples[lang], ""])]) for lang in self.languages
        )
        texts = [normalise(text)[0][:sample_bytes].tobytes() for text in joined]
        self._parsers = [CrossParser(text) for text in texts]
        self._bits_per_phrase = np.log2([max(len(text), 1) for text in texts]) + 8

    def count_phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's phrase count per language and its normalised length in bytes."""
        data, offsets = normalise(texts)
        lengths = np.diff(offsets)
        segment_counts = -(-lengths // SEGMENT_BYTES)
        text_idx = parent_row_indices(segment_counts)
        starts = offsets[text_idx] + concat_ranges(0, segment_counts) * SEGMENT_BYTES
        segments = sliding_window_view(np.pad(data, (0, SEGMENT_BYTES)), SEGMENT_BYTES)[
            starts
        ]
        segments *= np.arange(SEGMENT_BYTES) < (offsets[text_idx + 1] - starts)[:, None]
        segments = np.ascontiguousarray(segments.T)
        phrase_counts = [
            np.bincount(text_idx, p.count_phrases(segments), len(texts))
            for p in self._parsers
        ]
        return np.stack(phrase_counts, axis=1), lengths

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``lang`` and ``score`` of each text; see :func:`identify_language`."""
        best_lang = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.languages and len(rows):
            phrase_counts, lengths = self.count_phrases(texts.take(rows))
            cost = phrase_counts * self._bits_per_phrase / self._bits_per_phrase.mean()
            best_lang[rows] = cost.argmin(axis=1)
            best_prob = 1 / np.exp(cost.min(axis=1, keepdims=True) - cost).sum(axis=1)
            best_counts = phrase_counts[np.arange(len(rows)), best_lang[rows]]
            score[rows] = best_prob * np.minimum(1, 2 - 2 * best_counts / lengths)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(best_lang), score], ["lang", "score"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 256,
    excerpt_chars: int = 2048,
    sample_bytes: int = 2**16,
    total_sample_bytes: int = 2**18,
) -> LanguageModel:
    """Fit a model on a bounded sample of the ``text`` and ``lang`` columns.

    About ``sample_rows`` distinct texts per language are sampled by hash from the whole table, and
    an excerpt of ``excerpt_chars`` is taken from each at a hash-derived offset. Each language is
    capped at ``sample_bytes`` or an equal share of ``total_sample_bytes``, whichever is smaller.
    The model uses at most 8 bytes per sample byte per alphabet symbol. Rows with a null label or no
    letters are ignored.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", F.xxhash64("text").alias("draw"))
    lang_counts_df = reliable_checkpoint(
        valid_df.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    bytes_per_lang = min(
        sample_bytes, total_sample_bytes // max(lang_counts_df.count(), 1)
    )

    lang_window = Window.partitionBy("lang").orderBy("draw")
    start = (
        F.pmod("draw", F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1) + 1
    )
    excerpt = F.make_valid_utf8(F.substr("text", start, F.lit(excerpt_chars)))
    # Fetch twice the byte limit because normalisation shortens the excerpts.
    sampled_df = (
        valid_df.join(broadcast_if_small(lang_counts_df), "lang")
        .filter(F.pmod("draw", "texts") < sample_rows)
        .withColumn("text", excerpt)
        .distinct()
        .withColumn(
            "before",
            F.sum(F.octet_length("text")).over(lang_window) - F.octet_length("text"),
        )
        .filter(F.col("before") < 2 * bytes_per_lang)
    )
    samples: dict[str, list[str]] = {}
    for lang, _, text in sorted(sampled_df.select("lang", "before", "text").collect()):
        samples.setdefault(lang, []).append(text)
    return LanguageModel(samples, bytes_per_lang)


def identify_language(
    docs: DataFrame, model: LanguageModel, output: str = "language"
) -> DataFrame:
    """Set column ``output`` to a struct of the predicted ``lang`` and ``score`` for each ``text``.

    The score, from 0 to 1, is the predicted language's softmax probability over negated, normalised
    phrase counts. It is scaled down to 0 as the mean phrase length drops from two bytes to one, as
    happens for an unseen script. Ties are broken alphabetically. The result is ``und`` and 0 if the
    text is null or has no letters, or if the model has no languages. All rows and all other columns
    are preserved.
    Long texts are not truncated, duplicate rows are kept, and empty input gives empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    prediction = apply_text_kernel(
        lambda texts: model_broadcast.value.predict(texts),
        F.make_valid_utf8("text"),
        "lang string, score double",
        _BLOCK_BYTES,
    )
    return docs.withColumn(output, prediction)
