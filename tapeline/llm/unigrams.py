"""A smoothed unigram language model, used as a baseline for other scores.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token added per text.
The vocabulary stays in a distributed table; it is never truncated or broadcast.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_row_indices,
    pack_by_key,
    flatten_list_column,
)
from tapeline.llm.tasks import group_round_robin, group_into_bins
from tapeline.llm.texts import iter_text_blocks, hash_words, split_words
from tapeline.session import reliable_checkpoint

SMOOTHING = 0.1
# Words never contain a space, so it is safe to use as the end-of-text token.
_END_TOKEN = " "
_BIN_BYTES = 12 * 2**20
_LOOKUP_REQUEST_SCHEMA = "shard int, bin int, tokens array<string>"
_LOOKUP_RESPONSE_SCHEMA = "shard int, bin int, counts array<long>"
_SCORES_SCHEMA = "struct<n_tokens: long, n_known: long, log10_probability: double>"


@dataclass(frozen=True)
class UnigramModel:
    """The ``count`` of each ``token``, the total token count and the vocabulary size."""

    counts: DataFrame
    tokens: int
    vocabulary: int


def fit_unigram_model(training_df: DataFrame) -> UnigramModel:
    """Count the tokens in the ``text`` column. A null text contributes only its end token."""
    partial_counts_df = training_df.select("text").mapInArrow(
        _count_tokens, "token string, count long"
    )
    counts_df = reliable_checkpoint(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size = counts_df.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts_df, total_tokens or 0, vocab_size)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_blocks(batch["text"], 2 * _BIN_BYTES):
            yield pa.record_batch(
                pc.value_counts(_tokenize(texts)[0]).flatten(), ["token", "count"]
            )


def score_with_unigram_model(
    docs_df: DataFrame, model: UnigramModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Score each row, returning ``doc_id``, the ``keep`` columns and a ``unigrams`` struct.

    The struct has ``n_tokens``, ``n_known`` (tokens seen in training) and ``log10_probability``. A
    token's probability is ``(count + 0.1) / (tokens + 0.1 * (vocabulary + 1))``. Null texts are
    scored as empty. Lookups are batched into one request per document bin and vocabulary shard.
    Long texts are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    bins, num_shards = group_into_bins(
        docs_df.select("doc_id", "text", *keep), _BIN_BYTES
    )
    smoothed_total = model.tokens + SMOOTHING * (model.vocabulary + 1)

    @F.arrow_udf("int")
    def get_shard_ids(tokens: pa.Array) -> pa.Array:
        return pa.array(_assign_shards(tokens, num_shards))

    def build_requests(rows: pa.Table) -> pa.Table:
        tokens = _TokenizedBin(rows).tokens
        bin_requests = pack_by_key(
            "shard", _assign_shards(tokens, num_shards), tokens=tokens
        )
        return bin_requests.append_column(
            "bin", pa.repeat(rows["bin"][0], len(bin_requests))
        )

    def score_bin(rows: pa.Table, bin_responses: pa.Table) -> pa.Table:
        tokenized = _TokenizedBin(rows)
        request_order = np.argsort(
            _assign_shards(tokenized.tokens, num_shards), kind="stable"
        )
        counts = np.empty(len(tokenized.tokens))
        counts[request_order] = flatten_list_column(
            bin_responses.sort_by("shard"), "counts"
        )
        metrics = [
            tokenized.word_counts + 1,
            tokenized.sum_by_text(counts > 0).astype(np.int64),
            tokenized.sum_by_text(np.log10((counts + SMOOTHING) / smoothed_total)),
        ]
        scores = pa.StructArray.from_arrays(
            metrics, ["n_tokens", "n_known", "log10_probability"]
        )
        return tokenized.rows.select(["doc_id", *keep]).append_column(
            "unigrams", scores
        )

    requests = group_round_robin(
        bins.applyInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA), "shard"
    )
    vocab_shards = group_round_robin(
        model.counts.withColumn("shard", get_shard_ids("token")), "shard"
    )
    responses = group_round_robin(
        requests.cogroup(vocab_shards).applyInArrow(
            _lookup_token_counts, _LOOKUP_RESPONSE_SCHEMA
        ),
        "bin",
    )
    schema = docs_df.select(
        "doc_id", *keep, F.lit(None).cast(_SCORES_SCHEMA).alias("unigrams")
    ).schema
    return bins.cogroup(responses).applyInArrow(score_bin, schema)


class _TokenizedBin:
    """A bin's rows and distinct tokens in deterministic order, so responses can omit the tokens."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        tokens, self.word_counts = _tokenize(self.rows["text"].combine_chunks())
        encoded = pc.dictionary_encode(tokens)
        self.tokens = encoded.dictionary
        self._numbers = encoded.indices.to_numpy()
        self._texts = np.concatenate(
            [parent_row_indices(self.word_counts), np.arange(len(rows))]
        )

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each row, including its end token."""
        return np.bincount(self._texts, token_values.take(self._numbers))


def _lookup_token_counts(questions: pa.Table, known: pa.Table) -> pa.Table:
    vocab_indices = pc.index_in(
        flatten_list_column(questions, "tokens"), known["token"]
    )
    counts = known["count"].take(vocab_indices).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(questions["tokens"]).to_numpy())
    return questions.drop_columns("tokens").append_column(
        "counts", to_list_array(counts, offsets)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by one end token per text, and each text's word count."""
    words, offsets = split_words(pc.ascii_lower(texts.cast(pa.string())))
    return pa.concat_arrays([words, pa.repeat(_END_TOKEN, len(texts))]), np.diff(
        offsets
    )


def _assign_shards(tokens: pa.Array, num_shards: int) -> np.ndarray:
    return (hash_words(tokens) % num_shards).astype(np.int32)
