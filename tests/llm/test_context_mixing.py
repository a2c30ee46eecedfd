"""Test the vectorized context mixer against a bitwise reference and as a probability model."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tapeline.llm import context_mixing as mixing
from tests.llm.corpora import collect_by_id, documents, generate_text

TRAINING_TEXTS = [generate_text(150, seed) for seed in range(4)] + [None]


def train_model(texts: list[str | None], table_bits: int = 22) -> mixing.MixingModel:
    counts = np.zeros(2**table_bits, np.int64)
    mixing.count_contexts(pa.array(texts, pa.string()), counts)
    return mixing.MixingModel(mixing.compute_bit_logits(counts))


@pytest.fixture(scope="module")
def model() -> mixing.MixingModel:
    return train_model(TRAINING_TEXTS, 18)


def iter_bit_contexts(text: str | None):
    """Yield each bit with its contexts: the preceding bytes and the current byte's bit prefix."""
    data = mixing.START * 4 + (text or "").encode().lower() + mixing.END
    for pos in range(4, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index, bit in enumerate(bits):
            yield [
                (data[pos - order : pos], bits[:bit_index]) for order in range(1, 5)
            ], int(bit)


def naive_code_length(text: str, corpus: list[str]) -> float:
    counts = Counter(
        (c, bit)
        for t in corpus
        for contexts, bit in iter_bit_contexts(t)
        for c in contexts
    )
    params = [np.array(mixing.INITIAL_WEIGHTS), np.zeros(2 * mixing.MAX_LOGIT + 1)]
    squared_grad_sums = [np.full_like(param, mixing.DAMPING) for param in params]
    steps = list(iter_bit_contexts(text))
    total_bits = 0.0
    for start in range(0, len(steps), 8 * mixing.STEP_BYTES):
        gradients = [np.zeros_like(param) for param in params]
        for contexts, bit in steps[start : start + 8 * mixing.STEP_BYTES]:
            odds = [
                (counts[context, 1] + 0.2) / (counts[context, 0] + 0.2)
                for context in contexts
            ]
            quantized_logits = np.rint(np.log(odds) / mixing.LOGIT_UNIT)
            gate = sum(
                abs(quantized_logits[-1]) >= limit for limit in mixing.GATE_LIMITS
            )
            logit = params[0][gate] @ quantized_logits * mixing.LOGIT_UNIT
            bucket = int(logit + mixing.MAX_LOGIT + 0.5)
            prob_one = 1 / (1 + math.exp(-logit - params[1][bucket]))
            total_bits -= math.log2(prob_one if bit else 1 - prob_one)
            gradients[0][gate] += (
                (bit - prob_one) * quantized_logits * mixing.LOGIT_UNIT
            )
            gradients[1][bucket] += bit - prob_one
            gradients[1][-1 - bucket] -= bit - prob_one
        for i, learning_rate in enumerate([mixing.MIXER_RATE, mixing.MAP_RATE]):
            squared_grad_sums[i] += gradients[i] ** 2
            params[i] += learning_rate * gradients[i] / np.sqrt(squared_grad_sums[i])
    return total_bits


def test_code_lengths_match_unhashed_bitwise_reference():
    corpus = [generate_text(12, 1), None]
    texts = [generate_text(40, 2).title(), generate_text(12, 1), ""]
    bits, sizes = train_model(corpus).code_lengths(pa.array(texts))
    assert sizes.tolist() == [len(text) + 1 for text in texts]
    assert bits == pytest.approx(
        [naive_code_length(text, corpus) for text in texts], rel=0.005
    )


def test_text_probabilities_sum_to_at_most_one():
    texts = [
        "",
        *("".join(letters) for n in range(1, 9) for letters in _all_ab_strings(n)),
    ]
    bits, _ = train_model(["", "a", "ab", "ba", "bab"] * 200, 18).code_lengths(
        pa.array(texts)
    )
    assert 0.9 < np.exp2(-bits).sum() <= 1


def _all_ab_strings(length: int):
    return (
        f"{n:0{length}b}".replace("0", "a").replace("1", "b") for n in range(2**length)
    )


def test_bits_per_byte_is_low_in_domain_and_drops_with_adaptation_out_of_domain(model):
    texts = [
        generate_text(300, 9),
        generate_text(10, 9, "bb"),
        generate_text(3000, 9, "bb"),
    ]
    in_domain, out_of_domain, adapted = np.divide(*model.code_lengths(pa.array(texts)))
    assert in_domain < 1.6 and in_domain < adapted < 0.97 * out_of_domain


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [generate_text(size, size) for size in range(70)]
    batch_scores, _ = model.code_lengths(pa.array(texts))
    individual_scores = [model.code_lengths(pa.array([text]))[0][0] for text in texts]
    assert batch_scores.tolist() == individual_scores


def test_distributed_fit_matches_local_model(spark, model):
    fitted = mixing.fit_mixing_model(
        documents(spark, TRAINING_TEXTS).repartition(3), table_bits=18
    )
    texts = [generate_text(30, 7), None, ""]
    scores = collect_by_id(
        mixing.score_with_mixing_model(documents(spark, texts), fitted), "code"
    )
    assert [score.bits for score in scores] == pytest.approx(
        model.code_lengths(pa.array(texts))[0]
    )
    assert scores[1] == scores[2]
    assert scores[0].log10_probability == pytest.approx(
        math.log10(2 ** -scores[0].bits)
    )
