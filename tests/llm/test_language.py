"""Test cross parsing against a naive parser, and language ID accuracy on held-out documents."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm.language import SEGMENT_BYTES, LanguageModel, normalise
from tapeline.llm.queries import document_languages, read_corpus_table
from tests.llm.corpora import generate_text


def naive_phrase_count(text: bytes, sample: bytes) -> int:
    phrase_count = start = 0
    for end in range(len(text)):
        if end % SEGMENT_BYTES == 0 or text[start : end + 1] not in sample:
            phrase_count, start = phrase_count + 1, end
    return phrase_count


def normal(text: str) -> bytes:
    return normalise(pa.array([text]))[0].tobytes()


@settings(deadline=None, max_examples=60)
@given(
    st.text("abé ", max_size=80),
    st.lists(st.text("abcÉ ,\x00"), min_size=1, max_size=4),
)
def test_automaton_finds_longest_matches(sample, texts):
    texts = [*texts, texts[0] * 70]
    phrase_counts, _ = LanguageModel({"x": [sample]}).count_phrases(pa.array(texts))
    expected = [
        naive_phrase_count(normal(text), normal(f" {sample} ")) for text in texts
    ]
    assert phrase_counts[:, 0].tolist() == expected


def test_normalise_lowercases_and_strips_digits_and_punctuation():
    assert normal("ÉTÉ, 2024 -- Fin!") == "été fin ".encode()


def test_ties_unseen_scripts_and_missing_languages_get_low_scores():
    tied_model = LanguageModel(
        {"zz": [generate_text(99, 1)], "aa": [generate_text(99, 1)]}
    )
    tie, unseen = tied_model.predict(
        pa.array([generate_text(20, 2), "漢字だけの文"])
    ).to_pylist()
    assert (tie, unseen["score"]) == ({"lang": "aa", "score": 0.5}, 0)
    assert LanguageModel({}).predict(pa.array(["a"])).to_pylist() == [
        {"lang": "und", "score": 0}
    ]


def test_prediction_is_not_biased_towards_tiny_training_sample():
    model = LanguageModel({"aa": [generate_text(100, 1)], "stub": ["a"]})
    assert model.predict(pa.array([generate_text(20, 2)]))[0]["lang"].as_py() == "aa"


def test_language_id_accuracy_on_held_out_documents(spark, larger_dir):
    labels_df = read_corpus_table(spark, larger_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        document_languages(spark, larger_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) > 100
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows)


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus):
    rows = document_languages(spark, odd_corpus).collect()
    assert len(rows) == read_corpus_table(spark, odd_corpus, "documents").count()
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {4, 5, 6, 7, None}
    assert {row.lang_pred for row in rows if row.doc_id in (1, 2, 3, 8, 9)} == {"aa"}
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
