"""Test vectorized word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm.arrays import chunk_by_size
from tapeline.llm.texts import hash_words, join_words, split_words
from tests.llm.corpora import words_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x00\x1c\x85\u00a0aé"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    joined = join_words(*split_words(pa.array(["sliced off", *texts], pa.string())[1:]))
    assert joined.to_pylist() == [" ".join(words_of(text)) for text in texts]


def test_word_hash_depends_on_every_byte():
    words = {
        "a" * n + char + "a" * m
        for n in range(40)
        for m in range(12)
        for char in "ab\x00"
    }
    hashes = hash_words(pa.array([*words, *reversed([*words])]))
    assert len(set(hashes)) == len(words)
    assert (hashes == hashes[::-1]).all()


def test_chunks_cover_all_rows_including_oversized_ones():
    assert list(chunk_by_size(np.array([4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(chunk_by_size(np.array([], int), 10)) == []
