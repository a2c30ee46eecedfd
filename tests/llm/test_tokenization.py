"""Test the transducer-based tokenizer against the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tapeline.llm.piece_model import (
    BPE,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    Piece,
    PieceModel,
)
from tapeline.llm.queries import read_corpus_table
from tapeline.llm.tokenization import decode_pieces, encode_pieces, load_piece_model
from tapeline.llm.transducer import Decoder, Encoder

TEXTS = st.lists(
    st.text() | st.text(" ▁\n\t=-*.aeinrst0é漢😀", max_size=80), min_size=1
)
ID_LISTS = pa.list_(pa.int32())


@pytest.fixture(scope="module")
def codecs(model_path):
    model = load_piece_model(model_path)
    return (
        Encoder(model),
        Decoder(model),
        SentencePieceProcessor(model_file=str(model_path)),
    )


def build_model_file(pieces: list[Piece], algorithm: int) -> bytes:
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    entries = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )
        for text, score, kind in [Piece("<unk>", kind=UNKNOWN), *pieces]
    )
    return b"".join(entries) + encode_field(2, bytes([0x18, algorithm]))


@settings(deadline=None, max_examples=400)
@given(TEXTS)
@example([" " * size + "x" + "=" * size for size in range(70)] + ["<s> <0x41></s>"])
def test_encoding_and_decoding_match_sentencepiece(codecs, texts):
    encoder, decoder, reference = codecs
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference.encode, texts))
    assert decoder.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0), min_size=1))
def test_decoding_arbitrary_ids_matches_sentencepiece(codecs, ids):
    _, decoder, reference = codecs
    with_bos_eos = [1, *ids, 2]
    assert decoder.decode(pa.array([with_bos_eos], ID_LISTS)).to_pylist() == [
        reference.decode(with_bos_eos)
    ]


def test_null_and_out_of_range_ids_decode_as_unknown(codecs):
    decoded = codecs[1].decode(pa.array([None, [], [None], [-1, 32_000]], ID_LISTS))
    assert decoded.to_pylist() == [None, "", " ⁇ ", " ⁇  ⁇ "]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(8))
def test_random_vocabularies_match_sentencepiece(algorithm, seed):
    rng = random.Random(seed)
    piece_texts = {
        "".join(rng.choices("ab▁", k=rng.randrange(2, 5))) for _ in range(40)
    }
    # BPE scores include many ties and are not necessarily consistent with merge order.
    random_score = (
        (lambda: -rng.randrange(6))
        if algorithm == BPE
        else (lambda: -rng.uniform(1, 9))
    )
    pieces = [
        Piece(text, round(random_score() * 1024) / 1024)
        for text in sorted({*"ab▁", *piece_texts})
    ]
    model_proto = build_model_file(pieces, algorithm)
    model = PieceModel.parse(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("ab ?", [6, 6, 3, 1], k=rng.randrange(30)))
        for _ in range(300)
    ]
    ids = Encoder(model).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference.encode, texts))
    assert Decoder(model).decode(ids).to_pylist() == list(
        map(reference.decode, ids.to_pylist())
    )


@pytest.mark.parametrize(
    ("rules", "squeeze"), [("nmt_nfkc_cf", True), ("nmt_nfkc", False)]
)
def test_normalisation_rules_match_sentencepiece(rules, squeeze):
    normaliser = SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeeze,
    )
    pieces = [Piece(char, -1) for char in "▁aAeEéÉfi12⁄가각カガ\u0301\u0308"]
    model_proto = (
        build_model_file(pieces, UNIGRAM) + normaliser.serialized_model_proto()
    )
    rng = random.Random(1)
    alphabet = " aAeEÉ\u0301¨ﬁ½Ａ▁\t\x00\x01\u00a0\u1100\u1161\u11a8ｶﾞ"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = Encoder(PieceModel.parse(model_proto)).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference.encode, texts))


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(build_model_file([Piece("<sep>", kind=USER_DEFINED)], BPE))


def test_round_trip_on_edge_case_documents(spark, odd_corpus, model_path, codecs):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    model = load_piece_model(model_path)
    rows = decode_pieces(
        encode_pieces(docs_df, model), model, "pieces.ids", "decoded"
    ).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        assert row.pieces.ids == codecs[2].encode(row.text or "")
        assert (
            row.pieces.round_trip
            == (row.decoded == (row.text or ""))
            == (row.doc_id != 12)
        )
