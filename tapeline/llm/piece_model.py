"""Parse the vocabulary and settings from a SentencePiece model's protobuf file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Piece type and model type enum values from the protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
SPACE_MARK = "▁"


class Piece(NamedTuple):
    """A vocabulary entry whose token id is its index in the vocabulary."""

    text: str
    score: float = 0.0
    kind: int = NORMAL


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with its tokenization algorithm and text normalisation settings."""

    pieces: tuple[Piece, ...]
    algorithm: int = UNIGRAM
    add_dummy_prefix: bool = True
    remove_extra_spaces: bool = True
    character_map: bytes = b""

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a model file, rejecting unsupported features that would change the encoding."""
        fields = list(_iter_protobuf_fields(content))
        trainer, normaliser = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model = cls(
            tuple(
                _parse_piece(dict(_iter_protobuf_fields(value)))
                for field_number, value in fields
                if field_number == 1
            ),
            algorithm=trainer.get(3, UNIGRAM),
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_spaces=bool(normaliser.get(4, True)),
            character_map=normaliser.get(2, b""),
        )
        piece_types = {piece.kind for piece in model.pieces}
        unsupported = {
            "word or character models": model.algorithm not in (UNIGRAM, BPE),
            "unescaped or trailing space marks": not normaliser.get(5, True)
            or trainer.get(24),
            "user-defined or unused pieces": {USER_DEFINED, UNUSED} & piece_types,
        }
        if features := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"not supported: {', '.join(features)}")
        return model


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, fields.get(3, NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field's number and value: an integer for a varint, otherwise the raw bytes."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 127) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 128:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
