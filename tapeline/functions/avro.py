"""Avro binary encoding and decoding of flat records, vectorized over Arrow batches with NumPy.

Spark's Avro module is a separate dependency, and it accepts invalid UTF-8 and invalid booleans.
The loops here iterate over fields and varint bytes, never over rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeline.schemas import AvroKind

_MAX_VARINT_BYTES = 10
_FLOAT_DTYPES = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}


def encode_batch(columns: Sequence[pa.Array], kinds: Sequence[AvroKind]) -> pa.Array:
    """Encode each row as a minimal-length Avro record; null if a required field is null."""
    return pc.binary_join_element_wise(*map(_encode_field, columns, kinds), b"")


def decode_batch(
    payloads: pa.Array, names: Sequence[str], kinds: Sequence[AvroKind]
) -> pa.Array:
    """Decode the record at the start of each payload; null if it is truncated or invalid."""
    reader = _BatchReader(payloads)
    fields = [reader.field(kind) for kind in kinds]
    return pa.StructArray.from_arrays(fields, names=names, mask=pa.array(~reader.sound))


def _encode_field(values: pa.Array, kind: AvroKind) -> pa.Array:
    match kind:
        case "int" | "long":
            return _encode_varints(values.cast(pa.int32()) if kind == "int" else values)
        case "string" | "bytes":
            raw = values.cast(pa.binary())
            return pc.binary_join_element_wise(
                _encode_varints(pc.binary_length(raw)), raw, b""
            )
        case "boolean":
            return pc.if_else(values, b"\x01", b"\x00")
        case "float" | "double":
            numbers = values.fill_null(0).to_numpy().astype(_FLOAT_DTYPES[kind])
            raw = _to_binary_array(numbers, np.full(len(numbers), numbers.itemsize))
            return pc.if_else(values.is_valid(), raw, None)
    null_index = kind.index("null")
    branch = bytes([2 * (1 - null_index)])
    body = _encode_field(values, kind[1 - null_index])
    return pc.binary_join_element_wise(branch, body, b"").fill_null(
        bytes([2 * null_index])
    )


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _encode_varints(values: pa.Array) -> pa.Array:
    signed = values.cast(pa.int64()).fill_null(0).to_numpy()
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bits = max(int(zigzag.max(initial=0)).bit_length(), 1)
    remaining = zigzag[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    octets = (
        remaining.astype(np.uint8) & 0x7F | (remaining > 0x7F).astype(np.uint8) << 7
    )
    byte_mask = remaining > 0
    byte_mask[:, 0] = True
    return pc.if_else(
        values.is_valid(),
        _to_binary_array(octets[byte_mask], byte_mask.sum(axis=1)),
        None,
    )


class _BatchReader:
    """Tracks a read offset per payload. A payload's ``sound`` flag is cleared on its first error."""

    def __init__(self, payloads: pa.Array) -> None:
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        # Pad with one byte so reads at the end of the buffer stay in bounds.
        self._data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
        self._at = bounds[:-1].copy()
        self._end = bounds[1:]
        self.sound = np.array(payloads.is_valid(), dtype=bool)
        # False for payloads where the current optional field is null.
        self._present: np.ndarray | bool = True

    def field(self, kind: AvroKind) -> pa.Array:
        match kind:
            case "long":
                return pa.array(self.longs())
            case "int":
                numbers = self.longs()
                self.sound &= numbers == numbers.astype(np.int32)
                return pa.array(numbers.astype(np.int32))
            case "string":
                return self.strings()
            case "bytes":
                return self._next_bytes(self.longs())
            case "boolean":
                return pa.array(self.booleans())
            case "float" | "double":
                read_mask = self.sound & self._present
                octets = [
                    self._next_byte(read_mask)
                    for _ in range(_FLOAT_DTYPES[kind].itemsize)
                ]
                return pa.array(
                    np.stack(octets, axis=1).view(_FLOAT_DTYPES[kind]).ravel()
                )
        null_index = kind.index("null")
        branch = self.longs()
        self.sound &= (branch == 0) | (branch == 1)
        self._present = branch != null_index
        values = pc.if_else(self._present, self.field(kind[1 - null_index]), None)
        self._present = True
        return values

    def _next_byte(self, read_mask: np.ndarray) -> np.ndarray:
        self.sound &= ~read_mask | (self._at < self._end)
        consumed = read_mask & self.sound
        octets = self._data[self._at] * consumed
        self._at += consumed
        return octets

    def booleans(self) -> np.ndarray:
        octets = self._next_byte(self.sound & self._present)
        self.sound &= octets <= 1
        return octets == 1

    def longs(self) -> np.ndarray:
        zigzag = np.zeros(len(self.sound), np.uint64)
        has_more = self.sound & self._present
        for index in range(_MAX_VARINT_BYTES):
            octets = self._next_byte(has_more)
            zigzag |= (octets & 0x7F).astype(np.uint64) << np.uint64(7 * index)
            has_more = octets > 0x7F
            if index == _MAX_VARINT_BYTES - 1:
                # Nine bytes hold 63 bits, so the tenth may add only one.
                self.sound &= octets <= 1
            if not has_more.any():
                break
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def _next_bytes(self, lengths: np.ndarray) -> pa.Array:
        self.sound &= (lengths >= 0) & (lengths <= self._end - self._at)
        lengths = lengths * self.sound
        shift = self._at - (np.cumsum(lengths) - lengths)
        raw = _to_binary_array(
            self._data[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths
        )
        self._at += lengths
        return raw

    def strings(self) -> pa.Array:
        raw = self._next_bytes(self.longs())
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            invalid = pc.is_in(
                raw, pa.array(filter(_is_invalid_utf8, raw.unique().to_pylist()))
            )
            self.sound &= ~np.array(invalid, dtype=bool)
            return pc.if_else(invalid, b"", raw).cast(pa.string())


def _is_invalid_utf8(raw: bytes) -> bool:
    return raw.decode(errors="ignore").encode() != raw
