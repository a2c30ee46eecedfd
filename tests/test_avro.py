"""Test the batch codec against a per-record reference implementation of the Avro spec."""

import io

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.functions.avro import decode_batch, encode_batch
from tapeline.schemas import RecordSchema
from tests.awkward import CORRUPT_VALUES, VALID_EDGE_CASE_VALUES
from tests.builders import GREATEST_LONG, LEAST_LONG, encode_avro_record, trade

SCHEMA = RecordSchema.load()
ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
VALUES = {
    "string": st.text(max_size=80),
    "long": st.integers(LEAST_LONG, GREATEST_LONG),
    "boolean": st.booleans(),
}
RECORDS = st.tuples(*(VALUES[kind] for kind in SCHEMA.kinds)).map(
    lambda values: dict(zip(SCHEMA.names, values))
)
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


def encode(records: list[dict]) -> list[bytes | None]:
    columns = [
        pa.array([record[name] for record in records], ARROW_TYPES[kind])
        for name, kind in zip(SCHEMA.names, SCHEMA.kinds)
    ]
    return encode_batch(columns, SCHEMA.kinds).to_pylist()


def decode(payloads: list[bytes | None]) -> list[dict | None]:
    return decode_batch(
        pa.array(payloads, pa.binary()), SCHEMA.names, SCHEMA.kinds
    ).to_pylist()


def reference_decode(payload: bytes) -> dict | None:
    stream = io.BytesIO(payload)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(payload) - stream.tell():
            raise ValueError("impossible length")
        return stream.read(size)

    def read_long() -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            (byte,) = read_bytes(1)
            zigzag += byte % 128 << shift
            if byte < 128 and zigzag < 2**64:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise ValueError("more than 64 bits")

    readers = {
        "string": lambda: read_bytes(read_long()).decode(),
        "long": read_long,
        "boolean": lambda: bool([b"\x00", b"\x01"].index(read_bytes(1))),
    }
    try:
        return {name: readers[kind]() for name, kind in zip(SCHEMA.names, SCHEMA.kinds)}
    except ValueError:
        return None


@DETERMINISTIC_SETTINGS
@given(st.lists(RECORDS, max_size=8))
def test_records_use_minimal_encoding_and_round_trip(records):
    payloads = encode(records)
    assert payloads == [encode_avro_record(record) for record in records]
    assert decode(payloads) == records


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.tuples(RECORDS, st.integers(0, 60), st.binary(max_size=3)), max_size=8)
)
def test_batch_decoding_of_mutated_payloads_matches_reference(mutations):
    encoded = [
        (encode_avro_record(record), offset, noise)
        for record, offset, noise in mutations
    ]
    payloads = [
        data[:offset] + noise + data[offset + 1 :] for data, offset, noise in encoded
    ]
    assert decode(payloads) == [reference_decode(payload) for payload in payloads]


def test_decimal_strings_preserve_trailing_zeros():
    (decoded,) = decode(encode([trade(price="12345.67000000", quantity="0.10")]))
    assert (decoded["price"], decoded["quantity"]) == ("12345.67000000", "0.10")


@pytest.mark.parametrize("name", SCHEMA.names)
def test_every_field_is_required(name):
    assert encode([trade() | {name: None}, trade()]) == [
        None,
        encode_avro_record(trade()),
    ]


def test_corrupt_payloads_decode_to_null_but_valid_edge_cases_do_not():
    assert not any(decode([None, *(value[5:] for value in CORRUPT_VALUES)]))
    assert all(decode([value[5:] for value in VALID_EDGE_CASE_VALUES]))


def test_decoding_respects_array_slice_offset():
    payloads = pa.array([encode_avro_record(trade(trade_id)) for trade_id in range(5)])
    decoded = decode_batch(payloads[2:4], SCHEMA.names, SCHEMA.kinds)
    assert decoded.to_pylist() == [trade(2), trade(3)]


@pytest.mark.parametrize(
    ("kind", "value", "encoding"),
    [
        ("int", -3, "05"),
        ("float", 1.0, "0000803f"),
        ("double", -2.0, "00000000000000c0"),
        ("bytes", b"\xff", "02ff"),
        ("string", "a", "0261"),
        ("boolean", True, "01"),
    ],
)
def test_primitive_types_can_be_required_or_nullable(kind, value, encoding):
    kinds = [("null", kind), (kind, "null"), kind]
    columns = [
        pa.array(values) for values in ([value, None], [None, value], [value, value])
    ]
    payloads = encode_batch(columns, kinds).to_pylist()
    assert [payload.hex() for payload in payloads] == [
        f"02{encoding}02{encoding}",
        f"0000{encoding}{encoding}",
    ]
    bad_union_index = b"\x04" + payloads[0][1:]
    truncated = payloads[1][:-1]
    assert decode_batch(
        pa.array([*payloads, bad_union_index, truncated]), "abc", kinds
    ).to_pylist() == [
        {"a": value, "b": None, "c": value},
        {"a": None, "b": value, "c": value},
        None,
        None,
    ]
