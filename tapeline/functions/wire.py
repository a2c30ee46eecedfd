"""The topic's wire format: magic byte 0, a four-byte big-endian schema id, then an Avro record."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions import avro
from tapeline.functions.columns import ColumnOrName
from tapeline.schemas import RecordSchema

HEADER_BYTES = 5


def framed(payload: Column, schema_id: int) -> Column:
    """Prepend the header for ``schema_id`` to an encoded record."""
    return F.concat(F.lit(b"\x00" + schema_id.to_bytes(4, "big")), payload)


def strip_header(value: ColumnOrName) -> Column:
    """Strip the header without validating it; empty if the value is shorter than the header."""
    return F.substr(value, F.lit(HEADER_BYTES + 1))


def header_magic(value: ColumnOrName) -> Column:
    """Return the magic byte, 0 to 255; null if the header is incomplete."""
    return _read_header_int(value, 1, 1).cast("int")


def header_schema_id(value: ColumnOrName) -> Column:
    """Return the unsigned schema id; null if the header is incomplete."""
    return _read_header_int(value, 2, 4).cast("long")


def _read_header_int(value: ColumnOrName, start: int, width: int) -> Column:
    digits = F.conv(F.hex(F.substring(value, start, width)), 16, 10)
    return F.when(F.length(value) >= HEADER_BYTES, digits)


def encode_record(schema: RecordSchema) -> Column:
    """Encode the columns in ``schema`` as an Avro record; null if a required column is null."""

    @F.arrow_udf("binary")
    def encode_avro(*columns: pa.Array) -> pa.Array:
        return avro.encode_batch(columns, schema.kinds)

    return encode_avro(*schema.names)


def decoded(payload: Column, schema: RecordSchema) -> Column:
    """Decode a record into a struct, ignoring trailing bytes; null if it is missing or corrupt."""

    @F.arrow_udf(schema.struct)
    def decode_avro(payloads: pa.Array) -> pa.Array:
        return avro.decode_batch(payloads, schema.names, schema.kinds)

    return decode_avro(payload)
