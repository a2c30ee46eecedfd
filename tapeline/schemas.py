"""Explicit schemas for every stage. Schemas are never inferred from files or directory names."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_INT = IntegerType()
_DATE = DateType()
_TIMESTAMP = TimestampType()
_BINARY = BinaryType()
_AVRO_TYPES = {
    "boolean": _BOOLEAN,
    "int": _INT,
    "long": _LONG,
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": _BINARY,
    "string": _STRING,
}
# A primitive Avro type or, for an optional field, its union with "null" in wire order.
AvroKind = str | tuple[str, str]

# Decimal types for prices and quantities, and for their sums.
AMOUNT = DecimalType(18, 8)
VOLUME = DecimalType(38, 8)


def _struct(columns: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _trade_columns(time_type: DataType) -> dict[str, DataType]:
    """Return the trade columns other than ``symbol``, using ``time_type`` for both time columns."""
    return {
        "agg_trade_id": _LONG,
        "price": _STRING,
        "quantity": _STRING,
        "first_trade_id": _LONG,
        "last_trade_id": _LONG,
        "trade_time": time_type,
        "is_buyer_maker": _BOOLEAN,
        "ingestion_time": time_type,
    }


FEED_MESSAGE = _struct(
    {
        "message_id": _LONG,
        "config_id": _LONG,
        "received_at": _TIMESTAMP,
        "value": _STRING,
    }
)
TRADE = _struct({"symbol": _STRING, **_trade_columns(_LONG)})
TOPIC_RECORD = _struct(
    {
        "offset_no": _LONG,
        "partition_no": _LONG,
        "key": _BINARY,
        "value": _BINARY,
        "sent_at": _TIMESTAMP,
    }
)
LAKE_FILE = _struct(_trade_columns(_LONG))
LAKE_ROW = _struct({"file_path": _STRING, **_trade_columns(_LONG)})
LAKE_TRADE = _struct(
    {"symbol": _STRING, **_trade_columns(_LONG), "date": _DATE, "hour": _INT}
)
CURATED = _struct(
    {"symbol": _STRING, **_trade_columns(_TIMESTAMP), "date": _DATE, "hour": _INT}
)
PRODUCER_LOG = _struct(
    {"line_id": _LONG, "process_id": _LONG, "config_id": _LONG, "line": _STRING}
)
PRODUCER_CONFIG = _struct(
    {"config_id": _LONG, "base_url": _STRING, "symbols": ArrayType(_STRING)}
)
MARKET = _struct(
    {
        "symbol": _STRING,
        "base_asset": _STRING,
        "quote_asset": _STRING,
        "tick_size": AMOUNT,
    }
)


@dataclass(frozen=True)
class RecordSchema:
    """Avro record schema shared by producers and consumers: field names and types in wire order."""

    names: tuple[str, ...]
    kinds: tuple[AvroKind, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "RecordSchema":
        """Load the ``.avsc`` file at ``path``, defaulting to the packaged trade schema."""
        source = Path(path) if path else resources.files(__package__) / "trade.avsc"
        fields = json.loads(source.read_text(encoding="utf-8"))["fields"]
        field_types = [
            tuple(f["type"]) if isinstance(f["type"], list) else f["type"]
            for f in fields
        ]
        supported_types = [
            avro_type
            for name in _AVRO_TYPES
            for avro_type in (name, ("null", name), (name, "null"))
        ]
        for field, avro_type in zip(fields, field_types):
            if avro_type not in supported_types:
                raise ValueError(
                    f"field {field['name']} must be primitive, or that or null"
                )
        return cls(tuple(field["name"] for field in fields), tuple(field_types))

    @property
    def struct(self) -> StructType:
        """The equivalent Spark ``StructType``."""
        primitives = (
            t if isinstance(t, str) else t[1 - t.index("null")] for t in self.kinds
        )
        return _struct(dict(zip(self.names, map(_AVRO_TYPES.get, primitives))))
