"""Builders for small test inputs. All values are synthetic."""

import json
import os
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeline.sources.tables import TABLES

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# 2024-12-30 00:00 UTC
START_MS = 1_735_516_800_000
SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
LEAST_LONG, GREATEST_LONG = -(2**63), 2**63 - 1


def from_epoch_ms(epoch_ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=epoch_ms)


def trade(agg_trade_id: int = 1, **changes) -> dict:
    """Build a nine-field trade record with both timestamps in epoch milliseconds."""
    trade_time = changes.get("trade_time", START_MS)
    defaults = {
        "symbol": "AAAMUNT",
        "agg_trade_id": agg_trade_id,
        "price": "100.00000000",
        "quantity": "1.50000000",
        "first_trade_id": 10,
        "last_trade_id": 12,
        "trade_time": trade_time,
        "is_buyer_maker": False,
        "ingestion_time": min((trade_time or 0) + 40, GREATEST_LONG),
    }
    return defaults | changes


def curated_row(agg_trade_id: int = 1, **changes) -> dict:
    row = trade(agg_trade_id, **changes)
    trade_time = from_epoch_ms(row["trade_time"])
    timestamps = {
        "trade_time": trade_time,
        "ingestion_time": from_epoch_ms(row["ingestion_time"]),
    }
    return row | timestamps | {"date": trade_time.date(), "hour": trade_time.hour}


def lake_row(file_path: str, agg_trade_id: int | None = 1, **changes) -> dict:
    return trade(agg_trade_id, **changes) | {"file_path": file_path}


def feed_json(record: Mapping, **extra) -> str:
    """Serialize a trade in the exchange's JSON message format."""
    data = {
        "e": "aggTrade",
        "E": 1,
        **dict(zip("sapqflTm", record.values())),
        "M": True,
        **extra,
    }
    envelope = {"stream": f"{record['symbol'].lower()}@aggTrade", "data": data}
    return json.dumps(envelope, separators=(",", ":"), ensure_ascii=False)


def feed_message(
    message_id: int, value: str | None, received_ms: int = START_MS + 40
) -> dict:
    return {
        "message_id": message_id,
        "config_id": 1,
        "received_at": from_epoch_ms(received_ms),
        "value": value,
    }


def encode_varint(number: int) -> bytes:
    """Encode an Avro long as a zigzag varint (unoptimized reference implementation)."""
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, zigzag])


def encode_avro_record(record: Mapping) -> bytes:
    def encode_field(value: str | int | bool) -> bytes:
        if isinstance(value, str):
            return encode_varint(len(value.encode())) + value.encode()
        return bytes([value]) if isinstance(value, bool) else encode_varint(value)

    return b"".join(map(encode_field, record.values()))


def framed(record: Mapping) -> bytes:
    return b"\x00\x00\x00\x00\x01" + encode_avro_record(record)


def topic_record(offset_no: int, payload: Mapping | bytes | None, **changes) -> dict:
    is_trade = isinstance(payload, Mapping)
    defaults = {
        "offset_no": offset_no,
        "partition_no": 0,
        "key": payload["symbol"].encode() if is_trade else None,
        "value": framed(payload) if is_trade else payload,
        "sent_at": from_epoch_ms(START_MS + 50),
    }
    return defaults | changes


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of ``table_name``."""
    return spark.createDataFrame(arrow_table(table_name, rows), TABLES[table_name])


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid a Python worker on every action."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table_file(directory: Path, table_name: str, rows: Iterable[Mapping]) -> Path:
    """Atomically write a new Parquet file with the schema of ``table_name`` to ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / f".{uuid.uuid4().hex}"
    pq.write_table(arrow_table(table_name, rows), temp_path)
    return temp_path.rename(directory / f"{uuid.uuid4().hex}.parquet")


def add_rows(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> Path:
    """Append rows to a table in ``data_dir`` as a new file."""
    return write_table_file(data_dir / f"{table_name}.parquet", table_name, rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in sorted order, with timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*sorted_table.to_pydict().values()))


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted(df, column)]


def list_data_files(directory: Path) -> list[Path]:
    """List the Parquet files under ``directory``, skipping hidden paths as Spark does."""
    return sorted(
        path
        for path in directory.rglob("*.parquet")
        if not any(
            part.startswith(("_", ".")) for part in path.relative_to(directory).parts
        )
    )


def wait_until(condition: Callable[[], object], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "waited in vain"
        time.sleep(0.1)


def corrupt_files(files: Iterable[Path]) -> dict[Path, bytes]:
    """Overwrite files with invalid data so that reads fail, and return their original contents."""
    originals = {path: path.read_bytes() for path in files}
    for path in originals:
        original_stat = path.stat()
        path.write_text("made-up damage")
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    return originals
