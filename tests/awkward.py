"""Generate a small data directory of edge cases.

It covers data skew (a hot symbol, a hot timestamp and a heavily duplicated trade), boundary ids and
amounts, pre-epoch timestamps, symbols that are unsafe in partition paths, and malformed messages.
All of it is synthetic, including the corrupt text and bytes.
"""

import json
import math
import random
from collections.abc import Iterator
from decimal import Decimal
from pathlib import Path

from tapeline.schemas import LAKE_FILE
from tests.builders import (
    DAY,
    GREATEST_LONG,
    HOUR,
    LEAST_LONG,
    MINUTE,
    SECOND,
    START_MS,
    add_rows,
    curated_row,
    feed_message,
    feed_json,
    framed,
    lake_row,
    from_epoch_ms,
    topic_record,
    trade,
    encode_varint,
)

EDGE_CASE_SYMBOLS = [
    "",
    "__HIVE_DEFAULT_PARTITION__",
    "~",
    "~x",
    "007",
    "1e3",
    "aaamunt",
    "AAAMUNT ",
    "A/B",
    "A%2FB",
    "a+b c",
    "x=y:{z}*[?]",
    "tab\tline\n",
    "ÄÖ€😀",
    "\uffee",
    "..",
    "_x",
    "null",
]
INVALID_AMOUNTS = [
    *("", "0", "0.00", "-1", "+1", "1e2", " 1", "1\n", "1,5", "NaN", ".5", "5.", "١"),
    *("9" * 11, "0" * 10 + "1", "1." + "0" * 9),
]
EXTREME_AMOUNTS = [
    "0.00000001",
    "9999999999.99999999",
    "9999999999.99999998",
    "1",
    "1.0",
    "01.00",
]
MARKETS = [
    ("AAA", "MUNT"),
    ("BBB", "MUNT"),
    ("MUNT", "BBB"),
    ("MUNT", "CCC"),
    ("AAA", "BBB"),
    ("AAA", "CCC"),
    ("DDD", "AAA"),
    ("DDD", "BBB"),
    ("EEE", "DDD"),
    ("FFF", "GGG"),
    ("PEG", "MUNT"),
    ("IDLE", "MUNT"),
]

_VALID_MESSAGE = feed_json(trade())
VALID_EDGE_CASE_MESSAGES = [
    f" \n{_VALID_MESSAGE}\t\r",
    json.dumps(json.loads(_VALID_MESSAGE), indent=1, sort_keys=True),
    _VALID_MESSAGE.replace('"p":', '"p":7,"p":'),
    _VALID_MESSAGE.replace('"M":true', '"p":"2.50"'),
    _VALID_MESSAGE.replace('"data":', '"data":null,"data":'),
    _VALID_MESSAGE.replace('"s":"AAA', '"\\u0073":"\\u0041A\\"\\\\\\/\\ud83d\\ude00'),
    _VALID_MESSAGE.replace('"a":1', '"a":-0'),
    _VALID_MESSAGE.replace('"stream":"aaamunt@aggTrade"', '"stream":5'),
    _VALID_MESSAGE.replace("}}", '},"stream":"bbbmunt@aggTrade"}'),
    feed_json(
        trade(),
        t=1.5,
        S=[1, {"a": None}],
        A=1e300,
        big=10**400,
        **{'k":1,': "", "": {}},
    ),
]
MALFORMED_MESSAGES = [
    None,
    "",
    " ",
    "pong",
    "null",
    "17",
    '"text"',
    "{}",
    f"[{_VALID_MESSAGE}]",
    _VALID_MESSAGE[:-1],
    _VALID_MESSAGE + "}",
    _VALID_MESSAGE + "]",
    _VALID_MESSAGE + ",1",
    _VALID_MESSAGE + ",1]",
    _VALID_MESSAGE + _VALID_MESSAGE,
    _VALID_MESSAGE.replace('"', "'"),
    _VALID_MESSAGE.replace("}}", ",}}"),
    _VALID_MESSAGE.replace('"E":1', '"E":NaN'),
    _VALID_MESSAGE.replace('"E":1', '"E":01'),
    _VALID_MESSAGE.replace("AAAMUNT", "AAA\nMUNT"),
    _VALID_MESSAGE.replace('"data"', '"Data"'),
    _VALID_MESSAGE.replace("}}", '},"data":[]}'),
    '{"data":{}}',
    '{"data":"{\\"s\\":\\"A\\"}"}',
    _VALID_MESSAGE.replace('"T"', '"t"'),
    _VALID_MESSAGE.replace('"M":true', '"m":0'),
    _VALID_MESSAGE.replace('"a":1', '"a":1e0'),
    _VALID_MESSAGE.replace('"a":1', '"a":"1"').replace('"l"', '"L"'),
    *(feed_json(trade(), **{key: None}) for key in "sapqflTm"),
    *(
        feed_json(trade(), a=invalid_id)
        for invalid_id in (1.0, "1", True, 2**63, -(2**63) - 1)
    ),
    *(feed_json(trade(), p=invalid_price) for invalid_price in (1.5, 2, ["1"], {})),
]

_HEADER = framed(trade())[:5]
_VALUE = framed(trade())
_BYTES_AFTER_ID = _VALUE[5 + 8 + 1 :]
VALID_EDGE_CASE_VALUES = [
    _VALUE + b"trailing",
    b"\xff\xff\xff\xff\xff" + _VALUE[5:],
    _HEADER + b"\x02A" + b"\x82" + b"\x80" * 8 + b"\x00" + _BYTES_AFTER_ID,
]
CORRUPT_VALUES = [
    *(_VALUE[:length] for length in range(len(_VALUE))),
    b"plain text that is no record",
    _HEADER + encode_varint(-1) + b"\x02" + _BYTES_AFTER_ID,
    _HEADER + encode_varint(GREATEST_LONG) + b"\x02" + _BYTES_AFTER_ID,
    _HEADER + b"\x04\xc3\x28\x02" + _BYTES_AFTER_ID,
    _HEADER + b"\x06\xed\xa0\x80\x02" + _BYTES_AFTER_ID,
    _HEADER + b"\x02A" + b"\xff" * 9 + b"\x02" + _BYTES_AFTER_ID,
    _HEADER + b"\x02A" + b"\x80" * 10 + b"\x00" + _BYTES_AFTER_ID,
    _VALUE[:-7] + b"\x02" + _VALUE[-6:],
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write each table as two files, with rows in random order."""
    rng = random.Random(seed)
    trades = [*_generate_market_trades(rng), *_generate_edge_case_trades(rng)]
    trades += _generate_duplicates(rng, trades)
    subset = [
        t for t in trades if not START_MS + HOUR <= t["trade_time"] < START_MS + 9 * DAY
    ]
    tables = {
        "raw_trades": [curated_row(**record) for record in trades],
        "feed_messages": list(_generate_feed_messages(rng, subset)),
        "topic_records": list(_generate_topic_records(rng, subset)),
        "lake_rows": list(_lake(rng, subset)),
        "producer_logs": list(_generate_logs(rng)),
        "producer_configs": _generate_configs(),
        "markets": _generate_markets(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        add_rows(data_dir, name, rows[::2])
        add_rows(data_dir, name, rows[1::2])


def _generate_market_trades(rng: random.Random) -> Iterator[dict]:
    trend = [0.03 * math.sin(hour) + rng.gauss(0, 0.01) for hour in range(400)]
    for base, quote in MARKETS[:-1]:
        num_trades = 900 if (base, quote) == MARKETS[0] else 130
        gaps_ms = [0, 0, 1, SECOND, 10 * SECOND, 30 * SECOND, 30 * SECOND + 1, MINUTE]
        trade_id = rng.randrange(-50, 50)
        time_ms = START_MS
        fill_id = 1
        for _ in range(num_trades):
            trade_id += rng.choice([1] * 12 + [2, 70])
            time_ms += rng.choice(gaps_ms + [250 * HOUR // num_trades] * 3)
            drift = trend[(time_ms - START_MS) // HOUR] if quote == "MUNT" else 0
            price = 100 * math.exp(
                drift + rng.choice([0, 0, 0.01, -0.01, 0.001] * 6 + [0.2])
            )
            fill_id += rng.choice([1] * 10 + [0, 3])
            yield trade(
                trade_id,
                symbol=base + quote,
                price="1.00" if base == "PEG" else f"{price:.{rng.choice([0, 1, 8])}f}",
                quantity=rng.choice(
                    ["1", "0.1", "0.30", f"{rng.random() * 9 + 0.1:.8f}"]
                ),
                first_trade_id=fill_id,
                last_trade_id=(fill_id := fill_id + rng.choice([0, 0, 1, 4, -1])),
                trade_time=time_ms + rng.choice([0] * 20 + [20 * MINUTE, 3 * HOUR]),
                is_buyer_maker=rng.random() < 0.4,
                ingestion_time=time_ms
                + rng.choice([40, 40, 41, 900, -5, DAY, DAY + 1]),
            )


def _generate_edge_case_trades(rng: random.Random) -> Iterator[dict]:
    for i in range(300):
        price = f"{100 + i % 7}"
        is_buyer_maker = i % 50 > 40
        yield trade(10_000 + i + i // 90, price=price, is_buyer_maker=is_buyer_maker)
    for symbol in EDGE_CASE_SYMBOLS:
        yield from (
            trade(trade_id, symbol=symbol, price=f"{9 - trade_id}")
            for trade_id in (1, 4)
        )
    for i, amount in enumerate(INVALID_AMOUNTS):
        yield trade(20_000 + i, price=amount)
        yield trade(21_000 + i, quantity=amount)
    ids = [
        LEAST_LONG,
        LEAST_LONG + 1,
        *range(-3, 120),
        GREATEST_LONG - 1,
        GREATEST_LONG,
    ]
    for i, trade_id in enumerate(ids):
        yield trade(
            trade_id,
            symbol="LIMITS",
            price=rng.choice(EXTREME_AMOUNTS),
            quantity=rng.choice(EXTREME_AMOUNTS),
            first_trade_id=rng.choice([LEAST_LONG, GREATEST_LONG]),
            last_trade_id=rng.choice([LEAST_LONG, GREATEST_LONG]),
            trade_time=(i // 2 - 30) * 45 * SECOND - 1,
            is_buyer_maker=i % 3 == 2,
        )
    yield from (
        trade(trade_id, symbol="WIDE") for trade_id in (LEAST_LONG, GREATEST_LONG)
    )
    # With 4 of 20 closes at the high price, the latest close lies exactly on a Bollinger band.
    for minute in range(60):
        price = "0.3" if minute % 5 == 4 else "0.1"
        yield trade(
            minute, symbol="ONBAND", price=price, trade_time=START_MS + minute * MINUTE
        )


def _generate_duplicates(rng: random.Random, trades: list[dict]) -> list[dict]:
    overrides = [
        {},
        {"price": "99"},
        {"price": "bad"},
        {"quantity": "10"},
        {"is_buyer_maker": True},
        {"ingestion_time": START_MS - 1},
        {"trade_time": START_MS + 40 * DAY},
    ]
    duplicates = [record | rng.choice(overrides) for record in rng.sample(trades, 200)]
    return duplicates + [trades[0]] * 400


def _generate_timestamp_edge_cases() -> list[dict]:
    bounds = [-2_208_988_800_000, 10_413_792_000_000]
    timestamps = [
        LEAST_LONG,
        GREATEST_LONG,
        -1,
        *bounds,
        *(bound - 1 for bound in bounds),
    ]
    return [
        trade(30_000 + i, trade_time=timestamp)
        for i, timestamp in enumerate(timestamps)
    ]


def _generate_feed_messages(rng: random.Random, trades: list[dict]) -> Iterator[dict]:
    payloads = [
        feed_json(record)
        for record in trades + _generate_timestamp_edge_cases()
        if rng.random() < 0.9
    ]
    for message_id, text in enumerate(
        payloads + VALID_EDGE_CASE_MESSAGES + MALFORMED_MESSAGES
    ):
        message = feed_message(
            message_id, text, START_MS + rng.choice([0, 1, 30, 600]) * SECOND
        )
        received_at = message["received_at"].replace(
            microsecond=rng.choice([0, 0, 999])
        )
        yield message | {"config_id": rng.randrange(1, 6), "received_at": received_at}


def _generate_topic_records(rng: random.Random, trades: list[dict]) -> Iterator[dict]:
    published = [
        record
        for record in trades + _generate_timestamp_edge_cases()
        if rng.random() < 0.9
    ]
    offsets = [-70, 0, 2**40]
    for payload in [*published, *VALID_EDGE_CASE_VALUES, *CORRUPT_VALUES, None]:
        partition_no = rng.randrange(3)
        offsets[partition_no] += rng.choice([1] * 30 + [2, 64, 200])
        delay = rng.choice(
            [-1, 0, 1, 10 * MINUTE, 10 * MINUTE + 1, 59 * HOUR, 61 * HOUR]
        )
        record = topic_record(
            offsets[partition_no],
            payload,
            partition_no=partition_no,
            sent_at=from_epoch_ms(START_MS + delay),
        )
        yield record | rng.choice(
            [{}] * 20 + [{"key": None}, {"key": b""}, {"key": b"\xff"}]
        )
    yield topic_record(5, None, partition_no=7)
    yield from (
        topic_record(n, b"", partition_no=8, key=k)
        for n, k in enumerate([b"\x80", b""])
    )


def _lake(rng: random.Random, trades: list[dict]) -> Iterator[dict]:
    for record in trades + _generate_timestamp_edge_cases():
        if record["symbol"].isalnum() and rng.random() < 0.8:
            partition_dir = (
                f"lake/trades/symbol={record['symbol']}/date=2024-12-30/hour=0"
            )
            overrides = rng.choice(
                [{}, {}, {"ingestion_time": START_MS + DAY}, {"price": "1"}]
            )
            yield lake_row(
                f"{partition_dir}/{rng.randrange(3)}.parquet", **record | overrides
            )
    paths = [
        "bare.parquet",
        "/rooted/a.parquet",
        "../outside/a.parquet",
        "s3a://bucket/lake//a.parquet",
        "lake/trades/_hidden/a.parquet",
        "lake/trades/import/a.parquet",
        "lake/trades/import/ä.parquet",
        "lake/trades/a.parquet",
        "lake/trades/symbol=AAAMUNT/a.parquet",
        "lake/trades/symbol=AAAMUNT/date=2024-12-30/hour=00/a.parquet",
        "lake/trades/symbol=A%2FB/date=2024-12-31/hour=0/a.parquet",
        "lake/trades/symbol=A%2fB/date=2024-12-31/hour=0/a.parquet",
        "lake/trades/symbol=a+b c/date=2024-12-30/hour=0/a.parquet",
        "lake/trades/symbol=100%/date=x/hour=y/a.parquet",
        "lake/trades/symbol=/date=/hour=/a.parquet",
        "lake/trades/symbol=__HIVE_DEFAULT_PARTITION__/date=2024-12-30/hour=0/a.parquet",
        "elsewhere/symbol=007/a.parquet",
        "lake/trades/import/symbol=1e3",
    ]
    for path in paths:
        yield from (lake_row(path, trade_id) for trade_id in (1, 1, 5))
    near_dup_dir = "lake/trades/symbol=NEW/date=2024-12-30/hour=0"
    for name in LAKE_FILE.names:
        yield lake_row(f"{near_dup_dir}/{name}.parquet", first_trade_id=12) | {
            name: None
        }
    for i, ids in enumerate([(1, 1, 2), (1, 2, 2), (2, 1, 1)]):
        yield from (
            lake_row(f"{near_dup_dir}/{i}.parquet", trade_id) for trade_id in ids
        )
    yield from ({"file_path": f"{near_dup_dir}/null-{i % 2}.parquet"} for i in range(4))


def _generate_logs(rng: random.Random) -> Iterator[dict]:
    events = (
        ["ws_closed"] * 3
        + ["ws_connected"] * 2
        + ["delivered", "Delivered", "ws_error"]
    )
    events += ["delivery_failed", "message_processing_failed"] + ["ws_reconnect"] * 3
    bad_times = [
        "2024-02-30T00:00:00Z",
        "2024-12-30T24:00:00Z",
        "2024-12-30T00:00:60Z",
        "unset",
        5,
    ]
    bad_times += [
        "2024-12-30T00:00:00",
        "2024-12-30T00:00:00.5Z",
        "2024-12-30T00:00:00Z\n",
        None,
    ]
    for line_id in range(1_200):
        logged_at = from_epoch_ms(START_MS + rng.randrange(200) * 20 * MINUTE)
        timestamp = logged_at.strftime("%Y-%m-%dT%H:%M:%S") + rng.choice(
            ["Z", "Z", ".000999Z"]
        )
        entry = {
            "error": rng.choice(["b", "a", "Ä", "", None, 5]),
            "retry_in": rng.choice([0.5, 1.0, 2, 2.9, 60.4, None]),
            "backoff": rng.choice([1, 2.0, 32.0, 60.0, 64.0, "2", True]),
            "event": rng.choice(events),
            "timestamp": rng.choice([timestamp] * 80 + bad_times),
        }
        text = json.dumps(entry)
        escaped = text.replace("ws_", "ws\\u005f")
        line = rng.choice(
            [text] * 30 + [escaped, None, text[:-1], text + "x", f"[{text}]"]
        )
        process = {
            "process_id": rng.randrange(2),
            "config_id": rng.choice([1, 1, 2, 3, 9]),
        }
        yield from [{"line_id": line_id, **process, "line": line}] * rng.choice(
            [1, 1, 2]
        )


def _generate_configs() -> list[dict]:
    subscriptions = [
        ["AAAMUNT", "AAAMUNT", None, "BBBMUNT", "ÄÖ€😀", "LIMITS"],
        ["AaaMunt", " AAABBB", "AAACCC", "NOSUCH", ""],
        ["AAAMUNT", "ONBAND"],
        [],
    ]
    return [
        {
            "config_id": config_id,
            "base_url": "wss://feed.invalid/stream",
            "symbols": symbols,
        }
        for config_id, symbols in enumerate(subscriptions, start=1)
    ]


def _generate_markets() -> list[dict]:
    tick_sizes = ["0.1", "0", "-1", "0.00000001"]
    return [
        {
            "symbol": base + quote,
            "base_asset": base,
            "quote_asset": quote,
            "tick_size": Decimal(tick_sizes[i % len(tick_sizes)]),
        }
        for i, (base, quote) in enumerate(MARKETS)
    ]
