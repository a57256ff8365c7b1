"""Tests for JSON encoding and decoding of feed messages and topic records. All payloads are synthetic."""

import json
import math
import random
from collections import Counter
from datetime import datetime

from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tests.made_up import time_at, to_epoch_ms
from tickloom.operators.feed import feed_records, feed_trades
from tickloom.operators.records import (
    BAR_RECORD_SCHEMA,
    bar_records,
    decode_bars,
    decode_trades,
)
from tickloom.plans.shared_sql import TRADES
from tickloom.plans.topics import trade_log_republish

NUMBERS = [
    "0",
    "-0",
    "7",
    "-12",
    "10.0",
    "0.5",
    "-0.25",
    "1e3",
    "1.5E-7",
    "0.1234567890123456789",
    "1709683200123",
]
BOUNDARY_VALUES = [
    "253402300799999",
    "253402300800000",
    "999999999999999999",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
]
MISTYPED = ["null", "true", "NaN", '"5"', '"NaN"', "[1]", '{"price": 1}']
MALFORMED = ["007", "1.", ".5", "+1", "-", "'A'"]
SYMBOLS = ['"A"', '"A:B 1"', '""', '", }"', r'"Q\"\\"', r'"\u00d6"', '"株"', '"\t"']


def reference_decode(payload: bytes | None) -> tuple:
    try:
        record = json.loads((payload or b"").decode())
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return None, None, None, None, "corrupt" if payload else "empty", False

    def get_int64(name: str) -> int | None:
        value = record.get(name)
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    symbol = record.get("symbol") if isinstance(record.get("symbol"), str) else None
    price = (
        float(record["price"]) if type(record.get("price")) in (int, float) else None
    )
    volume = get_int64("volume")
    event_ms = get_int64("timestamp")
    has_valid_timestamp = event_ms is not None and 0 <= event_ms <= to_epoch_ms(
        datetime.max
    )
    verdict = (
        "null_symbol"
        if symbol is None
        else "accepted" if has_valid_timestamp else "null_timestamp"
    )
    return (
        symbol,
        price,
        volume,
        event_ms,
        verdict,
        record.get("volume") is not None and volume is None,
    )


def random_payload(rng: random.Random) -> bytes:
    def random_value(typical_values: list[str]) -> str:
        return rng.choice(
            rng.choices(
                [typical_values, BOUNDARY_VALUES, MISTYPED, MALFORMED], [30, 4, 3, 1]
            )[0]
        )

    values_by_field = {
        "symbol": SYMBOLS,
        "price": NUMBERS,
        "volume": NUMBERS,
        "timestamp": NUMBERS,
    }
    members = [
        f'"{name}": {random_value(typical_values)}'
        for name, typical_values in values_by_field.items()
    ]
    if rng.random() < 0.2:
        members = rng.sample(
            [*members, '"Price": 3', '"venue": {"symbol": "X"}'], rng.randint(0, 6)
        )
    text = "{" + rng.choice([", ", ", ", ",", " ,\n"]).join(members) + "}"
    mutations = [text[:-1], f"[{text}]", text + text, text + "\n", f"{text},{text}"]
    return (rng.choice(mutations) if rng.random() < 0.2 else text).encode()


def test_decode_trades_matches_reference_parser(spark):
    rng = random.Random(1)
    payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"5",
        b"\xff\xfe",
        *(random_payload(rng) for _ in range(4_000)),
    ]
    decoded_df = decode_trades(
        spark.createDataFrame(list(enumerate(payloads)), "number int, payload binary")
    )
    assert_rows_equal(
        decoded_df.select(
            "number", "symbol", "price", "volume", "event_ms", "verdict", "volume_lost"
        ),
        [(index, *reference_decode(payload)) for index, payload in enumerate(payloads)],
    )


def messages(spark, *payloads: str | None):
    return spark.createDataFrame(
        list(enumerate(payloads)), "message_id bigint, payload string"
    )


def test_only_well_formed_trade_messages_yield_trades(spark):
    item = '{"s":"A","p":1,"v":2,"t":3}'
    ignored = [
        None,
        "",
        "hello",
        '{"type":"ping"}',
        '{"type":"trade"}',
        '{"type":"trade","data":[]}',
    ]
    ignored += [
        f'{{"type":"trade","data":{item}}}',
        f'{{"type":"TRADE","data":[{item}]}}',
        f'{{"data":[{item}]}}',
    ]
    ignored += [
        f'{{"type":"trade","data":[{item}]',
        f'[{{"type":"trade","data":[{item}]}}]',
    ]
    trades_df = feed_trades(
        messages(spark, f'{{"type":"trade","data":[{item}]}}', *ignored)
    )
    assert_rows_equal(trades_df, [(0, 1, "A", 1.0, 2.0, 2, 3)])


def test_invalid_items_keep_their_position_without_affecting_valid_items(spark):
    payload = '{"type":"trade","data":[null,7,{"s":5,"p":"1","v":true,"t":1.5},{"s":"A","v":0.5,"c":[1]}]}'
    nulls = (None,) * 5
    expected = [
        (0, 1, *nulls),
        (0, 2, *nulls),
        (0, 3, *nulls),
        (0, 4, "A", None, 0.5, None, None),
    ]
    assert_rows_equal(feed_trades(messages(spark, payload)), expected)
    assert_rows_equal(feed_trades(messages(spark, payload), ["A"]), expected[3:])


def test_symbol_filter_matches_exactly_after_json_unescaping(spark):
    payloads = [
        f'{{"type":"trade","data":[{{"s":"{symbol}"}}]}}'
        for symbol in ("AB", r"\u0041B", "ABC", "ab")
    ]
    assert_rows_equal(
        feed_trades(messages(spark, *payloads), ["AB"]).select("message_id"),
        [(0,), (1,)],
    )


def test_feed_records_serialize_integral_volumes_as_integers(spark):
    sizes = {
        "10.0": 10,
        "1e3": 1_000,
        "0.25": 0.25,
        "9007199254740993": 9007199254740993,
        "null": None,
    }
    items = ",".join(f'{{"s":"Q\\"Ö","p":0.1,"v":{size},"t":5}}' for size in sizes)
    records_df = feed_records(
        feed_trades(messages(spark, f'{{"type":"trade","data":[{items}]}}'))
    )
    published = [
        json.loads(row.payload) for row in records_df.orderBy("sequence").collect()
    ]
    assert published == [
        {"symbol": 'Q"Ö', "price": 0.1, "volume": size, "timestamp": 5}
        for size in sizes.values()
    ]
    assert [type(record["volume"]) for record in published] == [
        type(size) for size in sizes.values()
    ]


def test_bar_serialization_round_trips(spark):
    bars = [
        ('Q"\\株', time_at(0), time_at(5), math.nan, None, -math.inf),
        ("", time_at(5), time_at(10), 0.1 + 0.2, 2**62, None),
    ]
    assert_rows_equal(
        decode_bars(bar_records(spark.createDataFrame(bars, BAR_RECORD_SCHEMA))), bars
    )


def test_republished_trades_match_log_without_precision_loss(
    spark, odd_capture, as_if_huge
):
    expected, symbol_counts = {}, Counter()
    for write_id, symbol, time, price, volume, _ in run_sql(
        f"FROM {TRADES} ORDER BY write_id", odd_capture
    ).fetchall():
        symbol_counts[symbol] += 1
        values = (
            price if price is not None and math.isfinite(price) else None,
            volume,
            to_epoch_ms(time),
        )
        record = dict(
            zip(("symbol", "price", "volume", "timestamp"), (symbol, *values))
        )
        expected[write_id] = (symbol, symbol_counts[symbol], record, *values)
    rows = collect_rows(trade_log_republish(spark, odd_capture))
    assert len(rows) == len(expected)
    assert {
        row[0]: (*row[1:3], json.loads(row[3]), *row[4:]) for row in rows
    } == expected


def test_rejects_trailing_text_and_unquoted_infinity(spark):
    valid = '{"symbol":"A","price":1,"volume":2,"timestamp":3}'
    corrupt = [
        valid + suffix
        for suffix in (
            ",null]} junk",
            '],"x":[1',
            f'],"items":[{{}},{valid}',
            ',{"seal":0}]}',
        )
    ]
    corrupt += [
        valid.replace(":1", f":{token}")
        for token in ("+INF", "-INF", "Infinity", "-Infinity")
    ]
    accepted = [
        valid.replace('"A"', r'"\"INF Infinity"'),
        valid.replace(":1", ':NaN,"seal":5'),
    ]
    decoded_df = decode_trades(
        spark.createDataFrame(
            [(text.encode(),) for text in corrupt + accepted], "payload binary"
        )
    )
    assert [row.verdict for row in decoded_df.collect()] == ["corrupt"] * len(
        corrupt
    ) + ["accepted"] * 2


def test_duplicate_json_keys_do_not_affect_other_fields(spark):
    payload = b'{"symbol":"A","price":{"a":1,"a":2},"volume":2,"timestamp":3}'
    decoded_df = decode_trades(spark.createDataFrame([(payload,)], "payload binary"))
    assert_rows_equal(
        decoded_df.select("symbol", "price", "volume", "event_ms"), [("A", None, 2, 3)]
    )
    message = '{"type":"trade","data":[{"s":"A","c":1,"c":2},{"s":"X","s":"B"}]}'
    assert_rows_equal(
        feed_trades(messages(spark, message)).select("symbol"), [("A",), ("B",)]
    )


def test_double_overflow_round_trips_as_infinity(spark):
    records_df = feed_records(
        feed_trades(
            messages(spark, '{"type":"trade","data":[{"s":"A","p":-1e999,"t":1}]}')
        )
    )
    assert_rows_equal(
        decode_trades(records_df).select("price", "verdict"), [(-math.inf, "accepted")]
    )
