"""Small synthetic captures for tests. All symbols, prices and corrupted payloads are fictitious."""

import json
import math
import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1)
START = datetime(2024, 3, 6)
BUSY = "VELTRIX:ORBUSD"
REGULAR_SYMBOLS = ["QZLA", "XOVU", "NORVA FX:1", "PAIR.A", "PAIR.B", "STILL"]
EDGE_CASE_SYMBOLS = [
    "",
    " ",
    "qzla",
    "QZLA ",
    "VELTRIX",
    'QU"O\\TE',
    "ÖRVÅ",
    "Ａ",
    "\U0001d400",
    None,
]

_TIME = pa.timestamp("us")
_PRICE = pa.decimal128(38, 10)
_LISTING_FIELDS = dict.fromkeys(
    ["symbol", "display_name", "market", "currency", "status"], pa.string()
)
_TABLE_FIELDS = {
    "feed_messages": dict(
        message_id=pa.int64(),
        connection_id=pa.int64(),
        received_at=_TIME,
        payload=pa.string(),
    ),
    "trade_records": dict(
        topic_offset=pa.int64(),
        topic_partition=pa.int64(),
        appended_at=_TIME,
        payload=pa.binary(),
    ),
    "trade_log": dict(
        write_id=pa.int64(),
        symbol=pa.string(),
        event_time=_TIME,
        price=pa.float64(),
        volume=pa.int64(),
        received_at=_TIME,
    ),
    "bar_log": dict(
        write_id=pa.int64(),
        symbol=pa.string(),
        window_start=_TIME,
        window_end=_TIME,
        avg_price=_PRICE,
        total_volume=pa.int64(),
        price_change=_PRICE,
        written_at=_TIME,
    ),
    "symbol_catalog": _LISTING_FIELDS,
    "symbol_updates": dict(update_id=pa.int64(), **_LISTING_FIELDS, effective_at=_TIME),
}
_SECONDS_PER_DAY = 86_400


def time_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, rounded to the millisecond."""
    return START + timedelta(milliseconds=round(seconds * 1_000))


def to_epoch_ms(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def record(symbol: object, price: object, volume: object, seconds: float) -> bytes:
    return json.dumps(
        {
            "symbol": symbol,
            "price": price,
            "volume": volume,
            "timestamp": to_epoch_ms(time_at(seconds)),
        }
    ).encode()


def write_captures(directory: Path, **tables: list[tuple]) -> str:
    """Write all six capture tables as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table_name in _TABLE_FIELDS:
        _write(
            directory / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(directory)


def add_capture_file(directory: Path, table_name: str, rows: list[tuple]) -> None:
    """Atomically add a Parquet file with the given capture table's schema to ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    _write(directory / "_landing", table_name, rows)
    (directory / "_landing").rename(directory / f"{uuid.uuid4().hex}.parquet")


def generate_dirty_tables() -> dict[str, list[tuple]]:
    """Generate three days of dirty, skewed data.

    One symbol accounts for over a third of the rows, and one of its keys has hundreds of duplicates.
    """
    rng = random.Random(7)
    return {
        "trade_log": [
            (3 * index - 50, *trade)
            for index, trade in enumerate(_generate_trades(rng, 2_400))
        ],
        "bar_log": _generate_bar_log(rng),
        "trade_records": _generate_trade_records(rng),
        "feed_messages": _generate_feed_messages(rng),
        "symbol_catalog": _generate_catalog(),
        "symbol_updates": _generate_symbol_updates(rng),
    }


def _write(path: Path, table_name: str, rows: list[tuple]) -> None:
    columns = _TABLE_FIELDS[table_name]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def _sample_with_anomalies(
    rng: random.Random, normal_value: object, *anomalies: object
) -> object:
    return rng.choice(anomalies) if rng.random() < 0.05 else normal_value


def _generate_trades(rng: random.Random, count: int) -> list[tuple]:
    """Generate (symbol, event_time, price, volume, received_at) rows, sorted by arrival time."""
    arrival_times = [
        rng.uniform(0, 3 * _SECONDS_PER_DAY) for _ in range(count * 2 // 3)
    ]
    # Add bursts around midnight, in whole seconds so that timestamps tie and fall on window boundaries.
    arrival_times += [
        rng.choice([1, 2, 3]) * _SECONDS_PER_DAY + rng.randint(-200, 200)
        for _ in range(count // 4)
    ]
    drift = dict.fromkeys([BUSY, *REGULAR_SYMBOLS, *EDGE_CASE_SYMBOLS], 0.0)
    market_drift = 0.0
    trades = []
    for arrival in sorted(arrival_times):
        symbol = rng.choices(
            [BUSY, rng.choice(REGULAR_SYMBOLS), rng.choice(EDGE_CASE_SYMBOLS)],
            [6, 11, 1],
        )[0]
        market_drift += rng.gauss(0, 0.002)
        drift[symbol] += rng.gauss(0, 0.004)
        log_return = {
            "PAIR.A": market_drift,
            "PAIR.B": 2 * market_drift,
            "STILL": 0.0,
        }.get(symbol, drift[symbol])
        price = round(50 * math.exp(log_return), 2)
        price = _sample_with_anomalies(
            rng, price, None, math.nan, math.inf, 0.0, -price, 10 * price, price / 10
        )
        volume = _sample_with_anomalies(
            rng, rng.randint(0, 40), None, None, -7, 900, 5_000_000_000
        )
        delay = _sample_with_anomalies(
            rng, 0, -3, 8, 14, 70, 700, 1.5 * _SECONDS_PER_DAY
        )
        near_epoch = EPOCH + timedelta(milliseconds=rng.randint(-200_000, 50_000))
        event_time = _sample_with_anomalies(
            rng,
            time_at(arrival - delay),
            None,
            EPOCH,
            near_epoch,
            time_at(arrival // 300 * 300),
        )
        trades += [
            (symbol, event_time, price, volume, time_at(arrival))
        ] * _sample_with_anomalies(rng, 1, 2, 3)
    for _ in range(count // 12):
        trades.append(
            (
                BUSY,
                time_at(_SECONDS_PER_DAY - 1),
                rng.choice([49.0, 50.0]),
                1,
                time_at(rng.uniform(0, 3 * _SECONDS_PER_DAY)),
            )
        )
    return sorted(trades, key=lambda trade: trade[-1])


def _generate_bar_log(rng: random.Random) -> list[tuple]:
    writes = []
    for symbol, bar_count in {
        BUSY: 400,
        "QZLA": 150,
        "STILL": 40,
        "": 21,
        "BARS.ONLY": 15,
        "XOVU": 1,
    }.items():
        start = time_at(-2 * _SECONDS_PER_DAY)
        price = Decimal("50.005")
        for _ in range(bar_count):
            start += timedelta(seconds=5 * rng.choice([1, 1, 1, 2, 12, 13, 14, 700]))
            price += (
                0
                if symbol == "STILL"
                else Decimal(rng.choice(["-0.25", "-0.1", "0", "1e-10", "0.1", "0.25"]))
            )
            for revision in range(_sample_with_anomalies(rng, 1, 2, 3)):
                avg_price = (
                    _sample_with_anomalies(
                        rng, price + revision, None, Decimal(0), -price
                    )
                    if symbol != "STILL"
                    else price
                )
                change = _sample_with_anomalies(
                    rng,
                    Decimal(
                        rng.choice(["0", "0.00005", "-0.00004", "0.00015", "-1.5"])
                    ),
                    None,
                )
                volume = _sample_with_anomalies(
                    rng, rng.randint(0, 90), None, -4, 6_000_000_000
                )
                written_at = start + timedelta(seconds=15 + revision * 50_000)
                writes.append(
                    (
                        symbol,
                        start,
                        start + timedelta(seconds=5),
                        avg_price,
                        volume,
                        change,
                        written_at,
                    )
                )
    rng.shuffle(writes)
    return [(write_id, *write) for write_id, write in enumerate(writes)]


def _generate_trade_records(rng: random.Random) -> list[tuple]:
    offsets, records = [0, 10, 2**40], []
    for symbol, event_time, price, volume, received_at in _generate_trades(rng, 700):
        fields = {
            "symbol": _sample_with_anomalies(rng, symbol, 5),
            "price": _sample_with_anomalies(
                rng, None if price == math.inf else price, "1.5", 7
            ),
            "volume": _sample_with_anomalies(rng, volume, 0.5, 10.0, "3", 2**63),
            "timestamp": _sample_with_anomalies(
                rng, event_time and to_epoch_ms(event_time), 1.5, -1, 2**62
            ),
        }
        text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        text = _sample_with_anomalies(
            rng,
            text,
            "",
            "{}",
            "null",
            text[:-9],
            f"[{text}]",
            text + " x",
            text.replace("price", "Price"),
        )
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += _sample_with_anomalies(rng, 1, 2, 1_000)
        payload = _sample_with_anomalies(
            rng, text.encode(), None, b'{"symbol": "\xff"}'
        )
        records.append((offsets[partition], partition, received_at, payload))
    return records


def _generate_feed_messages(rng: random.Random) -> list[tuple]:
    trades, messages = _generate_trades(rng, 700), []
    while trades:
        batch_size = rng.choice([1, 1, 2, 7])
        batch, trades = trades[:batch_size], trades[batch_size:]
        items = [
            {
                "p": price if price and math.isfinite(price) else None,
                "s": symbol,
                "t": event_time and to_epoch_ms(event_time),
                "v": volume,
            }
            | _sample_with_anomalies(
                rng,
                {},
                {"v": 0.25},
                {"v": 4.0},
                {"p": "1.5"},
                {"s": 5},
                {"t": 1.5},
                {"c": ["1"]},
            )
            for symbol, event_time, price, volume, _ in batch
        ]
        text = json.dumps(
            {
                "data": _sample_with_anomalies(rng, items, [], None),
                "type": _sample_with_anomalies(rng, "trade", "Trade", "error"),
            }
        )
        text = _sample_with_anomalies(
            rng, text, '{"type":"ping"}', text[:-5], "hello", "", None
        )
        messages += [
            (len(messages), rng.choice([1, 1, 1, 2]), batch[0][-1], text)
        ] * _sample_with_anomalies(rng, 1, 2)
    return [*messages, (len(messages), 3, START, '{"type":"ping"}')]


def _generate_catalog() -> list[tuple]:
    listings = [
        (symbol, f"{symbol} Ltd", "MAIN", "USD", "active")
        for symbol in [BUSY, *REGULAR_SYMBOLS[1:]]
    ]
    edge_cases = [("", None, None, "usd", "ACTIVE"), ("ÖRVÅ", " Ö ", "SIDE", "", None)]
    return [*listings, *edge_cases, ("IDLE", "", "SIDE", None, "halted")]


def _generate_symbol_updates(rng: random.Random) -> list[tuple]:
    updates = []
    for update_id in range(60):
        symbol = rng.choice([BUSY, BUSY, "QZLA", "XOVU", "NEW", "", None])
        listing = rng.choice(
            [
                ("Name", "SIDE", "EUR", "halted"),
                (None,) * 4,
                ("N", "MAIN", "USD", "Active"),
            ]
        )
        effective_at = rng.choice(
            [
                None,
                time_at(_SECONDS_PER_DAY - 1),
                time_at(_SECONDS_PER_DAY),
                time_at(rng.uniform(0, 3 * _SECONDS_PER_DAY)),
            ]
        )
        updates += [
            (update_id, symbol, *listing, effective_at)
        ] * _sample_with_anomalies(rng, 1, 2)
    return [*updates, (60, "STILL", "STILL Ltd", "MAIN", "USD", "active", START)]
