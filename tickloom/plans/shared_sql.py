"""DuckDB SQL subqueries and expressions shared across queries."""

TRADES = "(SELECT * FROM trade_log WHERE symbol IS NOT NULL AND event_time IS NOT NULL)"

PRICED_TRADES = f"(SELECT * FROM {TRADES} WHERE isfinite(price) AND price > 0)"

RAW_ROWS = f"""(
    SELECT * FROM {TRADES} QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY write_id DESC) = 1
)"""

STORED_BARS = """(
    SELECT * FROM bar_log QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY write_id DESC) = 1
)"""

PRICED_BARS = f"""(
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS bar_no
    FROM {STORED_BARS} WHERE avg_price IS NOT NULL
)"""

TRADE_WINDOW = "PARTITION BY symbol ORDER BY event_time, write_id"
BAR_WINDOW = "PARTITION BY symbol ORDER BY window_start"


def time_bucket(time_col: str, seconds: int) -> str:
    return f"time_bucket(INTERVAL {seconds} SECOND, {time_col}, TIMESTAMP '1970-01-01')"


def json_string(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) = 'VARCHAR' THEN ({expr}) ->> '$' END"


def json_integer(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT') THEN try_cast(({expr}) ->> '$' AS BIGINT) END"


def json_number(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (({expr}) ->> '$')::DOUBLE END"


def json_object(expr: str) -> str:
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN try_cast({expr} AS JSON) END"


def epoch_ms_to_timestamp(epoch_ms: str) -> str:
    return f"CASE WHEN {epoch_ms} BETWEEN 0 AND 253402300799999 THEN make_timestamp({epoch_ms} * 1000) END"


def bars_sql(trades: str, order_by: str, seconds: int = 5) -> str:
    """Build a subquery that aggregates ``trades`` into bars, with open and close prices determined by ``order_by``."""
    return f"""(
        SELECT symbol, {time_bucket("event_time", seconds)} AS window_start,
            window_start + INTERVAL {seconds} SECOND AS window_end,
            avg(price) AS avg_price, sum(volume)::BIGINT AS total_volume, count(*) AS trades,
            first(price ORDER BY {order_by}) AS open_price, last(price ORDER BY {order_by}) AS close_price,
            close_price - open_price AS price_change
        FROM {trades} GROUP BY 1, 2
    )"""


def closed_bars_sql(trades: str, order_by: str) -> str:
    """Build a subquery for the 5-second bars of ``trades`` that are closed by a 10-second watermark."""
    return f"""(
        SELECT symbol, window_start, window_end, avg_price, total_volume, price_change FROM {bars_sql(trades, order_by)}
        WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 SECOND FROM {trades})
    )"""


def trade_items_sql(messages: str) -> str:
    """Build a subquery that explodes the trade messages in ``messages`` into one row per trade."""
    return f"""(
        SELECT message_id, item_no::INT AS item_no, {json_string("item -> 's'")} AS symbol,
            {json_number("item -> 'p'")} AS price, {json_number("item -> 'v'")} AS volume,
            {json_integer("item -> 't'")} AS event_ms
        FROM (
            SELECT message_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
            FROM (
                SELECT message_id, json_extract(message, '$.data[*]') AS items
                FROM (SELECT message_id, {json_object("payload")} AS message FROM {messages})
                WHERE {json_string("message -> 'type'")} = 'trade'
            )
        )
    )"""


DECODED_RECORDS = f"""(
    SELECT *, {json_string("record -> 'symbol'")} AS symbol, {json_number("record -> 'price'")} AS price,
        {json_integer("record -> 'volume'")} AS volume, {json_number("record -> 'volume'")} AS size,
        {json_integer("record -> 'timestamp'")} AS event_ms, {epoch_ms_to_timestamp("event_ms")} AS event_time
    FROM (SELECT *, {json_object("try(decode(payload))")} AS record FROM trade_records)
)"""

RECORD_TRADES = f"(SELECT * FROM {DECODED_RECORDS} WHERE symbol IS NOT NULL AND event_time IS NOT NULL)"
