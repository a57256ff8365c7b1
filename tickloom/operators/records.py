"""Encode and decode JSON records: trades on the raw topic and bars on the transformed-data topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    is_present,
    number_literal,
    object_literal,
    string_literal,
    with_column_evaluated_once,
    with_json_object,
)
from tickloom.functions.prices import finite_or_null
from tickloom.functions.times import epoch_ms, from_epoch_ms
from tickloom.operators.series import Series
from tickloom.sources.market_tables import BAR_COLUMNS

TRADE_RECORD_SCHEMA = "symbol variant, price variant, volume variant, timestamp variant"
BAR_RECORD_SCHEMA = (
    "symbol string, window_start timestamp_ntz, window_end timestamp_ntz, "
    "avg_price double, total_volume bigint, price_change double"
)

# Nearly all records are "plain": the four fields in standard order, without escapes, exponents or huge numbers.
_TEXT = r'"[ !#-\[\]-~]*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]++)?"
_EPOCH_MS = "[1-9][0-9]{0,13}+"
_PLAIN_RECORD = rf'^\{{"symbol": ?{_TEXT}, ?"price": ?{_NUMBER}, ?"volume": ?{_NUMBER}, ?"timestamp": ?{_EPOCH_MS}\}}\z'


def trade_payload(
    symbol: Column, price: Column, volume: Column, event_ms: Column
) -> Column:
    """Serialize a trade as UTF-8 encoded JSON."""
    fields = {
        "symbol": string_literal(symbol),
        "price": number_literal(price),
        "volume": number_literal(volume),
    }
    return object_literal(fields | {"timestamp": event_ms}).cast("binary")


def decode_trades(records: DataFrame) -> DataFrame:
    """Add trade columns decoded from ``payload`` to batch or streaming records. No record is dropped.

    A missing or mistyped field is null and does not affect the others. ``volume`` accepts only integer
    literals, while ``size`` accepts any number; ``volume_lost`` flags a value that could not be parsed
    into ``volume``. ``verdict`` is 'accepted', or the reason the trade cannot be keyed.
    """
    text = F.col("payload").cast("string")
    is_plain = F.col("is_plain")
    # Fast path: splitting a plain record is much cheaper than parsing it as JSON.
    classified = records.withColumn("is_plain", _is_plain_record())
    parsed = with_json_object(
        classified,
        "record",
        F.when(~is_plain, F.try_validate_utf8(text)),
        TRADE_RECORD_SCHEMA,
    )
    tokenized = parsed.withColumn("pieces", F.when(is_plain, F.split(text, '"')))
    fields = F.when(is_plain, _extract_plain_fields(F.col("pieces"))).otherwise(
        _extract_parsed_fields(F.col("record"))
    )
    decoded = with_column_evaluated_once(tokenized, "fields", fields).select(
        *records.columns, "fields.*"
    )
    status = (
        F.when(F.col("payload").isNull() | (F.length("payload") == 0), "empty")
        .when(~F.col("is_object"), "corrupt")
        .when(F.col("symbol").isNull(), "null_symbol")
        .when(F.col("event_time").isNull(), "null_timestamp")
        .otherwise("accepted")
    )
    with_time = decoded.withColumn("event_time", from_epoch_ms(F.col("event_ms")))
    validated = with_time.withColumns(
        {
            "verdict": status,
            "volume_lost": F.col("has_volume") & F.col("volume").isNull(),
        }
    )
    return validated.drop("is_object", "has_volume")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the rows that ``decode_trades`` rejects. Plain records are always accepted, so they skip decoding."""
    candidates = records.where(F.col("payload").isNull() | ~_is_plain_record())
    return decode_trades(candidates).where(F.col("verdict") != "accepted")


def _is_plain_record() -> Column:
    return F.col("payload").cast("string").rlike(_PLAIN_RECORD)


def _extract_plain_fields(tokens: Column) -> Column:
    """Extract trade fields from a plain record that has been split on double quotes."""
    price, size, event_ms = (F.btrim(tokens[i], F.lit(":, }")) for i in (6, 8, 10))
    return F.struct(
        F.lit(True).alias("is_object"),
        tokens[3].alias("symbol"),
        price.cast("double").alias("price"),
        F.lit(True).alias("has_volume"),
        F.when(~size.contains("."), size.cast("bigint")).alias("volume"),
        size.cast("double").alias("size"),
        event_ms.cast("bigint").alias("event_ms"),
    )


def _extract_parsed_fields(record: Column) -> Column:
    """Extract trade fields from a parsed JSON record, with the same schema as ``_extract_plain_fields``."""
    return F.struct(
        record.isNotNull().alias("is_object"),
        as_string(record["symbol"]).alias("symbol"),
        as_number(record["price"]).alias("price"),
        is_present(record["volume"]).alias("has_volume"),
        as_integer(record["volume"]).alias("volume"),
        as_number(record["volume"]).alias("size"),
        as_integer(record["timestamp"]).alias("event_ms"),
    )


def logged_trade_records(trades: DataFrame) -> DataFrame:
    """Serialize logged trades as records keyed by symbol. ``sequence`` is [write ID, row number within the symbol]."""
    numbered = Series.of(trades, ["symbol"], ["write_id"]).numbered("symbol_seq").rows
    payload = trade_payload(
        F.col("symbol"),
        finite_or_null(F.col("price")),
        F.col("volume"),
        epoch_ms(F.col("event_time")),
    )
    return numbered.select(
        F.col("symbol").alias("record_key"),
        F.array("write_id", "symbol_seq").alias("sequence"),
        payload.alias("payload"),
    )


def bar_records(bars: DataFrame) -> DataFrame:
    """Serialize bars as records keyed by symbol. NaN and infinite values are quoted to keep the JSON valid."""
    return bars.select(
        F.col("symbol").alias("record_key"),
        F.array(epoch_ms(F.col("window_start"))).alias("sequence"),
        F.to_json(F.struct(*BAR_COLUMNS), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("payload"),
    )


def decode_bars(records: DataFrame) -> DataFrame:
    """Decode bars from records produced by ``bar_records``."""
    return records.select(
        F.inline(
            F.array(F.from_json(F.col("payload").cast("string"), BAR_RECORD_SCHEMA))
        )
    )
