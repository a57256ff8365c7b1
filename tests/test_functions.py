"""Check price and timestamp column functions against Python's decimal and datetime arithmetic."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.made_up import EPOCH, to_epoch_ms
from tickloom.functions.prices import (
    DECIMAL_PRICE,
    decimal_difference,
    format_decimal,
    to_decimal_price,
)
from tickloom.functions.times import (
    epoch_ms,
    floor_time,
    from_epoch_ms,
    from_timestamp_ltz,
    to_timestamp_ltz,
)


def evaluate_column_function(spark, values: list, data_type: str, column_fn) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


def test_to_decimal_price_uses_shortest_float_repr(spark):
    prices = [
        0.1,
        1.00000000005,
        -1.00000000005,
        4e-11,
        123456789.12345679,
        2e23,
        9.5e27,
    ]
    expected = [
        Decimal(repr(price)).quantize(Decimal("1e-10"), ROUND_HALF_UP, Context(prec=38))
        for price in prices
    ]
    invalid_prices = [None, math.nan, math.inf, -math.inf, 1e28]
    assert evaluate_column_function(
        spark, prices + invalid_prices, "double", to_decimal_price
    ) == expected + [None] * len(invalid_prices)


def test_format_decimal_rounds_half_even_and_preserves_sign(spark):
    values = [
        Decimal(text)
        for text in ("0", "0.125", "0.135", "-0.001", "1234567.5", "1e-10", "-99.995")
    ]
    assert evaluate_column_function(
        spark, values, DECIMAL_PRICE, lambda value: format_decimal(value, 2)
    ) == [f"{v:.2f}" for v in values]


def test_decimal_difference_preserves_scale(spark):
    one = F.lit(1).cast(DECIMAL_PRICE)
    actual = evaluate_column_function(
        spark,
        [Decimal("1.0000000001")],
        DECIMAL_PRICE,
        lambda value: decimal_difference(value, one),
    )
    assert actual == [Decimal("1e-10")]


def test_time_functions_ignore_session_timezone(spark):
    # The second timestamp falls in a daylight saving gap in the session time zone.
    timestamps = [
        EPOCH - timedelta(microseconds=1),
        datetime(2024, 3, 10, 2, 30, 7, 999_999),
        datetime.max,
    ]
    assert evaluate_column_function(spark, timestamps, "timestamp_ntz", epoch_ms) == [
        to_epoch_ms(ts) for ts in timestamps
    ]
    assert (
        evaluate_column_function(
            spark,
            timestamps,
            "timestamp_ntz",
            lambda ts: from_timestamp_ltz(to_timestamp_ltz(ts)),
        )
        == timestamps
    )
    hour_starts = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert (
        evaluate_column_function(
            spark, timestamps, "timestamp_ntz", lambda ts: floor_time(ts, 3_600)
        )
        == hour_starts
    )


def test_from_epoch_ms_returns_null_outside_years_1970_to_9999(spark):
    max_timestamp = datetime.max.replace(microsecond=999_000)
    inputs = [
        -1,
        0,
        to_epoch_ms(max_timestamp),
        to_epoch_ms(max_timestamp) + 1,
        2**63 - 1,
    ]
    assert evaluate_column_function(spark, inputs, "bigint", from_epoch_ms) == [
        None,
        EPOCH,
        max_timestamp,
        None,
        None,
    ]
