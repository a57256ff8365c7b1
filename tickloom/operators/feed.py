"""The market feed's messages: ``{"type": "trade", "data": [{"s": symbol, "p": price, "v": size, "t": ms}]}``."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    with_json_object,
)
from tickloom.functions.prices import is_finite
from tickloom.operators.records import trade_payload

MESSAGE_SCHEMA = "type variant, data variant"
ITEMS_SCHEMA = "array<struct<s variant, p variant, v variant, t variant>>"

# With more symbols than this, the substring prefilter is slower than parsing the message.
_MAX_PREFILTER_SYMBOLS = 16


def parse_messages(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``is_readable``, ``message_type`` and, for trade messages, their ``items``."""
    parsed = with_json_object(messages, "message", F.col("payload"), MESSAGE_SCHEMA)
    message_type = as_string(F.col("message.type"))
    return parsed.withColumns(
        {
            "is_readable": F.col("message").isNotNull(),
            "message_type": message_type,
            "items": F.when(
                message_type == "trade", F.col("message.data").try_cast(ITEMS_SCHEMA)
            ),
        }
    ).drop("payload", "message")


def feed_trades(messages: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Explode batch or streaming messages into one row per trade, optionally filtered to ``symbols``.

    Missing or mistyped fields are null. ``item_no`` is the trade's 1-based position in its message, and
    ``whole_volume`` is its exact size if the feed encoded it as an integer.
    """
    if symbols is not None and len(symbols) <= _MAX_PREFILTER_SYMBOLS:
        # Prefilter because parsing is the main cost. A symbol can only appear verbatim or with backslash escapes.
        messages = messages.where(
            reduce(or_, [F.col("payload").contains(text) for text in ["\\", *symbols]])
        )
    items = parse_messages(messages).select(
        "message_id", F.posexplode_outer("items").alias("place", "item")
    )
    trades = items.where(F.col("place").isNotNull()).select(
        "message_id",
        (F.col("place") + 1).alias("item_no"),
        as_string(F.col("item.s")).alias("symbol"),
        as_number(F.col("item.p")).alias("price"),
        as_number(F.col("item.v")).alias("volume"),
        as_integer(F.col("item.v")).alias("whole_volume"),
        as_integer(F.col("item.t")).alias("event_ms"),
    )
    return (
        trades if symbols is None else trades.where(F.col("symbol").isin(list(symbols)))
    )


def feed_records(trades: DataFrame, keyed: bool = False) -> DataFrame:
    """Serialize the output of ``feed_trades`` into records to publish, sequenced in feed order.

    Whole-number sizes are written as integers, since consumers read ``10.0`` as a null volume. Unkeyed
    records spread evenly over a topic's partitions; ``keyed`` records are partitioned by symbol.
    """
    volume = F.col("volume")
    volume_literal = F.coalesce(
        F.col("whole_volume").cast("string"),
        F.when(
            is_finite(volume) & (volume == F.rint(volume)),
            F.format_string("%.0f", volume),
        ),
        volume.cast("string"),
    )
    return trades.select(
        (F.col("symbol") if keyed else F.lit(None).cast("string")).alias("record_key"),
        F.array("message_id", F.col("item_no").cast("bigint")).alias("sequence"),
        trade_payload(
            F.col("symbol"), F.col("price"), volume_literal, F.col("event_ms")
        ).alias("payload"),
    )
