"""Dashboard queries: the symbol menu, both chart series, their row counts and the key metrics.

The functions accept either a deduplicated table with one row per key or its underlying write log,
where ``write_id`` determines the latest write for each key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import DECIMAL_PRICE, format_decimal, is_finite
from tickloom.functions.times import MINUTE, utc_timestamp_literal
from tickloom.operators.keyed import last_write_wins
from tickloom.operators.series import Series
from tickloom.operators.trades import keyed_trades, group_by_window

# Lookback periods offered by the dashboard, in hours.
MIN_LOOKBACK_HOURS = 1
DEFAULT_LOOKBACK_HOURS = 24
MAX_LOOKBACK_HOURS = 48

PRICE_VALUE_COLUMNS = ("price", "volume")
BAR_VALUE_COLUMNS = ("avg_price", "price_change", "total_volume")


@dataclass(frozen=True)
class Selection:
    """A filter for one ``symbol`` or all symbols, over the full history or the ``hours`` before ``now`` (UTC)."""

    symbol: str | None = None
    hours: int | None = None
    now: datetime | None = None

    def __post_init__(self):
        if self.hours is None:
            return
        if not MIN_LOOKBACK_HOURS <= self.hours <= MAX_LOOKBACK_HOURS:
            raise ValueError(
                f"the look-back must be {MIN_LOOKBACK_HOURS} to {MAX_LOOKBACK_HOURS} hours, not {self.hours}"
            )
        if self.now is None:
            raise ValueError("a look-back needs the time to look back from")

    @property
    def since(self) -> datetime | None:
        return None if self.hours is None else self.now - timedelta(hours=self.hours)

    @property
    def first_date(self) -> date | None:
        """The earliest date that a table scan must include."""
        return self.since and self.since.date()

    def covers(self, time_col: str) -> Column:
        """Return a predicate that matches the selected rows."""
        symbol_filter = (
            F.col("symbol").isNotNull()
            if self.symbol is None
            else F.col("symbol") == self.symbol
        )
        time_filter = (
            F.col(time_col).isNotNull()
            if self.since is None
            else F.col(time_col) >= utc_timestamp_literal(self.since)
        )
        return symbol_filter & time_filter


def get_latest_time(df: DataFrame, time_col: str) -> datetime:
    """Return the maximum of ``time_col``, used as "now" for captured data, or the Unix epoch if there are no rows."""
    return df.agg(F.max(time_col)).collect()[0][0] or datetime(1970, 1, 1)


def available_symbols(raw: DataFrame) -> DataFrame:
    """Return the distinct non-empty symbols in the raw table."""
    return keyed_trades(raw).where(F.col("symbol") != "").select("symbol").distinct()


def symbol_menu(
    symbols: DataFrame, defaults: Sequence[str], hidden: Sequence[str] = ()
) -> DataFrame:
    """List the available ``defaults`` in order. If any is missing, append all other symbols except the ``hidden`` ones.

    ``symbols`` is read several times and should be materialized.
    """
    is_default = F.col("symbol").isin(list(defaults))
    available_defaults = {row["symbol"] for row in symbols.where(is_default).collect()}
    ordered_defaults = [
        symbol for symbol in dict.fromkeys(defaults) if symbol in available_defaults
    ]
    position = F.array_position(
        F.lit(ordered_defaults).cast("array<string>"), F.col("symbol")
    )
    menu = symbols.where(is_default).select(
        "symbol", position.alias("menu_no"), F.lit(True).alias("is_default")
    )
    if available_defaults.issuperset(defaults):
        return menu
    other_symbols = Series.of(
        symbols.where(~F.col("symbol").isin([*defaults, *hidden])), [], ["symbol"]
    ).numbered("place")
    return menu.union(
        other_symbols.rows.select(
            "symbol", F.col("place") + len(ordered_defaults), F.lit(False)
        )
    )


def select_price_points(
    raw: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return the rows of the raw table that match ``selection``."""
    return _select_points(raw, selection, "event_time", PRICE_VALUE_COLUMNS)


def select_bar_points(bars: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Return the bars that match ``selection``, excluding windows that start before the lookback period."""
    return _select_points(bars, selection, "window_start", BAR_VALUE_COLUMNS)


def price_series(raw: DataFrame, selection: Selection) -> DataFrame:
    """Return the rows of ``select_price_points``, numbered per symbol in time order."""
    return _select_numbered_points(raw, selection, "event_time", PRICE_VALUE_COLUMNS)


def bar_series(bars: DataFrame, selection: Selection) -> DataFrame:
    """Return the rows of ``select_bar_points``, numbered per symbol in time order."""
    return _select_numbered_points(bars, selection, "window_start", BAR_VALUE_COLUMNS)


def _select_points(
    df: DataFrame, selection: Selection, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    df = df.where(selection.covers(time_col))
    if "write_id" in df.columns:
        df = last_write_wins(df, ["symbol", time_col], ["write_id"])
    return df.select("symbol", time_col, *value_cols)


def _select_numbered_points(
    df: DataFrame, selection: Selection, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    points = _select_points(df, selection, time_col, value_cols)
    series = Series.of(
        points, ["symbol"], [time_col], like=df.where(selection.covers(time_col))
    )
    return series.numbered("point_no").rows.select(
        "symbol", time_col, "point_no", *value_cols
    )


def latest_metrics(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar, formatted with ``format_metrics``."""
    latest = last_write_wins(
        bars,
        ["symbol"],
        [name for name in ("window_start", "write_id") if name in bars.columns],
    )
    return latest.select("symbol", "window_start", *format_metrics())


def format_metrics() -> list[Column]:
    """Format a bar's values as the dashboard's key metric strings, using 'N/A' for nulls."""
    price_text = format_decimal(F.col("avg_price").try_cast(DECIMAL_PRICE), 2)
    change_text = format_decimal(F.col("price_change").try_cast(DECIMAL_PRICE), 4)
    formatted = {
        "avg_price_text": F.concat(F.lit("$"), price_text),
        "delta_text": change_text,
        "change_text": F.concat(F.lit("$"), change_text),
        "volume_text": F.col("total_volume").cast("string"),
    }
    return [
        F.coalesce(text, F.lit("N/A")).alias(name) for name, text in formatted.items()
    ]


def symbol_overview(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Summarize each symbol in ``prices``: the row counts of both series, its last price and its latest bar.

    Expects the outputs of ``select_price_points`` and ``select_bar_points``.
    """
    price_stats = prices.groupBy("symbol").agg(
        F.count("*").alias("raw_rows"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.max_by("price", "event_time").alias("last_price"),
    )
    latest_bars = bars.groupBy("symbol").agg(
        F.count("*").alias("bar_rows"),
        F.max("window_start").alias("window_start"),
        *[F.max_by(name, "window_start").alias(name) for name in BAR_VALUE_COLUMNS],
    )
    overview = price_stats.join(latest_bars, "symbol", "left").fillna({"bar_rows": 0})
    return overview.select(
        "symbol",
        "raw_rows",
        "bar_rows",
        *price_stats.columns[2:],
        "window_start",
        *BAR_VALUE_COLUMNS,
    )


def selection_counts(
    raw: DataFrame,
    bars: DataFrame,
    raw_now: datetime,
    bars_now: datetime,
    lookbacks: Sequence[int] = (
        MIN_LOOKBACK_HOURS,
        DEFAULT_LOOKBACK_HOURS,
        MAX_LOOKBACK_HOURS,
    ),
) -> DataFrame:
    """Count the raw rows and bars that the dashboard would load per symbol and lookback."""

    def count_per_lookback(
        df: DataFrame, time_col: str, now: datetime, output_col: str
    ) -> DataFrame:
        keys = df.where((F.col("symbol") != "") & F.col(time_col).isNotNull())
        # Rows older than every lookback only show that their symbol exists, so deduplicate them to one per symbol.
        is_recent = Selection(hours=max(lookbacks), now=now).covers(time_col)
        keys = keys.select(
            "symbol", F.when(is_recent, F.col(time_col)).alias(time_col)
        ).distinct()
        counts = [
            F.count_if(Selection(hours=hours, now=now).covers(time_col))
            for hours in lookbacks
        ]
        return keys.groupBy("symbol").agg(F.array(*counts).alias(output_col))

    raw_counts = count_per_lookback(raw, "event_time", raw_now, "raw_rows")
    bar_counts = count_per_lookback(bars, "window_start", bars_now, "bar_rows")
    joined = raw_counts.join(bar_counts, "symbol", "full")
    joined = joined.select(
        "*", F.posexplode(F.lit(list(lookbacks))).alias("place", "lookback_hours")
    )
    counts = [
        F.coalesce(F.get(name, "place"), F.lit(0)).alias(name)
        for name in ("raw_rows", "bar_rows")
    ]
    return joined.select("symbol", "lookback_hours", *counts)


def downsample(raw: DataFrame, bucket_seconds: int = 15 * MINUTE) -> DataFrame:
    """Keep each bucket's first, last, lowest and highest finite price (M4 downsampling), preserving the chart's shape."""
    time, price = F.col("event_time"), F.col("price")
    point = F.struct(time, price)
    point_aggs = {
        "is_first": F.min_by(point, time),
        "is_last": F.max_by(point, time),
        "is_low": F.min_by(point, F.struct(price, time)),
        "is_high": F.min_by(point, F.struct(-price, time)),
    }
    buckets = group_by_window(
        select_price_points(raw).where(is_finite(price)), bucket_seconds, "bucket_start"
    )
    buckets = buckets.agg(*[expr.alias(name) for name, expr in point_aggs.items()])
    downsampled = buckets.select("*", F.inline(F.array_distinct(F.array(*point_aggs))))
    flags = [(F.col(name)["event_time"] == time).alias(name) for name in point_aggs]
    return downsampled.select("symbol", time, "bucket_start", price, *flags)
