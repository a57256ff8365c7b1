"""The command line: ``python -m tickloom COMMAND``, or ``spark-submit tickloom/__main__.py COMMAND``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.dashboard import Selection, available_symbols, symbol_menu
from tickloom.analytics.quality import table_totals
from tickloom.functions.prices import DECIMAL_PRICE
from tickloom.jobs import loads
from tickloom.jobs.catalog import StoredCatalog
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.live_dashboard import DEFAULT_REFRESH_INTERVAL, LiveDashboard
from tickloom.jobs.reads import read_chart_points
from tickloom.models import direction, volatility
from tickloom.operators.records import logged_trade_records
from tickloom.operators.trades import keyed_trades, priced_trades
from tickloom.plans import all_queries
from tickloom.session import build_session
from tickloom.sources.captures import SCHEMAS
from tickloom.sources.market_tables import bar_store, bar_table, raw_store, raw_table
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Table
from tickloom.sources.topics import open_topic
from tickloom.streaming import market
from tickloom.streaming.activity import MarketActivity
from tickloom.streaming.cleaning import ACCEPTED_TRADES, QUARANTINE, start_validation
from tickloom.streaming.deliveries import Inbox
from tickloom.streaming.monitoring import RUN_METRICS, BatchLog, run_monitored_bars
from tickloom.streaming.runner import Run
from tickloom.streaming.views import VIEWS, LiveView

_PATH_ARG_HELP = {
    "accepted": "the table of accepted trades",
    "bars": "the bar table",
    "catalog": "the stored symbol catalogue",
    "data": "the folder of captured tables",
    "log": "the Parquet files of logged writes",
    "messages": "the folder in which feed messages land",
    "metrics": "the table with one row per run",
    "model": "the folder of a saved model",
    "progress": "the folder for saved progress and state",
    "quarantine": "the table of rejected records",
    "raw": "the raw table",
    "table": "a stored table",
    "target": "where the result is kept",
    "topic": "the raw topic: a folder, or kafka://host:port/name",
    "updates": "the Parquet files of listing updates",
}
# The models that are trained once and saved, each with the function that makes its features.
_MODELS = {
    "direction": (direction, direction.window_features),
    "volatility": (volatility, volatility.minute_features),
}


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the raw table and the bar table if they are missing."""
    loads.create_tables_if_missing(
        spark, args.raw, args.bars, "double" if args.double_prices else DECIMAL_PRICE
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the trades in the feed's messages to the raw topic."""
    topic = open_topic(args.topic)
    market.start_ingest(
        spark, args.messages, topic, _run(args), args.symbols, args.keyed
    ).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the raw table, the bar table and, if asked, a trade log filled from the raw topic."""
    order = market.EVENT_ORDER if args.event_order else market.ARRIVAL_ORDER
    watch = BatchLog(spark, args.batch_log).record if args.batch_log else None
    run = replace(_run(args), counts_state=watch is not None)
    topic = open_topic(args.topic)
    from_latest = not args.from_earliest
    raw, bars = market.run_market_job(
        spark,
        topic,
        args.raw,
        args.bars,
        run,
        from_latest,
        order,
        watch,
        args.log,
        args.keep_days,
    )
    table_totals(raw.read(), bars.read()).show()


def analytics(spark: SparkSession, args: Namespace) -> None:
    """Publish each symbol's moving average and running totals every five seconds, from the raw topic alone."""
    market.run_live_analytics(
        spark, open_topic(args.topic), args.target, _run(args)
    ).read().show()


def validate(spark: SparkSession, args: Namespace) -> None:
    """Sort the raw topic's records into accepted trades and a quarantine."""
    accepted = Table.create(spark, args.accepted, ACCEPTED_TRADES)
    quarantine = Table.create(spark, args.quarantine, QUARANTINE)
    start_validation(
        open_topic(args.topic), accepted, quarantine, _run(args)
    ).awaitTermination()


def publish_bars(spark: SparkSession, args: Namespace) -> None:
    """Publish the raw topic's closed bars to the target topic."""
    market.start_bar_publisher(
        spark, open_topic(args.topic), open_topic(args.target), _run(args)
    ).awaitTermination()


def live(spark: SparkSession, args: Namespace) -> None:
    """Keep a live view of a growing trade log."""
    _maintain_view(VIEWS[args.view](spark, args.target), spark, args)


def market_activity(spark: SparkSession, args: Namespace) -> None:
    """Keep each minute's totals per market and currency for a growing trade log."""
    _maintain_view(
        MarketActivity(spark, args.target, StoredCatalog(spark, args.catalog).read),
        spark,
        args,
    )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Stream the trade log's new subfolder delivery_no=N into the bar table, and record what happened."""
    metrics = Table.create(spark, args.metrics, RUN_METRICS)
    run_monitored_bars(
        _build_inbox(spark, args),
        args.delivery_no,
        bar_table(spark, args.bars),
        metrics,
        _run(args),
    )
    metrics.read().orderBy("delivery_no", ascending=False).show()


def load_trades(spark: SparkSession, args: Namespace) -> None:
    """Merge a trade log into the raw table."""
    loads.load_trades(
        raw_table(spark, args.raw), _read(spark, args.log, "trade_log"), args.source
    )


def load_bars(spark: SparkSession, args: Namespace) -> None:
    """Merge a bar log into the bar table."""
    loads.load_bars(
        bar_table(spark, args.bars), _read(spark, args.log, "bar_log"), args.source
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Repair the bar table with bars recomputed from a trade log."""
    outcomes = loads.backfill_bars(
        bar_table(spark, args.bars), keyed_trades(_read(spark, args.log, "trade_log"))
    )
    outcomes.groupBy("outcome").count().show()


def republish(spark: SparkSession, args: Namespace) -> None:
    """Publish a trade log to the raw topic again, keyed by symbol."""
    open_topic(args.topic).publish(
        logged_trade_records(keyed_trades(_read(spark, args.log, "trade_log")))
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table, and list the folders that it no longer needs."""
    table = Table(spark, args.table)
    table.compact()
    print(*table.log.unused_folders(), sep="\n")


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Merge listing updates into the stored symbol catalogue."""
    stored = StoredCatalog(spark, args.target)
    if args.initial:
        stored.load(_read(spark, args.initial, "symbol_catalog"))
    stored.refresh(_read(spark, args.updates, "symbol_updates")).groupBy(
        "outcome"
    ).count().show()


def menu(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's symbol menu to a new Parquet folder."""
    symbols = materialize(
        available_symbols(raw_store(spark, args.raw, create=False).read()), "symbols"
    )
    symbol_menu(symbols, args.defaults, args.hidden).orderBy("menu_no").write.parquet(
        args.target
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's series and overview from the two tables, and list the folders of earlier refreshes."""
    selection = _build_selection(args)
    raw = raw_store(spark, args.raw, create=False).read(selection.first_date)
    bars = bar_store(spark, args.bars, create=False).read(selection.first_date)
    published = Dashboard(spark, args.target)
    published.refresh(raw, bars.drop("write_id"), selection).show()
    print(*published.log.unused_folders(), sep="\n")


def live_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Keep the dashboard current with refreshes that take in only what has changed in the two tables."""
    published = LiveDashboard(
        spark, args.target, Table(spark, args.raw), Table(spark, args.bars)
    )
    published.keep_current(args.seconds, args.times)


def series(spark: SparkSession, args: Namespace) -> None:
    """Write the selected chart series, read from the two tables, to a new Parquet folder."""
    raw = raw_store(spark, args.raw, create=False)
    bars = bar_store(spark, args.bars, create=False)
    selected = [_build_selection(args)]
    read_chart_points(raw, bars, selected, selected).write.parquet(args.target)


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model to a trade log's earlier period, and save it to a new folder."""
    model, features = _MODELS[args.kind]
    examples = features(priced_trades(_read(spark, args.log, "trade_log")))
    model.train(materialize(examples, "features"), args.until, args.model)


def score(spark: SparkSession, args: Namespace) -> None:
    """Write a saved model's predictions for a trade log's later period to a new Parquet folder."""
    model, features = _MODELS[args.kind]
    examples = features(priced_trades(_read(spark, args.log, "trade_log")))
    model.score(examples, args.since, args.model).write.parquet(args.target)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over captured tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read(spark: SparkSession, path: str, capture: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[capture]).parquet(path)


def _build_selection(args: Namespace) -> Selection:
    return Selection(
        args.symbol, args.hours, args.now or datetime.now(UTC).replace(tzinfo=None)
    )


def _build_inbox(spark: SparkSession, args: Namespace) -> Inbox:
    return Inbox(spark, args.log, SCHEMAS["trade_log"])


def _maintain_view(view: LiveView, spark: SparkSession, args: Namespace) -> None:
    view.start(_build_inbox(spark, args).stream(), _run(args)).awaitTermination()
    view.read().show()


def _run(args: Namespace) -> Run:
    return Run(args.progress, args.until_done, args.every)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom", description="Market-trade analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[SparkSession, Namespace], None], *locations: str
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for location in locations:
            options.add_argument(
                f"--{location}", required=True, help=_PATH_ARG_HELP[location]
            )
        if "progress" in locations:
            options.add_argument(
                "--until-done",
                action="store_true",
                help="stop when the present input is done",
            )
            options.add_argument(
                "--every",
                default=Run.every,
                help="the time between batches, such as '5 seconds'",
            )
        return options

    options = add(setup, "raw", "bars")
    options.add_argument(
        "--double-prices",
        action="store_true",
        help="store prices as doubles instead of decimals",
    )

    options = add(ingest, "messages", "topic", "progress")
    options.add_argument("--symbols", nargs="+", help="publish these symbols only")
    options.add_argument(
        "--keyed", action="store_true", help="key the records by symbol"
    )

    options = add(stream, "topic", "raw", "bars", "progress")
    options.add_argument(
        "--from-earliest",
        action="store_true",
        help="on the first start, read the backlog too",
    )
    options.add_argument(
        "--event-order",
        action="store_true",
        help="take price changes by event time, not arrival",
    )
    options.add_argument(
        "--batch-log", help="a table that gets one row per batch of each stream"
    )
    options.add_argument(
        "--log",
        help="a folder for a trade log, which live views, repairs and models can read",
    )
    options.add_argument(
        "--keep-days",
        type=int,
        help="drop the tables' dates that lie more days before today",
    )

    add(analytics, "topic", "target", "progress")
    add(validate, "topic", "accepted", "quarantine", "progress")
    add(publish_bars, "topic", "target", "progress")
    add(live, "log", "target", "progress").add_argument("view", choices=VIEWS)
    add(market_activity, "log", "catalog", "target", "progress")
    add(monitor, "log", "bars", "metrics", "progress").add_argument(
        "delivery_no", type=int
    )
    for options in (add(load_trades, "log", "raw"), add(load_bars, "log", "bars")):
        options.add_argument(
            "--source",
            default="log",
            help="the log's name; only its own write numbers are compared",
        )
    add(backfill, "log", "bars")
    add(republish, "log", "topic")
    add(compact, "table")
    add(catalog, "updates", "target").add_argument(
        "--initial", help="the Parquet files of a catalogue to start from"
    )

    options = add(menu, "raw", "target")
    options.add_argument(
        "--defaults",
        nargs="+",
        required=True,
        help="the whole menu, provided that all have data",
    )
    options.add_argument("--hidden", nargs="+", default=[], help="symbols to leave out")

    for options in (
        add(dashboard, "raw", "bars", "target"),
        add(series, "raw", "bars", "target"),
    ):
        options.add_argument("--symbol", help="this symbol only")
        options.add_argument(
            "--hours",
            type=int,
            help="look back 1 to 48 hours instead of over the whole history",
        )
        options.add_argument(
            "--now", type=datetime.fromisoformat, help="the UTC time to look back from"
        )

    options = add(live_dashboard, "raw", "bars", "target")
    options.add_argument(
        "--seconds",
        type=float,
        default=DEFAULT_REFRESH_INTERVAL,
        help="1 to 30, between refreshes",
    )
    options.add_argument("--times", type=int, help="stop after so many refreshes")

    options = add(train, "log", "model")
    options.add_argument("kind", choices=_MODELS)
    options.add_argument(
        "--until", required=True, help="learn only from outcomes before this UTC time"
    )

    options = add(score, "log", "model", "target")
    options.add_argument("kind", choices=_MODELS)
    options.add_argument("--since", required=True, help="predict from this UTC time on")

    options = add(query, "data")
    options.add_argument(
        "name", choices=all_queries(), metavar="NAME", help=", ".join(all_queries())
    )
    options.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(
        build_session(
            args.master, dict(setting.split("=", 1) for setting in args.conf)
        ),
        args,
    )
