"""Streaming query metrics, persisted in tables so that they survive restarts."""

from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickloom.functions.times import seconds, utc_timestamp_literal
from tickloom.operators.bars import BAR_SECONDS
from tickloom.operators.trades import is_keyed, keyed_trades
from tickloom.sources.commits import BatchId
from tickloom.sources.table import TableLayout, Table
from tickloom.streaming.deliveries import Inbox
from tickloom.streaming.market import store_bars
from tickloom.streaming.runner import Run
from tickloom.streaming.windows import WATERMARK_SECONDS, closed_bars

RUN_METRICS = TableLayout(
    "delivery_no int, input_rows bigint, unkeyed_rows bigint, late_trades bigint, "
    "watermark_time timestamp_ntz, bars_written bigint, bars_open bigint",
)


class BatchLog:
    """One row of metrics per micro-batch of each monitored query, taken from Spark's progress reports.

    ``late_groups`` is counted after partial aggregation in each task, so it is a lower bound on late trades.
    """

    BATCHES = TableLayout(
        "stream_id string, batch_no bigint, started_at timestamp_ntz, duration_ms bigint, input_rows bigint, "
        "watermark_time timestamp_ntz, state_rows bigint, late_groups bigint",
        time="started_at",
    )

    def __init__(self, spark: SparkSession, path: str):
        self.batches = Table.create(spark, path, self.BATCHES)

    def record(self, query: StreamingQuery) -> None:
        """Append metrics for recent batches not yet recorded. The query should run with ``counts_state`` enabled."""
        executed = [
            report for report in query.recentProgress if "addBatch" in report.durationMs
        ]
        recorded = self.batches.log.latest()
        if new_reports := [
            report
            for report in executed
            if not recorded.holds(BatchId(query.id, report.batchId))
        ]:
            metrics = pa.Table.from_pylist(
                [_batch_metrics(report) for report in new_reports]
            )
            metrics_df = self.batches.spark.createDataFrame(
                metrics, self.batches.schema
            ).coalesce(1)
            self.batches.write(metrics_df, BatchId(query.id, new_reports[-1].batchId))


def run_monitored_bars(
    inbox: Inbox, delivery_no: int, bars: Table, metrics: Table, run: Run
) -> None:
    """Stream a new delivery of logged trades into ``bars`` and append its metrics to a ``RUN_METRICS`` table.

    Late trades are counted directly from the delivery, since Spark counts them only after
    aggregation. It is safe to retry a run that failed at any point.
    """
    bar_stream = closed_bars(keyed_trades(inbox.stream()), ["write_id"])
    query = store_bars(
        bar_stream, bars, replace(run, until_done=True, counts_state=True)
    )
    query.awaitTermination()

    watermark, previously_written = (
        metrics.read().agg(F.max("watermark_time"), F.sum("bars_written")).collect()[0]
    )
    if states := [
        state for report in query.recentProgress for state in report.stateOperators
    ]:
        bars_written = sum(state.numRowsRemoved for state in states)
        bars_open = states[-1].numRowsTotal
    elif run.has_begun(inbox.spark):
        # No batch ran this time, but an earlier attempt may have finished the query and lost its progress reports.
        bars_written = bars.read().count() - (previously_written or 0)
        bars_open = inbox.spark.read.format("statestore").load(run.progress).count()
    else:
        bars_written = bars_open = 0

    metrics_df = _input_metrics(inbox.delivery(delivery_no), watermark).withColumns(
        {
            "delivery_no": F.lit(delivery_no),
            "bars_written": F.lit(bars_written),
            "bars_open": F.lit(bars_open),
        }
    )
    metrics.write(
        metrics_df.where(F.col("input_rows") > 0).to(metrics.schema),
        BatchId(f"delivery-{delivery_no}"),
    )


def _input_metrics(delivery_df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return a delivery's row counts and the updated watermark, given the previous ``watermark``."""
    late_cutoff = watermark and watermark.replace(
        second=watermark.second // BAR_SECONDS * BAR_SECONDS, microsecond=0
    )
    trade_time = F.when(is_keyed(), F.col("event_time"))
    return delivery_df.agg(
        F.count("*").alias("input_rows"),
        F.count_if(~is_keyed()).alias("unkeyed_rows"),
        F.count_if(trade_time < utc_timestamp_literal(late_cutoff)).alias(
            "late_trades"
        ),
        F.greatest(
            utc_timestamp_literal(watermark),
            F.max(trade_time) - seconds(WATERMARK_SECONDS),
        ).alias("watermark_time"),
    )


def _batch_metrics(report: StreamingQueryProgress) -> dict[str, object]:
    watermark = report.eventTime.get("watermark")
    return {
        "stream_id": str(report.id),
        "batch_no": report.batchId,
        "started_at": _parse_utc(report.timestamp),
        "duration_ms": report.batchDuration,
        "input_rows": report.numInputRows,
        "watermark_time": watermark and _parse_utc(watermark),
        "state_rows": sum(state.numRowsTotal for state in report.stateOperators),
        "late_groups": sum(
            state.numRowsDroppedByWatermark for state in report.stateOperators
        ),
    }


def _parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=None)
