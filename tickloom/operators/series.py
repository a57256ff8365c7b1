"""Exact, skew-tolerant window calculations over ordered series of any length.

``Window.partitionBy("symbol")`` sends a symbol's whole history to one task. A ``Series`` splits
hot keys into slices of about equal row count and partitions by key and slice. Cross-slice state,
such as a running total or a few overlapping rows, is computed separately from the hot keys' rows
alone. Other keys are not split and incur no overhead.

Spark sizes shuffle partitions by configuration and compressed bytes, which are poor predictors of sort
memory. Large inputs are therefore repartitioned, with a partition count that scales with the row count.

Slice boundaries come from a sample, but they affect only the partitioning, never the result.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickloom.operators.skew import HotKeys, sample_by_hash
from tickloom.sources.scratch import materialize

SLICE = "slice_no"
# Overrides the average number of rows sorted per task.
TASK_ROWS_SETTING = "spark.tickloom.taskRows"

_IS_OVERLAP = "_borrowed"
_DEFAULT_TASK_ROWS = 500_000
_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"
# A scan task holds one copy of its rows in memory, while a sort task may hold two.
_SORTS_PER_SCAN = 2
# Hash partitioning may assign several slices to one task, so keep them well below the per-task row target.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that ignores nulls and is null until the first non-null value.

    Attributes:
        value: the expression to aggregate.
        how: 'sum', 'min', 'max' or 'last'.
        restart_on: a column that is non-decreasing in series order; the aggregate resets when it changes.
        inclusive: whether to include the current row.
    """

    value: Column
    how: str = "sum"
    restart_on: str | None = None
    inclusive: bool = True

    def in_order(self, value: Column) -> Column:
        """Return the aggregate expression for an ordered window."""
        if self.how == "last":
            return F.last(value, ignorenulls=True)
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.how](value)

    def in_any_order(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate expression for an unordered group of rows."""
        if self.how == "last":
            return F.max_by(
                self.value, F.when(self.value.isNotNull(), F.struct(*order_by))
            )
        return self.in_order(self.value)

    def combine(self, earlier: Column, later: Column) -> Column:
        merged = {"sum": add, "min": F.least, "max": F.greatest, "last": F.coalesce}[
            self.how
        ](later, earlier)
        return F.coalesce(merged, later, earlier)

    @property
    def restarts(self) -> list[str]:
        return [self.restart_on] if self.restart_on else []


@dataclass(frozen=True)
class Series:
    """A view of ``rows`` as one ordered series per ``key``, with a slice number on each row.

    ``tasks``, if set, is the number of partitions that the slices are distributed across.
    ``stored``, if set, is the hot-key subset of ``rows``, derived from a materialized copy instead of the input.
    """

    rows: DataFrame
    key: list[str]
    order: list[str]
    hot: HotKeys
    tasks: int | None = None
    stored: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key_cols: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> "Series":
        """Build a series, planning its slices eagerly. ``order_by`` must be unique within each key.

        Planning scans the key and order columns, twice if a key is hot. If ``rows`` is expensive to
        compute, pass a cheaper DataFrame with those columns as ``like``, such as the input to an aggregation.
        """
        key_cols = list(key_cols)
        order_by = list(order_by)
        sort_keys_df = (rows if like is None else like).select(*key_cols, *order_by)
        rows_per_task = _get_rows_per_task(rows.sparkSession)
        hot_keys = HotKeys.of(sort_keys_df, key_cols, order_by, most_cold=rows_per_task)
        boundaries = (
            _compute_slice_boundaries(sort_keys_df, hot_keys, order_by)
            if hot_keys
            else []
        )
        num_tasks = _choose_task_count(
            rows.sparkSession, hot_keys.total / rows_per_task
        )
        return cls(
            _with_slices(rows, boundaries, sort_keys_df.schema),
            key_cols,
            order_by,
            hot_keys,
            num_tasks,
        )

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.key, SLICE]

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single slice."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def hot_share(self) -> DataFrame:
        return self.rows.where(self.hot.match()) if self.stored is None else self.stored

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice if ``tasks`` is set, so that per-slice windows need no further shuffle."""
        # Without hot keys the slice is a constant, which Spark prunes from window keys but not from repartition keys.
        partition_cols = self.partition if self.hot else self.key
        return (
            rows.repartition(self.tasks, *partition_cols)
            if self.tasks and partition_cols
            else rows
        )

    def storing_hot_rows(self) -> "Series":
        """Eagerly materialize the hot-key rows. Every step rereads them, so this pays off from the second step on."""
        if not self.hot or self.stored is not None:
            return self
        return replace(self, stored=materialize(self.hot_share, "hot-rows"))

    def changed(self, transform: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a transformation that preserves the slices and processes each key independently."""
        return replace(
            self,
            rows=transform(self.rows),
            stored=None if self.stored is None else transform(self.stored),
        )

    def with_columns(self, **columns: Column) -> "Series":
        return self.changed(lambda rows: rows.withColumns(columns))

    def where(self, condition: Column) -> "Series":
        return self.changed(lambda rows: rows.where(condition))

    def numbered(self, name: str) -> "Series":
        """Add a 1-based row number within each key."""
        return self.running(**{name: RunningAggregate(F.lit(1))})

    def running(self, **aggregates: RunningAggregate) -> "Series":
        """Add running aggregates over each key's full history."""
        # Restart columns are non-decreasing, so they can prefix the other aggregates' ordering and all share one sort.
        restart_cols = _restart_columns(aggregates)
        local_aggs = {
            name: agg.in_order(agg.value).over(
                Window.partitionBy(*self.partition, *agg.restarts)
                .orderBy(
                    *[column for column in restart_cols if column != agg.restart_on],
                    *self.order,
                )
                .rowsBetween(Window.unboundedPreceding, 0 if agg.inclusive else -1)
            )
            for name, agg in aggregates.items()
        }
        series = self.changed(self.deal).with_columns(**local_aggs)
        if not self.hot:
            return series
        merged_aggs = {}
        for name, agg in aggregates.items():
            carry_in = F.col("carried")[name]
            if agg.restart_on:
                carry_in = F.when(
                    F.col("carried")[agg.restart_on] == F.col(agg.restart_on), carry_in
                )
            merged_aggs[name] = agg.combine(carry_in, F.col(name))
        return series.receive(self._totals_so_far(aggregates)).changed(
            lambda rows: rows.withColumns(merged_aggs).drop("carried")
        )

    def framed(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Add ``build_columns(window)``, which may read up to ``before`` preceding and ``after`` following rows."""
        overlap_specs = [
            (num_rows, direction)
            for num_rows, direction in ((before, F.desc), (after, F.asc))
            if num_rows and self.hot
        ]
        overlap_dfs = [self._aside(self._edge_rows(*spec)) for spec in overlap_specs]
        columns = dict(build_columns(self.window))

        def add_columns(rows: DataFrame) -> DataFrame:
            rows = reduce(
                DataFrame.unionByName,
                overlap_dfs,
                rows.withColumn(_IS_OVERLAP, F.lit(False)),
            )
            return (
                self.deal(rows)
                .withColumns(columns)
                .where(~F.col(_IS_OVERLAP))
                .drop(_IS_OVERLAP)
            )

        return self.changed(add_columns)

    def with_previous(self, **columns: str) -> "Series":
        """Add columns lagged by one row, given as ``alias="source_column"``."""
        return self.framed(
            lambda w: {
                alias: F.lag(source).over(w) for alias, source in columns.items()
            },
            before=1,
        )

    def receive(self, slice_ends: DataFrame) -> "Series":
        """Join the previous slice's ``carried`` column from ``slice_ends``, which has one row per slice."""
        next_slice = F.lead(SLICE).over(Window.partitionBy(*self.key).orderBy(SLICE))
        join_key = F.struct(*self.key, next_slice.alias(SLICE))
        # Safe to broadcast: one row per hot-key slice, and the slice count is capped regardless of data size.
        carry_df = F.broadcast(
            self._aside(slice_ends.select(join_key.alias("address"), "carried"))
        )
        join_conditions = [
            F.col(name).eqNullSafe(F.col("address")[name]) for name in self.key
        ]
        join_conditions.append(F.col(SLICE) == F.col("address")[SLICE])
        return self.changed(
            lambda rows: rows.join(carry_df, join_conditions, "left").drop("address")
        )

    def _aside(self, small_df: DataFrame) -> DataFrame:
        """Materialize a small intermediate result if the hot-key rows are stored, so later steps don't recompute it."""
        return small_df if self.stored is None else materialize(small_df, "slice-edges")

    def _totals_so_far(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Compute the running aggregates at the end of each hot-key slice."""
        restart_cols = _restart_columns(aggregates)
        partial_aggs = self.hot_share.groupBy(*self.partition, *restart_cols)
        partial_aggs = partial_aggs.agg(
            *[
                agg.in_any_order(self.order).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        running_aggs = [
            agg.in_order(F.col(name))
            .over(
                Window.partitionBy(*self.key, *agg.restarts).orderBy(
                    SLICE, *restart_cols
                )
            )
            .alias(name)
            for name, agg in aggregates.items()
        ]
        next_slice = F.lead(SLICE).over(
            Window.partitionBy(*self.key).orderBy(SLICE, *restart_cols)
        )
        running_df = partial_aggs.select(
            *self.partition,
            F.struct(*running_aggs, *restart_cols).alias("carried"),
            next_slice.alias("next"),
        )
        return running_df.where(~F.col("next").eqNullSafe(F.col(SLICE)))

    def _edge_rows(
        self, num_rows: int, direction: Callable[[str], Column]
    ) -> DataFrame:
        """Replicate the rows at one boundary of each slice to every other slice within ``num_rows`` rows of them."""
        order_by = [direction(name) for name in self.order]
        row_number = F.row_number().over(
            Window.partitionBy(*self.partition).orderBy(*order_by)
        )
        boundary_df = self.hot_share.withColumn("depth", row_number).where(
            F.col("depth") <= num_rows
        )
        # A slice may be shorter than the overlap, so several slices can need the same row.
        target_slices = F.collect_set(SLICE).over(
            Window.partitionBy(*self.key).orderBy(*order_by).rowsBetween(-num_rows, -1)
        )
        return (
            boundary_df.withColumn(
                "nearby", F.array_remove(target_slices, F.col(SLICE))
            )
            .withColumn(SLICE, F.explode("nearby"))
            .withColumn(_IS_OVERLAP, F.lit(True))
            .drop("depth", "nearby")
        )


@contextmanager
def small_scans(rows: DataFrame) -> Iterator[None]:
    """Count ``rows`` eagerly and use the count to size the scan tasks of jobs run within the block.

    A scan task buffers all its rows to find the slices' boundary rows, and also when shuffling to more than 200
    partitions. Scan tasks can only be sized through session config, and Spark cannot split a Parquet row group.
    """
    spark = rows.sparkSession
    min_tasks = ceil(rows.count() / (_SORTS_PER_SCAN * _get_rows_per_task(spark)))
    original_setting = spark.conf.get(_SCAN_TASKS_SETTING, None)
    if min_tasks <= int(original_setting or spark.sparkContext.defaultParallelism):
        yield
        return
    spark.conf.set(_SCAN_TASKS_SETTING, min_tasks)
    try:
        yield
    finally:
        if original_setting is None:
            spark.conf.unset(_SCAN_TASKS_SETTING)
        else:
            spark.conf.set(_SCAN_TASKS_SETTING, original_setting)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def _restart_columns(aggregates: Mapping[str, RunningAggregate]) -> list[str]:
    return sorted({name for agg in aggregates.values() for name in agg.restarts})


def _choose_task_count(spark: SparkSession, min_tasks: float) -> int | None:
    """Round ``min_tasks`` up to a multiple of the core count, or return None if Spark's own parallelism suffices."""
    cores = spark.sparkContext.defaultParallelism
    if min_tasks <= min(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return None
    return cores * ceil(min_tasks / cores)


def _compute_slice_boundaries(
    sort_keys_df: DataFrame, hot_keys: HotKeys, order_by: list[str]
) -> list[str]:
    """Return evenly spaced boundaries per hot key, ascending and as JSON. Like hot keys, they are capped in number."""
    rows_per_slice = max(1.0, hot_keys.limit / _SLICES_PER_TASK)
    stride = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
    sample_df = sample_by_hash(
        sort_keys_df.where(hot_keys.match()), stride / rows_per_slice
    ).distinct()
    rank = F.row_number().over(Window.partitionBy(*hot_keys.key).orderBy(*order_by))
    boundaries_df = sample_df.select(
        F.struct("*").alias("cut"), rank.alias("rank")
    ).where(F.col("rank") % stride == 0)
    boundaries_json = F.transform(
        F.sort_array(F.collect_list("cut")),
        lambda boundary: F.to_json(boundary, _JSON_TIMESTAMP_OPTIONS),
    )
    return boundaries_df.agg(boundaries_json).collect()[0][0]


def _with_slices(
    rows: DataFrame, boundaries: list[str], boundary_schema: StructType
) -> DataFrame:
    """Label each row with the number of boundaries at or before it. Literal boundaries keep retries deterministic."""
    rows = rows.withColumn(SLICE, F.lit(0))
    # Binary search: each iteration compares the row with the midpoint of its remaining range of boundaries.
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = F.from_json(
            F.lit(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]"),
            ArrayType(boundary_schema),
        )
        in_upper_half = F.when(
            F.get(midpoints, SLICE) <= F.struct(*boundary_schema.names), 1
        ).otherwise(0)
        rows = rows.withColumn(SLICE, 2 * F.col(SLICE) + in_upper_half)
    return rows
