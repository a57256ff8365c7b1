"""Exponential moving averages and other linear recurrences of the form ``y = keep * previous y + add``.

Consecutive steps compose into a single step of the same form. Each slice of a long series is
reduced to one step, the reduced steps give each slice's initial value, and the slices are then
solved in parallel. No truncation or warm-up period is involved.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.scans import GROUP_START, scan_batches
from tickloom.operators.series import SLICE, Series


class RecurrenceStep(NamedTuple):
    """One row's coefficient and additive term in a recurrence with initial value 0. Both must be finite."""

    keep: Column
    add: Column


def ema_deviation(delta: Column, alpha: float) -> RecurrenceStep:
    """Build the recurrence for a value minus its EMA, given its ``delta`` from the previous row.

    The EMA starts at the first value, where ``delta`` is null, and uses smoothing factor ``alpha``.
    Tracking the deviation instead of the average keeps a constant series exact.
    """
    return RecurrenceStep(
        F.lit(1.0 - alpha), (1.0 - alpha) * F.coalesce(delta, F.lit(0.0))
    )


def solve_recurrences(
    series: Series, steps: Mapping[str, RecurrenceStep], columns: Sequence[str] = ()
) -> DataFrame:
    """Return the series' key, order and ``columns``, with the value of each recurrence at every row."""
    names = list(steps)
    terms = [step.add.cast("double").alias(name) for name, step in steps.items()]
    terms += [
        step.keep.cast("double").alias(_coefficient_name(name))
        for name, step in steps.items()
    ]
    series = series.changed(
        lambda df: series.deal(
            df.select(*series.partition, *series.order, *columns, *terms)
        )
    )
    terms_df = series.rows
    if series.hot:
        is_first = F.row_number().over(series.window) == 1
        seeded_terms = {
            name: F.col(name)
            + F.coalesce(
                F.when(
                    is_first, F.col(_coefficient_name(name)) * F.col("carried")[name]
                ),
                F.lit(0.0),
            )
            for name in names
        }
        terms_df = (
            series.receive(_values_at_slice_ends(series, names))
            .rows.withColumns(seeded_terms)
            .drop("carried")
        )
    return _solve_within_groups(
        terms_df,
        series.partition,
        series.order,
        names,
        [*series.key, *series.order, *columns],
    )


def _coefficient_name(name: str) -> str:
    return f"{name}_keep"


def _values_at_slice_ends(series: Series, names: list[str]) -> DataFrame:
    passthrough_cols = [
        *series.partition,
        *series.order,
        *map(_coefficient_name, names),
    ]
    hot_df = series.hot_share.select(*passthrough_cols, *names)
    slice_steps = (
        _solve_within_groups(
            hot_df, series.partition, series.order, names, passthrough_cols
        )
        .groupBy(*series.partition)
        .agg(
            *[F.max_by(name, F.struct(*series.order)).alias(name) for name in names],
            *[
                F.product(_coefficient_name(name)).alias(_coefficient_name(name))
                for name in names
            ],
        )
    )
    slice_ends = _solve_within_groups(
        slice_steps, series.key, [SLICE], names, series.partition
    )
    return slice_ends.select(*series.partition, F.struct(*names).alias("carried"))


def _solve_within_groups(
    df: DataFrame,
    group_by: list[str],
    order_by: list[str],
    names: list[str],
    kept: list[str],
) -> DataFrame:
    """Solve each recurrence per group, replacing its additive term with its value. ``kept`` columns pass through."""
    scan_fn = partial(_solve_batches, names=names, kept=kept)
    return scan_batches(
        df, group_by, order_by, scan_fn, df.select(*kept, *names).schema
    )


def _solve_batches(
    batches: Iterator[pa.RecordBatch], names: list[str], kept: list[str]
) -> Iterator[pa.RecordBatch]:
    last_values = dict.fromkeys(names, 0.0)
    for batch in batches:
        continues_group = ~batch[GROUP_START].to_numpy(zero_copy_only=False)
        output_batch = batch.select(kept)
        for name in names:
            values = _prefix_scan(
                batch[_coefficient_name(name)].to_numpy() * continues_group,
                batch[name].to_numpy().copy(),
                last_values[name],
            )
            last_values[name] = values[-1]
            output_batch = output_batch.append_column(name, pa.array(values))
        yield output_batch


def _prefix_scan(
    coefficients: np.ndarray, offsets: np.ndarray, initial_value: float
) -> np.ndarray:
    """Compute all values of a recurrence by recursive doubling. Modifies both arrays in place."""
    offsets[0] += coefficients[0] * initial_value
    stride = 1
    while stride < len(offsets):
        offsets[stride:] += coefficients[stride:] * offsets[:-stride]
        coefficients[stride:] = coefficients[stride:] * coefficients[:-stride]
        stride *= 2
    return offsets
