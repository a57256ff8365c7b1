"""Ordered per-group processing in Python using Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

GROUP_START = "_starts"


def scan_batches(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    scan_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Stream each task's groups through ``scan_fn`` in Arrow batches. ``GROUP_START`` marks each group's first row."""
    is_group_start = (
        F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)) == 1
    )
    return (
        df.withColumn(GROUP_START, is_group_start)
        .sortWithinPartitions(*group_by, *order_by)
        .mapInArrow(scan_fn, schema)
    )


def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a scan so that no group spans multiple batches. Use only for groups of bounded size."""
    buffered = []
    for batch in batches:
        group_starts = np.flatnonzero(batch[GROUP_START])
        if len(group_starts) and (buffered or group_starts[-1]):
            yield pa.concat_batches([*buffered, batch[: group_starts[-1]]])
            buffered, batch = [], batch[group_starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)
