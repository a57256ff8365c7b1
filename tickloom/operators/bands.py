"""Track a band that resets around the price whenever the price exits it. Used for alerts and swings.

Each reset depends on the previous one, but a long series can still be processed in parallel. Whatever band a slice
inherits, the first exit occurs at a running high or low of that slice, so its possible final bands can be precomputed.
Each candidate is routed to the first later slice that exits it, which computes its own resulting final band. These
pairs form graph edges, and pointer jumping (repeated self-joins) resolves the series' actual path. The slices on that
path are then scanned in parallel. A task holds one slice; if it receives many candidates, they are salted across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.crossings import (
    BandExitPredicate,
    BandPaths,
    RangeTree,
    price_values,
)
from tickloom.operators.scans import GROUP_START, scan_batches, rebatch_by_group
from tickloom.operators.series import SLICE, Series
from tickloom.sources.scratch import materialize

# A node ID packs the slice ID into the high bits and a state of that slice into this many low bits.
_STATE_BITS = 36


def band_changes(series: Series, exits_band: BandExitPredicate) -> DataFrame:
    """Return the rows that reset each series' band, with the prior reset as ``previous``. ``price`` must be positive.

    A series starts at its first row with a non-null ``opens``. ``rising`` indicates whether the price rose to a row.
    For the first row, ``rising`` equals ``opens`` and ``previous`` is null.
    """
    series = series.storing_hot_rows()
    names = [name for name in series.rows.columns if name not in (SLICE, "opens")]
    point_schema = series.rows.select(
        *names, F.col("opens").alias("rising")
    ).schema.toNullable()
    rows = series.rows.withColumn("inherited", F.lit(None).cast(point_schema))
    if series.hot:
        rows = _join_slice_metadata(
            series, series.rows, _slice_entry_states(series, point_schema, exits_band)
        )
        rows = rows.withColumn(
            "opens", F.when(~series.hot.match() | F.col("is_first"), F.col("opens"))
        )

    def scan_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _follow(batch, point_schema.names, exits_band)
            for batch in rebatch_by_group(batches)
        )

    schema = StructType(list(point_schema)).add("previous", point_schema)
    return scan_batches(
        series.deal(rows), series.partition, series.order, scan_slices, schema
    )


def _join_slice_metadata(
    series: Series, rows: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Broadcast join metadata with one row per hot-key slice. The slice count is capped regardless of data size."""
    keyed_metadata = metadata.withColumn("address", F.struct(*series.partition)).drop(
        *series.partition
    )
    return rows.join(
        F.broadcast(keyed_metadata),
        F.struct(*series.partition) == F.col("address"),
        "left",
    ).drop("address")


def _slice_entry_states(
    series: Series, point_schema: StructType, exits_band: BandExitPredicate
) -> DataFrame:
    """Return each hot slice's entry state: whether the series starts there, or the inherited band it exits, if any."""
    slices = materialize(_slice_ranges(series), "slice-ranges")
    ranges = (
        slices.select("slice_id", "low", "high", "last_id")
        .toArrow()
        .sort_by("slice_id")
    )
    rows = _join_slice_metadata(
        series,
        series.hot_share,
        slices.select(*series.partition, "slice_id", "is_first"),
    )
    order, names = series.order, point_schema.names

    def find_candidates(slice_rows: pa.Table) -> pa.Table:
        return _last_bands(_sort_slice(slice_rows, order), names, ranges, exits_band)

    def build_links(slice_rows: pa.Table, bands: pa.Table) -> pa.Table:
        return _answers(_sort_slice(slice_rows, order), bands, exits_band)

    schema = StructType.fromDDL("node bigint, reached boolean, target bigint").add(
        "inherited", point_schema
    )
    candidates = materialize(
        rows.groupBy("slice_id").applyInArrow(find_candidates, schema), "last-bands"
    )
    fanout = F.broadcast(
        candidates.groupBy("target").agg(
            F.ceil(F.count("*") / series.hot.limit).alias("shares")
        )
    )
    salted = candidates.join(fanout, "target").withColumn(
        "share", F.pmod(F.xxhash64("node"), F.col("shares"))
    )
    replicated = rows.join(fanout.withColumnRenamed("target", "slice_id"), "slice_id")
    replicated = replicated.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    ).drop("shares")
    cogrouped = replicated.groupBy("slice_id", "share").cogroup(
        salted.drop("shares").groupBy("target", "share")
    )
    links = cogrouped.applyInArrow(
        build_links, "node bigint, reached boolean, next bigint"
    )

    max_length = int(
        (ranges["last_id"].to_numpy() - ranges["slice_id"].to_numpy()).max(initial=0)
    )
    on_path = candidates.join(_reachable_nodes(links, max_length), "node").select(
        F.col("target").alias("slice_id"), "inherited"
    )
    return slices.join(on_path, "slice_id", "left").select(
        *series.partition, "is_first", "inherited"
    )


def _slice_ranges(series: Series) -> DataFrame:
    """Return one row per hot slice, with a sequential zero-based ID, its price range and its series' last slice ID."""
    ranges = series.hot_share.groupBy(*series.partition).agg(
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.count("opens").alias("openings"),
    )
    slice_id = F.row_number().over(Window.orderBy(*series.partition)).cast("bigint") - 1
    key_window = Window.partitionBy(*series.key)
    first_open = F.min(F.when(F.col("openings") > 0, F.col(SLICE))).over(key_window)
    numbered = ranges.withColumns(
        {"slice_id": slice_id, "is_first": first_open.eqNullSafe(F.col(SLICE))}
    )
    return numbered.withColumn("last_id", F.max("slice_id").over(key_window))


def _reachable_nodes(links: DataFrame, max_length: int) -> DataFrame:
    """Find nodes reachable from those marked ``reached`` by pointer jumping. Paths have at most ``max_length`` nodes."""
    for _ in range(max(max_length - 1, 0).bit_length()):
        links = materialize(links, "band-links")
        successors = links.where("reached").select(
            F.col("next").alias("node"), F.lit(True).alias("ahead")
        )
        next_hops = links.select(
            F.col("node").alias("next"), F.col("next").alias("beyond")
        )
        joined = links.join(successors, "node", "left").join(next_hops, "next", "left")
        reached = F.col("reached") | F.col("ahead").isNotNull()
        links = joined.select(
            "node",
            reached.alias("reached"),
            F.coalesce("beyond", -1 - F.col("node")).alias("next"),
        )
    return links.where("reached").select("node")


def _sort_slice(slice_rows: pa.Table, order: list[str]) -> pa.RecordBatch:
    ordered = slice_rows.sort_by(
        [(name, "ascending") for name in order], null_placement="at_start"
    )
    return ordered.combine_chunks().to_batches()[0]


def _last_bands(
    rows: pa.RecordBatch,
    names: list[str],
    ranges: pa.Table,
    exits_band: BandExitPredicate,
) -> pa.Table:
    """Pair a slice's candidate final bands with the first later slice that exits each, dropping those never exited."""
    prices = price_values(rows["price"])
    slice_id = rows["slice_id"][0].as_py()
    is_first = rows["is_first"][0].as_py()
    if is_first:
        entry_states = _initial_states(rows)[:1]
    else:
        highs = np.flatnonzero(np.diff(np.maximum.accumulate(prices), prepend=0))
        lows = np.flatnonzero(np.diff(np.minimum.accumulate(prices), prepend=0))
        entry_states = np.concatenate([2 * highs + 1, 2 * lows])
    states = np.unique(
        BandPaths(prices, np.full(len(rows), len(rows)), exits_band).last(entry_states)
    )

    slice_tree = RangeTree(
        price_values(ranges["low"]), price_values(ranges["high"]), exits_band
    )
    targets = slice_tree.first_outside(
        np.full(len(states), slice_id + 1), prices[states // 2], states % 2 == 1
    )
    bands = {
        "node": (slice_id << _STATE_BITS) + states,
        "reached": np.full(len(states), is_first),
        "target": targets,
    }
    in_series = targets <= ranges["last_id"][slice_id].as_py()
    return pa.table(
        bands | {"inherited": _states_to_points(rows, names, states)}
    ).filter(in_series)


def _answers(
    rows: pa.RecordBatch, bands: pa.Table, exits_band: BandExitPredicate
) -> pa.Table:
    """Map each band that a slice may inherit to the slice's resulting final node."""
    paths = BandPaths(
        price_values(rows["price"]), np.full(len(rows), len(rows)), exits_band
    )
    entry_states = paths.entered(
        np.zeros(len(bands), np.int64),
        *_unpack_band(bands["inherited"].combine_chunks())
    )
    final_nodes = (rows["slice_id"][0].as_py() << _STATE_BITS) + paths.last(
        entry_states
    )
    return bands.select(["node", "reached"]).append_column("next", [final_nodes])


def _follow(
    rows: pa.RecordBatch, names: list[str], exits_band: BandExitPredicate
) -> pa.RecordBatch:
    """Return the rows that reset the band in a batch of complete slices."""
    is_start = rows[GROUP_START].to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(is_start)
    row_slices = np.cumsum(is_start) - 1
    paths = BandPaths(
        price_values(rows["price"]),
        np.append(starts[1:], len(rows))[row_slices],
        exits_band,
    )
    inherited = rows["inherited"].take(starts)
    resume_starts = starts[inherited.is_valid().to_numpy(zero_copy_only=False)]
    initial = _initial_states(rows)
    initial = initial[np.diff(row_slices[initial // 2], prepend=-1) > 0]
    states = paths.passed(
        np.concatenate(
            [
                initial,
                paths.entered(resume_starts, *_unpack_band(inherited.drop_null())),
            ]
        )
    )

    points = _states_to_points(rows, names, states)
    slices = row_slices[states // 2]
    previous_indices = np.where(
        np.diff(slices, prepend=-1) > 0,
        len(states) + slices,
        np.arange(len(states)) - 1,
    )
    previous = pa.concat_arrays([points, inherited]).take(previous_indices)
    return pa.RecordBatch.from_struct_array(points).append_column("previous", previous)


def _initial_states(rows: pa.RecordBatch) -> np.ndarray:
    indices = np.flatnonzero(rows["opens"].is_valid())
    return 2 * indices + rows["opens"].drop_null().to_numpy(zero_copy_only=False)


def _states_to_points(
    rows: pa.RecordBatch, names: list[str], states: np.ndarray
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [*rows.select(names[:-1]).take(states // 2).columns, states % 2 == 1], names
    )


def _unpack_band(points: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    return price_values(points.field("price")), points.field("rising").to_numpy(
        zero_copy_only=False
    )
