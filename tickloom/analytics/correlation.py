"""Pairwise correlations of hourly returns between symbols in the same market.

To avoid a self-join, each symbol's returns are collected into one row and a market's symbols are
hashed into blocks of bounded size. One task per pair of blocks (a tile) computes the correlations
by matrix multiplication. Tasks emit only their results, and a large market is spread over many tasks.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, epoch_ms
from tickloom.operators.components import component_roots
from tickloom.operators.skew import lookup_join
from tickloom.operators.trades import last_price, group_by_window
from tickloom.session import task_count
from tickloom.sources.scratch import materialize

MIN_COMMON_HOURS = 12
BLOCK_SYMBOLS = 1_000

# Below this fraction of the raw sum of squares, a variance suffers catastrophic cancellation and is recomputed.
_MIN_STABLE_VARIANCE = 1e-4
_RECOMPUTE_BATCH_CELLS = 2**22


def return_correlations(
    trades: DataFrame,
    catalog: DataFrame,
    fewest_hours: int = MIN_COMMON_HOURS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Correlate each pair of symbols in a market over their common hours; null if either is constant over them.

    The output is quadratic in market size, so pass the catalog of a watchlist rather than a whole exchange.
    """
    return _apply_per_tile(
        _compute_hourly_returns(trades, catalog),
        partial(_compute_tile_correlations, fewest_hours=fewest_hours),
        "symbol_a string, symbol_b string, market string, common_hours bigint, correlation double",
        fewest_hours,
        block_symbols,
    )


def closest_partners(
    trades: DataFrame,
    catalog: DataFrame,
    count: int = 3,
    fewest_hours: int = MIN_COMMON_HOURS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol's ``count`` most correlated peers in its market. Ties at nine decimals are broken by name."""
    compute_top_k = partial(_compute_tile_top_k, fewest_hours=fewest_hours, count=count)
    schema = "symbol string, partner string, market string, common_hours bigint, correlation double, closeness double"
    candidates = _apply_per_tile(
        _compute_hourly_returns(trades, catalog),
        compute_top_k,
        schema,
        fewest_hours,
        block_symbols,
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("symbol").orderBy(F.desc("closeness"), "partner"))
        .alias("place")
    )
    ranked = candidates.select(
        "symbol", "market", rank, "partner", "common_hours", "correlation"
    )
    return ranked.where(F.col("place") <= count)


def comovement_groups(
    trades: DataFrame,
    catalog: DataFrame,
    threshold: float = 0.7,
    fewest_hours: int = MIN_COMMON_HOURS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Group the listed, traded symbols into connected components, with correlations of at least ``threshold`` as edges."""
    returns = _compute_hourly_returns(trades, catalog)
    compute_edges = partial(
        _compute_tile_edges, fewest_hours=fewest_hours, threshold=threshold
    )
    roots = component_roots(
        _apply_per_tile(
            returns,
            compute_edges,
            "node string, parent string",
            fewest_hours,
            block_symbols,
        )
    )
    sizes = roots.groupBy(F.col("parent").alias("group_symbol")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = returns.join(roots, F.col("symbol") == F.col("node"), "left")
    members = members.select(
        "symbol", F.coalesce("parent", "symbol").alias("group_symbol")
    )
    members_with_size = lookup_join(members, sizes, ["group_symbol"]).fillna(
        {"group_size": 1}
    )
    return members_with_size.select("symbol", "group_symbol", "group_size")


def _compute_hourly_returns(trades: DataFrame, catalog: DataFrame) -> DataFrame:
    """Materialize one row per listed, traded symbol with its market and log returns (at most one per input hour)."""
    closes = group_by_window(trades, HOUR, "start").agg(last_price().alias("close"))
    hour = (epoch_ms(F.col("start")) / (HOUR * 1_000)).cast("int").alias("hour")
    histories = closes.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(hour, "close"))).alias("closes")
    )

    def log_return(close, index):
        prev_close = F.get("closes", index - 1)
        value = F.log(close["close"] / prev_close["close"]).alias("value")
        return F.when(
            prev_close["hour"] == close["hour"] - 1,
            F.struct(close["hour"].alias("hour"), value),
        )

    histories = histories.select(
        "symbol", F.array_compact(F.transform("closes", log_return)).alias("steps")
    )
    returns = histories.select(
        "symbol",
        F.col("steps.hour").alias("hours"),
        F.col("steps.value").alias("returns"),
    )
    return materialize(
        returns.join(catalog.select("symbol", "market"), "symbol"), "hourly-returns"
    )


def _apply_per_tile(
    returns: DataFrame,
    tile_fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    fewest_hours: int,
    block_size: int,
) -> DataFrame:
    """Apply ``tile_fn`` to the symbols of every tile: two blocks of a market, or one block paired with itself."""
    eligible = returns.where(
        F.col("market").isNotNull() & (F.size("hours") >= fewest_hours)
    )
    block_counts = eligible.groupBy("market").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block = F.col("block")
    other_block = F.col("partner")
    tiled = (
        lookup_join(eligible, block_counts, ["market"])
        .withColumn("block", F.pmod(F.xxhash64("symbol"), F.col("blocks")))
        .withColumn(
            "partner",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)),
        )
        .withColumns(
            {
                "left_block": F.least(block, other_block),
                "right_block": F.greatest(block, other_block),
            }
        )
    )
    tile_key = ["market", "left_block", "right_block"]
    tiles = tiled.repartition(task_count(returns.sparkSession), *tile_key).groupBy(
        *tile_key
    )
    return tiles.applyInPandas(lambda tile: tile_fn(tile), schema)


def _compute_tile_correlations(tile: pd.DataFrame, fewest_hours: int) -> pd.DataFrame:
    tile = tile.sort_values("symbol", ignore_index=True)
    idx_a, idx_b, common_hours, correlation = _correlate(tile, fewest_hours)
    symbols = tile["symbol"].to_numpy()
    return pd.DataFrame(
        {
            "symbol_a": symbols[np.minimum(idx_a, idx_b)],
            "symbol_b": symbols[np.maximum(idx_a, idx_b)],
            "market": tile["market"].iloc[0],
            "common_hours": common_hours,
            "correlation": correlation,
        }
    )


def _compute_tile_top_k(
    tile: pd.DataFrame, fewest_hours: int, count: int
) -> pd.DataFrame:
    """Return each symbol's ``count`` most correlated peers within the tile."""
    tile = tile.sort_values("symbol", ignore_index=True)
    idx_a, idx_b, common_hours, correlation = _correlate(tile, fewest_hours)
    pair_indices = {"symbol": np.r_[idx_a, idx_b], "partner": np.r_[idx_b, idx_a]}
    pairs = pd.DataFrame(
        pair_indices
        | {
            "common_hours": np.tile(common_hours, 2),
            "correlation": np.tile(correlation, 2),
        }
    ).dropna()
    pairs = pairs.assign(closeness=pairs["correlation"].round(9) + 0.0)
    top_k = (
        pairs.sort_values(["closeness", "partner"], ascending=[False, True])
        .groupby("symbol")
        .head(count)
    )
    return top_k.assign(
        market=tile["market"].iloc[0],
        **{name: tile["symbol"].to_numpy()[top_k[name]] for name in pair_indices},
    )


def _compute_tile_edges(
    tile: pd.DataFrame, fewest_hours: int, threshold: float
) -> pd.DataFrame:
    """Return at most one edge per symbol, to the first symbol by name in its connected component within the tile."""
    tile = tile.sort_values("symbol", ignore_index=True)
    idx_a, idx_b, _, correlation = _correlate(tile, fewest_hours)
    idx_a = idx_a[correlation >= threshold]
    idx_b = idx_b[correlation >= threshold]
    roots = np.arange(len(tile))
    while (roots[idx_a] != roots[idx_b]).any():
        np.minimum.at(roots, idx_a, roots[idx_b])
        np.minimum.at(roots, idx_b, roots[idx_a])
        roots = roots[roots]
    edges = pd.DataFrame(
        {"node": tile["symbol"], "parent": tile["symbol"].to_numpy()[roots]}
    )
    return edges[edges["node"] != edges["parent"]]


def _correlate(
    tile: pd.DataFrame, fewest_hours: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices, the common hour count and the correlation (or NaN) of each pair with enough overlap."""
    hours, col_idx = np.unique(
        np.concatenate(tile["hours"].to_list()), return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(tile)), tile["hours"].map(len))
    values, mask = np.zeros((2, len(tile), len(hours)))
    values[row_idx, col_idx], mask[row_idx, col_idx] = (
        np.concatenate(tile["returns"].to_list()),
        1.0,
    )

    left = np.flatnonzero(tile["block"] == tile["left_block"])
    right = np.flatnonzero(tile["block"] == tile["right_block"])
    has_min_overlap = mask[left] @ mask[right].T >= fewest_hours
    pairs = np.nonzero(
        np.triu(has_min_overlap, 1) if np.array_equal(left, right) else has_min_overlap
    )
    idx_a, idx_b = left[pairs[0]], right[pairs[1]]

    def pairwise_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (x[left] @ y[right].T)[pairs]

    common_hours = pairwise_dot(mask, mask)
    sum_x = pairwise_dot(values, mask)
    sum_y = pairwise_dot(mask, values)
    sum_sq_x = pairwise_dot(values**2, mask)
    sum_sq_y = pairwise_dot(mask, values**2)
    sq_dev_x = sum_sq_x - sum_x**2 / common_hours
    sq_dev_y = sum_sq_y - sum_y**2 / common_hours
    covariance = pairwise_dot(values, values) - sum_x * sum_y / common_hours
    is_stable = (sq_dev_x > _MIN_STABLE_VARIANCE * sum_sq_x) & (
        sq_dev_y > _MIN_STABLE_VARIANCE * sum_sq_y
    )
    correlation = np.full(len(common_hours), np.nan)
    correlation[is_stable] = covariance[is_stable] / np.sqrt(
        sq_dev_x[is_stable] * sq_dev_y[is_stable]
    )
    unstable_idx = np.flatnonzero(~is_stable & (sum_sq_x > 0) & (sum_sq_y > 0))
    for batch in np.array_split(
        unstable_idx, len(unstable_idx) * len(hours) // _RECOMPUTE_BATCH_CELLS + 1
    ):
        common_mask = mask[idx_a[batch]] * mask[idx_b[batch]]
        x, y = _mean_center(values[idx_a[batch]], common_mask), _mean_center(
            values[idx_b[batch]], common_mask
        )
        norm_product = np.sqrt((x * x).sum(1) * (y * y).sum(1))
        correlation[batch] = (x * y).sum(1) / np.where(
            norm_product > 0, norm_product, np.nan
        )
    return idx_a, idx_b, common_hours.astype(np.int64), np.clip(correlation, -1.0, 1.0)


def _mean_center(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Subtract each row's mean over the hours in ``mask`` and zero the rest. A constant row becomes exactly 0."""
    shifted = (
        values - np.take_along_axis(values, mask.argmax(1, keepdims=True), 1)
    ) * mask
    return (shifted - shifted.sum(1, keepdims=True) / mask.sum(1, keepdims=True)) * mask
