"""Tests for skew joins, block-partitioned computations and connected components."""

import random

from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal
from tickloom.analytics.correlation import comovement_groups, return_correlations
from tickloom.analytics.quality import find_offset_gaps
from tickloom.operators.components import component_roots
from tickloom.operators.skew import HotKeys, lookup_join, salted_join
from tickloom.operators.trades import priced_trades
from tickloom.plans.markets import COMOVEMENT_GROUPS_SQL, RETURN_CORRELATIONS_SQL
from tickloom.plans.quality import TOPIC_OFFSET_GAPS_SQL
from tickloom.sources.captures import read_capture


def test_hot_key_detection_flags_only_the_skewed_key(spark):
    df = spark.range(1_500_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    assert_rows_equal(df.where(HotKeys.of(df, ["key"]).match()).distinct(), [(None,)])


def test_skew_joins_return_each_row_exactly_once(spark, as_if_huge):
    keys = (
        ["busy"] * 300
        + ["busy and unknown"] * 300
        + [None] * 300
        + ["quiet", "unknown"]
    )
    names_by_key = {"busy": "B", "quiet": "Q", "unused": "U"}
    df = spark.createDataFrame(
        [(key, index) for index, key in enumerate(keys)], "key string, number int"
    )
    lookup_df = spark.createDataFrame(
        list(names_by_key.items()), "key string, name string"
    )
    expected = [(key, index, names_by_key.get(key)) for index, key in enumerate(keys)]
    assert_rows_equal(lookup_join(df, lookup_df, ["key"]), expected)
    assert_rows_equal(salted_join(df, lookup_df, ["key"], "number"), expected)


def test_offset_gaps_are_found_within_and_between_blocks(spark, odd_capture):
    gaps = find_offset_gaps(
        read_capture(spark, odd_capture, "trade_records"), block_bits=2
    )
    assert_matches_sql(gaps, TOPIC_OFFSET_GAPS_SQL, odd_capture)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (300, 300),
    ]
    roots = component_roots(spark.createDataFrame(edges, "node int, parent int"))
    assert_rows_equal(
        roots,
        [
            *[(node, 0) for node in range(1, 60)],
            *[(node, 100) for node in range(101, 200)],
        ],
    )


def test_block_partitioned_correlations_and_clusters_match_sql(spark, medium_capture):
    trades = priced_trades(read_capture(spark, medium_capture, "trade_log"))
    catalog = read_capture(spark, medium_capture, "symbol_catalog")
    assert_matches_sql(
        return_correlations(trades, catalog, block_symbols=3),
        RETURN_CORRELATIONS_SQL,
        medium_capture,
    )
    groups = comovement_groups(trades, catalog, block_symbols=3)
    assert_matches_sql(groups, COMOVEMENT_GROUPS_SQL, medium_capture)
    assert not groups.where("group_size > 2").isEmpty()
