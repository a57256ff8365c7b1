import math

import numpy as np
import pytest

from tickloom.llm.maxscore import InvertedIndexShard, quantize, search_top_k

SCHEMA = "vec_id bigint, embedding array<float>, weights string, shard string"


def brute_force_top_k(query, rows, k, exclude_id):
    scored = [
        (-sum(a * b for a, b in zip(query, weights)), vec_id)
        for vec_id, weights in rows
        if vec_id != exclude_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(set(scored))[:k]]


@pytest.mark.parametrize(
    ("low", "high", "density"), [(-90, 90, 1), (-1, 2, 1), (0, 50, 0.1), (-9, 0, 0.3)]
)
def test_shard_search_matches_brute_force(low, high, density):
    rng = np.random.default_rng(high)
    vectors = rng.integers(low, high, (300, 12)) * (rng.random((300, 12)) < density)
    ids = rng.permutation(300)
    shard = InvertedIndexShard(ids, vectors)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    for query_id, query in enumerate([*vectors[:25], *-vectors[:25]]):
        assert shard.search(query, 5, query_id) == brute_force_top_k(
            query.tolist(), rows, 5, query_id
        )


def test_top_k_across_shards_and_blocks_matches_brute_force(spark):
    valid_rows = list(
        enumerate(
            np.random.default_rng(1).normal(0, 0.01, (160, 6)).astype("f").tolist()
        )
    )
    valid_rows += [
        (200, [0.0] * 6),
        (210, [1.0]),
        (220, []),
        (230, [1000.0] * 8),
        (-10, valid_rows[3][1]),
        valid_rows[10],
    ]
    invalid_rows = [
        (300, None),
        (310, [1.0, None]),
        (320, [math.nan]),
        (330, [-math.inf]),
        (340, [1e30]),
        (None, [9.0]),
    ]
    vectors_df = quantize(
        spark.createDataFrame(
            [(*row, "a", None) for row in valid_rows + invalid_rows], SCHEMA
        )
    )
    actual = search_top_k(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 5, shard_rows=40, block_rows=8
    ).collect()

    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert sorted(map(tuple, actual)) == [
        (query_id, rank, *match)
        for query_id, query in sorted(dict(quantized_rows).items())
        if query_id % 10 == 0
        for rank, match in enumerate(
            brute_force_top_k(query, quantized_rows, 5, query_id), 1
        )
    ]


def test_search_handles_fewer_than_k_rows_and_empty_index(spark):
    vectors_df = quantize(
        spark.createDataFrame(
            [(0, [0.5], None, None), (1, [-0.001], None, None)], SCHEMA
        )
    )
    assert sorted(map(tuple, search_top_k(vectors_df, vectors_df, 5).collect())) == [
        (0, 1, 1, -128),
        (1, 1, 0, -128),
    ]
    assert search_top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
