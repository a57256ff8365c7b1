"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose postings are the rows where it is non-zero. Rows are partitioned into shards and
queries into blocks. Each task searches one shard for one block, and the per-shard top-k results are merged.
"""

from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import assign_block
from tickloom.session import task_count

# Below this squared norm, the inner product of two vectors cannot overflow int64.
_MAX_SQUARED_NORM = 0.99 * 2.0**63


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``weights``, computed as ``floor(scale * x)`` for each component of ``embedding``.

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors whose norm is large
    enough that scores could overflow int64. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    valid_rows = vectors.where(F.col("vec_id").isNotNull() & is_valid)
    weights = F.transform(scaled, lambda x: F.floor(x))
    return valid_rows.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), weights.alias("weights")
    )


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Ties go to the smaller id, and a query matches all rows
    if there are fewer than ``k``. With ``exclude_self``, a query never matches a row with the same id. Shorter vectors
    are zero-padded. Rows or queries that share an id are deduplicated, keeping the highest score. Empty input returns
    no rows.
    """
    n_shards = corpus.count() // shard_rows + 1
    n_blocks = queries.count() // block_rows + 1
    keys = ["shard", "block"]
    n_tasks = task_count(corpus.sparkSession)
    corpus = corpus.select(
        "vec_id",
        "weights",
        assign_block("vec_id", n_shards).alias("shard"),
        _explode_range(n_blocks).alias("block"),
    )
    queries = queries.select(
        F.col("vec_id").alias("query_id"), F.col("weights").alias("terms")
    )
    queries = queries.select(
        "*",
        _explode_range(n_shards).alias("shard"),
        assign_block("query_id", n_blocks).alias("block"),
    )

    def search_shard(shard_vectors: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = []
        if len(shard_vectors):
            shard = InvertedIndexShard(
                shard_vectors["vec_id"].to_numpy(), _to_matrix(shard_vectors["weights"])
            )
            for query_id, query in zip(
                query_block["query_id"].to_pylist(), _to_matrix(query_block["terms"])
            ):
                hits += [
                    (query_id, *match)
                    for match in shard.search(
                        query, k, query_id if exclude_self else None
                    )
                ]
        matches = pa.table(
            list(np.array(hits, np.int64).reshape(-1, 3).T),
            ["query_id", "vec_id", "score"],
        )
        deduplicated = matches.group_by(
            ["query_id", "vec_id"], use_threads=False
        ).aggregate([("score", "max")])
        return deduplicated.rename_columns({"score_max": "score"})

    tiles = (
        corpus.repartition(n_tasks, *keys)
        .groupBy(*keys)
        .cogroup(queries.repartition(n_tasks, *keys).groupBy(*keys))
    )
    matches = tiles.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class InvertedIndexShard:
    """An inverted index for one shard, with posting lists for traversal and a term-by-row matrix for random access."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._weights = np.ascontiguousarray(vectors.T)
        self._postings = [
            (np.flatnonzero(weights), weights[weights != 0])
            for weights in self._weights
        ]
        self._highest = vectors.max(axis=0, initial=0)
        self._lowest = vectors.min(axis=0, initial=0)

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, score) pairs."""
        query = np.concatenate([query, np.zeros(len(self._weights), np.int64)])[
            : len(self._weights)
        ]
        is_eligible = self._ids != excluded_id
        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = [term for term in np.argsort(upper_bounds).tolist() if query[term]]
        # Element i is the maximum score contribution of the i terms with the lowest upper bounds.
        cumulative_bounds = [0, *accumulate(upper_bounds[terms].tolist())]

        # Process terms by descending upper bound. A term is essential if a row containing only that term and
        # lower-ranked ones could still reach the threshold.
        scores = np.zeros(len(self._ids), np.int64)
        threshold = -(2**63)
        n_remaining = len(terms)
        while n_remaining > (
            n_non_essential := max(bisect_left(cumulative_bounds, threshold) - 1, 0)
        ):
            start = max(n_non_essential, n_remaining * 2 // 3)
            for term in terms[start:n_remaining]:
                rows, weights = self._postings[term]
                np.add.at(scores, rows, weights * query[term])
            n_remaining = start
            threshold = max(threshold, self._threshold(query, scores, is_eligible, k))

        rows = np.flatnonzero(
            is_eligible & (scores >= threshold - cumulative_bounds[n_remaining])
        )
        scores = scores[rows]
        for i in reversed(range(n_remaining)):
            scores += self._weights[terms[i]].take(rows) * query[terms[i]]
            is_competitive = scores >= threshold - cumulative_bounds[i]
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        return self._best(rows, scores, k)

    def _threshold(
        self,
        query: np.ndarray,
        partial_scores: np.ndarray,
        is_eligible: np.ndarray,
        k: int,
    ) -> int:
        """Return a lower bound on the ``k``-th best score by fully scoring the rows with the highest partial scores."""
        count = min(4 * k, len(partial_scores))
        candidates = np.argpartition(partial_scores, -count)[-count:]
        candidates = candidates[is_eligible[candidates]]
        top_k = self._best(candidates, query @ self._weights[:, candidates], k)
        return top_k[-1][1] if len(top_k) == k else -(2**63)

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> list[tuple[int, int]]:
        ids, top_k = self._ids[rows], {}
        for i in np.lexsort((ids, -scores)):
            top_k.setdefault(int(ids[i]), int(scores[i]))
            if len(top_k) == k:
                break
        return list(top_k.items())


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = vectors.flatten()
    return matrix
