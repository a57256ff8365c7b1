"""Jaccard similarity self-join on word n-grams, with MinHash LSH candidate generation and exact verification.

Identical texts are deduplicated into one node. Nodes are shuffled by band hash, and each bucket is identified by its
minimum node id, the pivot, so two nodes are candidates if and only if they share a pivot in some band. A pivot's nodes
are verified together in tiles of bounded size, and a pair counts only in its first matching band. Each tile returns
per-node link counts and a spanning forest of the links. Pairs are never materialised as rows, so a large cluster of
near-duplicates costs compute across many tasks but does not produce quadratic output.

When only cluster assignments are needed, that computation is avoided too. Nodes in a hot bucket are first compared
with the pivot only, and any two nodes found to be in the pivot's cluster need not be compared with each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_list_array, split_batches
from tickloom.llm.corpus import (
    assign_block,
    drop_null_ids,
    filter_by_id_and_digest,
    text_digest,
    select_id_and_text,
)
from tickloom.llm.shingles import Banding, ngram_overlap_matrix
from tickloom.llm.workspace import Workspace
from tickloom.operators.components import component_roots
from tickloom.operators.skew import lookup_join

_BATCH_BYTES = 2**19
# Approximate maximum bytes of text per slice. A tile compares two slices of a pivot's nodes.
_SLICE_BYTES = 2**22
# Above this many slices, it is cheaper to compare a bucket's nodes with the pivot first.
_HOT_BUCKET_SLICES = 4


def cluster_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 256,
    slice_nodes: int = 768,
    count_links: bool = True,
) -> DataFrame:
    """Link and cluster documents whose lowercased word ``n``-grams have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``class_id`` (the minimum id in its connected component), ``n_links``
    (the number of other rows linked to it, including exact duplicates) and the text's ``digest``. There are no false
    positives. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with much
    higher probability. With ``count_links=False`` the clusters are the same, but ``n_links`` is omitted.

    Words are split on whitespace. A text with fewer than ``n`` words is a single n-gram, so null, empty and blank texts
    link only to each other. Texts of any length are compared in full. Repeated rows count as exact duplicates, rows
    with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    texts = select_id_and_text(drop_null_ids(docs)).withColumn("digest", text_digest())

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            bands = to_list_array(
                banding.hashes(batch["text"], n).ravel(),
                np.arange(len(batch) + 1) * banding.bands,
            )
            yield batch.drop_columns("text").append_column("bands", bands)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, n, threshold)

    with Workspace(docs.sparkSession, "similarity") as workspace:
        sized = texts.withColumn("size", F.octet_length("text"))
        signatures = workspace.store(
            sized.mapInArrow(
                compute_signatures,
                "doc_id bigint, digest binary, size int, bands array<bigint>",
            )
        )
        nodes = workspace.store(_deduplicate_texts(signatures))
        candidates = workspace.store(_find_candidates(nodes, banding, workspace))
        bucket_nodes = candidates.select(
            "node", "size", F.explode(F.array_distinct("pivots")).alias("pivot")
        )

        def find_links(members: DataFrame) -> DataFrame:
            tiles = _build_tiles(members, candidates, texts, slice_nodes).groupBy(
                "pivot", "left", "right"
            )
            return workspace.store(
                tiles.applyInArrow(verify, "node bigint, parent bigint, links bigint")
            )

        hot_buckets = (
            bucket_nodes.groupBy("pivot")
            .count()
            .where(F.col("count") > _HOT_BUCKET_SLICES * slice_nodes)
        )
        if count_links or hot_buckets.isEmpty():
            links = find_links(bucket_nodes.withColumn("open", F.lit(True)))
        else:
            hot_bucket_nodes = lookup_join(
                bucket_nodes, hot_buckets, ["pivot"]
            ).dropna()
            pivot_links = find_links(
                hot_bucket_nodes.withColumn("open", F.col("node") == F.col("pivot"))
            )
            links = pivot_links.union(
                find_links(
                    workspace.store(_flag_unconnected_nodes(bucket_nodes, pivot_links))
                )
            )
        clusters = workspace.store(_assign_clusters(nodes, links))
        result = lookup_join(
            signatures.select("doc_id", "digest"), clusters, ["digest"]
        )
        class_id = F.coalesce("class_id", "doc_id")
        n_links = F.coalesce("n_links", F.lit(0))
        result = result.select(
            "doc_id", class_id.alias("class_id"), n_links.alias("n_links"), "digest"
        )
        return workspace.result(result if count_links else result.drop("n_links"))


def drop_near_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Keep the row with the minimum id in each ``cluster_near_duplicates`` cluster, with all columns unchanged."""
    clusters = cluster_near_duplicates(docs, count_links=False, **options)
    return filter_by_id_and_digest(
        docs, clusters.where(F.col("doc_id") == F.col("class_id"))
    )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    first_aggs = F.first("size").alias("size"), F.first("bands").alias("bands")
    texts = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *first_aggs
    )
    return texts.withColumn("node", F.monotonically_increasing_id())


def _find_candidates(
    nodes: DataFrame, banding: Banding, workspace: Workspace
) -> DataFrame:
    """Return nodes that share a bucket, with their pivot per band. A node in a singleton bucket is its own pivot."""
    band_hashes = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    buckets = band_hashes.groupBy("band", "hash").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    shared_buckets = workspace.store(
        buckets.where(F.col("members") > 1).drop("members")
    )
    matched = lookup_join(band_hashes, shared_buckets, ["band", "hash"]).where(
        F.col("pivot").isNotNull()
    )
    by_band = matched.groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("band", "pivot"))).alias("pivots")
    )
    bands = F.sequence(F.lit(0), F.lit(banding.bands - 1))
    pivots = F.transform(
        bands, lambda band: F.coalesce(F.try_element_at("pivots", band), "node")
    )
    return by_band.withColumn("pivots", pivots).join(nodes.drop("bands"), "node")


def _flag_unconnected_nodes(bucket_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Set ``open`` for nodes that ``links`` does not connect to their pivot."""
    roots = component_roots(links.select("node", "parent"))
    with_roots = lookup_join(
        bucket_nodes, roots.toDF("pivot", "pivot_root"), ["pivot"]
    ).join(roots, "node", "left")
    is_unconnected = F.coalesce("parent", "node") != F.coalesce("pivot_root", "pivot")
    return with_roots.select(*bucket_nodes.columns, is_unconnected.alias("open"))


def _build_tiles(
    bucket_nodes: DataFrame, candidates: DataFrame, texts: DataFrame, slice_nodes: int
) -> DataFrame:
    """Replicate each node and its text to every tile (pivot, left, right) that compares its slice.

    A pivot's ``open`` nodes go in its first slices, which are compared with every slice. The remaining slices are not
    compared with each other.
    """
    is_open = F.col("open")
    weight = F.least(
        F.lit(1.0), F.greatest(F.col("size") / _SLICE_BYTES, F.lit(1 / slice_nodes))
    ).cast("decimal(10,9)")
    n_open, n_closed = (
        F.ceil(F.sum(F.when(cond, weight).otherwise(0))).cast("bigint")
        for cond in (is_open, ~is_open)
    )
    bucket_sizes = bucket_nodes.groupBy("pivot").agg(
        n_open.alias("opened"), n_closed.alias("closed"), F.count("*").alias("members")
    )
    bucket_nodes = lookup_join(bucket_nodes, bucket_sizes, ["pivot"]).where(
        (F.col("members") > 1) & (F.col("opened") > 0)
    )
    n_open = F.col("opened")
    n_closed = F.col("closed")
    assignment = F.struct(
        "pivot",
        F.when(is_open, assign_block("node", n_open))
        .otherwise(n_open + assign_block("node", n_closed))
        .alias("slice"),
        F.when(is_open, n_open + n_closed).otherwise(n_open).alias("partners"),
    )
    assignments = bucket_nodes.groupBy("node").agg(
        F.collect_list(assignment).alias("places")
    )

    members = (
        candidates.join(assignments, "node")
        .join(texts, ["doc_id", "digest"])
        .dropDuplicates(["doc_id", "digest"])
    )
    members = members.select("node", "copies", "pivots", "text", F.inline("places"))
    paired = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    return paired.withColumns(
        {"left": F.least("slice", "partner"), "right": F.greatest("slice", "partner")}
    )


def _verify_tile(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    nodes, copies, slices = (
        tile[name].to_numpy() for name in ("node", "copies", "slice")
    )
    pivots = tile["pivots"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    pivot, left, right = (tile[name][0].as_py() for name in ("pivot", "left", "right"))
    src = np.flatnonzero(slices == left)
    dst = np.flatnonzero(slices == right)

    collisions = pivots[src, None] == pivots[None, dst]
    is_candidate = collisions.any(axis=2) & (
        pivots[src[:, None], collisions.argmax(axis=2)] == pivot
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if left == right else is_candidate
    )
    src, dst = src[rows], dst[columns]
    if len(src):
        overlap = ngram_overlap_matrix(tile["text"].combine_chunks(), n)
        intersection = overlap[src, dst]
        is_similar = (
            intersection / (overlap[src, src] + overlap[dst, dst] - intersection)
            >= threshold
        )
        src, dst = src[is_similar], dst[is_similar]

    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    parents = nodes[_find_component_roots(len(tile), src, dst)]
    return pa.table(
        {"node": nodes, "parent": parents, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum vertex in the connected component of each of the ``count`` vertices."""
    roots = np.arange(count)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def _assign_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the cluster id and link count of each text that has a duplicate or a link, keyed by digest."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.join(degrees, "node", "left").join(
        component_roots(links.select("node", "parent")), "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked = linked.select(
        "digest",
        "doc_id",
        F.coalesce("parent", "node").alias("root"),
        n_links.alias("n_links"),
    )
    linked = linked.where(F.col("n_links") > 0)
    cluster_ids = linked.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return lookup_join(linked, cluster_ids, ["root"]).select(
        "digest", "class_id", "n_links"
    )
