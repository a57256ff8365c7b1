"""Deduplicate passages across documents using a suffix array sharded over the cluster.

A window is the first 50 bytes (by default) of a suffix. Its anchor, or minimizer, is the minimum hash of its
half-length substrings. Equal windows have equal anchors, so sharding by anchor co-locates all matching suffixes.
Adjacent windows usually share an anchor and are shuffled as one text fragment. The steps, over blocks of documents:

1. Count the anchors. A fragment whose anchor occurs only once in the corpus cannot match and need not be shuffled.
2. Shuffle the remaining fragments to their shards. Each shard sorts its suffixes using a difference cover, compares
   adjacent prefixes, and reports the windows that also occur in a document with a smaller ``doc_id``.
3. Remove these windows from the texts.

A hot (very frequent) anchor would skew one shard, so its fragments are first deduplicated with a suffix array in their
own block. Only the distinct windows are shuffled, each partitioned by its own hash. Hashes are used only for
partitioning; matching compares the actual bytes.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.corpus import (
    compute_block_count,
    assign_block,
    drop_null_ids,
    text_or_empty,
)
from tickloom.llm.passage_steps import PassageSteps
from tickloom.llm.workspace import Workspace

_SHUFFLE_BATCH_SCHEMA = "target bigint, records binary"
_DEDUP_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings, which never affect the result.

    Sets the bytes of text per block and per shard, and the fragment count (``crowd``) above which an anchor is hot.
    """

    block_bytes: int = 2**22
    shard_bytes: int = 2**20
    crowd: int = 4096


def find_repeated_passages(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Find every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal duplicate ``spans``, and the remaining bytes as ``kept``.
    Texts are compared as UTF-8. Matches never cross document boundaries and are all evaluated on the original input.
    Null texts are treated as empty, and texts shorter than a window are unchanged. Long texts are never truncated.
    Repeats within a document, or between rows with the same id, are retained. Rows with null ids are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    return _deduplicate_passages(
        docs.select("doc_id", "text"), window, sharding, whole_characters=False
    ).drop("others")


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages`` from ``text``, preserving all other columns.

    A character is removed if any of its bytes is in a span, so texts remain valid UTF-8. Null texts remain null.
    """
    deduped_df = _deduplicate_passages(docs, window, sharding, whole_characters=True)
    text = F.when(F.col("others.text"), F.col("kept").cast("string"))
    return deduped_df.select(
        F.col("others").withField("text", text).alias("row")
    ).select("row.*")


def _deduplicate_passages(
    docs: DataFrame, window: int, sharding: ShardingConfig, whole_characters: bool
) -> DataFrame:
    steps = PassageSteps(window, sharding.crowd)
    docs = drop_null_ids(docs)
    num_blocks = compute_block_count(docs, sharding.block_bytes)
    passthrough = (
        F.struct("*").withField("text", F.col("text").isNotNull()).alias("others")
    )
    texts_df = docs.select(
        passthrough,
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
    )
    texts_df = texts_df.withColumn("block", assign_block("doc_id", num_blocks))

    def remove_matches(texts: pa.Table, match_batches: pa.Table) -> pa.Table:
        return steps.cut_block(texts, match_batches, whole_characters)

    with Workspace(docs.sparkSession, "passages") as workspace:
        shared_anchors_df = workspace.store(
            _find_shared_anchors(texts_df.drop("others"), steps, num_blocks)
        )
        matches_df = workspace.result(
            _find_matches(
                texts_df.drop("others"), shared_anchors_df, steps, sharding.shard_bytes
            )
        )
    schema = StructType(
        [texts_df.schema["others"], *StructType.fromDDL(_DEDUP_RESULT_SCHEMA)]
    )
    return (
        texts_df.groupBy("block")
        .cogroup(matches_df.groupBy("target"))
        .applyInArrow(remove_matches, schema)
    )


def _find_shared_anchors(
    texts_df: DataFrame, steps: PassageSteps, num_buckets: int
) -> DataFrame:
    def count_anchors(texts: pa.Table) -> pa.Table:
        return steps.count_anchors(texts, num_buckets)

    def sum_anchor_weights(anchor_batches: pa.Table) -> pa.Table:
        return steps.add_up_anchors(anchor_batches)

    anchor_counts_df = texts_df.groupBy("block").applyInArrow(
        count_anchors, f"{_SHUFFLE_BATCH_SCHEMA}, block bigint"
    )
    return anchor_counts_df.groupBy("target").applyInArrow(
        sum_anchor_weights, f"{_SHUFFLE_BATCH_SCHEMA}, weight bigint"
    )


def _find_matches(
    texts_df: DataFrame,
    shared_anchors_df: DataFrame,
    steps: PassageSteps,
    shard_bytes: int,
) -> DataFrame:
    num_shards = (
        shared_anchors_df.agg(F.sum("weight")).first()[0] or 0
    ) * steps.window // shard_bytes + 1

    def partition_fragments(texts: pa.Table, anchor_batches: pa.Table) -> pa.Table:
        return steps.send_fragments(texts, anchor_batches, num_shards)

    def search_shard(fragment_batches: pa.Table) -> pa.Table:
        return steps.search_shard(fragment_batches)

    cogrouped = texts_df.groupBy("block").cogroup(shared_anchors_df.groupBy("target"))
    fragments_df = cogrouped.applyInArrow(
        partition_fragments,
        f"{_SHUFFLE_BATCH_SCHEMA}, text binary, hits binary, block bigint",
    )
    return fragments_df.groupBy("target").applyInArrow(
        search_shard, _SHUFFLE_BATCH_SCHEMA
    )
