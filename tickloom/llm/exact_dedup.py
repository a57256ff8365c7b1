"""Exact deduplication using Grace hashing.

Records are spilled to shared storage and partitioned into buckets by content hash. Each bucket that fits the memory
budget is deduplicated in a single open-addressing hash table, which compares full contents. Oversized buckets are
recursively spilled and repartitioned with a new hash seed. Before each spill, co-located duplicates are pre-aggregated
into one representative record (the leader), so a heavily skewed text has fewer copies at every level and they never
all need to be shuffled to a single task.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import lengths_to_offsets, split_batches, find_run_starts
from tickloom.llm.corpus import (
    assign_block,
    drop_null_ids,
    filter_by_id_and_digest,
    text_digest,
    select_id_and_text,
)
from tickloom.llm.workspace import Workspace
from tickloom.operators.skew import lookup_join

# Per-record hash table overhead, and the minimum number of records a table can hold regardless of their size.
_RECORD_BYTES = 128
_LEAST_RECORDS = 4
_PORTION_BYTES = 2**24

_GROUP = ["keep_id", "group_size"]
_VERDICT_SCHEMA = "record bigint, keep_id bigint, group_size bigint"
_SPILL_SCHEMA = (
    f"{_VERDICT_SCHEMA}, content string, leader bigint, hash bigint, weight bigint"
)

Normalizer = Callable[[pa.Array], pa.Array]


def lower_ascii(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts)


def exact_copies(
    docs: DataFrame, normalize: Normalizer = lower_ascii, table_bytes: int = 2**25
) -> DataFrame:
    """Group documents whose texts are identical after ``normalize``, marking the largest ID in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the normalized
    text and ``digest`` of the original. ``table_bytes`` is the memory budget per hash table, though a table can always
    hold at least four texts of any length.

    Null text is treated as empty, and empty texts are duplicates of each other. Repeated rows each count toward
    ``group_size`` and get the same result. Rows with a null ID are dropped, other columns are ignored, and empty input
    produces no rows.
    """
    indexed_docs = select_id_and_text(drop_null_ids(docs)).select(
        "*",
        text_digest().alias("digest"),
        F.monotonically_increasing_id().alias("record"),
    )

    def build_initial_spill(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _PORTION_BYTES):
            content = normalize(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "text_sha256": [
                    hashlib.sha256(text.as_buffer()).hexdigest() for text in content
                ],
                "record": batch["record"],
                "keep_id": batch["doc_id"],
                "group_size": np.ones(len(batch), np.int64),
                "content": content,
            }
            yield from _deduplicate_records(pa.record_batch(columns), 0, table_bytes)

    with Workspace(docs.sparkSession, "exact-copies") as work:
        schema = f"doc_id bigint, digest binary, text_sha256 string, {_SPILL_SCHEMA}"
        groups = _resolve(
            work.store(indexed_docs.mapInArrow(build_initial_spill, schema)),
            work,
            0,
            table_bytes,
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return work.result(
            groups.select("doc_id", *_GROUP, is_kept, "text_sha256", "digest")
        )


def drop_exact_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Return the rows kept by ``exact_copies`` with all columns unchanged. Repeated rows are returned once."""
    return filter_by_id_and_digest(docs, exact_copies(docs, **options).where("kept"))


def _resolve(
    spill: DataFrame, work: Workspace, level: int, table_bytes: int
) -> DataFrame:
    """Annotate each spilled record with the ``keep_id`` and ``group_size`` of its full duplicate group."""
    leaders = spill.where(F.col("record") == F.col("leader"))
    num_buckets = 2 * _sum_weights(leaders) // table_bytes + 1
    leaders = leaders.select(
        "record",
        *_GROUP,
        "content",
        "hash",
        "weight",
        assign_block("hash", num_buckets).alias("bucket"),
    )
    bucket_weights = leaders.groupBy("bucket").agg(F.sum("weight").alias("weight"))
    oversized_buckets = work.store(bucket_weights.where(F.col("weight") > table_bytes))

    def build_next_spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_batches(batches, table_bytes):
            yield from _deduplicate_records(records, level + 1, table_bytes)

    if overflow_bytes := _sum_weights(oversized_buckets):
        flagged = lookup_join(
            leaders,
            oversized_buckets.select("bucket", F.lit(True).alias("overfull")),
            ["bucket"],
        )
        overflow = flagged.where("overfull").repartitionByRange(
            overflow_bytes // table_bytes, "hash", "record"
        )
        overflow = overflow.sortWithinPartitions("hash").select(
            "record", *_GROUP, "content"
        )
        resolved = _resolve(
            work.store(overflow.mapInArrow(build_next_spill, _SPILL_SCHEMA)),
            work,
            level + 1,
            table_bytes,
        )
        results = _deduplicate_buckets(flagged.where("overfull is null")).union(
            resolved.select("record", *_GROUP)
        )
    else:
        results = _deduplicate_buckets(leaders)
    return spill.drop("content", *_GROUP).join(
        work.store(results).withColumnRenamed("record", "leader"), "leader"
    )


def _sum_weights(rows: DataFrame) -> int:
    return rows.agg(F.sum("weight")).first()[0] or 0


def _deduplicate_buckets(leaders: DataFrame) -> DataFrame:
    def deduplicate_bucket(bucket: pa.Table) -> pa.Table:
        leader_indices = find_representatives(
            bucket["content"].combine_chunks(), bucket["hash"].to_numpy()
        )
        return pa.table(
            {"record": bucket["record"], **_group_totals(bucket, leader_indices)}
        )

    return leaders.groupBy("bucket").applyInArrow(deduplicate_bucket, _VERDICT_SCHEMA)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they fill a hash table, so duplicates that each fill a batch can still be merged."""
    buffer, num_bytes, num_rows = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_bytes = num_bytes + batch.nbytes
        num_rows = num_rows + len(batch)
        if num_bytes >= table_bytes and num_rows >= _LEAST_RECORDS:
            yield pa.concat_batches(buffer)
            buffer, num_bytes, num_rows = [], 0, 0
    if num_rows:
        yield pa.concat_batches(buffer)


def _deduplicate_records(
    records: pa.RecordBatch, level: int, table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate duplicates in chunks sized for one hash table. Content is set to null for all but the leaders."""
    sizes = pc.binary_length(records["content"]).to_numpy().astype(np.int64)
    weights = np.minimum(sizes + _RECORD_BYTES, table_bytes // _LEAST_RECORDS)
    hashes = [
        xxhash.xxh3_64_intdigest(text.as_buffer(), seed=level)
        for text in records["content"]
    ]
    hashes = np.array(hashes, np.uint64).view(np.int64)
    chunk_starts = find_run_starts(lengths_to_offsets(weights)[:-1] // table_bytes)
    for chunk_slice in map(slice, chunk_starts, [*chunk_starts[1:], len(records)]):
        chunk = records[chunk_slice]
        leader_indices = find_representatives(chunk["content"], hashes[chunk_slice])
        spill_columns = {
            **_group_totals(chunk, leader_indices),
            "content": chunk["content"].take(
                pa.array(leader_indices, mask=leader_indices != np.arange(len(chunk)))
            ),
            "leader": chunk["record"].take(leader_indices),
            "hash": hashes[chunk_slice],
            "weight": weights[chunk_slice],
        }
        yield pa.record_batch(
            dict(zip(chunk.column_names, chunk.columns)) | spill_columns
        )


def _group_totals(
    records: pa.Table | pa.RecordBatch, leader_indices: np.ndarray
) -> dict[str, np.ndarray]:
    ids = records["keep_id"].to_numpy()
    max_ids = ids.copy()
    group_sizes = np.zeros_like(ids)
    np.maximum.at(max_ids, leader_indices, ids)
    np.add.at(group_sizes, leader_indices, records["group_size"].to_numpy())
    return {
        "keep_id": max_ids[leader_indices],
        "group_size": group_sizes[leader_indices],
    }


def find_representatives(contents: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Group equal values using a linear-probing hash table and return the index of each value's representative."""
    slots = np.full(1 << (2 * len(hashes)).bit_length(), -1)
    leader_indices = np.empty(len(hashes), np.int64)
    pending = np.arange(len(hashes))
    probes = hashes % len(slots)
    while len(pending):
        is_empty = slots[probes] < 0
        slots[probes[is_empty]] = pending[is_empty]
        candidates = slots[probes]
        is_resolved = candidates == pending
        hash_matches = np.flatnonzero(
            ~is_resolved & (hashes[candidates] == hashes[pending])
        )
        is_resolved[hash_matches] = pc.equal(
            contents.take(candidates[hash_matches]),
            contents.take(pending[hash_matches]),
        )
        leader_indices[pending[is_resolved]] = candidates[is_resolved]
        pending = pending[~is_resolved]
        probes = (probes[~is_resolved] + 1) % len(slots)
    return leader_indices
