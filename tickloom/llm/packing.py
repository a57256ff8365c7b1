"""Pack documents into training sequences using multiway Karmarkar-Karp partitioning."""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    expand_ranges,
)
from tickloom.llm.corpus import (
    compute_block_count,
    assign_block,
    drop_null_ids,
    select_id_and_text,
)
from tickloom.llm.tokens import (
    ID_TYPE,
    Encoder,
    followed_by,
    pack_ids,
    broadcast_encoder,
)

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
# Added to each document's text size when sizing blocks, to limit the number of documents per block.
_DOCUMENT_OVERHEAD_BYTES = 256

# A bin's load (total item size) and the indices of its items.
PackingBin = tuple[int, list[int]]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the results into sequences of at most ``capacity`` tokens.

    Documents are hash-partitioned by id into blocks of about ``block_bytes``, so each block follows the corpus's length
    distribution. Blocks are packed independently. A document is split only if it exceeds the capacity, into full
    sequences and a remainder. Returns one row per piece: ``doc_id``, ``start`` and ``length`` within its document,
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` in that sequence, and ``ids``.

    A null or empty text yields only ``end_id``. Rows with duplicate ids are all packed; rows with null ids are dropped.
    Length ties are broken by id and text, so the result does not depend on partitioning. Other columns are ignored,
    and empty input returns no rows.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    texts_df = select_id_and_text(drop_null_ids(docs))
    blocks_df = texts_df.withColumn(
        "block",
        assign_block(
            "doc_id",
            compute_block_count(texts_df, block_bytes, _DOCUMENT_OVERHEAD_BYTES),
        ),
    )

    def pack(block: pa.Table) -> pa.Table:
        return _pack_block(block, encoder.get(), pack_ids([end_id]), capacity)

    return blocks_df.groupBy("block").applyInArrow(pack, _PIECE_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, the start ``offsets`` of its pieces, and ``ids``.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        ids, (padded_length * ID_TYPE.itemsize).cast("int"), F.lit(pack_ids([pad_id]))
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def pack_into_bins(sizes: Sequence[int], capacity: int) -> list[PackingBin]:
    """Pack items into balanced bins, starting from the minimum count and adding bins until all fit ``capacity``."""
    num_bins = -(-sum(sizes) // capacity)
    while True:
        bins = karmarkar_karp_partition(sizes, num_bins)
        overflow = sum(max(0, load - capacity) for load, _ in bins)
        if not overflow:
            return bins
        num_bins += -(-overflow // capacity)


def karmarkar_karp_partition(sizes: Sequence[int], count: int) -> list[PackingBin]:
    """Partition items into at most ``count`` bins of near-equal load.

    Each item starts as its own partial partition. The two partitions with the largest gap between maximum and minimum
    load are merged, pairing the heaviest bins of one with the lightest of the other, until one partition remains.
    A partition stores only its non-empty bins, in a heap, so a merge pops only the bins that must be combined.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, max_load, bins), (_, _, other_max_load, other_bins) = (
            heapq.heappop(partitions),
            heapq.heappop(partitions),
        )
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        overlap = range(len(bins) + len(other_bins) - count)
        lightest, other_lightest = [heapq.heappop(bins) for _ in overlap], [
            heapq.heappop(other_bins) for _ in overlap
        ]
        merged_bins = [
            (left[0] + right[0], left[1] + right[1])
            for left, right in zip(lightest, reversed(other_lightest))
        ]
        for packing_bin in other_bins + merged_bins:
            heapq.heappush(bins, packing_bin)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged_bins))
        min_load = bins[0][0] if len(bins) == count else 0
        heapq.heappush(partitions, (min_load - max_load, partition_id, max_load, bins))
    return partitions[0][3] if partitions else []


def _pack_block(
    block: pa.Table, encode: Encoder, end_token: bytes, capacity: int
) -> pa.Table:
    base_sequence_id = block["block"][0].as_py() << 32
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    id_bytes, byte_offsets = get_bytes_and_offsets(
        followed_by(encode(block["text"].combine_chunks()), end_token)
    )
    doc_tokens = np.diff(byte_offsets) // ID_TYPE.itemsize
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = expand_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)

    remainder_indices = np.flatnonzero(lengths < capacity)
    bins = [
        remainder_indices[sorted(items)]
        for _, items in pack_into_bins(lengths[remainder_indices].tolist(), capacity)
    ]
    bins += list(np.flatnonzero(lengths == capacity)[:, None])
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for bin_index, piece_indices in enumerate(bins):
        sequence_ids[piece_indices] = base_sequence_id + bin_index
        offsets[piece_indices] = lengths_to_offsets(lengths[piece_indices])[:-1]
    return pa.table(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": to_binary_array(id_bytes.view(ID_TYPE), lengths_to_offsets(lengths)),
        }
    )
