"""Read and write a corpus as compressed files of token ids, sorted by ascending ``doc_id``.

A dataset is a folder of ``shard-NNNNNN.tok`` files and an ``index`` table with one row per frame. Each file is a
sequence of frames, and documents never span frames::

    "TOK1" | directory bytes (u32) | block bytes (u64) | CRC-32 of the rest (u32) | directory | range-coded block

The directory is the zlib-compressed list of document ids followed by document lengths, as 64-bit integers. All numbers
are little-endian. Readers use the index, which is committed last, so failed or retried tasks add no stale entries.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_binary_array, lengths_to_offsets, split_batches
from tickloom.llm.corpus import drop_null_ids, select_id_and_text
from tickloom.llm.range_coder import CorruptBlock, decode_block, encode_block
from tickloom.llm.tokens import ID_TYPE, followed_by, pack_ids, broadcast_encoder
from tickloom.session import task_count
from tickloom.sources.files import Folder

_MAGIC = b"TOK1"
_HEADER = "<4sIQI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_INDEX_SCHEMA = (
    "shard bigint, position bigint, size bigint, start_in_shard bigint, n_tokens bigint"
)
_CHUNK_BYTES = 2**23

Document = tuple[int, bytes]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 2**21,
) -> None:
    """Tokenize each text using a ``tokenizers`` file, append ``end_id``, and write a new dataset to ``path``.

    Documents are range-partitioned by id. Each task sorts, encodes and writes one partition through PyArrow's
    filesystem API. A block is flushed after the document that brings it to ``block_tokens``, so a very long text
    produces an oversized block. A null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all
    written, sorted by text; rows with a null id are dropped. Other columns are ignored. Empty input produces no shards.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    uri = Folder(docs.sparkSession, path).address()
    end_bytes = pack_ids([end_id])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = chain.from_iterable(
            zip(
                chunk["doc_id"].to_pylist(),
                followed_by(encoder.get()(chunk["text"]), end_bytes).to_pylist(),
            )
            for chunk in split_batches(batches, "text", _CHUNK_BYTES)
        )
        if first_doc := next(documents, None):
            blocks = _iter_blocks(chain([first_doc], documents), block_tokens)
            yield pa.RecordBatch.from_pylist(
                _write_shard(uri, TaskContext.get().partitionId(), blocks)
            )

    sorted_df = (
        select_id_and_text(drop_null_ids(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start`` (its global token offset) and ``ids``.

    Frames are decoded in parallel. A corrupt frame fails the job with ``CorruptBlock``.
    """
    uri = Folder(spark, path).address()
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    shard_totals_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    # The unpartitioned window is safe: there is only one row per shard, i.e. per write task.
    shard_start = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    frames_df = index_df.join(
        shard_totals_df.select("shard", shard_start.alias("shard_start")), "shard"
    )

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(_shard_path(folder, entry["shard"])) as file:
                doc_ids, offsets, token_ids = _decode_frame(
                    file.read_at(entry["size"], entry["position"])
                )
            starts = offsets[:-1] + entry["shard_start"] + entry["start_in_shard"]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "ids": to_binary_array(token_ids, offsets),
                }
            )

    return frames_df.repartition(task_count(spark)).mapInArrow(
        read_frames, "doc_id bigint, start bigint, ids binary"
    )


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:06d}.tok"


def _iter_blocks(
    documents: Iterable[Document], block_tokens: int
) -> Iterator[list[Document]]:
    block, block_bytes = [], 0
    for document in documents:
        block.append(document)
        block_bytes += len(document[1])
        if block_bytes >= block_tokens * ID_TYPE.itemsize:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def _write_shard(
    uri: str, shard_id: int, blocks: Iterable[list[Document]]
) -> list[dict[str, int]]:
    """Write a shard atomically via a temporary file and return its index rows. Retries write identical bytes."""
    fs, folder = FileSystem.from_uri(uri)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    index_rows, token_offset = [], 0
    with fs.open_output_stream(temp_path) as file:
        for block in blocks:
            frame, token_count = _encode_frame(block)
            location = {"shard": shard_id, "position": file.tell(), "size": len(frame)}
            index_rows.append(
                location | {"start_in_shard": token_offset, "n_tokens": token_count}
            )
            file.write(frame)
            token_offset += token_count
    fs.move(temp_path, _shard_path(folder, shard_id))
    return index_rows


def _encode_frame(block: list[Document]) -> tuple[bytes, int]:
    doc_ids, packed_tokens = zip(*block)
    lengths = [len(token_ids) // ID_TYPE.itemsize for token_ids in packed_tokens]
    directory = zlib.compress(np.array([doc_ids, lengths], "<i8"))
    encoded_block = encode_block(np.frombuffer(b"".join(packed_tokens), ID_TYPE))
    body = directory + encoded_block
    return struct.pack(
        _HEADER, _MAGIC, len(directory), len(encoded_block), zlib.crc32(body)
    ) + body, sum(lengths)


def _decode_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    magic, directory_size, block_size, checksum = struct.unpack_from(
        _HEADER, frame.ljust(_HEADER_BYTES)
    )
    body = frame[_HEADER_BYTES:]
    if (magic, directory_size + block_size, checksum) != (
        _MAGIC,
        len(body),
        zlib.crc32(body),
    ):
        raise CorruptBlock("a frame is cut off or does not match its checksum")
    doc_ids, lengths = np.frombuffer(
        zlib.decompress(body[:directory_size]), "<i8"
    ).reshape(2, -1)
    return doc_ids, lengths_to_offsets(lengths), decode_block(body[directory_size:])
