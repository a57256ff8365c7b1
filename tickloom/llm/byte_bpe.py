"""Byte-level BPE using a ranks file, with long texts pre-tokenized in overlapping chunks.

Chunks are split into pieces (pre-tokens) independently and in parallel. A chunk's first pieces may be wrong, but a
split depends only on the text after a boundary: once a chunk shares one boundary with the full-text split, it shares
all later ones. Boundary merging iterates over the chunks and switches to the next at such a boundary. If an overlap
has none, for example inside a very long word, it falls back to matching on the full text until it reaches one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import lengths_to_offsets, split_batches
from tickloom.llm.byte_ranks import ByteRanks
from tickloom.llm.corpus import text_digest, select_id_and_text
from tickloom.llm.workspace import WorkerResource

# Pre-tokenization used to train the public byte-level vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A piece that ends within this many characters of the end of its chunk may match differently in the full text.
_LOOKAHEAD = 8
_BATCH_BYTES = 2**23
_ENCODED_SCHEMA = "doc_id bigint, ids binary"
_PIECES_TYPE = pa.list_(pa.string())


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and the token ``ids`` of its full text, without special tokens.

    ``ranks_path`` is a ``.tiktoken`` file. The matches of ``pattern`` must cover any text, with no lookbehind and at
    most a few characters of lookahead. A text that fits in one chunk needs no merging and is encoded without a shuffle.

    Null or empty texts produce no ids. Duplicate rows and rows with a null id are encoded normally. Other columns are
    ignored, and empty input returns no rows.
    """
    vocabulary = WorkerResource(docs.sparkSession, ranks_path, ByteRanks)
    splitter = regex.compile(pattern)

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            pieces = [
                pa.array([splitter.findall(text, concurrent=False)], _PIECES_TYPE)
                for text in batch["text"].tolist()
            ]
            yield batch.select(["doc_id"]).append_column(
                "ids", vocabulary.get().encode(pa.concat_arrays(pieces))
            )

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            texts = batch["text"].to_pylist()
            positions = [
                (row, start)
                for row, text in enumerate(texts)
                for start in range(0, len(text), chunk_chars)
            ]
            chunks = [
                texts[row][start : start + chunk_chars + overlap]
                for row, start in positions
            ]
            row_indices, starts = map(pa.array, zip(*positions))
            yield batch.drop_columns("text").take(row_indices).append_column(
                "start", starts
            ).append_column("chunk", chunks)

    def pretokenize_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "chunk", _BATCH_BYTES):
            lengths = [
                _piece_lengths(chunk, splitter).tobytes()
                for chunk in batch["chunk"].to_pylist()
            ]
            yield batch.append_column("lengths", pa.array(lengths, pa.binary()))

    def merge_and_encode_chunks(group: pa.Table) -> pa.Table:
        chunks = group.sort_by("start").to_pydict()
        text = "".join(chunk[:chunk_chars] for chunk in chunks["chunk"])
        chunk_splits = zip(chunks["start"], chunks["lengths"])
        boundaries = merge_chunk_boundaries(
            text,
            [
                start + lengths_to_offsets(np.frombuffer(sizes, "<i4"))
                for start, sizes in chunk_splits
            ],
            splitter,
        )
        pieces = pa.array(
            [[text[start:end] for start, end in pairwise(boundaries)]], _PIECES_TYPE
        )
        return group.select(["doc_id", "copies"])[:1].add_column(
            1, "ids", vocabulary.get().encode(pieces)
        )

    texts = select_id_and_text(docs)
    is_long = F.octet_length("text") > chunk_chars + overlap
    long_texts = texts.where(is_long).groupBy("doc_id", text_digest().alias("digest"))
    long_texts = long_texts.agg(
        F.count("*").alias("copies"), F.first("text").alias("text")
    )
    schema = "doc_id bigint, digest binary, copies bigint, start bigint, chunk string"
    chunks = long_texts.mapInArrow(split_into_chunks, schema).repartition(
        "doc_id", "digest", "start"
    )
    chunks_by_text = chunks.mapInArrow(
        pretokenize_chunks, f"{schema}, lengths binary"
    ).groupBy("doc_id", "digest")
    encoded_long = chunks_by_text.applyInArrow(
        merge_and_encode_chunks, f"{_ENCODED_SCHEMA}, copies bigint"
    )
    encoded_long = encoded_long.select(
        "doc_id", "ids", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("col")
    return (
        texts.where(~is_long)
        .mapInArrow(encode_short_texts, _ENCODED_SCHEMA)
        .union(encoded_long)
    )


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``decoded`` column with the concatenated token bytes of ``ids``, which may not be valid UTF-8.

    Null ids decode to empty bytes, and an out-of-range id fails the job. An existing ``decoded`` column is replaced.
    """
    vocabulary = WorkerResource(encoded_df.sparkSession, ranks_path, ByteRanks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _BATCH_BYTES):
            yield batch.append_column(
                "decoded", vocabulary.get().decode(batch["ids"].fill_null(b""))
            )

    encoded_df = encoded_df.drop("decoded")
    return encoded_df.mapInArrow(
        decode, encoded_df.withColumn("decoded", F.lit(b"")).schema
    )


def merge_chunk_boundaries(
    text: str, chunk_boundaries: Sequence[np.ndarray], splitter: regex.Pattern
) -> list[int]:
    """Merge the piece boundaries computed independently for each chunk into those of the full text."""
    boundaries = [0]
    for candidates in [*chunk_boundaries, np.array([len(text)])]:
        while boundaries[-1] < candidates[-1]:
            index = np.searchsorted(candidates, boundaries[-1])
            if candidates[index] == boundaries[-1]:
                boundaries += candidates[index + 1 :].tolist()
            else:
                boundaries.append(splitter.match(text, boundaries[-1]).end())
    return boundaries


def _piece_lengths(chunk: str, splitter: regex.Pattern) -> np.ndarray:
    """Return the lengths of a chunk's pieces, excluding trailing pieces that truncation may have affected."""
    lengths = np.fromiter(map(len, splitter.findall(chunk, concurrent=False)), "<i4")
    return lengths[np.cumsum(lengths) <= len(chunk) - _LOOKAHEAD]
