"""Helpers for ragged arrays within a task: variable-length segments stored as one flat array plus offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits (2^64 divided by the golden ratio), and its inverse modulo 2^64.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each value holds the raw in-memory bytes of one segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_bytes: int,
    min_row_bytes: int = 64,
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``column`` each. A row counts as at least ``min_row_bytes``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = find_run_starts(
            lengths_to_offsets(np.maximum(sizes, min_row_bytes))[:-1] // target_bytes
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, so that each output bit depends on all input bits."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """Computes polynomial hashes of arbitrary array spans. Equal spans have the same hash regardless of position."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(symbols))) * symbols,
            out=self._sums[1:],
        )
        self._back = np.cumprod(
            np.broadcast_to(_HASH_MULTIPLIER_INVERSE, len(symbols) + 1)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_bits((self._sums[ends] - self._sums[starts]) * self._back[starts])


def to_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text offsets, with 0 for non-letters and as padding around each text."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype="<u4")
    letter_lookup = alphabet * np.char.isalpha(alphabet.view("<U1"))
    return letter_lookup.take(code_points), lengths_to_offsets(
        [len(text) for text in padded]
    )
