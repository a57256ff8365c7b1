"""Executor-side steps of passage deduplication, each processing one block, bucket or shard.

Small records are shuffled in batches: one binary row holds all the records a task sends to the same ``target``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
    mix_bits,
)
from tickloom.llm.suffix_array import (
    WORD_BYTES,
    window_equivalence_classes,
    word_offsets,
    sliding_word_view,
)

# Number of windows hashed and fragments copied per chunk, sized to keep the arrays in the CPU cache.
_CHUNK_SIZE = 2**15
_COPIED_FRAGMENTS = 2**10

# Positions are byte offsets into a block's concatenated texts. Unless ``like`` is _CONFIRMED_MATCH, a match is
# conditional: it applies only if the window at position ``like`` is also matched.
_ANCHOR_DTYPE = np.dtype([("anchor", "<u8"), ("weight", "<u4")])
_FRAGMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("windows", "<u2")])
_MATCH_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i4"), ("like", "<i4")])
_CONFIRMED_MATCH = -1


@dataclass(frozen=True)
class PassageSteps:
    """Deduplication steps for windows of ``window`` bytes.

    An anchor is hot if its weight exceeds ``crowd``. A short fragment has a weight of 1.
    """

    window: int
    crowd: int

    def __post_init__(self) -> None:
        if self.window < WORD_BYTES:
            raise ValueError(f"a window has at least {WORD_BYTES} bytes")

    def count_anchors(self, texts: pa.Table, num_buckets: int) -> pa.Table:
        """Return a block's distinct anchors and their local weights, batched by bucket."""
        block = _Block(texts)
        _, window_counts, anchors = block.fragments(self.window)
        anchors, weights = np.unique(
            np.repeat(anchors, window_counts // self.window + 1), return_counts=True
        )
        batches = _pack_shuffle_batches(
            _assign_hash_partitions(anchors, num_buckets),
            _build_records(_ANCHOR_DTYPE, anchors, weights),
        )
        return batches.append_column("block", pa.repeat(block.number, len(batches)))

    def add_up_anchors(self, anchor_batches: pa.Table) -> pa.Table:
        """Return repeated anchors with their corpus-wide weights (capped at ``crowd + 1``), batched by block."""
        records, batch_sizes = _unpack_shuffle_batches(anchor_batches, _ANCHOR_DTYPE)
        anchor_ids = np.unique(records["anchor"], return_inverse=True)[1]
        totals = np.minimum(np.bincount(anchor_ids, records["weight"]), self.crowd + 1)[
            anchor_ids
        ]
        block_ids = np.repeat(anchor_batches["block"].to_numpy(), batch_sizes)
        is_shared = totals > 1
        shared_batches = _pack_shuffle_batches(
            block_ids[is_shared],
            _build_records(
                _ANCHOR_DTYPE, records["anchor"][is_shared], totals[is_shared]
            ),
        )
        weights = np.add.reduceat(
            records["weight"][is_shared],
            find_run_starts(block_ids[is_shared]),
            dtype=np.int64,
        )
        return shared_batches.append_column("weight", pa.array(weights))

    def send_fragments(
        self, texts: pa.Table, anchor_batches: pa.Table, num_shards: int
    ) -> pa.Table:
        """Return a block's fragments that have repeated anchors, batched by shard."""
        block = _Block(texts)
        shared_anchors = _unpack_shuffle_batches(anchor_batches, _ANCHOR_DTYPE)[0]
        starts, window_counts, anchors = block.fragments(self.window)
        anchor_indices = (
            pc.index_in(anchors, pa.array(shared_anchors["anchor"].copy()))
            .fill_null(-1)
            .to_numpy()
        )
        weights = np.append(shared_anchors["weight"], 1)[anchor_indices]
        is_hot = weights > self.crowd
        distinct_starts, local_matches = self._thin_out(
            block, starts[is_hot], window_counts[is_hot]
        )
        is_regular = (weights > 1) & ~is_hot
        starts = np.concatenate([starts[is_regular], distinct_starts])
        window_counts = np.concatenate(
            [window_counts[is_regular], np.ones_like(distinct_starts)]
        )
        shard_keys = np.concatenate(
            [anchors[is_regular], block.hashes(distinct_starts, self.window)]
        )

        order = np.argsort(shard_keys)
        starts = starts[order]
        window_counts = window_counts[order]
        targets = _assign_hash_partitions(shard_keys[order], num_shards)
        batches = _pack_shuffle_batches(
            targets,
            _build_records(
                _FRAGMENT_DTYPE, block.doc_ids(starts), starts, window_counts
            ),
        )
        data, offsets = block.copy(starts, window_counts + self.window - 1)
        # Attach the local matches to the first batch; its shard forwards them unchanged.
        match_offsets = np.minimum(np.arange(len(batches) + 1), 1) * len(local_matches)
        batches = batches.append_column(
            "text",
            to_binary_array(data, offsets[np.append(find_run_starts(targets), -1)]),
        )
        batches = batches.append_column(
            "hits", to_binary_array(local_matches, match_offsets)
        )
        return batches.append_column("block", pa.repeat(block.number, len(batches)))

    def _thin_out(
        self, block: "_Block", starts: np.ndarray, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the fragments' windows locally, returning each one's first position and matches for repeats."""
        class_ids = window_equivalence_classes(
            to_binary_array(*block.copy(starts, window_counts + self.window - 1)),
            self.window,
        )
        positions = expand_ranges(starts, window_counts)
        first_positions = _min_per_group(class_ids, positions)
        is_confirmed = block.doc_ids(first_positions) < np.repeat(
            block.doc_ids(starts), window_counts
        )
        is_conditional = ~is_confirmed & (positions != first_positions)
        matches = np.concatenate(
            [
                _merge_consecutive_matches(positions[is_confirmed])[1],
                _build_records(
                    _MATCH_DTYPE,
                    positions[is_conditional],
                    1,
                    first_positions[is_conditional],
                ),
            ]
        )
        return positions[positions == first_positions], matches

    def search_shard(self, fragment_batches: pa.Table) -> pa.Table:
        """Return the runs of windows that also occur in a document with a smaller id, batched by block."""
        fragments, batch_sizes = _unpack_shuffle_batches(
            fragment_batches, _FRAGMENT_DTYPE
        )
        window_counts = fragments["windows"].astype(np.int64)
        texts = to_binary_array(
            get_bytes_and_offsets(fragment_batches["text"])[0],
            lengths_to_offsets(window_counts + self.window - 1),
        )
        doc_ids = np.repeat(fragments["doc_id"], window_counts)
        is_duplicate = (
            _min_per_group(window_equivalence_classes(texts, self.window), doc_ids)
            < doc_ids
        )
        starts = (
            np.repeat(fragment_batches["block"].to_numpy(), batch_sizes) << 32
        ) + fragments["start"]
        forwarded_matches = fragment_batches.filter(
            np.diff(get_bytes_and_offsets(fragment_batches["hits"])[1]) > 0
        ).select(["block", "hits"])
        shard_matches = _pack_shuffle_batches(
            *_merge_consecutive_matches(
                expand_ranges(starts, window_counts)[is_duplicate]
            )
        )
        return pa.concat_tables(
            [
                shard_matches,
                forwarded_matches.rename_columns(shard_matches.column_names),
            ]
        )

    def cut_block(
        self, texts: pa.Table, match_batches: pa.Table, whole_characters: bool
    ) -> pa.Table:
        """Return the maximal matched spans and the remaining bytes for each text in a block."""
        block = _Block(texts)
        matches = _unpack_shuffle_batches(match_batches, _MATCH_DTYPE)[0]
        confirmed = matches[matches["like"] == _CONFIRMED_MATCH]
        conditional = matches[matches["like"] != _CONFIRMED_MATCH]
        is_matched = _spans_to_mask(
            *_merge_spans(
                confirmed["start"], confirmed["start"] + confirmed["windows"], block
            ),
            len(block.data),
        )
        matches = np.concatenate(
            [confirmed, conditional[is_matched[conditional["like"]]]]
        )
        starts = matches["start"].copy()
        ends = matches["start"] + matches["windows"] + (self.window - 1)
        if whole_characters:
            is_continuation_byte = np.append((block.data & 0xC0) == 0x80, False)
            for _ in range(3):
                starts -= is_continuation_byte[starts]
                ends += is_continuation_byte[ends]
        starts, ends = _merge_spans(starts, ends, block)

        span_offsets = np.searchsorted(starts, block.offsets)
        doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        remaining_bytes = block.data[~_spans_to_mask(starts, ends, len(block.data))]
        return pa.table(
            {
                "others": block.rows["others"],
                "doc_id": block.rows["doc_id"],
                "n_bytes": np.diff(block.offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    remaining_bytes,
                    block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


class _Block:
    """A block's concatenated texts, sorted so that byte positions are the same in every step."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0]
        self.data, self.offsets = get_bytes_and_offsets(self.rows["text"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()[self.row_at(positions)]

    def copy(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        chunks = (
            slice(chunk_start, chunk_start + _COPIED_FRAGMENTS)
            for chunk_start in range(0, len(starts) + 1, _COPIED_FRAGMENTS)
        )
        return np.concatenate(
            [
                self.data[expand_ranges(starts[chunk], lengths[chunk])]
                for chunk in chunks
            ]
        ), lengths_to_offsets(lengths)

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in word_offsets(length):
            hashes = mix_bits(hashes + sliding_word_view(self.data)[starts + offset])
        return hashes

    def fragments(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, window count and anchor of each run of windows that share an anchor."""
        doc_starts = self.offsets[:-1]
        num_windows = max(len(self.data) - window + 1, 0)
        is_valid_start = _spans_to_mask(
            doc_starts,
            np.maximum(self.offsets[1:] - window + 1, doc_starts),
            len(self.data),
        )
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for chunk_start in range(0, num_windows, _CHUNK_SIZE):
            chunk_anchors = _compute_anchors(
                self.data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], window
            )
            chunk_anchors *= is_valid_start[
                chunk_start : chunk_start + len(chunk_anchors)
            ]
            run_starts = find_run_starts(chunk_anchors)
            starts.append(run_starts + chunk_start)
            anchors.append(chunk_anchors[run_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        has_anchor = anchors != 0
        return (
            starts[has_anchor],
            np.diff(starts, append=num_windows)[has_anchor],
            mix_bits(anchors[has_anchor]),
        )


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor: the minimum hash of its half-length substrings. Anchors are never 0."""
    substring_length = max(WORD_BYTES, window // 2 - 1)
    words = sliding_word_view(data) * HASH_MULTIPLIER
    words ^= words >> np.uint64(29)
    hashes = np.zeros(len(data) - substring_length + 1, np.uint64)
    for offset in word_offsets(substring_length):
        hashes += words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    num_covered = 1
    while step := min(num_covered, window - substring_length + 1 - num_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered += step
    return hashes | np.uint64(1)


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    group_mins = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def _merge_consecutive_matches(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block id (the upper 32 bits) and one confirmed match for each run of consecutive positions."""
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    block_ids, starts = np.divmod(positions[run_starts], 2**32)
    return block_ids, _build_records(
        _MATCH_DTYPE,
        starts,
        np.diff(run_starts, append=len(positions)),
        _CONFIRMED_MATCH,
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, block: _Block
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return them sorted."""
    starts = np.sort(starts).astype(np.int64)
    ends = np.sort(ends).astype(np.int64)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (np.diff(block.row_at(starts)) > 0)
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, disjoint spans to a boolean mask of length ``size``."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _assign_hash_partitions(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each hash to one of ``num_partitions`` equal-width hash ranges."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_partitions) >> shift).astype(np.int64)


def _build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _pack_shuffle_batches(targets: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialize each run of records with the same target into one row."""
    run_starts = find_run_starts(targets)
    return pa.table(
        {
            "target": targets[run_starts],
            "records": to_binary_array(records, np.append(run_starts, len(targets))),
        }
    )


def _unpack_shuffle_batches(
    batches: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deserialized records of all batches and the record count per batch."""
    data, offsets = get_bytes_and_offsets(batches["records"])
    return data.view(dtype), np.diff(offsets) // dtype.itemsize
