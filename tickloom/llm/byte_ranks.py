"""A byte-level BPE vocabulary and rank-based merging of pre-tokenized text pieces.

A piece that is in the vocabulary maps directly to its token. Any other starts as single bytes, and the adjacent pair
that forms the lowest-ranked token is merged, leftmost first on ties, until no pair forms a token.
"""

import base64
import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import to_binary_array, get_bytes_and_offsets
from tickloom.llm.tokens import ID_TYPE, pack_ids

# Pieces up to this many bytes use the vectorized merge, whose cost is quadratic in piece length.
_SHORT_PIECE_BYTES = 32
_NO_TOKEN = 2**31 - 1


class ByteRanks:
    """A vocabulary parsed from a ``.tiktoken`` file, where each line has a Base64-encoded token and its rank."""

    def __init__(self, content: bytes):
        lines = map(bytes.split, content.strip().splitlines())
        self.ranks = ranks = {
            base64.b64decode(token): int(rank) for token, rank in lines
        }
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = {
            ranks[token[:split]] * len(self._tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pair_ranks = np.array([*pairs.values(), _NO_TOKEN])

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Encode texts, given as lists of pieces, into token ids. Each distinct piece is encoded only once."""
        pieces = texts.flatten().cast(pa.binary()).dictionary_encode()
        data, offsets = get_bytes_and_offsets(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return to_binary_array(data, offsets[texts.offsets.to_numpy()])

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Return the concatenated token bytes for each row of ids."""
        ids, row_offsets = get_bytes_and_offsets(encoded)
        data, offsets = get_bytes_and_offsets(self._tokens.take(ids.view(ID_TYPE)))
        return to_binary_array(data, offsets[row_offsets // ID_TYPE.itemsize])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. Short pieces are merged in one matrix, each added once its width drops to their length."""
        data, offsets = get_bytes_and_offsets(pieces)
        vocab_matches = pc.index_in(self._tokens, pieces)
        piece_indices = [vocab_matches.drop_null().to_numpy()]
        lengths = np.diff(offsets)
        encoded = [
            _id_rows_to_binary(np.flatnonzero(vocab_matches.is_valid())[:, None])
        ]
        lengths[piece_indices[0]] = 0
        piece_indices.append(np.flatnonzero(lengths > _SHORT_PIECE_BYTES))
        encoded.append(
            pa.array(
                map(self._merge_long, pieces.take(piece_indices[-1]).to_pylist()),
                pa.binary(),
            )
        )

        active_indices = np.empty(0, np.int64)
        ids = np.empty((0, _SHORT_PIECE_BYTES), np.int64)
        for length in range(_SHORT_PIECE_BYTES, 1, -1):
            new_indices = np.flatnonzero(lengths == length)
            active_indices = np.concatenate([active_indices, new_indices])
            ids = np.concatenate(
                [
                    ids,
                    self._byte_ids[
                        data[offsets[new_indices, None] + np.arange(length)]
                    ],
                ]
            )
            pairs = ids[:, :-1] * len(self._tokens) + ids[:, 1:]
            pair_ranks = self._pair_ranks[
                self._pairs.get_indexer(pairs.ravel())
            ].reshape(pairs.shape)
            rows = np.arange(len(ids))
            merge_positions = pair_ranks.argmin(axis=1)
            done = pair_ranks[rows, merge_positions] == _NO_TOKEN
            piece_indices.append(active_indices[done])
            encoded.append(_id_rows_to_binary(ids[done]))
            ids = np.where(
                np.arange(length - 1) < merge_positions[:, None],
                ids[:, :-1],
                ids[:, 1:],
            )
            ids[rows, merge_positions] = pair_ranks[rows, merge_positions]
            active_indices = active_indices[~done]
            ids = ids[~done]
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(piece_indices)))

    def _merge_long(self, piece: bytes) -> bytes:
        get_rank, size = self.ranks.get, len(piece)
        # Tokens form a doubly linked list indexed by start position. Positions inside a token have a next_pos of -1.
        next_pos = [*range(1, size + 2)]
        prev_pos = [*range(-1, size)]
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
            if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_pos[end]])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, next_pos[end]))
        return pack_ids(
            [
                self.ranks[piece[start:end]]
                for start, end in enumerate(next_pos[:size])
                if end > 0
            ]
        )


def _id_rows_to_binary(ids: np.ndarray) -> pa.Array:
    return to_binary_array(
        ids.astype(ID_TYPE).ravel(), np.arange(len(ids) + 1) * ids.shape[1]
    )
