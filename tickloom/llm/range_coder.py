"""An adaptive context-mixing range coder for blocks of token ids.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes advance one id per step
using a shared model, so a step takes only a few vectorized operations. The model is reset for each block, so blocks can
be decoded independently. Only integer arithmetic is used, so decoding is deterministic across platforms.

An encoded block consists of a header (id count, distinct id count, table size in bytes, CRC-32 of the ids), a
zlib-compressed table (the delta-encoded distinct ids, then each lane's word count) and the lanes' 32-bit words.
"""

import struct
import zlib

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets, expand_ranges
from tickloom.llm.tokens import ID_TYPE

_HEADER = "<QIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SYMBOLS_PER_LANE = 512
_MAX_SYMBOLS = 2**20
_WEIGHT_BITS = 7
_PAIR_SLOT_BITS = 18
_PAIR_MULTIPLIER = 40503
_CONFIDENCE_LEVELS = 4
_NUM_STATES = 2 * _CONFIDENCE_LEVELS**2

_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(2**32 - 1)
_FULL_RANGE = np.uint64(2**64 - 1)


class CorruptBlock(ValueError):
    """Raised when stored ids do not match their checksum."""


class _SuccessorPredictor:
    """Tracks the predicted next symbol and its confidence per context. A miss at zero confidence replaces it."""

    def __init__(self, num_contexts: int):
        self._entries = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._found = contexts, self._entries.take(contexts)
        self.symbol, self.confidence = (self._found // _CONFIDENCE_LEVELS).astype(
            np.int64
        ), self._found & (_CONFIDENCE_LEVELS - 1)

    def learn(self, symbols: np.ndarray, is_hit: np.ndarray) -> None:
        updated = (
            self._found
            + (is_hit & (self.confidence < _CONFIDENCE_LEVELS - 1))
            - ~is_hit
        )
        should_replace = ~is_hit & (self.confidence == 0)
        updated += should_replace * (
            symbols.astype(np.int32) * _CONFIDENCE_LEVELS - updated
        )
        self._entries[self._contexts] = updated


class _ContextMixingModel:
    """A linear mixture of three models: symbol frequencies, and order-1 and order-2 successor predictors.

    Mixing weights are selected by the predictors' confidence and agreement, and track each model's hit rate in that
    state. Frequencies and weights are refreshed at increasing intervals.
    """

    def __init__(self, symbols: int, num_lanes: int):
        self._frequency_bits = max(14, symbols.bit_length() + 4)
        self.bits = np.uint64(self._frequency_bits + _WEIGHT_BITS)
        self._first = _SuccessorPredictor(symbols)
        self._second = _SuccessorPredictor(1 << _PAIR_SLOT_BITS)
        self._last = self._pair = np.zeros(num_lanes, np.int64)
        self._counts = np.ones(symbols, np.int64)
        self._outcomes = np.ones(_NUM_STATES * 3, np.int64)
        self._unseen, self._steps = [], 0
        self._refresh()

    def _refresh(self) -> None:
        for symbols, outcomes in self._unseen:
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(outcomes, minlength=len(self._outcomes))
        self._unseen, self._symbol_at = [], None
        self._sizes = _shares(self._counts, 1 << self._frequency_bits)
        self._starts = lengths_to_offsets(self._sizes)
        weights = _shares(self._outcomes.reshape(_NUM_STATES, 3), 1 << _WEIGHT_BITS).T
        self._weights = (
            weights[0].copy(),
            weights[1] << self._frequency_bits,
            weights[2] << self._frequency_bits,
        )

    def predict(self) -> None:
        order1, order2 = self._first, self._second
        order1.predict(self._last)
        order2.predict(self._pair)
        state = (order1.confidence * _CONFIDENCE_LEVELS + order2.confidence) * 2 + (
            order1.symbol == order2.symbol
        )
        self._state = state.astype(np.int64)
        self._mix = [weights.take(self._state) for weights in self._weights]

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``.

        Each predictor's probability mass is placed at the start of its predicted symbol's interval.
        """
        scale, order1_mass, order2_mass = self._mix
        order1_symbol = self._first.symbol
        order2_symbol = self._second.symbol
        order1_offset = (
            points
            - scale * self._starts.take(order1_symbol)
            - order2_mass * (order1_symbol > order2_symbol)
        )
        order2_offset = (
            points
            - scale * self._starts.take(order2_symbol)
            - order1_mass * (order2_symbol >= order1_symbol)
        )
        preceding_mass = np.minimum(
            np.maximum(order1_offset, 0), order1_mass
        ) + np.minimum(np.maximum(order2_offset, 0), order2_mass)
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        return self._symbol_at.take(
            (points - preceding_mass) // scale, mode="clip"
        ).astype(np.int64)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start and size under the last prediction, and update the model."""
        scale, order1_mass, order2_mass = self._mix
        order1_symbol = self._first.symbol
        order2_symbol = self._second.symbol
        order1_hit = symbols == order1_symbol
        order2_hit = symbols == order2_symbol
        starts = (
            scale * self._starts.take(symbols)
            + order1_mass * (symbols > order1_symbol)
            + order2_mass * (symbols > order2_symbol)
        )
        sizes = (
            scale * self._sizes.take(symbols)
            + order1_mass * order1_hit
            + order2_mass * order2_hit
        )

        self._first.learn(symbols, order1_hit)
        self._second.learn(symbols, order2_hit)
        self._pair = (self._last * _PAIR_MULTIPLIER + symbols) & (
            (1 << _PAIR_SLOT_BITS) - 1
        )
        self._last = symbols
        self._unseen.append(
            (symbols, self._state * 3 + (order1_hit | order2_hit) + order2_hit)
        )
        self._steps += 1
        if 3 * len(self._unseen) > self._steps:
            self._refresh()
        return starts.view(np.uint64), sizes.view(np.uint64)


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Normalize counts along the last axis to positive integers that sum to at most ``total``."""
    return 1 + counts * (total - counts.shape[-1]) // counts.sum(axis=-1, keepdims=True)


def _lane_layout(count: int) -> tuple[int, int]:
    num_lanes = count // _SYMBOLS_PER_LANE + 1
    return num_lanes, -(-count // num_lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Encode an id array of any length, including empty, with at most 2^20 distinct values."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    is_present = np.bincount(ids, minlength=1) > 0
    is_present[0] = True
    alphabet = np.flatnonzero(is_present)
    if len(alphabet) > _MAX_SYMBOLS:
        raise ValueError(
            f"a block may hold {_MAX_SYMBOLS} distinct ids, not {len(alphabet)}"
        )
    num_lanes, num_steps = _lane_layout(len(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    words, word_counts = _encode_lanes(
        symbols.reshape(num_lanes, num_steps).T,
        _ContextMixingModel(len(alphabet), num_lanes),
    )
    table = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), word_counts]).astype(ID_TYPE)
    )
    return (
        struct.pack(_HEADER, len(ids), len(alphabet), len(table), zlib.crc32(ids))
        + table
        + words.tobytes()
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlock`` on a checksum mismatch."""
    num_ids, alphabet_size, table_size, checksum = struct.unpack_from(_HEADER, block)
    table = np.frombuffer(
        zlib.decompress(block[_HEADER_BYTES : _HEADER_BYTES + table_size]), ID_TYPE
    )
    words = np.frombuffer(block, ID_TYPE, offset=_HEADER_BYTES + table_size)
    num_lanes, num_steps = _lane_layout(num_ids)
    symbols = _decode_lanes(
        words,
        table[alphabet_size:],
        num_steps,
        _ContextMixingModel(alphabet_size, num_lanes),
    )
    ids = np.cumsum(table[:alphabet_size], dtype=ID_TYPE).take(
        symbols.T.ravel()[:num_ids]
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptBlock("the decoded ids do not match their checksum")
    return ids


def _encode_lanes(
    symbols: np.ndarray, model: _ContextMixingModel
) -> tuple[np.ndarray, np.ndarray]:
    num_steps, num_lanes = symbols.shape
    low, width, carry = (
        np.zeros(num_lanes, np.uint64),
        np.full(num_lanes, _FULL_RANGE),
        np.zeros(num_lanes, bool),
    )
    # A word's 33rd bit holds a carry into the previous word. Carries are propagated at the end.
    words, word_counts = np.empty((num_steps + 1) * num_lanes, np.uint64), np.zeros(
        num_lanes, np.int64
    )

    def emit_words(lane_ids: np.ndarray) -> None:
        words[word_counts[lane_ids] * num_lanes + lane_ids] = (
            low[lane_ids] >> _WORD_BITS
        ) | (carry[lane_ids].astype(np.uint64) << _WORD_BITS)
        word_counts[lane_ids] += 1
        low[lane_ids] <<= _WORD_BITS
        width[lane_ids] <<= _WORD_BITS
        carry[lane_ids] = False

    for step_symbols in symbols:
        model.predict()
        starts, sizes = model.advance(step_symbols.astype(np.int64))
        width >>= model.bits
        increment = width * starts
        low += increment
        carry |= low < increment
        width *= sizes
        emit_words(np.flatnonzero(width <= _WORD_MASK))
    low += _WORD_MASK
    carry |= low < _WORD_MASK
    emit_words(np.arange(num_lanes))

    words = words[
        expand_ranges(np.zeros(num_lanes, np.int64), word_counts) * num_lanes
        + np.repeat(np.arange(num_lanes), word_counts)
    ]
    while len(carry_indices := np.flatnonzero(words > _WORD_MASK)):
        words[carry_indices] &= _WORD_MASK
        words[carry_indices - 1] += np.uint64(1)
    return words.astype(ID_TYPE), word_counts


def _decode_lanes(
    words: np.ndarray,
    word_counts: np.ndarray,
    num_steps: int,
    model: _ContextMixingModel,
) -> np.ndarray:
    num_lanes = len(word_counts)
    lane_offsets = lengths_to_offsets(word_counts)
    # Restore each lane's trailing zero word, which is not stored.
    words = np.insert(words, lane_offsets[1:], 0).astype(np.uint64)
    cursor = lane_offsets[:-1] + np.arange(num_lanes) + 1
    code = (words[cursor - 1] << _WORD_BITS) | words[cursor]
    width = np.full(num_lanes, _FULL_RANGE)
    symbols = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        model.predict()
        width >>= model.bits
        symbols[step] = step_symbols = model.find((code // width).view(np.int64))
        starts, sizes = model.advance(step_symbols)
        code -= width * starts
        width *= sizes
        refill_lanes = np.flatnonzero(width <= _WORD_MASK)
        cursor[refill_lanes] += 1
        code[refill_lanes] = (code[refill_lanes] << _WORD_BITS) | words.take(
            cursor[refill_lanes], mode="clip"
        )
        width[refill_lanes] <<= _WORD_BITS
    return symbols
