"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, JACM 2006)."""

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import get_bytes_and_offsets, expand_ranges

WORD_BYTES = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. ``symbols`` must be positive integers."""
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(text.max()) + 1
    radix = max(base, length + 2)
    pairs = text[:-1] * base + text[1:]
    if base * base * radix >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at positions 1 and 2 mod 3. Append a sentinel triple if the last mod-1 triple has no padding.
    mod1_positions = np.arange(1, length + (length % 3 == 1), 3)
    sample = np.concatenate([mod1_positions, np.arange(2, length, 3)])
    triples = pairs[sample] * radix + text[sample + 2]
    order = np.argsort(triples)
    triples = triples[order]
    triple_ranks = np.cumsum(np.concatenate([[True], triples[1:] != triples[:-1]]))
    if triple_ranks[-1] < len(sample):
        triples[order] = triple_ranks
        order = suffix_array(triples)
    rank = np.zeros(length + 3, np.int64)
    sample = sample[order]
    is_mod1 = order < len(mod1_positions)
    rank[sample] = np.arange(1, len(sample) + 1)
    if length % 3 == 1:
        sample, is_mod1 = sample[1:], is_mod1[1:]

    def one_symbol_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] * radix + rank[positions + 1]

    def two_symbol_key(positions: np.ndarray) -> np.ndarray:
        return pairs[positions] * radix + rank[positions + 2]

    # Merge step: a mod-0 suffix and a sample suffix both reach already ranked suffixes after one or two symbols.
    keys = one_symbol_key(np.arange(0, length, 3))
    order = np.argsort(keys)
    mod0_positions = order * 3
    mod0_ranks = np.arange(len(mod0_positions)) + np.searchsorted(
        one_symbol_key(sample[is_mod1]), keys[order]
    )
    mod0_ranks += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(mod0_positions)
    )
    merged = np.full(length, -1)
    merged[mod0_ranks] = mod0_positions
    merged[merged < 0] = sample
    return merged


def window_equivalence_classes(fragments: pa.Array, window_size: int) -> np.ndarray:
    """Return a class id for each ``window_size``-byte window of each fragment, in order. Equal windows share an id.

    Equal windows are adjacent in the suffix array, which is built over the deduplicated fragments.
    """
    dict_encoded = fragments.dictionary_encode()
    data, offsets = get_bytes_and_offsets(dict_encoded.dictionary)
    window_counts = np.diff(offsets) - window_size + 1
    is_window_start = np.zeros(len(data), bool)
    is_window_start[expand_ranges(offsets[:-1], window_counts)] = True
    suffixes = suffix_array(data + np.int64(1))
    suffixes = suffixes[is_window_start[suffixes]]

    words = sliding_word_view(data)
    matches = np.arange(1, len(suffixes))
    for offset in word_offsets(window_size):
        matches = matches[
            words[suffixes[matches] + offset] == words[suffixes[matches - 1] + offset]
        ]
    is_class_start = np.ones(len(suffixes), bool)
    is_class_start[matches] = False
    class_ids = np.empty(len(data), np.int64)
    class_ids[suffixes] = np.cumsum(is_class_start) - 1
    dict_indices = dict_encoded.indices.to_numpy()
    return class_ids[expand_ranges(offsets[dict_indices], window_counts[dict_indices])]


def sliding_word_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the 64-bit word starting at each byte offset."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), "<u8", data, strides=(1,))


def word_offsets(length: int) -> list[int]:
    """Return the offsets of the 64-bit words needed to cover ``length`` bytes."""
    return [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]
