"""MinHash LSH banding and exact set overlaps for word n-grams (shingles)."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    HASH_MULTIPLIER,
    SpanHasher,
    get_bytes_and_offsets,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
    mix_bits,
)

# N-grams that occur in more than 1 / _DENSE_RATIO of the texts are counted by matrix multiplication, in chunks of at
# most _MATRIX_CELLS cells.
_DENSE_RATIO = 32
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme with ``bands`` hashes per text, each combining ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that reaches ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, texts: pa.Array, n: int) -> np.ndarray:
        """Return the band hashes, with one row per text and one column per band."""
        words, word_counts = _words(texts)
        data, offsets = get_bytes_and_offsets(words)
        padded, starts, ngram_counts = _pad_words(
            SpanHasher(data)(offsets[:-1], offsets[1:]), word_counts, n
        )
        ngram_hashes = padded[starts]
        for position in range(1, n):
            ngram_hashes = ngram_hashes * HASH_MULTIPLIER + padded[starts + position]
        ngram_hashes = mix_bits(ngram_hashes).astype(np.uint32)

        multipliers = (
            mix_bits(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        text_starts = lengths_to_offsets(ngram_counts)[:-1]
        permuted = np.empty_like(ngram_hashes)
        minhashes = [
            np.minimum.reduceat(
                np.multiply(ngram_hashes, multiplier, out=permuted), text_starts
            )
            for multiplier in multipliers
        ]
        band_hashes = np.zeros((self.bands, len(texts)), np.uint64)
        for row in np.reshape(minhashes, (self.rows, self.bands, -1)):
            band_hashes = mix_bits(band_hashes + row)
        return band_hashes.T.view(np.int64)


def ngram_overlap_matrix(texts: pa.Array, n: int) -> np.ndarray:
    """Count the distinct n-grams shared by each pair of texts, with each text's set size on the diagonal.

    Counts are exact because n-grams are compared by their words, not by hashes.
    """
    num_texts = len(texts)
    ngram_ids, text_indices = _distinct_ngrams(texts, n)
    doc_freq = np.bincount(ngram_ids)[ngram_ids]
    overlaps = np.zeros((num_texts, num_texts), np.int32)

    is_frequent = doc_freq > max(1, num_texts // _DENSE_RATIO)
    columns = pd.factorize(ngram_ids[is_frequent])[0]
    rows = text_indices[is_frequent]
    chunk_width = _MATRIX_CELLS // num_texts
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((num_texts, columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)

    ngram_ids = np.append(ngram_ids, -1)
    entries = np.flatnonzero(~is_frequent & (doc_freq > 1))
    distance = 1
    while len(entries := entries[ngram_ids[entries + distance] == ngram_ids[entries]]):
        left = text_indices[entries]
        right = text_indices[entries + distance]
        np.add.at(
            overlaps.reshape(-1),
            np.concatenate([left * num_texts + right, right * num_texts + left]),
            np.int32(1),
        )
        distance += 1

    np.fill_diagonal(overlaps, np.bincount(text_indices))
    return overlaps


def _distinct_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram id, text index) pairs as two arrays, sorted by n-gram id and then text index."""
    words, word_counts = _words(texts)
    padded, starts, ngram_counts = _pad_words(
        words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1,
        word_counts,
        n,
    )
    ngram_ids = padded[starts]
    for position in range(1, n):
        ngram_ids = pd.factorize(
            ngram_ids * (len(words) + 1) + padded[starts + position]
        )[0]
    pairs = np.sort(
        ngram_ids * len(texts) + np.repeat(np.arange(len(texts)), ngram_counts)
    )
    return np.divmod(pairs[find_run_starts(pairs)], len(texts))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased, whitespace-split words and their count per text. A blank text yields one empty word."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    return words.flatten(), words.value_lengths().to_numpy()


def _pad_words(
    words: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad each text to at least ``n`` words; return the words, n-gram start offsets and n-gram count per text."""
    padded_lengths = np.maximum(word_counts, n)
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1], words.dtype)
    padded[expand_ranges(offsets[:-1], word_counts)] = words
    return (
        padded,
        expand_ranges(offsets[:-1], padded_lengths - n + 1),
        padded_lengths - n + 1,
    )
