"""Text tokenization. Token ids are stored in binary columns as little-endian unsigned 32-bit integers."""

import string
from collections.abc import Callable, Sequence
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tickloom.llm.arrays import to_binary_array, split_batches
from tickloom.llm.workspace import WorkerResource

ID_TYPE = np.dtype("<u4")

# Maps a non-empty array of non-null texts to an array of packed token ids.
Encoder = Callable[[pa.Array], pa.Array]

_CACHE_BYTES = 2**25
_CHUNK_BYTES = 3 * 2**20
_WORDS_PER_CALL = 200

# A simple word consists of these Latin-1 letters, optionally followed by ASCII punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Covers whitespace, case and punctuation to check that word-by-word encoding matches full-text encoding.
_PROBE_TEXT = f" It's One,  TWO\tand 3 4\r\n- e \u0301x\v\f{_LETTERS}" + " Ab".join(
    string.punctuation
)


def id_count(ids_col: str) -> Column:
    return (F.octet_length(ids_col) / ID_TYPE.itemsize).cast("bigint")


def pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def followed_by(ids: pa.Array, suffix: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(ids, suffix, b"")


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> WorkerResource[Encoder]:
    return WorkerResource(spark, tokenizer_path, text_encoder)


def text_encoder(definition: bytes) -> Encoder:
    """Build an encoder that matches the ``tokenizers`` output for this definition, without adding special tokens.

    If the tokenizer uses an end-of-word suffix, ignores whitespace and case, and splits letters from punctuation, a
    much faster word-by-word path is used: each distinct word is encoded once, and the letters of a simple word are
    passed directly to the underlying model.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_text(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([pack_ids(encoding.ids) for encoding in encodings], pa.binary())

    if not (letter_encoder := _build_letter_encoder(tokenizer)):
        return encode_full_text
    encode_letters = _CachingEncoder(letter_encoder)
    encode_remainder = _CachingEncoder(encode_full_text)

    def encode_by_word(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        suffixes = pc.utf8_ltrim(dict_encoded.dictionary, _LETTERS)
        is_simple = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
        letters = pc.if_else(
            is_simple,
            pc.utf8_lower(pc.ascii_rtrim(dict_encoded.dictionary, string.punctuation)),
            "",
        )
        ids = followed_by(
            encode_letters(letters),
            encode_remainder(pc.if_else(is_simple, suffixes, dict_encoded.dictionary)),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
        )

    def encode_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = [
            encode_by_word(chunk["text"])
            for chunk in split_batches(
                [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES
            )
        ]
        # Arrow's allocator would otherwise retain the memory used by the intermediate arrays.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = pa.array([_PROBE_TEXT, *added_tokens])
    return (
        encode_in_chunks
        if encode_by_word(probe) == encode_full_text(probe)
        else encode_full_text
    )


def _build_letter_encoder(tokenizer: Tokenizer) -> Encoder | None:
    """Build an encoder for letter-only words that uses the tokenizer's model directly.

    Return None if the tokenizer is unsupported, e.g. it has no end-of-word suffix or does not cover ``_LETTERS``.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    if not suffix or tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return None
    splits = (
        tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(char)
        )
        for char in _LETTERS
    )
    char_map = {
        ord(letter): "".join(piece for piece, _ in pieces)
        for letter, pieces in zip(_LETTERS, splits)
    }
    if not all(
        normalized and normalized[-1] + suffix in vocabulary
        for normalized in char_map.values()
    ):
        return None
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    raw_tokenizer = Tokenizer(tokenizer.model)
    raw_tokenizer.pre_tokenizer = WhitespaceSplit()

    def encode(words: pa.Array) -> pa.Array:
        offsets = pa.array(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)], pa.int32()
        )
        lines = pc.binary_join(
            pa.ListArray.from_arrays(offsets, words), " "
        ).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(
                raw_tokenizer.encode(line.translate(char_map)).ids for line in lines
            ),
            ID_TYPE,
        )
        return to_binary_array(ids, np.flatnonzero(np.append(True, is_word_end[ids])))

    return encode


class _CachingEncoder:
    """Encoder wrapper with a size-limited word cache. No eviction is needed, as frequent words are seen early."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def __call__(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        cache_hits = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[cache_hits.drop_null()] = np.flatnonzero(cache_hits.is_valid())
        uncached_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        if self._words.nbytes + ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices[dict_encoded.indices])
