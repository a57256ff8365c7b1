import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken

from tests.llm.made_up import (
    create_documents_df,
    id_list,
    make_edge_case_rows,
    get_vocabulary_path,
)
from tickloom.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts
from tickloom.llm.byte_ranks import ByteRanks
from tickloom.llm.tokens import pack_ids

RANKS_PATH = get_vocabulary_path("byte_bpe_50k.tiktoken")
EDGE_CASE_FRAGMENTS = [
    "'",
    "'ll",
    "'s",
    "re",
    " ",
    "   ",
    "\n",
    "a" * 45,
    "9" * 30,
    "!?",
    "é",
    "語",
    "😀",
    " " * 40,
    "\x1f",
    "the",
]


@pytest.mark.parametrize(
    ("name", "chunking"),
    [
        ("byte_bpe_50k.tiktoken", {}),
        ("byte_bpe_50k.tiktoken", {"chunk_chars": 23, "overlap": 16}),
        ("byte_bpe_multi_50k.tiktoken", {"chunk_chars": 100, "overlap": 0}),
    ],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, chunking):
    rows = [
        (doc_id, "".join(random.Random(doc_id).choices(EDGE_CASE_FRAGMENTS, k=doc_id)))
        for doc_id in range(60)
    ]
    rows += [
        *make_edge_case_rows(),
        (60, "ab" * 20_000),
        (60, "another text under the same id " * 3),
    ]
    ranks = ByteRanks(Path(get_vocabulary_path(name)).read_bytes()).ranks
    reference_encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    actual = decode_ids(
        encode_texts(
            create_documents_df(spark, rows), get_vocabulary_path(name), **chunking
        ),
        get_vocabulary_path(name),
    ).collect()
    assert Counter(
        (row.doc_id, bytes(row.decoded), *id_list(row.ids)) for row in actual
    ) == Counter(
        (doc_id, (text or "").encode(), *reference_encoding.encode_ordinary(text or ""))
        for doc_id, text in rows
    )


def test_decode_returns_raw_bytes(spark):
    partial_utf8_id = ByteRanks(Path(RANKS_PATH).read_bytes()).ranks[b"\xc3"]
    encoded_df = spark.createDataFrame(
        [(pack_ids([partial_utf8_id]), 1), (None, 2)], "ids binary, decoded int"
    )
    assert [row.decoded for row in decode_ids(encoded_df, RANKS_PATH).collect()] == [
        b"\xc3",
        b"",
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode_ids(
        encode_texts(create_documents_df(spark, []), RANKS_PATH), RANKS_PATH
    ).isEmpty()
