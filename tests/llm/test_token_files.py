from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.made_up import (
    create_documents_df,
    id_list,
    make_edge_case_rows,
    generate_text,
    get_vocabulary_path,
)
from tickloom.llm.range_coder import CorruptBlock, decode_block, encode_block
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokens import text_encoder

TOKENIZER_PATH = get_vocabulary_path("word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_text_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encode = text_encoder(Path(get_vocabulary_path(name)).read_bytes())
    fragments = st.text(max_size=3) | st.sampled_from(
        [*" \n\x1c\xa0'.,<ÉßÿΣ\u0301", "s", "ll", "The", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None, max_examples=500)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=3))
    def assert_matches_reference(texts):
        actual = encode(pa.array(["sliced off", *texts])[1:]).to_pylist()
        assert [*map(id_list, actual)] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("count", [0, 1, 2, 511, 512, 513, 70_001])
@pytest.mark.parametrize("distinct", [1, 3, 60_000])
def test_block_encoding_round_trips(count, distinct):
    ids = np.random.default_rng(count).zipf(1.2, count) % distinct
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 16, (2, 30_000))

    def bits_per_row(*columns):
        return 8 * len(encode_block(np.column_stack(columns).ravel())) / len(first)

    assert bits_per_row(first * 1000) < 4.5
    assert bits_per_row(first, 16 + first) < bits_per_row(first, 16 + second) - 3
    assert (
        bits_per_row(first, 16 + second, 32 + (first ^ second))
        < bits_per_row(first, 16 + second, 32 + rng.permutation(first)) - 3
    )


def test_decode_raises_on_corrupt_block():
    # Flip one bit to corrupt the block.
    block = bytearray(encode_block(np.arange(3000) % 700))
    block[-40] ^= 1
    with pytest.raises(CorruptBlock):
        decode_block(bytes(block))


def test_token_files_contain_all_documents_in_id_order(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id * 37 % 101 - 9, generate_text(doc_id, doc_id))
            for doc_id in range(101)
        ),
    ]
    write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        TOKENIZER_PATH,
        end_id=1,
        block_tokens=5000,
    )

    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    doc_ids, texts = zip(
        *sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    actual = [
        (row.doc_id, row.start, id_list(row.ids))
        for row in read_token_files(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual) == list(
        zip(doc_ids, accumulate(map(len, token_ids), initial=0), token_ids)
    )

    # Truncate a shard to check that the reader detects the corruption.
    shard_path = tmp_path / "shard-000001.tok"
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptBlock"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
