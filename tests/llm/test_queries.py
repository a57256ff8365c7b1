"""Tests for the predefined corpus queries against the test datasets."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import test_passage_dedup
from tests.llm.made_up import get_vocabulary_path
from tickloom.llm import queries
from tickloom.llm.tokens import pack_ids


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copy_groups, queries.EXACT_COPY_GROUPS_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["exact_copy_groups", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, small_capture, query, sql):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.read_parquet(f"{small_capture}/{table_name}.parquet").create_view(
            table_name
        )
    assert sorted(map(tuple, query(spark, small_capture).collect())) == sorted(
        connection.sql(sql).fetchall()
    )


def test_token_checksums_match_reference_tokenizer(spark, small_capture):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    texts = column(small_capture, "documents", "text")
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    token_file_rows = queries.token_file_contents(spark, small_capture).collect()
    assert {row.doc_id: (row.n_tokens, row.ids_crc32) for row in token_file_rows} == {
        doc_id: (len(ids) + 1, zlib.crc32(pack_ids([*ids, 1])))
        for doc_id, ids in ids_by_doc.items()
    }
    for chunk in queries.packed_pieces(spark, small_capture).collect():
        assert chunk.ids_crc32 == zlib.crc32(
            pack_ids([*ids_by_doc[chunk.doc_id], 2][chunk.start :][: chunk.length])
        )
    decoded_hashes = {
        row.doc_id: row.decoded_sha256
        for row in queries.byte_token_round_trip(spark, small_capture).collect()
    }
    assert decoded_hashes == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }


def test_repeated_passages_match_reference(spark, small_capture):
    expected = test_passage_dedup.expected_dedup_results(
        column(small_capture, "documents", "text").items(), 50
    )
    assert sorted(
        map(tuple, queries.repeated_passages(spark, small_capture).collect())
    ) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    ]


def test_language_id_accuracy_on_held_out_documents(spark, medium_capture):
    languages = column(medium_capture, "documents", "lang")
    predictions = queries.document_languages(spark, medium_capture).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(languages) and sum(is_correct) > 0.97 * len(
        is_correct
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, medium_capture
):
    docs, labels_df = (
        queries.read_table(spark, medium_capture, name)
        for name in ("documents", "labels")
    )
    chain = queries.train_toxicity(docs, labels_df.where("doc_id % 3 > 0"))
    held_out_rows = chain.score(
        docs.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    ).collect()
    toxic_flagged, clean_flagged = (
        [row.p_toxic >= 0.5 for row in held_out_rows if row.toxic == label]
        for label in (1, 0)
    )
    assert sum(toxic_flagged) >= 0.7 * len(toxic_flagged) and sum(
        clean_flagged
    ) <= 0.02 * len(clean_flagged)
