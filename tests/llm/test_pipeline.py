import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    id_list,
    make_edge_case_rows,
    generate_text,
    get_vocabulary_path,
    apply_random_edits,
)

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def write_tables(data_dir, rows, labels):
    docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.nulls(len(docs), pa.string()))
    pq.write_table(docs, data_dir / "documents.parquet")
    label_records = [dict(zip(LABELS_SCHEMA.names, row)) for row in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    # "zorblax" is a synthetic insult used for this test.
    clean_texts = {doc_id: generate_text(doc_id + 10, 80) for doc_id in range(60)}
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 40)} zorblax" for doc_id in range(100, 116)
    }
    duplicates = {
        200: clean_texts[1].replace("k", "K"),
        201: apply_random_edits(clean_texts[2], 0, 1),
        202: f"Before:{clean_texts[3][:200]}:after",
    }
    labels = [
        (doc_id, None, int(doc_id in toxic_texts))
        for doc_id in [*clean_texts, *toxic_texts][:-1]
    ]
    data_dir = write_tables(
        tmp_path,
        [*(clean_texts | toxic_texts | duplicates).items(), *make_edge_case_rows()],
        [*labels, (None, 1, None)],
    )

    expected_texts = (
        clean_texts
        | dict(make_edge_case_rows())
        | {200: duplicates[200], 202: "Before::after"}
    )
    # The null text is an exact duplicate of the empty text, and the whitespace-only text is a near-duplicate.
    for dropped_id in (1, None, 1000, 1002):
        del expected_texts[dropped_id]
    actual = {}
    for chunk in sorted(corpus_pipeline.run_pipeline(spark, data_dir).collect()):
        actual.setdefault(chunk.doc_id, []).extend(id_list(chunk.ids))
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    assert actual == {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in expected_texts.items()
    }


def test_stages_handle_empty_input_and_filters_preserve_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path, [], [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered_dfs, packed_df = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.PIPELINE_STAGES
    )
    assert (
        all(df.dtypes == docs.dtypes and df.isEmpty() for df in filtered_dfs)
        and packed_df.isEmpty()
    )
