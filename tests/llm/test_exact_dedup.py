import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import create_documents_df, make_edge_case_rows, generate_text
from tickloom.llm import exact_dedup
from tickloom.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copies,
    find_representatives,
)

ROWS = [
    *((doc_id, generate_text(doc_id % 40, 12)) for doc_id in range(90)),
    *((doc_id, "one very COMMON text") for doc_id in range(100, 160)),
    (-5, "One very common TEXT"),
    (200, "École"),
    (201, "école"),
    (202, "éCOLE"),
    *make_edge_case_rows(),
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(("table_bytes", "recurses"), [(2**25, False), (1200, True)])
def test_duplicate_groups_match_reference(spark, monkeypatch, table_bytes, recurses):
    recursion_levels = []
    original_resolve = exact_dedup._resolve
    monkeypatch.setattr(
        exact_dedup,
        "_resolve",
        lambda *args: recursion_levels.append(args[2]) or original_resolve(*args),
    )
    groups_df = exact_copies(
        create_documents_df(spark, ROWS), table_bytes=table_bytes
    ).drop("digest")
    assert sorted(map(tuple, groups_df.collect())) == expected_duplicate_groups(ROWS)
    assert (max(recursion_levels) > 0) == recurses


def test_hash_collisions_are_resolved_by_content():
    contents = ["a", "b", "a", "", "ab", "b", ""]
    representatives = find_representatives(
        pa.array(contents), np.full(len(contents), -7)
    )
    assert [contents[index] for index in representatives] == contents
    assert len(set(representatives)) == 4


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    docs = create_documents_df(spark, ROWS)
    deduplicated_rows = drop_exact_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {keep_id for _, keep_id, *_ in expected_duplicate_groups(ROWS)}
    )
    assert set(deduplicated_rows) <= set(docs.collect())


def test_empty_input_returns_no_rows(spark):
    assert exact_copies(create_documents_df(spark, [])).isEmpty()


def test_detects_duplicates_across_arrow_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxBytesPerBatch", 1000)
    docs = create_documents_df(spark, [(doc_id, "long " * 2000) for doc_id in range(7)])
    groups_df = exact_copies(docs, table_bytes=4000).select(
        "doc_id", "keep_id", "group_size"
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        (doc_id, 6, 7) for doc_id in range(7)
    ]
