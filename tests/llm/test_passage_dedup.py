import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    apply_random_edits,
)
from tickloom.llm.passage_dedup import (
    ShardingConfig,
    find_repeated_passages,
    remove_repeated_passages,
)
from tickloom.llm.suffix_array import suffix_array

DIGITS = "".join(map(str, range(100, 200)))
ROWS = [
    *(
        (
            doc_id,
            f"{generate_text(doc_id, 15)} {generate_text(77, 30)} {generate_text(-doc_id - 9, 9)}",
        )
        for doc_id in range(40)
    ),
    *(
        (doc_id, apply_random_edits(generate_text(78, 120), doc_id, doc_id % 5))
        for doc_id in range(50, 65)
    ),
    (70, DIGITS),
    (71, f"<{DIGITS[:49]}>{DIGITS[100:150]}<"),
    (72, DIGITS[200:250] + DIGITS[:50]),
    (73, "split over two documents, this passage "),
    (74, "must not be found in the next one"),
    (75, "split over two documents, this passage must not be found in the next one"),
    (-80, "a" * 70),
    (81, "a" * 70_000),
    (82, "ab" * 500),
    (83, f"{generate_text(83, 30)} {generate_text(83, 30)}"),
    (2000, generate_text(-1, 30_000)[70_000:170_000]),
    *make_edge_case_rows(),
]


def expected_dedup_results(rows, window):
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_id_by_window, results = {}, []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                first_doc_id_by_window.setdefault(text[start : start + window], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                retained_bytes,
            )
        )
    return sorted(results)


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(40_000, 30_000, 5)),
        (11, ShardingConfig(90_000, 90_000, 40)),
    ],
)
def test_duplicate_spans_match_reference(spark, window, sharding):
    result_rows = find_repeated_passages(
        create_documents_df(spark, ROWS), window, sharding
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], bytes(row.kept))
        for row in result_rows
    )
    assert actual == expected_dedup_results(ROWS, window)


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    # In UTF-8, the first pair of accented letters shares its last byte and the second pair shares its first byte.
    docs = create_documents_df(
        spark,
        [(1, f"xé{DIGITS[:60]}èx"), (2, f"yũ{DIGITS[:60]}éy"), (3, None), (4, "short")],
    )
    cleaned_df = remove_repeated_passages(docs).orderBy("doc_id")
    assert [row.text for row in cleaned_df.collect()] == [
        f"xé{DIGITS[:60]}èx",
        "yy",
        None,
        "short",
    ]
    assert cleaned_df.drop("text").collect() == docs.drop("text").collect()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=90), st.sampled_from([1, 10**9]))
def test_suffix_array_sorts_all_suffixes(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    actual = find_repeated_passages(create_documents_df(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [(doc_id, 0, [], b"") for doc_id, _ in rows]
