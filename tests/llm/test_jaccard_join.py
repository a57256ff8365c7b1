from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    apply_random_edits,
)
from tickloom.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tickloom.llm.shingles import Banding, ngram_overlap_matrix


def generate_rows():
    rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(20)]
    rows += [
        (doc_id, apply_random_edits(generate_text(99, 150), doc_id, doc_id % 4))
        for doc_id in range(100, 170)
    ]
    edited_text = generate_text(98, 200)
    for doc_id in range(230, 200, -1):
        rows.append((doc_id, edited_text := apply_random_edits(edited_text, doc_id, 3)))
    words = [f"w{i}" for i in range(15)]
    # Use sets of 8, 10 and 11 shingles so that one pair is exactly at the similarity threshold.
    rows += [
        (300, " ".join(words[:12])),
        (301, "\n".join(words[:14]).upper()),
        (302, " ".join(words)),
    ]
    return [
        *rows,
        (303, "two words"),
        (304, "Two  words "),
        (305, "two words more"),
        *make_edge_case_rows(),
    ]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def expected_clusters(rows):
    doc_ids, shingle_sets = zip(
        *((doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None)
    )
    cluster_ids, degrees = list(doc_ids), [0] * len(doc_ids)
    for i, j in combinations(range(len(doc_ids)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        if 5 * intersection_size >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        ):
            degrees[i] += 1
            degrees[j] += 1
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return sorted(zip(doc_ids, cluster_ids, degrees))


def test_clusters_and_degrees_match_brute_force_with_small_tiles(spark):
    rows = generate_rows()
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), slice_nodes=9
    ).drop("digest")
    assert sorted(map(tuple, clusters_df.collect())) == expected_clusters(rows)
    assert {(300, 300, 1), (301, 300, 2), (304, 303, 1), (305, 305, 0)} <= set(
        expected_clusters(rows)
    )


def test_dedup_keeps_one_unchanged_row_per_cluster_when_large_buckets_use_pivots(spark):
    rows = generate_rows()
    docs = create_documents_df(spark, rows)
    deduplicated_rows = drop_near_duplicates(docs, slice_nodes=4).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {cluster_id for _, cluster_id, _ in expected_clusters(rows)}
    )
    assert set(deduplicated_rows) <= set(docs.collect())


def test_overlap_matrix_counts_rare_and_common_shingles_exactly():
    texts = [text or "" for _, text in generate_rows()[:130]]
    shingle_sets = [shingles(text) for text in texts]
    assert ngram_overlap_matrix(pa.array(texts), 5).tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 256) == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall(0.8) < 0.9999 <= Banding(31, 6).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()
