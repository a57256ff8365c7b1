import random
from collections import Counter, defaultdict
from itertools import accumulate

from tokenizers import Tokenizer

from tests.llm.made_up import (
    create_documents_df,
    id_list,
    make_edge_case_rows,
    generate_text,
    get_vocabulary_path,
)
from tickloom.llm.packing import (
    assemble_sequences,
    karmarkar_karp_partition,
    pack_into_bins,
    pack_documents,
)
from tickloom.llm.tokens import pack_ids

TOKENIZER_PATH = get_vocabulary_path("word_bpe_49k.json")


def get_sorted_loads(bins):
    return sorted(load for load, _ in bins)


def reference_karmarkar_karp(sizes, count):
    partitions = [[0] * (count - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return partitions[0]


def test_karmarkar_karp_matches_reference():
    assert get_sorted_loads(karmarkar_karp_partition([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert get_sorted_loads(karmarkar_karp_partition([8, 7, 6, 5, 4], 3)) == [8, 11, 11]
    for seed in range(20):
        sizes = random.Random(seed).sample(range(1, 10**9), 60)
        assert get_sorted_loads(
            karmarkar_karp_partition(sizes, seed + 1)
        ) == reference_karmarkar_karp(sizes, seed + 1)


def test_adds_bins_until_all_items_fit():
    assert get_sorted_loads(pack_into_bins([8, 7, 6, 5, 4], 15)) == [8, 11, 11]
    assert get_sorted_loads(pack_into_bins([6] * 5, 10)) == [6] * 5
    assert pack_into_bins([], 10) == []


def test_packs_each_token_exactly_once_with_high_utilization(spark):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, doc_id % 70)) for doc_id in range(400)),
    ]
    docs = create_documents_df(spark, rows)
    chunks = sorted(
        pack_documents(
            docs, TOKENIZER_PATH, end_id=2, capacity=256, block_bytes=200_000
        ).collect()
    )
    assert chunks == sorted(
        pack_documents(docs.repartition(5), TOKENIZER_PATH, 2, 256, 200_000).collect()
    )

    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        if doc_id is not None:
            expected.update(
                (doc_id, start, len(ids), *ids[start : start + 256])
                for start in range(0, len(ids), 256)
            )
    assert (
        Counter(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, *id_list(chunk.ids))
            for chunk in chunks
        )
        == expected
    )

    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert [*offsets, sum(lengths)] == [*accumulate(lengths, initial=0)] and sum(
            lengths
        ) <= 256
    assert sum(chunk.length for chunk in chunks) > 0.97 * 256 * len(sequences)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [
        (0, 2, 1, pack_ids([3])),
        (0, 0, 2, pack_ids([1, 2])),
        (1, 0, 4, pack_ids([4, 5, 6, 7])),
    ]
    chunks_df = spark.createDataFrame(
        rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    actual = sorted(
        (row.n_tokens, row.offsets, id_list(row.ids))
        for row in assemble_sequences(chunks_df, 8, 9).collect()
    )
    assert actual == [(3, [0, 2], [1, 2, 3, 9, 9, 9, 9, 9]), (4, [0], [4, 5, 6, 7])]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        create_documents_df(spark, []), TOKENIZER_PATH, end_id=2
    ).isEmpty()
