"""Predefined queries over a directory with the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each query applies one operator to a whole table and summarizes large outputs as digests. Vocabulary files are read from
the directory set in the ``TOKENIZER_DIR`` environment variable. Each ``*_SQL`` constant is the DuckDB equivalent of the
preceding query, used as a reference in tests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.byte_bpe import decode_ids, encode_texts
from tickloom.llm.exact_dedup import exact_copies
from tickloom.llm.html_extraction import (
    load_example_blocks,
    extract_main_text,
    train_tree,
)
from tickloom.llm.jaccard_join import cluster_near_duplicates
from tickloom.llm.language_id import train_language_model
from tickloom.llm.maxscore import quantize, search_top_k
from tickloom.llm.packing import pack_documents
from tickloom.llm.passage_dedup import find_repeated_passages
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokens import id_count
from tickloom.llm.toxicity import ToxicityChain, train_chain
from tickloom.sources.captures import capture_path
from tickloom.sources.scratch import scratch_folder

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(capture_path(data_dir, table_name))


def vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    texts_df = extract_main_text(
        read_table(spark, data_dir, "pages"), train_tree(load_example_blocks(spark))
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, with the largest id marked as kept."""
    return exact_copies(read_table(spark, data_dir, "documents")).drop("digest")


EXACT_COPY_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
       doc_id = max(doc_id) OVER alike AS kept, sha256(content) AS text_sha256
FROM folded WINDOW alike AS (PARTITION BY content)
"""


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to range-coded token files with end token id 1, then read them back and summarize them."""
    path = scratch_folder(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        vocabulary_path(WORD_VOCABULARY_FILE),
        end_id=1,
    )
    summary_cols = id_count("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", *summary_cols)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all 50-byte substrings that occur in an earlier document."""
    return find_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into sequences of at most 4096 tokens."""
    return describe_packing(read_table(spark, data_dir, "documents")).drop("ids")


def describe_packing(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with end token id 2 and return each piece with its token ids and their checksum."""
    pieces_df = pack_documents(
        docs, vocabulary_path(WORD_VOCABULARY_FILE), end_id=2, capacity=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = train_language_model(docs.where(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the probabilities from the classifier chain."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = train_toxicity(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored_df.select(
        "doc_id",
        (F.col("p_toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        "p_toxic",
        "p_junk",
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> ToxicityChain:
    """Train a classifier chain on two targets from ``labels``: junk (a ``quality`` of 0), then toxic.

    At most ``sample_size`` labels are sampled by id hash, so they can be broadcast for the join with the documents.
    """
    targets_df = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    sample_df = F.broadcast(
        targets_df.orderBy(F.xxhash64("doc_id"), "toxic", "junk").limit(sample_size)
    )
    return train_chain(
        docs.select("doc_id", "text").join(sample_df, "doc_id"),
        ["junk", "toxic"],
        sample_size,
    )


def byte_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    ranks_path = vocabulary_path(BYTE_RANKS_FILE)
    return decode_ids(
        encode_texts(read_table(spark, data_dir, "documents"), ranks_path), ranks_path
    ).select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each vector whose id is divisible by 50."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return search_top_k(vectors_df.where(F.col("vec_id") % 50 == 0), vectors_df, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
