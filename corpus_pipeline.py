"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but the
last preserve the document schema, including extra columns. Null text is treated as empty and stays null. Exact
deduplication also drops rows with a null ID and keeps one copy of duplicate rows. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.passage_dedup import remove_repeated_passages
from tickloom.llm.queries import (
    TOXICITY_THRESHOLD,
    describe_packing,
    read_table,
    train_toxicity,
)
from tickloom.llm.workspace import Workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier chain on the labelled subset of ``docs`` and drop the documents it flags as toxic."""
    return train_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_rejected(
        docs, ["toxic"], TOXICITY_THRESHOLD
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case, and keep the highest ID in each group."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on five-word shingles) and keep the lowest ID per cluster."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur in a lower-ID document and recompute ``n_chars``. Drops no rows."""
    return remove_repeated_passages(docs, window=50).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into chunks and assign each a position in a sequence of at most 4096 tokens."""
    return describe_packing(docs)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("suffix_array_dedup", without_repeated_passages),
    ("packing", packed),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus") as workspace:
        for _, stage in PIPELINE_STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.result(PIPELINE_STAGES[-1][1](spark, docs, sf_dir))
