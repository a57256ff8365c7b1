"""What the operators share about a table of documents, which has ``doc_id``, ``text`` and any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Tells apart rows that share an id, and stands for a text where the text itself is too large to move."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, so that no other column can clash. A null text is empty."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """The rows that have an id, for operators that order documents or let them refer to each other."""
    return docs.where(F.col("doc_id").isNotNull())


def compute_block_count(docs: DataFrame, block_bytes: int, row_bytes: int = 64) -> int:
    """How many blocks hold the texts at about ``block_bytes`` each, measured now. A row counts ``row_bytes`` more."""
    total = docs.agg(F.sum(F.octet_length(text_or_empty()) + row_bytes)).first()[0]
    return (total or 0) // block_bytes + 1


def assign_block(row_id: str, blocks: int | Column) -> Column:
    """Deals rows out evenly, and in the same way however they are partitioned or often they are computed."""
    return F.pmod(F.xxhash64(row_id), F.lit(blocks))


def filter_by_id_and_digest(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each ``doc_id`` and ``digest`` in ``kept``."""
    key = ["doc_id", "digest"]
    rows = docs.select(
        "doc_id", text_digest().alias("digest"), F.struct("*").alias("row")
    )
    return (
        rows.join(kept.select(*key), key, "left_semi")
        .dropDuplicates(key)
        .select("row.*")
    )
