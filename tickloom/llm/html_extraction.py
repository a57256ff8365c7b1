"""Extract the main text of web pages using a decision tree over shallow block features.

The features follow Kohlschütter, Fankhauser and Nejdl (WSDM 2010): the word count and link density of a block
and its two neighbours. They also include the type of the enclosing element and how much of the page's text it contains.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.arrays import split_batches, expand_ranges
from tickloom.llm.decision_tree import Tree
from tickloom.llm.html_blocks import FEATURES, Block, extract_block_features, flatten
from tickloom.llm.html_examples import build_labelled_pages

_BATCH_BYTES = 2**20
_FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page.

    ``text`` contains the blocks of ``html`` that the tree classifies as main text, separated by blank lines.
    Character references are decoded, and whitespace within a block is collapsed. Pages of any length are parsed in
    full, without a shuffle. Null, empty or boilerplate-only pages produce an empty string. Duplicate rows and null
    ids or URLs pass through, other columns are ignored, and empty input returns no rows.
    """

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, page_blocks, features in _parse_page_batches(batches):
            predictions = np.split(
                tree.predict(features),
                np.cumsum([len(blocks) for blocks in page_blocks]),
            )
            texts = [
                "\n\n".join(block.text for block in compress(*page))
                for page in zip(page_blocks, predictions)
            ]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return _select_input_columns(pages).mapInArrow(
        extract_text, "page_id bigint, url string, text string"
    )


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per block with its page, ``position``, ``text`` and features. Add ``is_main`` to train on them."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, page_blocks, features in _parse_page_batches(batches):
            counts = np.array([len(blocks) for blocks in page_blocks])
            page_rows = batch.take(np.repeat(np.arange(len(batch)), counts))
            texts = pa.array(
                [block.text for blocks in page_blocks for block in blocks], pa.string()
            )
            columns = [
                *page_rows.columns,
                expand_ranges(np.zeros_like(counts), counts),
                texts,
                *features.T,
            ]
            yield pa.record_batch(
                columns, [*page_rows.column_names, "position", "text", *FEATURES]
            )

    schema = (
        f"page_id bigint, url string, position bigint, text string, {_FEATURE_SCHEMA}"
    )
    return _select_input_columns(pages).mapInArrow(explode_blocks, schema)


def load_example_blocks(spark: SparkSession) -> DataFrame:
    """Load the labelled example blocks bundled with the library."""
    rows = [
        (*features, label)
        for blocks, labels in build_labelled_pages()
        for features, label in zip(extract_block_features(blocks).tolist(), labels)
    ]
    return spark.createDataFrame(pa.table(list(zip(*rows)), [*FEATURES, "is_main"]))


def train_tree(labelled: DataFrame, depth: int = 5, sample_size: int = 100_000) -> Tree:
    """Train a tree to predict ``is_main`` on up to ``sample_size`` blocks sampled by hash, skipping rows with nulls.

    The tree splits on page region first, then grows up to ``depth`` levels within each region.
    """
    valid_rows = labelled.dropna(subset=[*FEATURES, "is_main"])
    sample = (
        valid_rows.orderBy(F.xxhash64(*valid_rows.columns))
        .limit(sample_size)
        .select(*FEATURES, "is_main")
    )
    matrix = np.array(sample.collect(), float).reshape(-1, len(FEATURES) + 1)
    return Tree.grow_by_category(
        matrix[:, :-1], matrix[:, -1] > 0, FEATURES.index("place"), depth
    )


def _select_input_columns(pages: DataFrame) -> DataFrame:
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    return pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), html
    )


def _parse_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[list[Block]], np.ndarray]]:
    """Yield each sub-batch without its ``html`` column, along with the blocks per page and their feature matrix."""
    for batch in split_batches(batches, "html", _BATCH_BYTES):
        page_blocks = [flatten(html) for html in batch["html"].to_pylist()]
        yield batch.drop_columns("html"), page_blocks, np.concatenate(
            [extract_block_features(blocks) for blocks in page_blocks]
        )
