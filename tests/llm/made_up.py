"""Small synthetic corpora for tests."""

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.tokens import ID_TYPE

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block digest row others record hash node size start ids draw kept spans chunk score leader p_toxic".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "It's 2024, we'll say: \"ÉTÉ\"  naïve\u00a0café!\r\n",
    "日本語のテキスト 😀😀 İstanbul ΟΔΟΣ e\u0301 \u0301a \x00\x1c\x85 end",
    "word<|endoftext|>word <|startoftext|>",
]


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sa é vor the ing"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row and a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(-1, 30_000), generate_text(-2, 40)],
            first_id,
        )
    )
    return [*rows, rows[-1], (None, generate_text(-3, 40))]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with a null column and columns named like internal ones."""
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), "doc_id bigint, text string"
    )
    return docs.withColumns(
        {"source": F.lit(None).cast("string")}
        | {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def id_list(ids: bytes) -> list[int]:
    return memoryview(bytes(ids)).cast(ID_TYPE.char).tolist()
