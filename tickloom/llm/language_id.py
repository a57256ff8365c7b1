"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of its hashed letter 1- to 3-grams. Spherical k-means fits a
few centroids per language, so different registers or scripts need not share one. A text is rejected if it is much
farther from the nearest centroid than training texts of similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_letter_code_points, split_batches
from tickloom.llm.corpus import select_id_and_text, text_or_empty

UNDETERMINED = "und"

_FEATURE_BITS = 13
_NUM_FEATURES = 2**_FEATURE_BITS
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Limits the model size: the matrix has a few rows per language and is serialised with every task.
_MAX_LANGUAGES = 512
_MOST_ITERATIONS = 100
# Batch size in bytes for converting texts to dense vectors, and the minimum size counted per text.
_PORTION_BYTES, _ROW_BYTES = 2**16, 2**11
# Minimum number of training texts for a length bucket to get its own rejection radius.
_MIN_TEXTS_FOR_RADIUS = 8

_PREDICTION_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, rejected boolean, n_letters bigint"
)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length ``centroids``, their ``languages``, and ``radii`` as (log2 text length, rejection distance) pairs."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: tuple[tuple[float, float], ...] = ((0.0, 1.0),)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``rejected`` and ``n_letters`` for each row.

        Predictions use the full text and no other column. ``score`` is the cosine similarity, from 0 to 1.
        ``lang_pred`` is the nearest language even if rejected, with ties broken by name. Texts that are null or have
        no letters are labelled ``und``, scored 0 and rejected. Duplicate rows and rows with a null id are predicted
        like any other, and empty input returns no rows.
        """

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                chunks = split_batches([batch], "text", _PORTION_BYTES, _ROW_BYTES)
                nearest, scores, n_letters = map(
                    np.concatenate,
                    zip(*(self._nearest(chunk["text"]) for chunk in chunks)),
                )
                is_outlier = 1 - scores > np.interp(
                    np.log2(n_letters + 1), *zip(*self.radii)
                )
                columns = {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                        nearest
                    ),
                    "score": scores,
                    "rejected": is_outlier | (nearest == len(self.languages)),
                    "n_letters": n_letters,
                }
                yield pa.record_batch(columns)

        return select_id_and_text(docs).mapInArrow(classify, _PREDICTION_SCHEMA)

    def _nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, n_letters = _count_ngrams(texts)
        similarities = np.column_stack(
            [
                _to_tfidf_vectors(counts, self.idf) @ self.centroids.T,
                np.zeros(len(texts)),
            ]
        )
        nearest = np.where(
            n_letters > 0, similarities.argmax(axis=1), len(self.languages)
        )
        return nearest, np.minimum(similarities.max(axis=1), 1.0), n_letters


def train_language_model(
    labelled: DataFrame,
    n_centroids: int = 4,
    sample_size: int = 1000,
    tolerance: float = 4.0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using rows with a language and at least one letter. Other columns are ignored.

    Centroids are fitted on at most ``sample_size`` distinct texts per language, sampled by hash. Document frequencies
    and rejection radii use all rows, including duplicates. Each radius is the mean distance plus ``tolerance``
    standard deviations. If there are no valid rows, the model labels every text as undetermined.
    """
    train_df = labelled.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    train_df = train_df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    if train_df.select("lang").distinct().count() > _MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {_MAX_LANGUAGES} languages")
    idf = _compute_idf(train_df)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        chunks = split_batches(
            sample.sort_by("draw").to_batches(), "text", _PORTION_BYTES, _ROW_BYTES
        )
        vectors = np.concatenate(
            [
                _to_tfidf_vectors(_count_ngrams(chunk["text"])[0], idf)
                for chunk in chunks
            ]
        )
        centroids = _fit_spherical_kmeans(vectors, n_centroids)
        return pa.table(
            {
                "lang": sample["lang"][: len(centroids)],
                "centroid": [row.tobytes() for row in centroids],
            }
        )

    centroid_rows = (
        _sample_per_language(train_df, sample_size)
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid binary")
    )
    centroid_rows = sorted(centroid_rows.collect())
    matrix = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    ).reshape(-1, _NUM_FEATURES)
    model = LanguageModel(idf, [row.lang for row in centroid_rows], matrix)
    return replace(
        model, radii=_estimate_radii(model, train_df, tolerance) or model.radii
    )


def _estimate_radii(
    model: LanguageModel, df: DataFrame, tolerance: float
) -> tuple[tuple[float, float], ...]:
    scored = model.predict(df.withColumn("doc_id", F.lit(None)))
    log_length = F.log2(F.col("n_letters") + 1)
    distance = 1 - F.col("score")
    buckets = scored.groupBy(F.floor(log_length)).agg(
        F.avg(log_length).alias("length"),
        (F.avg(distance) + tolerance * F.stddev_pop(distance)).alias("radius"),
        F.count("*").alias("texts"),
    )
    return tuple(
        sorted(
            (row.length, row.radius)
            for row in buckets.collect()
            if row.texts >= _MIN_TEXTS_FOR_RADIUS
        )
    )


def _sample_per_language(df: DataFrame, size: int) -> DataFrame:
    """Sample the minimum-hash text from each of ``size`` buckets per language. Only sampled texts are shuffled."""
    hashed = df.withColumn("draw", F.xxhash64("text"))
    join_keys = ["lang", "draw"]
    sampled = (
        hashed.groupBy("lang", F.pmod("draw", F.lit(size)))
        .agg(F.min("draw").alias("draw"))
        .select(*join_keys)
    )
    return hashed.join(F.broadcast(sampled), join_keys, "left_semi").dropDuplicates(
        join_keys
    )


def _compute_idf(df: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for chunk in split_batches(batches, "text", _PORTION_BYTES, _ROW_BYTES):
            counts[:-1] += (_count_ngrams(chunk["text"])[0] > 0).sum(
                axis=0, dtype=np.int16
            )
            counts[-1] += len(chunk)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = df.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, texts bigint"
    )
    doc_freqs = np.ones(_NUM_FEATURES + 1)
    for feature, n_docs in partial_counts.groupBy("feature").sum("texts").collect():
        doc_freqs[feature] += n_docs
    return (1 + np.log(doc_freqs[-1] / doc_freqs[:-1])).astype(np.float32)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram counts and letter count of each text. Word boundaries count as an n-gram character."""
    code_points, offsets = to_letter_code_points(texts)
    is_letter = code_points > 0
    row_starts = np.repeat(np.arange(len(texts)) * _NUM_FEATURES, np.diff(offsets))
    counts = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    hashes = np.ones(len(code_points), np.uint32)
    # N-grams that have no letters or span two words map to feature 0, which is unused.
    for shift, in_word in enumerate(
        [is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]]
    ):
        hashes = hashes[: len(in_word)]
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[shift:]
        ) * _NGRAM_HASH_MULTIPLIER
        features = (hashes >> (32 - _FEATURE_BITS)) * in_word
        np.add.at(
            counts.reshape(-1), row_starts[: len(features)] + features, np.float32(1)
        )
    counts[:, 0] = 0
    return counts, np.add.reduceat(is_letter, offsets[:-1], dtype=np.int64)


def _to_tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-12)[:, None]


def _fit_spherical_kmeans(vectors: np.ndarray, count: int) -> np.ndarray:
    """Fit at most ``count`` unit-length centroids, initialised from the first vectors. Assumes random input order."""
    centroids, assignments = vectors[:count], None
    for _ in range(_MOST_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(nearest, assignments):
            break
        assignments = nearest
        centroids = _l2_normalize(
            (np.unique(assignments)[:, None] == assignments).astype(np.float32)
            @ vectors
        )
    return centroids
