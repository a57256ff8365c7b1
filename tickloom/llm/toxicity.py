"""Multi-label toxicity classification with a classifier chain of sparse logistic regression models.

Features are log-scaled counts of words, prefixes and suffixes, so an abusive word has the same weight regardless of
text length or inflection. Each model also takes the probabilities of the preceding categories as inputs. Training uses
out-of-fold predictions for these, so their weights reflect how reliable they are on unseen texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    SpanHasher,
    to_binary_array,
    get_bytes_and_offsets,
    to_letter_code_points,
    to_list_array,
    split_batches,
    find_run_starts,
)
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.logistic import fit_logistic, sigmoid
from tickloom.llm.workspace import Workspace

_FEATURE_BITS = 40
_SIEVE_BITS = 18
_BEGINNINGS, _ENDING = range(3, 10), 5
# Cap on a feature's count within a single text.
_MOST_REPEATS = 7
_PORTION_BYTES = 2**18
# Minimum G-statistics for a feature to be a candidate (on the full sample) and to enter a model (on its training rows).
_CANDIDATE_EVIDENCE, _CUE_EVIDENCE = 6.0, 12.0
# Input scales control regularization strength. Preceding categories are penalized less than any text feature.
_LOG_ODDS_UNIT, _CHAIN_SCALE = 2.5, 5.0


@dataclass(frozen=True)
class _FeatureMatches:
    """Sparse feature matrix for ``count`` texts in coordinate (COO) format, sorted by feature index (``cues``)."""

    count: int
    cues: np.ndarray
    rows: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class _CategoryModel:
    """Logistic model for one category, with a weight per text feature, a weight per preceding category, and a bias."""

    cue_weights: np.ndarray
    chain_weights: np.ndarray
    bias: float

    def probabilities(
        self, matches: _FeatureMatches, earlier: np.ndarray
    ) -> np.ndarray:
        feature_logits = np.bincount(
            matches.rows, self.cue_weights[matches.cues] * matches.values, matches.count
        )
        return sigmoid(self.bias + feature_logits + earlier @ self.chain_weights)


@dataclass(frozen=True)
class ToxicityChain:
    """Classifier chain with one model per category, in order. ``cues`` is the sorted vocabulary of feature hashes."""

    categories: Sequence[str]
    cues: np.ndarray
    links: Sequence[_CategoryModel]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``p_<category>`` probability column for each category, replacing any existing column of that name.

        Texts are not truncated, and null or empty texts have no features. Duplicate rows and rows with a null id are
        scored as usual. Empty input produces empty output.
        """
        probabilities = self._probabilities()
        return docs.withColumns(
            {f"p_{name}": probabilities[i] for i, name in enumerate(self.categories)}
        )

    def drop_rejected(
        self, docs: DataFrame, categories: Sequence[str], threshold: float = 0.5
    ) -> DataFrame:
        """Keep the rows that score below ``threshold`` in all the given categories, without adding columns."""
        probabilities = self._probabilities()
        scores = F.array(
            *[probabilities[self.categories.index(name)] for name in categories]
        )
        return docs.where(F.array_max(scores) < threshold)

    def _probabilities(self) -> Column:
        @F.arrow_udf("array<double>")
        def run_chain(texts: pa.Array) -> pa.Array:
            chunks = split_batches(
                [pa.record_batch({"text": texts})], "text", _PORTION_BYTES
            )
            values = np.concatenate(
                [np.empty(0), *(self._run(chunk["text"]).ravel() for chunk in chunks)]
            )
            return to_list_array(values, np.arange(len(texts) + 1) * len(self.links))

        return run_chain(text_or_empty())

    def _run(self, texts: pa.Array) -> np.ndarray:
        matches = _match_features(*_extract_features(texts), len(texts), self.cues)
        probs = np.empty((len(texts), 0))
        for model in self.links:
            probs = np.column_stack([probs, model.probabilities(matches, probs)])
        return probs


def train_chain(
    labelled_df: DataFrame,
    categories: Sequence[str],
    sample_size: int = 20_000,
    max_features: int = 1000,
    folds: int = 3,
) -> ToxicityChain:
    """Train a classifier chain from ``text`` and one label column per category (1, 0, or null for unknown).

    Training uses at most ``sample_size`` distinct texts, sampled by hash, and the top ``max_features`` features per
    category. Texts are deduplicated, keeping the maximum label, to prevent leakage between folds. Null texts are
    treated as empty. A category with no positive rows (e.g. with empty input) is never predicted.
    """
    labels = [f"label_{i}" for i in range(len(categories))]
    with Workspace(labelled_df.sparkSession, "toxicity") as workspace:
        label_cols = [
            F.col(name).cast("int").alias(label)
            for name, label in zip(categories, labels)
        ]
        examples_df = labelled_df.select(text_or_empty().alias("text"), *label_cols)
        sample_df = workspace.store(
            _with_features(_sample_texts(examples_df, labels, sample_size))
        )
        vocab = _select_candidate_features(sample_df, labels, max_features, workspace)
        table = _filter_to_vocabulary(sample_df, vocab).toArrow()
    table = table.sort_by("draw")
    hashes = table["features"].combine_chunks()
    matches = _match_features(
        hashes.value_parent_indices().to_numpy(),
        hashes.flatten().to_numpy(),
        len(table),
        vocab,
    )
    fold_ids = np.arange(len(table)) % folds

    models = []
    chain_probs = np.empty((len(table), 0))
    for label in labels:
        targets = table[label].fill_null(-1).to_numpy()
        models.append(_fit_link(matches, len(vocab), chain_probs, targets))
        if len(models) < len(labels):
            out_of_fold_probs = np.empty(len(table))
            for held_out in (fold_ids == fold for fold in range(folds)):
                fold_model = _fit_link(
                    matches, len(vocab), chain_probs, np.where(held_out, -1, targets)
                )
                out_of_fold_probs[held_out] = fold_model.probabilities(
                    matches, chain_probs
                )[held_out]
            chain_probs = np.column_stack([chain_probs, out_of_fold_probs])
    return ToxicityChain(list(categories), vocab, models)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes for all words, and for the prefixes and suffix of sufficiently long words."""
    code_points, offsets = to_letter_code_points(texts)
    word_boundaries = find_run_starts(code_points > 0)[1:]
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    # Spans include the separator at each word boundary so that prefixes, suffixes and words hash differently.
    spans = [(rows, starts - 1, ends + 1)]
    for prefix_length in _BEGINNINGS:
        eligible = np.flatnonzero(ends - starts >= prefix_length)
        spans.append(
            (rows[eligible], starts[eligible] - 1, starts[eligible] + prefix_length)
        )
    eligible = np.flatnonzero(ends - starts >= _ENDING)
    spans.append((rows[eligible], ends[eligible] - _ENDING, ends[eligible] + 1))
    rows, starts, ends = map(np.concatenate, zip(*spans))
    return rows, (
        SpanHasher(code_points + 1)(starts, ends) >> np.uint64(64 - _FEATURE_BITS)
    ).view(np.int64)


def _match_features(
    rows: np.ndarray, features: np.ndarray, count: int, vocab: np.ndarray
) -> _FeatureMatches:
    in_vocab = _in_vocabulary(features, vocab)
    pairs, freqs = np.unique(
        np.searchsorted(vocab, features[in_vocab]) * count + rows[in_vocab],
        return_counts=True,
    )
    return _FeatureMatches(
        count,
        *np.divmod(pairs, max(count, 1)),
        np.log2(1 + np.minimum(freqs, _MOST_REPEATS)),
    )


def _in_vocabulary(features: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Return a vocabulary membership mask. A hash-prefix filter rejects most features before the binary search."""
    prefix_filter = np.zeros(1 << _SIEVE_BITS, bool)
    prefix_filter[vocab >> (_FEATURE_BITS - _SIEVE_BITS)] = True
    mask = prefix_filter.take(features >> (_FEATURE_BITS - _SIEVE_BITS))
    candidates = features[mask]
    mask[mask] = (
        vocab.take(np.searchsorted(vocab, candidates), mode="clip") == candidates
    )
    return mask


def _sample_texts(rows: DataFrame, labels: list[str], size: int) -> DataFrame:
    hashed_df = rows.where(F.coalesce(*labels).isNotNull()).withColumn(
        "draw", F.xxhash64("text")
    )
    sample_df = (
        hashed_df.groupBy("draw")
        .agg(*[F.max(label).alias(label) for label in labels])
        .orderBy("draw")
        .limit(size)
    )
    return (
        hashed_df.select("draw", "text")
        .join(F.broadcast(sample_df), "draw")
        .dropDuplicates(["draw"])
    )


def _with_features(sample_df: DataFrame) -> DataFrame:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _PORTION_BYTES):
            rows, features = _extract_features(chunk["text"])
            pairs, freqs = np.unique(
                (rows << _FEATURE_BITS) | features, return_counts=True
            )
            offsets = np.searchsorted(pairs, np.arange(len(chunk) + 1) << _FEATURE_BITS)
            chunk = chunk.drop_columns("text").append_column(
                "features", to_list_array(pairs % 2**_FEATURE_BITS, offsets)
            )
            yield chunk.append_column(
                "repeats",
                to_binary_array(freqs.clip(0, _MOST_REPEATS).astype(np.uint8), offsets),
            )

    feature_cols = {
        "features": F.lit(None).cast("array<bigint>"),
        "repeats": F.lit(b""),
    }
    return sample_df.mapInArrow(
        featurize_batches, sample_df.drop("text").withColumns(feature_cols).schema
    )


def _filter_to_vocabulary(sample_df: DataFrame, vocab: np.ndarray) -> DataFrame:
    """Drop out-of-vocabulary features and repeat each remaining feature by its capped count."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "repeats", _PORTION_BYTES):
            features, (freqs, offsets) = chunk[
                "features"
            ].flatten().to_numpy(), get_bytes_and_offsets(chunk["repeats"])
            indices = np.flatnonzero(_in_vocabulary(features, vocab))
            indices = np.repeat(indices, freqs[indices])
            filtered_features = to_list_array(
                features[indices], np.searchsorted(indices, offsets)
            )
            yield chunk.drop_columns(["features", "repeats"]).append_column(
                "features", filtered_features
            )

    return sample_df.mapInArrow(filter_batches, sample_df.drop("repeats").schema)


def _select_candidate_features(
    sample_df: DataFrame, labels: list[str], max_features: int, workspace: Workspace
) -> np.ndarray:
    """Return the sorted union of each label's top positively associated features, ranked by G-statistic."""
    exploded_df = sample_df.select(F.explode("features").alias("feature"), *labels)
    aggs = [
        F.struct(F.sum(label).alias("positive"), F.count(label).alias("texts")).alias(
            label
        )
        for label in labels
    ]
    counts_df = workspace.store(exploded_df.groupBy("feature").agg(*aggs))
    candidates = []
    for label, base_rate in zip(labels, sample_df.agg(*map(F.avg, labels)).first()):
        positive, total, base_rate = (
            F.col(label)["positive"],
            F.col(label)["texts"],
            base_rate or 1.0,
        )
        g_statistic = 2 * sum(
            F.when(
                observed > 0,
                observed * F.log(F.try_divide(observed, total * class_prior)),
            ).otherwise(0)
            for observed, class_prior in (
                (positive, base_rate),
                (total - positive, 1 - base_rate),
            )
        )
        significant_df = counts_df.where(
            (positive > total * base_rate) & (g_statistic >= _CANDIDATE_EVIDENCE)
        )
        candidates += [
            row.feature
            for row in significant_df.orderBy(g_statistic.desc(), "feature").take(
                max_features
            )
        ]
    return np.unique(np.array(candidates, np.int64))


def _fit_link(
    matches: _FeatureMatches, cue_count: int, earlier: np.ndarray, targets: np.ndarray
) -> _CategoryModel:
    """Fit one category's model on the labelled rows (target 0 or 1), selecting features by a G-test on those rows."""
    labelled_rows = np.flatnonzero(targets >= 0)
    is_labelled = targets[matches.rows] >= 0
    features = matches.cues[is_labelled]
    rows = matches.rows[is_labelled]
    values = matches.values[is_labelled]
    total = np.bincount(features, values, cue_count)
    positive = np.bincount(features, values * targets[rows], cue_count)
    base_rate = (targets[labelled_rows].sum() + 0.1) / (len(labelled_rows) + 1)
    g_statistic = 2 * sum(
        observed
        * np.log(np.maximum(observed, 1) / np.maximum(total * class_prior, 1e-9))
        for observed, class_prior in (
            (positive, base_rate),
            (total - positive, 1 - base_rate),
        )
    )
    selected = np.flatnonzero(
        (positive > total * base_rate) & (g_statistic >= _CUE_EVIDENCE)
    )
    selected = selected[np.argsort(-g_statistic[selected], kind="stable")]

    offsets = np.searchsorted(features, np.arange(cue_count + 1))
    # Log odds ratio scaling lowers the penalty on features that are rare in negative texts (Wang and Manning, 2012).
    scales = (
        np.log(
            (positive + base_rate)
            / (total - positive + 1 - base_rate)
            * (1 - base_rate)
            / base_rate
        )
        / _LOG_ODDS_UNIT
    )
    feature_spans = [
        slice(offsets[feature], offsets[feature + 1]) for feature in selected
    ]
    columns = [
        (rows[span], values[span] * scale)
        for span, scale in zip(feature_spans, scales[selected])
    ]
    columns += [
        (labelled_rows, probabilities[labelled_rows] * _CHAIN_SCALE)
        for probabilities in earlier.T
    ]
    weights, bias = fit_logistic(
        columns, targets, labelled_rows, np.log(base_rate / (1 - base_rate))
    )
    feature_weights = np.zeros(cue_count)
    feature_weights[selected] = weights[: len(selected)] * scales[selected]
    return _CategoryModel(
        feature_weights, weights[len(selected) :] * _CHAIN_SCALE, bias
    )
