"""A binary decision tree trained by information gain, for small labeled datasets."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A leaf that predicts ``verdict``, or a split node that routes samples with ``feature <= threshold`` to ``low``."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    @classmethod
    def grow(cls, samples: np.ndarray, labels: np.ndarray, max_depth: int) -> "Tree":
        """Split recursively until a node is pure or ``max_depth`` is reached. Tied or empty leaves predict True."""
        prediction = bool(2 * labels.sum() >= len(labels))
        if max_depth == 0 or labels.all() or not labels.any():
            return cls(prediction)
        splits = [
            (*split, feature)
            for feature, values in enumerate(samples.T)
            if (split := _find_best_split(values, labels))
        ]
        if not splits:
            return cls(prediction)
        _, threshold, feature = min(splits, key=lambda split: split[0])
        left_mask = samples[:, feature] <= threshold
        left, right = (
            cls.grow(samples[mask], labels[mask], max_depth - 1)
            for mask in (left_mask, ~left_mask)
        )
        return (
            left if left == right else cls(prediction, feature, threshold, left, right)
        )

    @classmethod
    def grow_by_category(
        cls, samples: np.ndarray, labels: np.ndarray, feature: int, max_depth: int
    ) -> "Tree":
        """Partition the samples by a categorical feature first, then train an independent subtree per category."""
        categories = np.unique(samples[:, feature])
        if len(categories) < 2:
            return cls.grow(samples, labels, max_depth)
        threshold = float(categories[:2].mean())
        left_mask = samples[:, feature] <= threshold
        left, right = (
            cls.grow_by_category(samples[mask], labels[mask], feature, max_depth)
            for mask in (left_mask, ~left_mask)
        )
        return cls(right.verdict, feature, threshold, left, right)

    def predict(self, samples: np.ndarray) -> np.ndarray:
        predictions = np.full(len(samples), self.verdict)
        if self.low and len(samples):
            mask = samples[:, self.feature] <= self.threshold
            predictions[mask], predictions[~mask] = self.low.predict(
                samples[mask]
            ), self.high.predict(samples[~mask])
        return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float] | None:
    """Return the lowest weighted entropy of any split and its threshold, or None if no split is possible."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(values[:-1] < values[1:])
    if not len(splits):
        return None
    children = (splits + 1, cum_positives[splits]), (
        len(values) - splits - 1,
        cum_positives[-1] - cum_positives[splits],
    )
    entropy = sum(
        count * np.log(size / np.maximum(count, 1))
        for size, positives in children
        for count in (positives, size - positives)
    )
    best_index = splits[entropy.argmin()]
    return float(entropy.min()), float(values[best_index] + values[best_index + 1]) / 2
