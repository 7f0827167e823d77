"""A binary decision tree trained on a small dataset and evaluated as a Spark SQL expression."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node that sends feature values <= `threshold` to `low` and the rest to `high`."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def _gini_impurity(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return positives * (counts - positives) / counts


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return the feature and threshold that minimise Gini impurity, taking the first on ties."""
    sort_idx = np.argsort(features.T, axis=1)
    values = np.take_along_axis(features.T, sort_idx, 1)
    positives = labels[sort_idx].cumsum(axis=1)[:, :-1]
    low_counts = np.arange(1, len(labels))
    high_counts = len(labels) - low_counts
    is_valid = (values[:, :-1] < values[:, 1:]) & (
        np.minimum(low_counts, high_counts) >= min_leaf_size
    )
    if not is_valid.any():
        return None
    impurity = _gini_impurity(positives, low_counts) + _gini_impurity(
        labels.sum() - positives, high_counts
    )
    feature, split_idx = np.unravel_index(
        np.where(is_valid, impurity, np.inf).argmin(), is_valid.shape
    )
    return int(feature), float(values[feature, split_idx : split_idx + 2].mean())


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_size: int
) -> Tree:
    """Fit a tree to boolean labels. Leaves predict the majority class, or True if tied or empty."""
    is_impure = 0 < labels.sum() < len(labels)
    if not (
        is_impure
        and max_depth
        and (split := _find_best_split(features, labels, min_leaf_size))
    ):
        return bool(2 * labels.sum() >= len(labels))
    is_low = features[:, split[0]] <= split[1]
    masks = is_low, ~is_low
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf_size)
        for mask in masks
    )
    return low if low == high else Split(*split, low, high)


def to_sql(tree: Tree, features_sql: str) -> str:
    """Compile the tree to Spark SQL, given the SQL expression for the feature array."""
    if isinstance(tree, bool):
        return str(tree)
    low = to_sql(tree.low, features_sql)
    high = to_sql(tree.high, features_sql)
    return f"if({features_sql}[{tree.feature}] <= {tree.threshold!r}D, {low}, {high})"
