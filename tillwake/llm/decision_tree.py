"""A binary classification tree for datasets small enough to fit in memory."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """A node routing rows with ``feature`` at most ``threshold`` to ``low``. Leaves are bools."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    samples: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree greedily by Gini impurity, pruning splits that fix under ``min_leaf`` errors.

    Ties between splits go to the first feature; tied leaves predict True.
    """
    majority_class = bool(2 * labels.sum() >= len(labels))
    if not max_depth or len(labels) < 2 * min_leaf or labels.all() or not labels.any():
        return majority_class
    order = np.argsort(samples, axis=0, kind="stable")
    values = np.take_along_axis(samples, order, axis=0)
    n_low = np.arange(1, len(labels))[:, None]
    n_pos_low = np.cumsum(labels[order], axis=0)[:-1]
    n_high = len(labels) - n_low
    n_pos_high = labels.sum() - n_pos_low
    impurity = (
        n_pos_low * (n_low - n_pos_low) / n_low
        + n_pos_high * (n_high - n_pos_high) / n_high
    )
    is_valid_split = (values[1:] > values[:-1]) & (
        np.minimum(n_low, n_high) >= min_leaf
    )
    if not is_valid_split.any():
        return majority_class
    feature, split_index = divmod(
        int(np.where(is_valid_split, impurity, np.inf).T.argmin()), len(labels) - 1
    )
    threshold = float(values[split_index : split_index + 2, feature].mean())
    low_mask = samples[:, feature] <= threshold
    low, high = (
        fit_tree(samples[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (low_mask, ~low_mask)
    )
    subtree = Split(feature, threshold, low, high)
    error_reduction = (classify(subtree, samples) == labels).sum() - (
        labels == majority_class
    ).sum()
    return subtree if error_reduction >= min_leaf else majority_class


def classify(tree: Tree, samples: np.ndarray) -> np.ndarray:
    """Predict the class of each sample."""
    if isinstance(tree, bool) or not len(samples):
        return np.full(len(samples), tree is True)
    low_mask = samples[:, tree.feature] <= tree.threshold
    predictions = np.empty(len(samples), bool)
    predictions[low_mask] = classify(tree.low, samples[low_mask])
    predictions[~low_mask] = classify(tree.high, samples[~low_mask])
    return predictions
