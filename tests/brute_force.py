"""Brute-force reference implementations of the library's Spark computations."""

import csv
import math
from fractions import Fraction

import numpy as np

from hashmark.plans.profiles_sql import VALID_GAMES_CTE
from tests.support import run_sql


def load_usable_games(data_dir, *columns):
    """Load the valid games as a feature matrix, a label vector and one array per extra column."""
    rows = run_sql(
        data_dir,
        f"WITH {VALID_GAMES_CTE} SELECT {', '.join(['x', 'y', *columns])} FROM usable",
    )
    x, y, *extra_columns = zip(*rows, strict=True)
    return (
        np.array(x),
        np.array(y),
        *(np.array(values, dtype=object) for values in extra_columns),
    )


def fit_greedy_tree(x, y, depth):
    """Fit a regression tree by trying every midpoint of every feature. Each node is ``(n_rows, mean, split)``."""
    n, label_sum = len(y), Fraction(float(y.sum()))
    best_gain, best_split = Fraction(0), None
    for feature in range(x.shape[1] if depth else 0):
        values, inverse = np.unique(x[:, feature], return_inverse=True)
        cum_counts = np.bincount(inverse).cumsum()
        cum_sums = np.bincount(inverse, y).cumsum()
        for i in range(len(values) - 1):
            n_left = int(cum_counts[i])
            left_sum = Fraction(cum_sums[i])
            gain = (
                left_sum**2 / n_left
                + (label_sum - left_sum) ** 2 / (n - n_left)
                - label_sum**2 / n
            )
            if gain > best_gain:
                best_gain = gain
                best_split = (feature, (values[i] + values[i + 1]) / 2)
    if best_split is None:
        return n, float(label_sum / n), None
    left_mask = x[:, best_split[0]] <= best_split[1]
    children = [
        fit_greedy_tree(x[mask], y[mask], depth - 1) for mask in (left_mask, ~left_mask)
    ]
    return n, float(label_sum / n), (*best_split, float(best_gain), *children)


def predict(tree, x):
    _, mean, split = tree
    predictions = np.full(len(x), mean)
    if split:
        feature, threshold, _, left, right = split
        left_mask = x[:, feature] <= threshold
        predictions[left_mask] = predict(left, x[left_mask])
        predictions[~left_mask] = predict(right, x[~left_mask])
    return predictions


def rmse(predictions, y):
    return math.sqrt(np.mean((np.asarray(predictions) - np.asarray(y)) ** 2))


def greedy_rmse(x, y, depth, test_mask=None):
    """Return the greedy tree's training RMSE, or its holdout RMSE if ``test_mask`` is given."""
    train, test_mask = (
        (slice(None), slice(None)) if test_mask is None else (~test_mask, test_mask)
    )
    return rmse(
        predict(fit_greedy_tree(x[train], y[train], depth), x[test_mask]), y[test_mask]
    )


def error_drops(tree, n_features):
    gains = np.zeros(n_features)
    if tree[2]:
        feature, _, gain, left, right = tree[2]
        gains[feature] = gain
        gains += error_drops(left, n_features) + error_drops(right, n_features)
    return gains


def flatten_tree(tree, features, node_id=1):
    n_rows, mean, split = tree
    if split is None:
        return [(node_id, None, None, n_rows, mean)]
    feature, threshold, _, left, right = split
    return [
        (node_id, features[feature], threshold, n_rows, mean),
        *flatten_tree(left, features, 2 * node_id),
        *flatten_tree(right, features, 2 * node_id + 1),
    ]


def find_leaf(tree, features, values):
    """Traverse a library ``Tree`` and return the leaf for one row of feature values."""
    node = tree.root
    while not node.is_leaf:
        goes_left = values[features.index(node.feature)] <= node.threshold
        node = tree.nodes[node.left_id if goes_left else node.right_id]
    return node


def split_lines(lines, separator=","):
    """Parse each non-blank CSV line into fields, converting empty fields to None."""
    return [
        [field or None for field in next(csv.reader([line], delimiter=separator))]
        for line in lines
        if line.strip(" ")
    ]


def pad_fields(fields, width):
    return (fields + [None] * width)[:width]
