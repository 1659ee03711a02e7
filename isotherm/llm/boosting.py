"""Gradient-boosted trees, fitted on a bounded sample and evaluated as a native column expression.

The trees are oblivious: all nodes at the same depth use the same split (Kohavi 1994). Evaluating a tree takes a few
comparisons and one table lookup, and the whole model is one small literal in the query plan.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.calibration import sigmoid
from isotherm.llm.columns import let

_SAMPLE_HASH_RANGE = 2**40


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. At most ``max_examples`` rows are used, sampled by hash."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    ridge: float = 1.0
    bins: int = 32
    max_examples: int = 20_000


class ObliviousTree(NamedTuple):
    """A tree with one ``(feature, threshold)`` split per level.

    The ``value > threshold`` results form the bits of the leaf index.
    """

    splits: tuple[tuple[int, float], ...]
    leaves: tuple[float, ...]

    def sql(self) -> str:
        splits = ", ".join(
            f"named_struct('feature', {feature}, 'threshold', {threshold!r}D)"
            for feature, threshold in self.splits
        )
        leaves = ", ".join(f"{leaf!r}D" for leaf in self.leaves)
        return f"named_struct('splits', array({splits}), 'leaves', array({leaves}))"


@dataclass(frozen=True)
class BoostedTrees:
    bias: float
    trees: tuple[ObliviousTree, ...]

    def margin(self, features: Column) -> Column:
        """Return the log-odds of the positive class for an ``array<double>`` of features."""
        if not self.trees:
            return F.lit(self.bias)
        trees = F.expr(f"array({', '.join(tree.sql() for tree in self.trees)})")

        def compute_margin(values: Column) -> Column:
            def apply_split(leaf_index: Column, split: Column) -> Column:
                return 2 * leaf_index + (values[split.feature] > split.threshold).cast(
                    "int"
                )

            def add_leaf_value(acc: Column, tree: Column) -> Column:
                return (
                    acc + tree.leaves[F.aggregate(tree.splits, F.lit(0), apply_split)]
                )

            return F.aggregate(trees, F.lit(self.bias), add_leaf_value)

        return let(features, compute_margin)


def probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def feature_array(*features: Column) -> Column:
    return F.array(*(feature.cast("double") for feature in features))


def fit_trees(
    examples: DataFrame, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit a model that predicts the log-odds of the boolean ``label`` from the non-null ``features``.

    Rows are sampled by the hash column ``draw``. With no examples, the model predicts log-odds of 0.
    """
    sample = _bounded_sample(examples, config.max_examples).collect()
    labels = np.array([row.label for row in sample], float)
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if not sample:
        return BoostedTrees(bias, ())

    columns = np.array([row.features for row in sample]).T
    thresholds = [_compute_split_thresholds(column, config.bins) for column in columns]
    binned_features = [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(thresholds, columns)
    ]
    margins, trees = np.full(len(labels), bias), []
    for _ in range(config.trees):
        probs = sigmoid(margins)
        tree, leaf_indices = _grow_tree(
            binned_features, thresholds, labels - probs, probs * (1 - probs), config
        )
        margins += np.array(tree.leaves)[leaf_indices]
        trees.append(tree)
    return BoostedTrees(bias, tuple(trees))


def _bounded_sample(examples: DataFrame, max_rows: int) -> DataFrame:
    # Downsample first so that each partition does not send its own top ``max_rows`` rows.
    sample_hash = F.pmod("draw", F.lit(_SAMPLE_HASH_RANGE))
    sampled_df = examples.filter(
        sample_hash < _SAMPLE_HASH_RANGE * 2 * max_rows / max(examples.count(), 1)
    )
    return (
        sampled_df.orderBy(sample_hash, "label")
        .limit(max_rows)
        .select("features", "label")
    )


def _compute_split_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between distinct values, or between quantiles if there are more than ``bins`` of them."""
    distinct = np.unique(values)
    if len(distinct) > bins:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, bins)))
    return (distinct[:-1] + distinct[1:]) / 2 if len(distinct) > 1 else distinct


def _grow_tree(
    binned_features: list[np.ndarray],
    thresholds: list[np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[ObliviousTree, np.ndarray]:
    """Fit one tree as a Newton step on the log loss. Return the tree and each example's leaf index."""
    leaf_indices, n_leaves, splits = np.zeros(len(residuals), int), 2**config.depth, []

    def compute_split_gains(feature: int) -> np.ndarray:
        n_bins = len(thresholds[feature]) + 1
        histogram_indices = leaf_indices * n_bins + binned_features[feature]
        cum_residual, cum_hessian = (
            np.bincount(histogram_indices, values, n_leaves * n_bins)
            .reshape(n_leaves, n_bins)
            .cumsum(axis=1)
            for values in (residuals, hessians)
        )
        left_score = cum_residual**2 / (cum_hessian + config.ridge)
        right_score = (cum_residual[:, -1:] - cum_residual) ** 2 / (
            cum_hessian[:, -1:] - cum_hessian + config.ridge
        )
        return (left_score + right_score).sum(axis=0)[:-1]

    for _ in range(config.depth):
        gains_by_feature = [
            compute_split_gains(feature) for feature in range(len(binned_features))
        ]
        feature = int(np.argmax([gain.max() for gain in gains_by_feature]))
        split_bin = gains_by_feature[feature].argmax()
        splits.append((feature, float(thresholds[feature][split_bin])))
        leaf_indices = 2 * leaf_indices + (binned_features[feature] > split_bin)
    leaf_values = np.bincount(leaf_indices, residuals, n_leaves) / (
        np.bincount(leaf_indices, hessians, n_leaves) + config.ridge
    )
    return (
        ObliviousTree(
            tuple(splits), tuple((config.learning_rate * leaf_values).tolist())
        ),
        leaf_indices,
    )
