"""Gradient-boosted trees for binary classification, trained with Spark aggregations and scored as one SQL expression.

Features are discretized into quantile bins, and rows with identical bins are pre-aggregated. Each tree level then
takes one aggregation of the logistic loss gradients by node, feature and bin (Friedman, 2001; Chen and Guestrin, 2016).
Only these histograms are collected to the driver, and their size is bounded by the hyperparameters.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import quoted
from tallyhouse.scratch import materialize

_CELLS_PER_TASK = 250_000
# Added to each leaf's Hessian sum to shrink the values of leaves with few rows.
_L2_REGULARIZATION = 1.0


@dataclass
class _Node:
    """A tree node. Leaves hold a ``value``; split nodes send rows with ``feature <= threshold`` to the left child."""

    number: int
    value: float = 0.0
    feature: str | None = None
    threshold: float = 0.0
    children: tuple["_Node", ...] = ()

    def leaves(self) -> list["_Node"]:
        return [leaf for child in self.children for leaf in child.leaves()] or [self]

    def sql(self, numbers: bool = False) -> str:
        """Build SQL that returns each row's leaf value, or its leaf number if ``numbers`` is set."""
        if not self.children:
            return str(self.number) if numbers else f"{self.value!r}D"
        left, right = (child.sql(numbers) for child in self.children)
        return f"if({quoted(self.feature)} <= {self.threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """A trained model, stored as a SQL expression that computes the log odds from the feature columns."""

    log_odds: str

    def probability(self) -> Column:
        return F.expr(f"1 / (1 + exp(-({self.log_odds})))")


def train_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 10,
    max_depth: int = 3,
    max_bins: int = 32,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Train a classifier for a boolean ``label`` on finite numeric ``features``, dropping rows with nulls in either.

    If no rows remain, the model always predicts a probability of 0.5.
    """
    df = materialize(
        df.select(
            *[F.col(quoted(name)).cast("double") for name in features], label
        ).dropna()
    )
    probabilities = [i / max_bins for i in range(1, max_bins + 1)]
    quantiles = [
        F.array_distinct(F.percentile_approx(quoted(name), probabilities))
        for name in features
    ]
    num_rows, num_positive, *bin_edges = df.agg(
        F.count("*"), F.count_if(label), *quantiles
    ).first()
    model = BoostedTrees(
        f"{math.log((num_positive + 1) / (num_rows - num_positive + 1))!r}D"
    )
    if num_positive in (0, num_rows):
        return model

    bin_cols = [
        F.expr(_bin_upper_edge_sql(c, edges)).alias(c)
        for c, edges in zip(features, bin_edges, strict=True)
    ]
    binned_df = materialize(
        df.groupBy(bin_cols).agg(
            F.count("*").alias("_rows"), F.count_if(label).alias("_positive")
        )
    )
    binned_df = binned_df.coalesce(binned_df.count() // _CELLS_PER_TASK + 1)
    for _ in range(trees):
        root = _Node(1)
        for _ in range(max_depth):
            if not _split_leaves(root, binned_df, features, model, learning_rate):
                break
        model = BoostedTrees(f"{model.log_odds} + {root.sql()}")
    return model


def _bin_upper_edge_sql(feature: str, edges: Sequence[float]) -> str:
    """Build SQL that maps a feature to its bin's upper edge, so that binned and raw values reach the same leaf."""
    return f"CASE {' '.join(f'WHEN {quoted(feature)} <= {edge!r}D THEN {edge!r}D' for edge in edges)} END"


def _split_leaves(
    root: _Node,
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    learning_rate: float,
) -> bool:
    """Apply each leaf's highest-gain split if it reduces the loss. Return whether any leaf was split."""
    scored_df = binned_df.withColumn("_p", model.probability()).selectExpr(
        f"{root.sql(numbers=True)} AS leaf",
        "_positive - _rows * _p AS gradient",
        "_rows * _p * (1 - _p) AS curvature",
        f"array({', '.join(map(quoted, features))}) AS edges",
    )
    grouped = scored_df.selectExpr("*", "posexplode(edges) AS (feature, edge)").groupBy(
        "leaf", "feature", "edge"
    )
    histograms = defaultdict(list)
    for leaf, feature, *bin_stats in sorted(
        grouped.sum("gradient", "curvature").collect()
    ):
        histograms[leaf, features[feature]].append(bin_stats)

    leaves = root.leaves()
    for leaf in leaves:
        splits = [
            (*split, name)
            for name in features
            for split in _splits(histograms[leaf.number, name])
        ]
        gain, threshold, steps, feature = max(
            splits, key=lambda split: round(split[0], 6), default=(0, 0, (), None)
        )
        if gain > 1e-6:
            leaf.feature, leaf.threshold = feature, threshold
            leaf.children = tuple(
                _Node(2 * leaf.number + side, learning_rate * steps[side])
                for side in (0, 1)
            )
    return any(leaf.children for leaf in leaves)


def _splits(
    histogram: list[list[float]],
) -> list[tuple[float, float, tuple[float, float]]]:
    """Return the gain, threshold and (left, right) Newton steps of each candidate split between adjacent bins."""
    edges, gradients, hessians = zip(*histogram, strict=True)
    total_grad = sum(gradients)
    total_hess = sum(hessians)
    splits = []
    left_sums = zip(
        edges[:-1], accumulate(gradients), accumulate(hessians), strict=False
    )
    for edge, left_grad, left_hess in left_sums:
        left = left_grad / (left_hess + _L2_REGULARIZATION)
        right = (total_grad - left_grad) / (total_hess - left_hess + _L2_REGULARIZATION)
        gain = (
            left * left_grad
            + right * (total_grad - left_grad)
            - total_grad**2 / (total_hess + _L2_REGULARIZATION)
        )
        splits.append((gain, edge, (left, right)))
    return splits
