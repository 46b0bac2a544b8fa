"""Gradient-boosted trees for binary classification, trained and scored using only DataFrame operations.

Features are small integers. Rows with identical features are pre-aggregated, and each tree level takes one
aggregation of their gradients into a histogram. Only that histogram, which has a row per node, feature and
value, is collected to the driver. The model is a sum of CASE expressions.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, posexplode, when

from tillhouse.sources.scratch import materialize_and_measure

# Gradients are summed as fixed-point integers so that the model does not depend on row order.
FIXED_POINT_SCALE = 1e6
ROOT_NODE = 1


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `shrinkage` is the learning rate, and `ridge` is the L2 penalty on leaf scores."""

    trees: int = 10
    depth: int = 3
    shrinkage: float = 0.5
    ridge: float = 1.0
    least_gain: float = 1.0


class Moments(NamedTuple):
    """The first and second derivatives of the logistic loss, summed over a set of rows."""

    gradient: float = 0.0
    hessian: float = 0.0

    def plus(self, other: "Moments", sign: int = 1) -> "Moments":
        return Moments(
            self.gradient + sign * other.gradient, self.hessian + sign * other.hessian
        )

    def newton_step(self, ridge: float) -> float:
        return -self.gradient / (self.hessian + ridge)

    def gain(self, ridge: float) -> float:
        return -self.gradient * self.newton_step(ridge)


class Split(NamedTuple):
    """A node split. Rows go to the left child if the feature at index `feature` is at most `value`."""

    gain: float
    feature: int
    value: int
    left: Moments
    right: Moments


@dataclass
class Tree:
    """A decision tree where node n has children 2n and 2n + 1. A node with no split is a leaf and outputs its score."""

    splits: dict[int, Split] = field(default_factory=dict)
    scores: dict[int, float] = field(default_factory=lambda: {ROOT_NODE: 0.0})

    def leaf(self, features: Column) -> Column:
        return self._choose(features, {node: node for node in self.scores}, ROOT_NODE)

    def score(self, features: Column) -> Column:
        return self._choose(features, self.scores, ROOT_NODE)

    def _choose(self, features: Column, leaf_values: dict, node: int) -> Column:
        if node not in self.splits:
            return lit(leaf_values[node])
        split = self.splits[node]
        left, right = (
            self._choose(features, leaf_values, child)
            for child in (2 * node, 2 * node + 1)
        )
        return when(features[split.feature] <= split.value, left).otherwise(right)


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    trees: Sequence[Tree]

    def probability(self, features: Column) -> Column:
        """Return the probability of the positive class for an array of features."""
        return _logistic(
            sum((tree.score(features) for tree in self.trees), lit(self.prior))
        )


def fit(train_df: DataFrame, params: BoostingParams = BoostingParams()) -> BoostedTrees:
    """Train on all rows to predict the boolean `label` from the `features` array. Empty input gives probability 0.5."""
    counts_df = train_df.groupBy("features").agg(
        count("*").alias("rows"), count_if("label").alias("positives")
    )
    grouped_df, totals = materialize_and_measure(
        counts_df, rows=F.sum("rows"), positives=F.sum("positives")
    )
    num_rows = totals["rows"] or 0
    num_positives = totals["positives"] or 0
    prior = math.log((num_positives + 1) / (num_rows - num_positives + 1))

    margin, trees = lit(prior), []
    for _ in range(params.trees):
        tree = _grow_tree(_with_derivatives(grouped_df, margin), params)
        if not tree.splits:
            break
        trees.append(tree)
        margin += tree.score(col("features"))
    return BoostedTrees(prior, trees)


def _logistic(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _with_derivatives(grouped_df: DataFrame, margin: Column) -> DataFrame:
    num_rows = col("rows")
    probability = col("chance")
    return grouped_df.withColumn("chance", _logistic(margin)).select(
        "features",
        ((num_rows * probability - col("positives")) * FIXED_POINT_SCALE)
        .cast("long")
        .alias("gradient"),
        (num_rows * probability * (1 - probability) * FIXED_POINT_SCALE)
        .cast("long")
        .alias("hessian"),
    )


def _grow_tree(gradients_df: DataFrame, params: BoostingParams) -> Tree:
    tree = Tree()
    for _ in range(params.depth):
        splits = _find_best_splits(
            gradients_df.withColumn("node", tree.leaf(col("features"))), params
        )
        if not splits:
            break
        tree.splits |= splits
        for node, split in splits.items():
            tree.scores[2 * node] = params.shrinkage * split.left.newton_step(
                params.ridge
            )
            tree.scores[2 * node + 1] = params.shrinkage * split.right.newton_step(
                params.ridge
            )
    return tree


def _find_best_splits(
    gradients_df: DataFrame, params: BoostingParams
) -> dict[int, Split]:
    """Return the highest-gain split for each node, omitting nodes where no split exceeds the minimum gain."""
    exploded_df = gradients_df.select(
        "node", "gradient", "hessian", posexplode("features").alias("feature", "value")
    )
    bins_df = exploded_df.groupBy("node", "feature", "value").sum(*Moments._fields)
    histograms = defaultdict(dict)
    for node, feature, value, *sums in sorted(bins_df.collect()):
        histograms[node, feature][value] = Moments(
            *[total / FIXED_POINT_SCALE for total in sums]
        )

    best_splits: dict[int, Split] = {}
    for (node, feature), histogram in histograms.items():
        *prefix_sums, parent = accumulate(histogram.values(), Moments.plus)
        for value, left in zip(histogram, prefix_sums):
            right = parent.plus(left, -1)
            gain = (
                left.gain(params.ridge)
                + right.gain(params.ridge)
                - parent.gain(params.ridge)
            )
            if gain > (
                best_splits[node].gain if node in best_splits else params.least_gain
            ):
                best_splits[node] = Split(gain, feature, value, left, right)
    return best_splits
