"""Gradient-boosted trees for binary classification, trained and scored with built-in Spark functions.

Features are discretized into quantile bins and identical rows are merged. Each tree level then takes one
aggregation, which sums the gradients per node, feature and bin. Only this histogram, whose size is
bounded by the hyperparameters, is collected to the driver. The model itself is a column expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.sinks.scratch import ScratchTables


@dataclass
class Tree:
    """A decision tree with heap-indexed nodes. Node n routes a row to 2n if its feature is <= the threshold."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: dict[int, float] | None = None, node: int = 1) -> str:
        """Build a SQL expression for a row's value in ``leaf_values``, or for its leaf index if omitted."""
        if node not in self.splits:
            return str(node) if leaf_values is None else f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        left = self.sql(leaf_values, 2 * node)
        right = self.sql(leaf_values, 2 * node + 1)
        return f"IF(`{feature}` <= {threshold!r}D, {left}, {right})"


@dataclass
class BoostedTrees:
    """A tree ensemble that predicts log odds as a base score plus the sum of leaf values."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns."""
        log_odds = F.expr(
            " + ".join(
                [f"{self.base!r}D", *(tree.sql(tree.values) for tree in self.trees)]
            )
        )
        return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``min_gain`` is the minimum log loss reduction required to split a node."""

    max_trees: int = 12
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 1.0

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> BoostedTrees:
        """Fit a model on all rows of ``df``. The numeric ``features`` and boolean ``label`` must be non-null."""
        probabilities = [i / self.bins for i in range(1, self.bins)]
        quantiles = df.approxQuantile(list(features), probabilities, 0.1 / self.bins)
        bin_edges = {
            name: sorted(set(values)) for name, values in zip(features, quantiles)
        }
        binned = df.groupBy(
            *(_bin_upper_bound(name, bin_edges[name]) for name in features)
        ).agg(F.count("*").alias("_rows"), F.count_if(label).alias("_positives"))
        with ScratchTables(df.sparkSession) as scratch:
            binned = scratch.store(binned)
            count, positives = binned.agg(
                *(F.zeroifnull(F.sum(c)) for c in ("_rows", "_positives"))
            ).first()
            model = BoostedTrees(math.log((positives + 1) / (count - positives + 1)))
            while len(model.trees) < self.max_trees:
                tree = self._grow(
                    binned.withColumn("_chance", model.probability()), features
                )
                if not tree.splits:
                    break
                model.trees.append(tree)
        return model

    def _grow(self, scored: DataFrame, features: Sequence[str]) -> Tree:
        expected_positives = F.col("_rows") * F.col("_chance")
        tree, frontier = Tree(), [1]
        for _ in range(self.depth):
            histogram = (
                scored.select(
                    F.expr(tree.sql()).alias("node"),
                    (expected_positives - F.col("_positives")).alias("gradient"),
                    (expected_positives * (1 - F.col("_chance"))).alias("curvature"),
                    F.array(*features).alias("tops"),
                )
                .select(
                    "node",
                    "gradient",
                    "curvature",
                    F.posexplode("tops").alias("feature", "top"),
                )
                .groupBy("node", "feature", "top")
                .sum("gradient", "curvature")
            )
            bins = defaultdict(list)
            for node, feature_index, *bin_stats in sorted(histogram.collect()):
                bins[node, features[feature_index]].append(bin_stats)
            for node in frontier:
                self._split(tree, node, {name: bins[node, name] for name in features})
            frontier = [
                2 * node + side
                for node in frontier
                if node in tree.splits
                for side in (0, 1)
            ]
            if not frontier:
                break
        return tree

    def _split(self, tree: Tree, node: int, histograms: dict[str, list]) -> None:
        """Apply the node's best split and set its children's values, if the gain exceeds ``min_gain``."""
        best_gain = self.min_gain
        for feature, bins in histograms.items():
            total = sum(gradient for _, gradient, _ in bins), sum(
                hessian for _, _, hessian in bins
            )
            left = 0.0, 0.0
            for threshold, gradient, hessian in bins[:-1]:
                left = left[0] + gradient, left[1] + hessian
                right = total[0] - left[0], total[1] - left[1]
                gain = (
                    self._loss_saved(*left)
                    + self._loss_saved(*right)
                    - self._loss_saved(*total)
                )
                # Use a tolerance so floating-point summation order cannot break ties between equal splits.
                if gain > best_gain * (1 + 1e-9):
                    best_gain, tree.splits[node] = gain, (feature, threshold)
                    tree.values |= {
                        2 * node: self._step(*left),
                        2 * node + 1: self._step(*right),
                    }

    def _loss_saved(self, gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + self.l2) / 2

    def _step(self, gradient: float, hessian: float) -> float:
        return round(-self.learning_rate * gradient / (hessian + self.l2), 6)


def _bin_upper_bound(feature: str, bin_edges: Sequence[float]) -> Column:
    """Map a feature value to its bin's upper edge, which every tree routes the same way as the raw value."""
    when_clauses = " ".join(
        f"WHEN `{feature}` <= {edge!r}D THEN {edge!r}D" for edge in bin_edges
    )
    return F.expr(f"CASE {when_clauses} WHEN TRUE THEN DOUBLE('Infinity') END").alias(
        feature
    )
