"""Histogram-based gradient-boosted trees for binary classification, scored as SQL expressions.

Each tree level requires one aggregation of gradients by node, feature and bin. That histogram has
at most `2**depth * features * NUM_BINS` rows regardless of the number of examples, and no
example-level data is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
)

from dealtrail.llm.workspace import Workspace

NUM_BINS = 256

_PATTERNS_PER_TASK = 250_000


def bin_feature(value: Column) -> Column:
    """Floor and clamp a feature to an integer bin from 0 to `NUM_BINS - 1`. Nulls map to 0."""
    return least(greatest(floor(value), lit(0)), lit(NUM_BINS - 1)).cast("int")


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.4
    ridge: float = 1.0
    min_gain: float = 0.5
    # With imbalanced labels the loss is nearly flat, so an unclipped Newton step would overshoot.
    max_step: float = 4.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node n routes bins <= its threshold to 2n, else 2n + 1."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql: Callable[[int], str], node: int = 1) -> str:
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_sql, 2 * node)
        right = self.sql(leaf_sql, 2 * node + 1)
        return f"IF(`{feature}` <= {threshold}, {left}, {right})"

    def value_sql(self) -> str:
        return self.sql(lambda node: f"{self.values[node]!r}D")


@dataclass(frozen=True)
class BoostedTrees:
    prior_log_odds: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        terms = [
            f"{self.prior_log_odds!r}D",
            *(tree.value_sql() for tree in self.trees),
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


class _Split(NamedTuple):
    gain: float
    feature: int
    last_bin: int
    low_value: float
    high_value: float


def fit_trees(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Minimise logistic loss on all examples, given `bin_feature` features and a boolean label.

    Ties between splits go to the earlier feature, then the lower bin. Training stops early when no
    split exceeds `min_gain`. With no examples, the model always predicts 0.5.
    """
    with Workspace(examples.sparkSession) as workspace:
        counts_df = workspace.materialize(
            examples.groupBy(*feature_cols).agg(
                count("*").alias("_examples"), count_if(label_col).alias("_positives")
            )
        )
        num_groups, num_examples, num_positives = counts_df.agg(
            count("*"), F.sum("_examples"), F.sum("_positives")
        ).first()
        if not num_groups:
            return BoostedTrees(0.0)
        model = BoostedTrees(
            math.log((num_positives + 0.5) / (num_examples - num_positives + 0.5))
        )
        counts_df = counts_df.coalesce(
            math.ceil(num_groups / _PATTERNS_PER_TASK)
        ).persist()
        try:
            for _ in range(params.trees):
                tree = _grow_tree(counts_df, feature_cols, model, params)
                if not tree.splits:
                    break
                model = BoostedTrees(model.prior_log_odds, (*model.trees, tree))
        finally:
            counts_df.unpersist()
        return model


def _grow_tree(
    counts_df: DataFrame,
    feature_cols: Sequence[str],
    model: BoostedTrees,
    params: BoostingParams,
) -> Tree:
    scored_df = counts_df.withColumn("_p", model.probability())
    tree, active_nodes = Tree(), [1]
    for _ in range(params.depth):
        histogram = (
            scored_df.withColumn("_node", expr(tree.sql(str)))
            .where(col("_node").isin(active_nodes))
            .select(
                col("_node").alias("node"),
                posexplode(array(*feature_cols)).alias("feature", "bin"),
                expr("_positives - _examples * _p AS residual"),
                expr("_examples * _p * (1 - _p) AS weight"),
            )
            .groupBy("node", "feature", "bin")
            .agg(F.sum("residual").alias("residual"), F.sum("weight").alias("weight"))
        )
        active_nodes = []
        for node, node_histogram in groupby(
            sorted(histogram.collect()), attrgetter("node")
        ):
            if split := _find_best_split(list(node_histogram), params):
                tree.splits[node] = (feature_cols[split.feature], split.last_bin)
                tree.values |= {
                    2 * node: split.low_value,
                    2 * node + 1: split.high_value,
                }
                active_nodes += [2 * node, 2 * node + 1]
        if not active_nodes:
            break
    return tree


def _find_best_split(histogram: list[Row], params: BoostingParams) -> _Split | None:
    """Return the split with the highest gain, or None if no gain exceeds `min_gain`.

    Gains and leaf values are rounded so results do not depend on floating-point summation order.
    """

    def leaf_score(residual: float, weight: float) -> float:
        return residual**2 / (weight + params.ridge)

    def leaf_value(residual: float, weight: float) -> float:
        step = min(
            max(residual / (weight + params.ridge), -params.max_step), params.max_step
        )
        return round(params.learning_rate * step, 6)

    splits = []
    for feature, group in groupby(histogram, attrgetter("feature")):
        bins = list(group)
        parent = (sum(row.residual for row in bins), sum(row.weight for row in bins))
        left = (0.0, 0.0)
        for row in bins[:-1]:
            left = (left[0] + row.residual, left[1] + row.weight)
            right = (parent[0] - left[0], parent[1] - left[1])
            gain = round(
                leaf_score(*left) + leaf_score(*right) - leaf_score(*parent), 4
            )
            if gain > params.min_gain:
                splits.append(
                    _Split(
                        gain, feature, row.bin, leaf_value(*left), leaf_value(*right)
                    )
                )
    return max(splits, key=attrgetter("gain"), default=None)
