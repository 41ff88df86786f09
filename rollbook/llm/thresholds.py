"""Decision lists and trees, fitted on a small pandas DataFrame and applied as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, Column] | pd.DataFrame
# Scores candidate splits from (matching positives, matching rows, total positives, total rows).
SplitCriterion = Callable[[np.ndarray, np.ndarray, int, int], np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold comparison (``>`` or ``<=``) on a single feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> Column | pd.Series:
        """Evaluate the condition on Spark columns or a pandas DataFrame."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> Column | pd.Series:
        """Evaluate the rule on Spark columns or a pandas DataFrame."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules that predict the positive class, evaluated in order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string column, or null if no rule matches."""
        cases = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            cases = cases.when(rule.holds(features), str(rule))
        return cases


@dataclass(frozen=True)
class Leaf:
    """A leaf node with a constant prediction."""

    positive: bool

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction as a boolean column."""
        return F.lit(self.positive)


@dataclass(frozen=True)
class DecisionNode:
    """An internal node that splits on a condition."""

    condition: Condition
    met: Leaf | DecisionNode
    unmet: Leaf | DecisionNode

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction as a boolean column."""
        when_met = F.when(self.condition.holds(features), self.met.verdict(features))
        return when_met.otherwise(self.unmet.verdict(features))


DecisionTree = Leaf | DecisionNode


def fit_decision_list(
    features: pd.DataFrame, labels: pd.Series, min_precision: float = 0.8
) -> DecisionList:
    """Fit a decision list by sequential covering of the positive rows (Cohen, ICML 1995).

    Each iteration grows one candidate rule per feature on two thirds of the uncovered rows, prunes
    it on the remaining third, and adds the most precise candidate to the list. Fitting stops when
    no candidate reaches ``min_precision``, with each condition penalized as one false positive.
    """
    rules = []
    while labels.any():
        holdout = labels.groupby(labels).cumcount() % 3 == 2
        grown = [
            _grow_rule(features[~holdout], labels[~holdout], feature)
            for feature in features
        ]
        pruned = [
            _prune_rule(conds, features[holdout], labels[holdout])
            for conds in grown
            if conds
        ]
        precisions = {
            rule: _penalized_precision(rule, features, labels) for rule in pruned
        }
        if max(precisions.values(), default=0) < min_precision:
            break
        rules.append(max(precisions, key=precisions.get))
        uncovered = ~rules[-1].holds(features)
        features, labels = features[uncovered], labels[uncovered]
    return DecisionList(tuple(rules))


def fit_decision_tree(
    features: pd.DataFrame,
    labels: pd.Series,
    max_depth: int,
    priority_features: Sequence[str] = (),
) -> DecisionTree:
    """Fit a tree of at most ``max_depth``, splitting on the largest decrease in Gini impurity.

    Leaves predict the majority class, and ties are positive. ``priority_features`` are tried in
    order before all others. On a small dataset, this stops a spurious pattern in a count feature
    from displacing a flag that is known to matter.
    """
    subsets = (
        [features[[feature]] for feature in priority_features] + [features]
        if max_depth
        else []
    )
    conditions = (
        _find_best_condition(subset, labels, _gini_gain) for subset in subsets
    )
    condition = next(filter(None, conditions), None)
    if condition is None:
        return Leaf(bool(2 * labels.sum() >= len(labels)))
    matched = condition.holds(features)
    children = [
        fit_decision_tree(
            features[mask], labels[mask], max_depth - 1, priority_features
        )
        for mask in (matched, ~matched)
    ]
    return (
        children[0]
        if children[0] == children[1]
        else DecisionNode(condition, *children)
    )


def _grow_rule(
    features: pd.DataFrame, labels: pd.Series, first_feature: str
) -> tuple[Condition, ...]:
    """Greedily add conditions by information gain until no negatives remain or none has a gain."""
    conditions = []
    condition = _find_best_condition(
        features[[first_feature]], labels, _information_gain
    )
    while condition:
        conditions.append(condition)
        matched = condition.holds(features)
        features = features[matched]
        labels = labels[matched]
        condition = _find_best_condition(features, labels, _information_gain)
    return tuple(conditions)


def _penalized_precision(
    rule: Rule, features: pd.DataFrame, labels: pd.Series
) -> float:
    covered = labels[rule.holds(features)]
    return covered.sum() / (len(covered) + len(rule.conditions))


def _prune_rule(
    conditions: tuple[Condition, ...], features: pd.DataFrame, labels: pd.Series
) -> Rule:
    """Return the shortest rule prefix that maximizes true positives minus false positives."""

    def score_rule(rule: Rule) -> int:
        covered = labels[rule.holds(features)]
        return 2 * covered.sum() - len(covered)

    return max(
        (Rule(conditions[: i + 1]) for i in range(len(conditions))), key=score_rule
    )


def _find_best_condition(
    features: pd.DataFrame, labels: pd.Series, criterion: SplitCriterion
) -> Condition | None:
    """Return the condition with the highest gain, or None if no split has a positive gain.

    Evaluates every threshold between adjacent values of every feature, in both directions.
    """
    best_condition, best_gain = None, 1e-9
    all_positives = int(labels.sum())
    all_rows = len(labels)
    for feature in features:
        order = np.argsort(features[feature].to_numpy(float), kind="stable")
        values = features[feature].to_numpy(float)[order]
        splits = np.flatnonzero(values[:-1] < values[1:])
        if not len(splits):
            continue
        positives = np.cumsum(labels.to_numpy()[order])[splits]
        rows = splits + 1
        branch_counts = {
            True: (all_positives - positives, all_rows - rows),
            False: (positives, rows),
        }
        for above, counts in branch_counts.items():
            gains = criterion(*counts, all_positives, all_rows)
            if gains.max() > best_gain:
                split = splits[gains.argmax()]
                best_gain = gains.max()
                best_condition = Condition(
                    feature, above, float(values[split : split + 2].mean())
                )
    return best_condition


def _information_gain(
    positives: np.ndarray, rows: np.ndarray, all_positives: int, all_rows: int
) -> np.ndarray:
    lift = np.maximum(positives, 1) * all_rows / (rows * max(all_positives, 1))
    return positives * np.log2(lift)


def _gini_gain(
    positives: np.ndarray, rows: np.ndarray, all_positives: int, all_rows: int
) -> np.ndarray:
    purity = positives**2 / rows + (all_positives - positives) ** 2 / (all_rows - rows)
    return purity - all_positives**2 / all_rows
