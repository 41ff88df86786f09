"""Small regression models fitted from a single aggregation.

Spark reduces the training data to sufficient statistics of bounded size, and only those are
collected. An iterative trainer would scan the data once per iteration and fold. A weak prior keeps
both fits well-defined on empty, constant or single-class input.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEWTON_STEPS = 25


def weighted_sum(
    features: Sequence[Column], weights: Sequence[Column | float]
) -> Column:
    """Return the dot product of ``features`` and ``weights``."""
    return sum(
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], label: Column, prior: Sequence[float]
) -> list[float]:
    """Fit a ridge regression regularized toward ``prior`` and return its weights."""
    col_names = [f"x{i}" for i in range(len(features) + 1)]
    product_exprs = [
        f"sum({left} * {right})" for left in col_names[:-1] for right in col_names
    ]
    sums = (
        df.select(*features, label).toDF(*col_names).selectExpr(*product_exprs).first()
    )
    moments = np.array([value or 0.0 for value in sums]).reshape(
        len(features), len(col_names)
    )
    gram = moments[:, :-1] + np.eye(len(features))
    rhs = moments[:, -1] + prior
    return np.linalg.solve(gram, rhs).tolist()


def with_held_out_probability(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    key: str,
    output_col: str,
    num_folds: int,
) -> DataFrame:
    """Add ``output_col`` with the out-of-fold logistic regression probability of ``label``.

    Rows are hashed into folds by ``key``, and each fold is scored by a model trained on the others.
    Rows with a null label are scored but excluded from training. ``features`` must have a bounded
    number of value combinations, because one row per fold and combination is collected.
    """
    fold = F.pmod(F.xxhash64(key), F.lit(num_folds)).cast("int")
    grouped = df.filter(label.isNotNull()).groupBy(F.struct(fold, *features))
    group_counts = grouped.agg(F.count_if(label), F.count("*")).collect()
    stats = np.array(
        sorted((*group_key, *counts) for group_key, *counts in group_counts),
        dtype=float,
    )
    stats = stats.reshape(len(group_counts), len(features) + 3)
    models = [
        _fit_logistic(stats[stats[:, 0] != test_fold, 1:])
        for test_fold in range(num_folds)
    ]
    weights = [
        F.lit(weight_by_fold)[fold] for weight_by_fold in np.transpose(models).tolist()
    ]
    return df.withColumn(output_col, 1 / (1 + F.exp(-weighted_sum(features, weights))))


def _fit_logistic(stats: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method on rows of ``(*features, positives, total)``."""
    features = stats[:, :-2]
    positives = stats[:, -2]
    totals = stats[:, -1]
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (positives - totals * probs) - weights
        hessian = (features.T * totals * probs * (1 - probs)) @ features + np.eye(
            len(weights)
        )
        weights += np.linalg.solve(hessian, gradient)
    return weights
