"""Scores, probabilities and decisions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def logistic(margin: Column) -> Column:
    """1 / (1 + exp(-margin)): a probability from a decision margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def holdout_score(prob: str = "prob", margin: str = "margin") -> Column:
    """The stored probability, or the logistic of the margin for models without one."""
    return F.coalesce(F.col(prob), logistic(F.col(margin)))


def decide(prob: Column, threshold: Column | float) -> Column:
    """1 when prob >= threshold (equality counts as positive), 0 below, null for a null prob."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(prob.isNull(), F.lit(None).cast("int")).when(prob >= t, F.lit(1)).otherwise(F.lit(0))


def finite_or_null(x: Column) -> Column:
    """x when it is a finite double, else null."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def is_finite(x: Column) -> Column:
    """True for a non-null, finite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def zero_if_missing(x: Column) -> Column:
    """Null, NaN and infinite values become 0.0."""
    return F.coalesce(finite_or_null(x), F.lit(0.0))
