"""Classification metrics as column expressions over confusion counts.

Every ratio treats 0/0 as 0, matching the usual "zero division gives 0" rule:

    precision = tp / (tp + fp)          recall = tp / (tp + fn)
    pos_f1    = 2tp / (2tp + fp + fn)   neg_f1 = 2tn / (2tn + fp + fn)
    weighted_f1 = (pos_f1 * (tp + fn) + neg_f1 * (tn + fp)) / (tp + fp + fn + tn)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_COLS = ["tp", "fp", "fn", "tn"]
RATIO_COLS = ["weighted_f1", "pos_f1", "precision_pos", "recall_pos"]
EVALUATION_COLS = RATIO_COLS + COUNT_COLS + ["threshold"]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0 (never an ANSI division error)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(label: Column, decision: Column) -> list[Column]:
    """Aggregate expressions counting tp, fp, fn, tn; label and decision are 0/1."""
    return [
        F.count_if((label == 1) & (decision == 1)).alias("tp"),
        F.count_if((label == 0) & (decision == 1)).alias("fp"),
        F.count_if((label == 1) & (decision == 0)).alias("fn"),
        F.count_if((label == 0) & (decision == 0)).alias("tn"),
    ]


def precision(tp="tp", fp="fp") -> Column:
    return safe_ratio(F.col(tp), F.col(tp) + F.col(fp))


def recall(tp="tp", fn="fn") -> Column:
    return safe_ratio(F.col(tp), F.col(tp) + F.col(fn))


def pos_f1(tp="tp", fp="fp", fn="fn") -> Column:
    return safe_ratio(2 * F.col(tp), 2 * F.col(tp) + F.col(fp) + F.col(fn))


def neg_f1(tn="tn", fp="fp", fn="fn") -> Column:
    return safe_ratio(2 * F.col(tn), 2 * F.col(tn) + F.col(fp) + F.col(fn))


def weighted_f1() -> Column:
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    weighted = pos_f1() * (F.col("tp") + F.col("fn")) + neg_f1() * (F.col("tn") + F.col("fp"))
    return F.when(total == 0, F.lit(0.0)).otherwise(weighted / total.cast("double"))


def ratio_columns() -> list[Column]:
    """The four ratios of an evaluation, computed from tp/fp/fn/tn columns."""
    return [
        weighted_f1().alias("weighted_f1"),
        pos_f1().alias("pos_f1"),
        precision().alias("precision_pos"),
        recall().alias("recall_pos"),
    ]
