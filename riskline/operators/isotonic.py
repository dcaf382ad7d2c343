"""Isotonic regression of 0/1 labels on scores, per group.

The fit is the non-decreasing step function with the least squared error. Scores are
reduced to counts, dealt out by ranges, and neighbours that break the order are
pooled within each range; pooling what is left of all ranges once more gives the
same steps as pooling everything at once. With whole numbers as counts, n of them
leave no more than about n^(2/3) steps, so the second pass is small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.operators.running import running_totals

STEP = ["from_score", "positives", "rows"]


def _pooling(groups: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that pools steps sorted by group and score until each group's shares rise."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, steps = None, []
        for batch in batches:
            for *own, start, positives, rows in batch[groups + STEP].itertuples(index=False, name=None):
                if own != group:
                    if steps:
                        yield pd.DataFrame([[*group, *s] for s in steps], columns=groups + STEP)
                    group, steps = own, []
                # Shares are compared as products of whole numbers, so equal ones are seen as equal.
                while steps and steps[-1][1] * rows >= positives * steps[-1][2]:
                    start, more, others = steps.pop()
                    positives, rows = positives + more, rows + others
                steps.append((start, positives, rows))
        if steps:
            yield pd.DataFrame([[*group, *s] for s in steps], columns=groups + STEP)
    return run


def isotonic_steps(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Fit each group's steps from its rows (score, label): from_score, positives, rows and their share, calibrated.

    Group columns and scores must not be null.
    """
    counts = scored.groupBy(*groups, F.col("score").alias("from_score")).agg(
        F.count_if(F.col("label") == 1).alias("positives"), F.count(F.lit(1)).alias("rows"))
    pool, order = _pooling(groups), [*groups, "from_score"]
    ranges = counts.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pool, counts.schema)
    steps = ranges.repartition(*groups).sortWithinPartitions(*order).mapInPandas(pool, counts.schema)
    return steps.withColumn("calibrated", F.col("positives") / F.col("rows"))


def apply_steps(scored: DataFrame, steps: DataFrame, groups: list[str], key: str) -> DataFrame:
    """Add to each row the value of its group's step, the first step's for scores below all; groups without steps go.

    Steps and rows are put in one order. A running total of the changes from step to
    step then gives each row the counts of its own step, without a join. ``key`` tells
    the rows of a group apart.
    """
    before = Window.partitionBy(*groups).orderBy("from_score")
    changes = [(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(f"_{c}") for c in ("positives", "rows")]
    start = F.when(F.lag("rows").over(before).isNull(), F.lit(float("-inf"))).otherwise(F.col("from_score"))
    starts = steps.select(*groups, start.alias("_at"), F.lit(0).alias("_kind"), *changes)
    rows = scored.select(*groups, F.col("score").alias("_at"), F.lit(1).alias("_kind"), F.lit(0).cast("long").alias("_positives"),
                         F.lit(0).cast("long").alias("_rows"), F.struct(*[c for c in scored.columns if c not in groups]).alias("_row"))
    placed = running_totals(starts.unionByName(rows, allowMissingColumns=True), groups, F.struct("_at", "_kind", f"_row.{key}"),
                            {"_of": "_positives", "_in": "_rows"})
    return placed.where((F.col("_kind") == 1) & (F.col("_in") > 0)).select(*groups, "_row.*", (F.col("_of") / F.col("_in")).alias("calibrated"))
