"""Running totals over sorted rows, with no group sorted in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.session import checkpoint_root


def running_totals(rows: DataFrame, groups: list[str], order: Column, sums: dict[str, str]) -> DataFrame:
    """Add to each row the sum of all rows of its group up to it, itself included.

    ``sums`` maps new columns to the columns they add up. Rows of a group need
    different values of ``order``. Rows are dealt out by ranges of group and order,
    so that a large group spans many parts. The sums of all parts, a few numbers for
    each, give every part what comes before it.
    """
    checkpoint_root(rows.sparkSession)
    # Ranges are drawn from a sample, so the parts are written once and read back.
    parts = (rows.withColumn("_order", order).repartitionByRange(*groups, "_order")
             .withColumn("_part", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(*groups, "_part").agg(*[F.sum(c).alias(f"_all_{new}") for new, c in sums.items()]).select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_part").alias("_of"),
        *[F.coalesce(F.sum(f"_all_{new}").over(before), F.lit(0)).alias(f"_before_{new}") for new in sums])
    inside = Window.partitionBy(*groups, "_part").orderBy("_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = F.col("_part") == F.col("_of")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    summed = parts.select("*", *[F.sum(c).over(inside).alias(f"_in_{new}") for new, c in sums.items()]).join(offsets, same)
    return summed.select(*rows.columns, *[(F.col(f"_before_{new}") + F.col(f"_in_{new}")).alias(new) for new in sums])
