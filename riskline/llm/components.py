"""Connected groups of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import saved


def connected_groups(links: DataFrame) -> DataFrame:
    """Give each node its group, the smallest node that links lead to.

    ``links`` has long columns a and b; the result has node and root, roots
    included. Rounds of star contraction link every node's larger neighbours to its
    smallest one, until every node hangs on its root. No group is ever gathered in
    one place, and each round starts from written tables.
    """
    pairs = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        for both in (True, False):
            ends = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else pairs
            least = saved(ends.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least")))
            hung = ends.join(least, F.col("a") == F.col("node"))
            moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if both else hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
            if not both:
                moved = moved.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
            pairs = saved(moved.where("a != b").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
