"""Comparison of live messages with the rows that models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.scores import finite_or_null
from riskline.operators.running import running_totals
from riskline.plans.messages import decode_features
from riskline.plans.survey import training_rows
from riskline.schema import FEATURES, MESSAGE_KEY
from riskline.session import checkpoint_root
from riskline.sources.messages import read_topic


def value_counts(rows: DataFrame, features: list[str], name: str) -> DataFrame:
    """How often each value of each feature occurs, missing and non-finite ones as null."""
    # Adding 0.0 turns -0.0 into 0.0.
    cells = F.array(*[F.struct(F.lit(f).alias("feature_name"), (finite_or_null(F.col(f)) + F.lit(0.0)).alias("value"))
                      for f in features])
    return rows.select(F.inline(cells)).groupBy("feature_name", "value").agg(F.count(F.lit(1)).alias(name))


def compare_features(train: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: counts, means and the largest gap between the two distributions.

    The gap is the largest difference between the shares of values up to any number
    (0 for equal distributions, 1 for separate ones). Only distinct values with their
    counts are sorted, never the rows.
    """
    spark = train.sparkSession
    checkpoint_root(spark)
    both = (value_counts(train, features, "in_train").withColumn("in_live", F.lit(0).cast("bigint"))
            .unionByName(value_counts(live, features, "in_live").withColumn("in_train", F.lit(0).cast("bigint")))
            .groupBy("feature_name", "value").agg(F.sum("in_train").alias("in_train"), F.sum("in_live").alias("in_live"))
            .checkpoint())
    present = F.col("value").isNotNull()
    totals = both.groupBy("feature_name").agg(
        *[F.coalesce(F.sum(F.when(present, F.col(f"in_{side}"))), F.lit(0)).alias(f"{side}_rows") for side in ("train", "live")],
        F.coalesce(F.sum(F.when(~present, F.col("in_live"))), F.lit(0)).alias("live_missing"),
        *[F.sum(F.col("value") * F.col(f"in_{side}")).alias(f"{side}_sum") for side in ("train", "live")])
    below = running_totals(both.filter(present), ["feature_name"], F.col("value"), {"train_below": "in_train", "live_below": "in_live"})
    # One row per feature on the right side.
    shares = below.join(F.broadcast(totals), "feature_name").filter("train_rows > 0 and live_rows > 0")
    gaps = shares.groupBy("feature_name").agg(
        F.max(F.abs(F.col("train_below") / F.col("train_rows") - F.col("live_below") / F.col("live_rows"))).alias("max_gap"))
    names = spark.createDataFrame([(f,) for f in features], "feature_name string")
    counts = ["train_rows", "live_rows", "live_missing"]
    return names.join(totals, "feature_name", "left").join(gaps, "feature_name", "left").select(
        "feature_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        *[F.when(F.col(f"{side}_rows") > 0, F.col(f"{side}_sum") / F.col(f"{side}_rows")).alias(f"{side}_mean") for side in ("train", "live")],
        "max_gap")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the input messages has moved from the training rows.

    Messages landed twice count once; redeliveries at other offsets count again.
    """
    live = decode_features(read_topic(spark, data_dir, "health_messages").dropDuplicates(MESSAGE_KEY))
    return compare_features(training_rows(spark, data_dir), live, FEATURES)
