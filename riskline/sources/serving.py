"""The bundle in service: numbered versions and a pointer that is written last.

Layout of a serving folder::

    versions/v=000001/   a linear bundle's two tables and the comparison that promoted it
    serving/v=000001/    marks the version as promoted; the highest finished mark counts

A run that stops before its mark is finished leaves the earlier bundle in service,
and its half-written version is never read.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.sources import bundles, storage
from riskline.sources.tables import table_path


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n[2:]) for n in storage.child_names(spark, folder) if n.startswith("v="))


def serving_version(spark: SparkSession, store: str) -> str | None:
    """The folder of the version in service; None before the first promotion."""
    marks = os.path.join(store, "serving")
    for v in reversed(_numbers(spark, marks)):
        if "_SUCCESS" in storage.child_names(spark, os.path.join(marks, f"v={v:06d}")):
            return os.path.join(store, "versions", f"v={v:06d}")
    return None


def load_serving(spark: SparkSession, store: str) -> bundles.Bundle | None:
    """The bundle in service; None before the first promotion."""
    folder = serving_version(spark, store)
    return None if folder is None else bundles.load_bundle(spark, folder, int(folder[-6:]))


def promote(spark: SparkSession, store: str, bundle: bundles.Bundle, comparison: DataFrame) -> str:
    """Save a linear bundle with its comparison as the next version, then put it in service."""
    number = max([0, *_numbers(spark, os.path.join(store, "versions"))]) + 1
    folder = os.path.join(store, "versions", f"v={number:06d}")
    info = json.dumps({"model_name": bundle.model_name, "threshold": bundle.threshold})
    head = spark.createDataFrame([(number, number, bundle.model_name, bundle.intercept, "\n".join(bundle.features), info)],
                                 "bundle_id bigint, run_id bigint, model_name string, intercept double, feature_list string, info_json string")
    head.withColumn("created_at", F.current_timestamp()).write.parquet(table_path(folder, "model_bundles"))
    rows = [(number, i, f, bundle.means[f], bundle.scales[f], bundle.coefficients[f]) for i, f in enumerate(bundle.features)]
    spark.createDataFrame(rows, "bundle_id bigint, position int, feature_name string, mean double, scale double, coefficient double") \
        .coalesce(1).write.parquet(table_path(folder, "bundle_features"))
    comparison.coalesce(1).write.parquet(table_path(folder, "comparison"))
    spark.createDataFrame([(number,)], "version bigint").write.parquet(os.path.join(store, "serving", f"v={number:06d}"))
    return folder
