"""Saved model bundles: feature order, scaler statistics, coefficients and threshold.

A bundle row names its model family, its feature order (one name per line of
``feature_list``; lines are trimmed and blank ones ignored), an optional
intercept and a JSON run summary. ``bundle_features`` holds per feature the
scaler mean and scale and, for linear models, the coefficient on the scaled
feature. Missing pieces get defaults: a null mean reads as 0, a null or zero
scale as 1, and a missing, unreadable or threshold-less summary gives the
decision threshold 0.5.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.messages import json_object_map
from riskline.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 0.5
LINEAR_MODELS = ("logistic_regression", "linear_svc")


def feature_order(feature_list: Column) -> Column:
    """The trimmed, non-blank lines of a feature list, in order."""
    lines = F.transform(F.split(feature_list, "\n"), lambda x: F.trim(x))
    return F.filter(lines, lambda x: x != "")


def info_threshold(info_json: Column) -> Column:
    """The summary's threshold (a number or a numeric string), else null."""
    return json_object_map(info_json).getItem("threshold").try_cast("double")


def bundle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bundle with its parsed feature order and effective threshold."""
    mb = read_table(spark, data_dir, "model_bundles", spread_rows=False)
    return mb.select(
        "bundle_id", "run_id", "created_at", "model_name", "intercept",
        feature_order(F.col("feature_list")).alias("features"),
        info_threshold(F.col("info_json")).alias("_info_threshold"),
    ).select("*", F.coalesce("_info_threshold", F.lit(DEFAULT_THRESHOLD)).alias("threshold"))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bundle and position: trimmed name, mean and scale with defaults, coefficient as stored."""
    bf = read_table(spark, data_dir, "bundle_features", spread_rows=False)
    scale = F.when(F.col("scale").isNull() | (F.col("scale") == 0), F.lit(1.0)).otherwise(F.col("scale"))
    return bf.select("bundle_id", "position", F.trim("feature_name").alias("feature_name"),
                     F.coalesce("mean", F.lit(0.0)).alias("mean"), scale.alias("scale"),
                     F.col("scale").alias("raw_scale"), "coefficient")


def check_bundles(heads: DataFrame, stats: DataFrame) -> None:
    """Raise an error if a bundle lacks its feature list, scaler or linear model; warn where 0.5 stands in for a threshold."""
    held = stats.groupBy("bundle_id").agg(F.count("coefficient").alias("coefficients"))
    state = heads.join(held, "bundle_id", "left").select(
        "bundle_id", F.when(F.size("features") == 0, "feature list")
        .when(F.col("coefficients").isNull(), "scaler")
        .when(F.col("model_name").isin(*LINEAR_MODELS) & (F.col("coefficients") == 0), "model").alias("missing"),
        F.col("_info_threshold").isNull().alias("no_threshold"))
    # One row per saved bundle at most, and only those with a finding.
    found = state.filter("missing is not null or no_threshold").orderBy("bundle_id").collect()
    for r in found:
        if r["missing"]:
            raise ValueError(f"bundle {r['bundle_id']} has no {r['missing']}")
    for r in found:
        log.warning("bundle %s: no readable threshold in its summary, using %s", r["bundle_id"], DEFAULT_THRESHOLD)


def loaded_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bundle's statistics with its feature count and threshold, defaults applied; incomplete bundles are an error."""
    heads, stats = bundle_table(spark, data_dir), feature_statistics(spark, data_dir)
    check_bundles(heads, stats)
    counted = heads.select("bundle_id", F.size("features").cast("int").alias("n_features"), "threshold")
    return stats.join(counted, on="bundle_id", how="inner").select(
        "bundle_id", "position", "feature_name", "mean", "scale", "coefficient", "n_features", "threshold")


@dataclass
class Bundle:
    """One bundle's parameters, small enough to live on the driver and become literals."""

    bundle_id: int
    model_name: str
    intercept: float | None
    features: list[str]
    threshold: float
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    raw_scales: dict[str, float | None] = field(default_factory=dict)
    coefficients: dict[str, float | None] = field(default_factory=dict)


def load_bundles(spark: SparkSession, data_dir: str, bundle_ids: list[int]) -> list[Bundle]:
    """Load several bundles with two small collects; a missing bundle, feature list or scaler is an error.

    ``model_bundles`` holds one row per saved bundle and ``bundle_features`` one
    row per bundle feature, so the rows of the requested bundles are few.
    """
    wanted = [int(i) for i in bundle_ids]
    heads = {r["bundle_id"]: r for r in
             bundle_table(spark, data_dir).filter(F.col("bundle_id").isin(wanted)).collect()}
    stats: dict[int, list] = {}
    for r in feature_statistics(spark, data_dir).filter(F.col("bundle_id").isin(wanted)).collect():
        stats.setdefault(r["bundle_id"], []).append(r)
    out = []
    for bundle_id in wanted:
        b = heads.get(bundle_id)
        if b is None:
            raise ValueError(f"bundle {bundle_id} not found")
        if not b["features"]:
            raise ValueError(f"bundle {bundle_id} has an empty feature list")
        if b["_info_threshold"] is None:
            log.warning("bundle %s: no readable threshold in its summary, using %s", bundle_id, DEFAULT_THRESHOLD)
        rows = stats.get(bundle_id)
        if not rows:
            raise ValueError(f"bundle {bundle_id} has no scaler statistics")
        by_name = {r["feature_name"]: r for r in rows}
        missing = [f for f in b["features"] if f not in by_name]
        if missing:
            raise ValueError(f"bundle {bundle_id} lacks scaler statistics for {missing}")
        out.append(Bundle(
            bundle_id=b["bundle_id"], model_name=b["model_name"], intercept=b["intercept"],
            features=list(b["features"]), threshold=float(b["threshold"]),
            means={k: r["mean"] for k, r in by_name.items()},
            scales={k: r["scale"] for k, r in by_name.items()},
            raw_scales={k: r["raw_scale"] for k, r in by_name.items()},
            coefficients={k: r["coefficient"] for k, r in by_name.items()},
        ))
    return out


def load_bundle(spark: SparkSession, data_dir: str, bundle_id: int) -> Bundle:
    """Load one bundle; a missing bundle, feature list or scaler is an error."""
    return load_bundles(spark, data_dir, [bundle_id])[0]


def bundle_ids(spark: SparkSession, data_dir: str, model_names: tuple[str, ...] | None = None,
               all_features: list[str] | None = None) -> list[int]:
    """Bundle ids in ascending order, optionally only of some families or holding all given features."""
    b = bundle_table(spark, data_dir)
    if model_names:
        b = b.filter(F.col("model_name").isin(*model_names))
    if all_features:
        stats = feature_statistics(spark, data_dir).groupBy("bundle_id").agg(
            F.collect_set("feature_name").alias("_names"))
        b = b.join(stats, on="bundle_id", how="inner").filter(
            F.size(F.array_except(F.array(*[F.lit(f) for f in all_features]), F.col("_names"))) == 0)
    return [r["bundle_id"] for r in b.select("bundle_id").orderBy("bundle_id").collect()]


def default_bundle_id(spark: SparkSession, data_dir: str, model_names: tuple[str, ...] | None = None,
                      all_features: list[str] | None = None) -> int:
    """The lowest bundle id meeting the requirements."""
    ids = bundle_ids(spark, data_dir, model_names, all_features)
    if not ids:
        raise ValueError("no saved bundle meets the requirements")
    return ids[0]


def latest_bundle_id(spark: SparkSession, data_dir: str, model_name: str, all_features: list[str] | None = None) -> int:
    """The newest bundle of a family, optionally among those whose feature list names all given features."""
    b = bundle_table(spark, data_dir).filter(F.col("model_name") == model_name)
    if all_features:
        b = b.filter(F.size(F.array_except(F.array(*[F.lit(f) for f in all_features]), F.col("features"))) == 0)
    newest = b.orderBy(F.desc("created_at"), F.desc("bundle_id")).select("bundle_id").first()
    if newest is None:
        raise ValueError(f"no saved {model_name} bundle meets the requirements")
    return newest[0]


def bundle_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation scores recorded in each bundle's summary, one row per bundle and model."""
    mb = read_table(spark, data_dir, "model_bundles", spread_rows=False)
    cv = F.from_json(F.col("info_json"), "struct<cv_scores: map<string, string>>",
                     {"allowNonNumericNumbers": "true"})
    rows = mb.select("bundle_id", F.col("model_name").alias("bundle_model"),
                     json_object_map(F.col("info_json")).isNotNull().alias("_obj"),
                     cv.getField("cv_scores").alias("_cv"))
    rows = rows.filter(F.col("_obj") & F.col("_cv").isNotNull())
    entries = rows.select("bundle_id", "bundle_model", F.explode("_cv").alias("cv_model", "_v"))
    entries = entries.filter(json_object_map(F.col("_v")).isNotNull())
    metrics = F.from_json(F.col("_v"), "weighted_f1 double, pos_f1 double, precision_pos double, recall_pos double",
                          {"allowNonNumericNumbers": "true"})
    return entries.select("bundle_id", "bundle_model", "cv_model",
                          *[metrics.getField(c).alias(c) for c in
                            ["weighted_f1", "pos_f1", "precision_pos", "recall_pos"]])
