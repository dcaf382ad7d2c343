"""Retraining beside the model in service, and promotion of the better one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.metrics import COUNT_COLS, RATIO_COLS
from riskline.operators import sampling
from riskline.operators.evaluation import evaluate_at_column
from riskline.operators.growing_fits import growing_fits, probability
from riskline.operators.models import persist
from riskline.operators.thresholds import best_thresholds
from riskline.plans.scoring import probability_and_decision
from riskline.plans.training import curated, split_parts
from riskline.schema import FEATURES
from riskline.session import work_dir
from riskline.sources import bundles, serving


def challenger(train: DataFrame, seed: int = 42) -> bundles.Bundle:
    """A logistic regression of the whole training part, with its threshold tuned for positive F1.

    The threshold comes from a stratified fifth of the part, scored by a model of the rest.
    """
    split = sampling.stratified_split(train, "label", ["response_id"], 0.2, seed, salt="validation")
    rows = persist(split.withColumn("step", (F.col("split") == "test").cast("int")))
    fits = growing_fits(rows, FEATURES, "label", "step", [1, 2])
    if 2 not in fits:
        raise ValueError("training needs rows of both classes")
    threshold = None
    if 1 in fits:
        scored = persist(rows.filter("step = 1").select("label", F.lit(1).alias("g"), probability(fits[1], FEATURES).alias("score")))
        threshold = best_thresholds(scored, ["g"]).first()
    whole = fits[2]
    pairs = [dict(zip(FEATURES, values.tolist(), strict=True)) for values in (whole.means, whole.scales, whole.coefficients)]
    return bundles.Bundle(0, "logistic_regression", whole.intercept, FEATURES, threshold["threshold"] if threshold else bundles.DEFAULT_THRESHOLD,
                          means=pairs[0], scales=pairs[1], raw_scales=pairs[1], coefficients=pairs[2])


def compare(test: DataFrame, incumbent: bundles.Bundle, new: bundles.Bundle) -> DataFrame:
    """Both models on the same rows, each at its own threshold; the new one wins by a strictly higher weighted F1."""
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.lit(float(b.threshold)).alias("t"), probability_and_decision(b, impute=False)[0].alias("score"))
                      for role, b in (("incumbent", incumbent), ("challenger", new))])
    scored = test.select("label", F.inline(roles))
    rows = {r["role"]: r.asDict() for r in evaluate_at_column(scored, ["role"], "t").collect()}
    better = rows["challenger"]["weighted_f1"] > rows["incumbent"]["weighted_f1"] if rows else False
    columns = ["role", *RATIO_COLS, *COUNT_COLS, "threshold"]
    return test.sparkSession.createDataFrame(
        [(*[rows[role][c] for c in columns], better == (role == "challenger")) for role in ("incumbent", "challenger") if role in rows],
        "role string, weighted_f1 double, pos_f1 double, precision_pos double, recall_pos double, "
        "tp bigint, fp bigint, fn bigint, tn bigint, threshold double, promoted boolean")


def retrain_and_promote(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Train on the current rows, compare with the model in service, and promote the new one only if it is better.

    The model in service is the one last promoted in ``store`` or, before any promotion,
    the newest logistic bundle that uses all features.
    """
    store = store or work_dir(spark, "serving")
    train, test = split_parts(curated(spark, data_dir))
    new = challenger(train)
    incumbent = serving.load_serving(spark, store) or bundles.load_bundle(
        spark, data_dir, bundles.latest_bundle_id(spark, data_dir, "logistic_regression", FEATURES))
    comparison = compare(test, incumbent, new)
    if comparison.filter("role = 'challenger' and promoted").count():
        serving.promote(spark, store, new, comparison)
    return comparison
