"""Batch scoring and evaluation with saved linear bundles.

A linear bundle is tiny (one coefficient, mean and scale per feature), so its
parameters become literals in one projection: scoring is a map-only stage
with no join and no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.metrics import COUNT_COLS, confusion_counts, ratio_columns
from riskline.functions.scores import logistic, zero_if_missing
from riskline.operators.curation import latest_revision
from riskline.operators.features import linear_margin
from riskline.plans.survey import raw_responses, training_rows
from riskline.schema import DECISION_COL, FEATURES, LABEL, PROB_COL
from riskline.sources import bundles


def probability_and_decision(bundle: bundles.Bundle, impute: bool = True) -> tuple[Column, Column]:
    """Class-1 probability and the thresholded 0.0/1.0 decision of a logistic bundle."""
    prob = logistic(linear_margin(bundle, impute))
    decision = F.when(prob >= F.lit(bundle.threshold), F.lit(1.0)).otherwise(F.lit(0.0))
    return prob, decision


def margin_decision(bundle: bundles.Bundle, impute: bool = True) -> Column:
    """The model's own decision for a margin model: 1.0 when the margin is positive."""
    return F.when(linear_margin(bundle, impute) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def _bundle(spark: SparkSession, data_dir: str, bundle_id: int | None, family: str) -> bundles.Bundle:
    bid = bundle_id if bundle_id is not None else bundles.default_bundle_id(
        spark, data_dir, (family,), all_features=FEATURES if family == "logistic_regression" else None)
    return bundles.load_bundle(spark, data_dir, bid)


def predict_probability(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> DataFrame:
    """Score every distinct load of a response with a logistic bundle: probability and decision.

    Copies of a load score identically, so duplicates are removed after scoring,
    shuffling four narrow columns instead of the raw rows.
    """
    b = _bundle(spark, data_dir, bundle_id, "logistic_regression")
    prob, decision = probability_and_decision(b)
    scored = raw_responses(spark, data_dir).select(
        "response_id", "loaded_at", prob.alias(PROB_COL), decision.alias(DECISION_COL))
    return scored.dropDuplicates(["response_id", "loaded_at"])


def predict_label_only(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> DataFrame:
    """Score with a model without probabilities: its own decision, a null probability, no threshold."""
    b = _bundle(spark, data_dir, bundle_id, "linear_svc")
    scored = raw_responses(spark, data_dir).select(
        "response_id", "loaded_at", F.lit(None).cast("double").alias(PROB_COL),
        margin_decision(b).alias(DECISION_COL))
    return scored.dropDuplicates(["response_id", "loaded_at"])


def score_and_evaluate_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved linear bundle on the training rows at its own threshold.

    All bundles score in one pass: each row carries an array of (bundle, decision)
    pairs that is exploded into one grouped aggregate.
    """
    ids = bundles.bundle_ids(spark, data_dir, bundles.LINEAR_MODELS)
    loaded = bundles.load_bundles(spark, data_dir, ids)
    rows = training_rows(spark, data_dir)
    pairs = []
    for b in loaded:
        if b.model_name == "linear_svc":
            decision = margin_decision(b, impute=False)
            threshold = F.lit(None).cast("double")
        else:
            _, decision = probability_and_decision(b, impute=False)
            threshold = F.lit(b.threshold)
        pairs.append(F.struct(F.lit(b.bundle_id).alias("bundle_id"), F.lit(b.model_name).alias("model_name"),
                              threshold.alias("threshold"), decision.cast("int").alias("decision")))
    if not pairs:
        return spark.createDataFrame([], _EVAL_SCHEMA)
    exploded = rows.select(F.col(LABEL).alias("label"), F.explode(F.array(*pairs)).alias("_p"))
    counts = exploded.groupBy(F.col("_p.bundle_id").alias("bundle_id"), F.col("_p.model_name").alias("model_name"),
                              F.col("_p.threshold").alias("threshold")).agg(
        *confusion_counts(F.col("label"), F.col("_p.decision")))
    return counts.select("bundle_id", "model_name", *ratio_columns(), *COUNT_COLS, "threshold")


_EVAL_SCHEMA = ("bundle_id bigint, model_name string, weighted_f1 double, pos_f1 double, precision_pos double, "
                "recall_pos double, tp bigint, fp bigint, fn bigint, tn bigint, threshold double")


def risk_factors(bundle: bundles.Bundle, most: int = 3) -> Column:
    """The features that raise a row's margin most: (rank, feature_name, contribution), largest first.

    Only contributions above 0 count; equal ones go by the bundle's feature order.
    """
    parts = F.array(*[
        F.struct((-(F.lit(bundle.coefficients[f] or 0.0) * (zero_if_missing(F.col(f)) - F.lit(bundle.means[f]))
                    / F.lit(bundle.scales[f]))).alias("cost"),
                 F.lit(i).alias("position"), F.lit(f).alias("feature_name"))
        for i, f in enumerate(bundle.features)])
    best = F.slice(F.array_sort(F.filter(parts, lambda x: x["cost"] < 0)), 1, most)
    return F.transform(best, lambda x, i: F.struct((i + 1).cast("int").alias("rank"), x["feature_name"].alias("feature_name"),
                                                   (-x["cost"]).alias("contribution")))


def top_risk_factors(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> DataFrame:
    """Up to three answers that raise each respondent's predicted risk most under the newest full logistic bundle."""
    bid = bundle_id if bundle_id is not None else bundles.latest_bundle_id(spark, data_dir, "logistic_regression", FEATURES)
    bundle = bundles.load_bundle(spark, data_dir, bid)
    latest = latest_revision(raw_responses(spark, data_dir), columns=FEATURES)
    return latest.select("response_id", F.inline(risk_factors(bundle)))


def load_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bundle's feature statistics, feature count and threshold, defaults applied."""
    return bundles.loaded_bundles(spark, data_dir)


def bundle_cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation scores recorded in each bundle's summary, one row per bundle and model."""
    return bundles.bundle_cv_scores(spark, data_dir)


# Reference SQL (DuckDB dialect) stating what the jobs above return; tests compare against it.

_FEATURE_LIST_SQL = "[" + ", ".join(f"'{f}'" for f in FEATURES) + "]"

LOAD_MODEL_BUNDLE_SQL = """
WITH b AS (
  SELECT bundle_id,
         CAST(len(list_filter(list_transform(string_split(feature_list, chr(10)), lambda x: trim(x)), lambda x: x <> ''))
              AS INTEGER) AS n_features,
         coalesce(CASE WHEN json_valid(info_json) AND json_type(info_json) = 'OBJECT'
                       THEN TRY_CAST(json_extract_string(info_json, '$.threshold') AS DOUBLE) END, 0.5) AS threshold
  FROM model_bundles
)
SELECT f.bundle_id, f.position, trim(f.feature_name) AS feature_name, coalesce(f.mean, 0.0) AS mean,
       CASE WHEN f.scale IS NULL OR f.scale = 0 THEN 1.0 ELSE f.scale END AS scale,
       f.coefficient, b.n_features, b.threshold
FROM bundle_features f JOIN b ON b.bundle_id = f.bundle_id"""

BUNDLE_CV_REPORT_SQL = """
WITH ok AS (
  SELECT bundle_id, model_name, info_json FROM model_bundles
  WHERE json_valid(info_json) AND json_type(info_json) = 'OBJECT'
    AND json_type(info_json, '$.cv_scores') = 'OBJECT'
),
k AS (SELECT bundle_id, model_name,
             unnest(map_entries(CAST(json_extract(info_json, '$.cv_scores') AS MAP(VARCHAR, JSON)))) AS e
      FROM ok),
v AS (SELECT bundle_id, model_name, e['key'] AS cv_model, e['value'] AS obj FROM k)
SELECT bundle_id, model_name AS bundle_model, cv_model,
       CASE WHEN json_type(obj, '$.weighted_f1') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(obj, '$.weighted_f1') AS DOUBLE) END AS weighted_f1,
       CASE WHEN json_type(obj, '$.pos_f1') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(obj, '$.pos_f1') AS DOUBLE) END AS pos_f1,
       CASE WHEN json_type(obj, '$.precision_pos') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(obj, '$.precision_pos') AS DOUBLE) END AS precision_pos,
       CASE WHEN json_type(obj, '$.recall_pos') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(obj, '$.recall_pos') AS DOUBLE) END AS recall_pos
FROM v WHERE json_type(obj) = 'OBJECT'"""

_LINEAR_SCORE_SQL = """
chosen AS (
  SELECT min(m.bundle_id) AS bundle_id FROM model_bundles m
  WHERE m.model_name = '{family}'{all_features}
),
params AS (
  SELECT trim(f.feature_name) AS feature, coalesce(f.mean, 0.0) AS mean,
         CASE WHEN f.scale IS NULL OR f.scale = 0 THEN 1.0 ELSE f.scale END AS scale, f.coefficient,
         m.intercept,
         coalesce(CASE WHEN json_valid(m.info_json) AND json_type(m.info_json) = 'OBJECT'
                       THEN TRY_CAST(json_extract_string(m.info_json, '$.threshold') AS DOUBLE) END, 0.5) AS threshold
  FROM bundle_features f JOIN model_bundles m ON m.bundle_id = f.bundle_id
  WHERE f.bundle_id = (SELECT bundle_id FROM chosen)
),
loads AS (SELECT DISTINCT response_id, loaded_at, """ + ", ".join(FEATURES) + """ FROM survey_responses),
long AS (FROM loads UNPIVOT INCLUDE NULLS (x FOR feature IN (""" + ", ".join(FEATURES) + """))),
margins AS (
  SELECT l.response_id, l.loaded_at, any_value(p.intercept) + sum(p.coefficient *
           ((CASE WHEN l.x IS NOT NULL AND isfinite(l.x) THEN l.x ELSE 0.0 END) - p.mean) / p.scale) AS z,
         any_value(p.threshold) AS threshold
  FROM long l JOIN params p ON p.feature = l.feature
  GROUP BY l.response_id, l.loaded_at
)"""

_ALL_FEATURES_SQL = """
    AND (SELECT count(DISTINCT trim(f.feature_name)) FROM bundle_features f
         WHERE f.bundle_id = m.bundle_id AND list_contains(""" + _FEATURE_LIST_SQL + """, trim(f.feature_name))) = 21"""

PREDICT_PROBABILITY_SQL = "WITH" + _LINEAR_SCORE_SQL.format(
    family="logistic_regression", all_features=_ALL_FEATURES_SQL) + """
SELECT response_id, loaded_at, 1 / (1 + exp(-z)) AS prob_diabetes,
       CASE WHEN 1 / (1 + exp(-z)) >= threshold THEN 1.0 ELSE 0.0 END AS predicted_diabetes
FROM margins"""

PREDICT_LABEL_ONLY_SQL = "WITH" + _LINEAR_SCORE_SQL.format(family="linear_svc", all_features="") + """
SELECT response_id, loaded_at, CAST(NULL AS DOUBLE) AS prob_diabetes,
       CASE WHEN z > 0 THEN 1.0 ELSE 0.0 END AS predicted_diabetes
FROM margins"""
