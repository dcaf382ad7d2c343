"""Evaluation jobs over held-out model scores.

``holdout_scores`` holds the scores training runs gave to held-out survey
responses, split into cross-validation folds (``cv``), a threshold-tuning
part (``validation``) and a ``test`` part. A row's score is its probability,
or the logistic of its margin for models without probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.functions.metrics import (COUNT_COLS, RATIO_COLS, neg_f1, pos_f1, precision,
                                        ratio_columns, recall, weighted_f1)
from riskline.functions.scores import decide, holdout_score, logistic
from riskline.operators.evaluation import confusion_by_group, evaluate, evaluate_at_column
from riskline.operators.running import running_totals
from riskline.operators.thresholds import (MAX_CANDIDATES, best_thresholds, candidate_sweep,
                                           sweep_curve)
from riskline.schema import MODEL_ORDER, RUN_MODEL, RUN_MODEL_SPLIT
from riskline.sources.tables import read_table

# Thresholds evaluated by default: the conventional 0.5 and the threshold tuned in an earlier training run.
DEFAULT_THRESHOLDS = [0.5, 0.39276450540186747]


def scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with their score, pruned to the columns the jobs use."""
    hs = read_table(spark, data_dir, "holdout_scores")
    return hs.select("run_id", "model_name", "split", "fold", "response_id", "label",
                     holdout_score().alias("score"))


def _decided(df: DataFrame, threshold: float) -> DataFrame:
    return df.withColumn("decision", F.when(F.col("score") >= F.lit(float(threshold)), 1).otherwise(0))


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn per run, model and split at a threshold; cv folds pooled."""
    scored = _decided(scored_holdout(spark, data_dir), threshold)
    return confusion_by_group(scored, RUN_MODEL_SPLIT).select(*RUN_MODEL_SPLIT, *COUNT_COLS)


def positive_class_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and F1 of the positive class per run, model and split."""
    counts = confusion_matrix(spark, data_dir, threshold)
    return counts.select(*RUN_MODEL_SPLIT, precision().alias("precision_pos"),
                         recall().alias("recall_pos"), pos_f1().alias("pos_f1"))


def weighted_f1_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """F1 of each class and their support-weighted mean per run, model and split."""
    counts = confusion_matrix(spark, data_dir, threshold)
    return counts.select(*RUN_MODEL_SPLIT, neg_f1().alias("neg_f1"), pos_f1().alias("pos_f1"),
                         weighted_f1().alias("weighted_f1"))


def evaluate_at_thresholds(spark: SparkSession, data_dir: str,
                           thresholds: list[float] | None = None) -> DataFrame:
    """Nine-field evaluation per run, model, split and listed threshold, in one aggregate."""
    ts = thresholds or DEFAULT_THRESHOLDS
    return evaluate(scored_holdout(spark, data_dir), RUN_MODEL_SPLIT, ts)


def _validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_holdout(spark, data_dir).filter(F.col("split") == "validation")


def threshold_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate thresholds per run and model: distinct validation scores thinned to 200 ranks."""
    sweep = candidate_sweep(_validation(spark, data_dir), RUN_MODEL)
    return sweep.select(*RUN_MODEL, "idx", "candidate")


def threshold_sweep_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and positive F1 at every candidate threshold of each run and model."""
    return sweep_curve(_validation(spark, data_dir), RUN_MODEL)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and model the candidate with the best positive F1 on validation rows, lowest on ties."""
    return best_thresholds(_validation(spark, data_dir), RUN_MODEL)


def _fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    cv = _decided(scored_holdout(spark, data_dir).filter(F.col("split") == "cv"), 0.5)
    counts = confusion_by_group(cv, [*RUN_MODEL, "fold"])
    return counts.select(*RUN_MODEL, "fold", *ratio_columns())


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted means of four metrics over the cross-validation folds of each run and model."""
    folds = _fold_metrics(spark, data_dir)
    return folds.groupBy(*RUN_MODEL).agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        *[F.avg(c).alias(c) for c in RATIO_COLS])


def model_rank(model: str = "model_name"):
    """Declaration order of a model family; unknown families come last."""
    expr = F.lit(len(MODEL_ORDER))
    for i, name in reversed(list(enumerate(MODEL_ORDER))):
        expr = F.when(F.col(model) == name, F.lit(i)).otherwise(expr)
    return expr


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run the model with the highest mean cross-validated weighted F1, earlier family on ties."""
    summary = cv_summary(spark, data_dir)
    # One row per run and model reaches the window.
    w = Window.partitionBy("run_id").orderBy(F.desc("weighted_f1"), model_rank(), F.asc("model_name"))
    best = summary.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return best.select("run_id", "model_name", "weighted_f1")


def ranking_measures(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Area under the ROC curve and average precision per group, ties counted half and as one step.

    Rows are reduced to counts per distinct score; running totals from the highest
    score down then give, for each score, the rows ranked above it.
    """
    counts = (scored.filter(F.col("score").isNotNull() & ~F.isnan("score"))
              .groupBy(*group_cols, "score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                                 F.count_if(F.col("label") == 0).alias("neg")))
    ranked = running_totals(counts, group_cols, -F.col("score"), {"tp": "pos", "fp": "neg"})
    pairs = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2))
    steps = F.sum(F.when(F.col("pos") > 0, F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(F.lit(0.0)))
    sums = ranked.groupBy(*group_cols).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                           pairs.alias("_pairs"), steps.alias("_steps"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return sums.select(*group_cols, "positives", "negatives",
                       F.when(both, F.col("_pairs") / F.col("positives") / F.col("negatives")).alias("roc_auc"),
                       F.when(F.col("positives") > 0, F.col("_steps") / F.col("positives")).alias("average_precision"))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model ranks positives above negatives, whatever the threshold, per run, split and fold."""
    return ranking_measures(scored_holdout(spark, data_dir), [*RUN_MODEL_SPLIT, "fold"])


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability and observed share of positives of test rows in ten bands of probability."""
    rows = read_table(spark, data_dir, "holdout_scores").filter(
        (F.col("split") == "test") & F.col("prob").isNotNull() & ~F.isnan("prob"))
    # Compared with tenths as doubles, as a product like 0.7 * 10 may round up into the next band.
    band = sum((F.col("prob") >= F.lit(b / 10)).cast("int") for b in range(1, 10))
    return rows.groupBy(*RUN_MODEL, band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("prob").alias("mean_prob"),
        F.avg((F.col("label") == 1).cast("int")).alias("observed_rate"))


def tuned_test_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics at 0.5 and at the threshold tuned on each run and model's validation rows."""
    scored = scored_holdout(spark, data_dir)
    tuned = best_thresholds(scored.filter(F.col("split") == "validation"), RUN_MODEL)
    test = scored.filter(F.col("split") == "test")
    with_t = test.join(tuned.select(*RUN_MODEL, F.col("threshold").alias("_tuned")), on=RUN_MODEL, how="left")
    settings = F.array(
        F.struct(F.lit("default").alias("setting"), F.lit(0.5).alias("t")),
        F.struct(F.lit("tuned").alias("setting"), F.coalesce(F.col("_tuned"), F.lit(0.5)).alias("t")))
    both = with_t.select(*RUN_MODEL, "label", "score", F.explode(settings).alias("_s"))
    both = both.select(*RUN_MODEL, "label", "score", F.col("_s.setting").alias("setting"),
                       F.col("_s.t").alias("threshold"))
    return evaluate_at_column(both, [*RUN_MODEL, "setting"], "threshold")


def site_of_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collecting site of each response (all loads of a response share it)."""
    sr = read_table(spark, data_dir, "survey_responses")
    return sr.groupBy("response_id").agg(F.max("site_id").alias("site_id"))


def evaluate_by_site(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Test metrics at a threshold per run, model and collecting site."""
    test = scored_holdout(spark, data_dir).filter(F.col("split") == "test")
    sited = test.join(site_of_response(spark, data_dir), on="response_id", how="inner")
    return evaluate(sited, [*RUN_MODEL, "site_id"], [threshold])


def class_distribution_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and positive held-out rows per run, model, split and fold."""
    hs = read_table(spark, data_dir, "holdout_scores")
    return (hs.groupBy(*RUN_MODEL_SPLIT, "fold")
            .agg(F.count_if(F.col("label") == 0).alias("neg"), F.count_if(F.col("label") == 1).alias("pos"))
            .withColumn("total", F.col("neg") + F.col("pos")))


def apply_decision_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """A 0/1 decision per held-out probability; a probability equal to the threshold is positive."""
    hs = read_table(spark, data_dir, "holdout_scores")
    return hs.select(*RUN_MODEL_SPLIT, "response_id", "prob",
                     F.lit(float(threshold)).alias("threshold"),
                     decide(F.col("prob"), threshold).alias("decision"))


def margin_to_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities from the margins of models without probabilities."""
    hs = read_table(spark, data_dir, "holdout_scores")
    return (hs.filter(F.col("margin").isNotNull())
            .select(*RUN_MODEL_SPLIT, "response_id", "margin", logistic(F.col("margin")).alias("prob")))


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of held-out scores per run, model and split, from one sketch pass."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    scored = scored_holdout(spark, data_dir)
    sk = scored.groupBy(*RUN_MODEL_SPLIT).agg(
        F.percentile_approx("score", qs, accuracy).alias("_vals"))
    q_arr = F.array(*[F.lit(q) for q in qs])
    z = sk.select(*RUN_MODEL_SPLIT, F.explode(F.arrays_zip(q_arr.alias("q"), F.col("_vals").alias("value"))).alias("_z"))
    return z.select(*RUN_MODEL_SPLIT, F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))


def approx_threshold_candidates(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """About 200 candidate thresholds per run and model from approximate ranks of the distinct scores.

    Groups with at most 200 distinct scores get them exactly; larger groups get
    sketch quantiles at idx / 199, within a small rank error.
    """
    distinct = _validation(spark, data_dir).filter(F.col("score").isNotNull()).select(
        *RUN_MODEL, "score").distinct()
    ps = [i / (MAX_CANDIDATES - 1) for i in range(MAX_CANDIDATES)]
    stats = distinct.groupBy(*RUN_MODEL).agg(
        F.count(F.lit(1)).alias("_m"), F.percentile_approx("score", ps, accuracy).alias("_vals"))
    large = stats.filter(F.col("_m") > MAX_CANDIDATES).select(
        *RUN_MODEL, F.posexplode("_vals").alias("idx", "candidate"))
    small_groups = stats.filter(F.col("_m") <= MAX_CANDIDATES).select(*RUN_MODEL)
    small = distinct.join(small_groups, on=RUN_MODEL, how="left_semi")
    # At most 200 rows per group reach this window.
    w = Window.partitionBy(*RUN_MODEL).orderBy("score")
    small = small.select(*RUN_MODEL, (F.row_number().over(w) - 1).alias("idx"), F.col("score").alias("candidate"))
    return large.select(*RUN_MODEL, F.col("idx").cast("int"), "candidate").unionByName(
        small.select(*RUN_MODEL, F.col("idx").cast("int"), "candidate"))


# Reference SQL (DuckDB dialect) stating what the jobs above return; tests compare against it.

_SCORED_SQL = """
scored AS (
  SELECT run_id, model_name, split, fold, response_id, label,
         coalesce(prob, 1 / (1 + exp(-margin))) AS score
  FROM holdout_scores
)"""

_COUNTS_BY_SPLIT_SQL = """
counts AS (
  SELECT run_id, model_name, split,
         CAST(count(*) FILTER (WHERE label = 1 AND coalesce(score >= 0.5, false)) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND coalesce(score >= 0.5, false)) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND NOT coalesce(score >= 0.5, false)) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 0 AND NOT coalesce(score >= 0.5, false)) AS BIGINT) AS tn
  FROM scored GROUP BY run_id, model_name, split
)"""

_RATIO_MACROS_SQL = """
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision_pos,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall_pos,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS pos_f1,
  CASE WHEN 2 * tn + fp + fn = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fp + fn) END AS neg_f1"""

CONFUSION_MATRIX_SQL = "WITH" + _SCORED_SQL + "," + _COUNTS_BY_SPLIT_SQL + """
SELECT run_id, model_name, split, tp, fp, fn, tn FROM counts"""

POSITIVE_CLASS_METRICS_SQL = "WITH" + _SCORED_SQL + "," + _COUNTS_BY_SPLIT_SQL + """
SELECT run_id, model_name, split, precision_pos, recall_pos, pos_f1
FROM (SELECT *, """ + _RATIO_MACROS_SQL + """ FROM counts)"""

WEIGHTED_F1_SQL = "WITH" + _SCORED_SQL + "," + _COUNTS_BY_SPLIT_SQL + """
SELECT run_id, model_name, split, neg_f1, pos_f1,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0
            ELSE (pos_f1 * (tp + fn) + neg_f1 * (tn + fp)) / (tp + fp + fn + tn) END AS weighted_f1
FROM (SELECT *, """ + _RATIO_MACROS_SQL + """ FROM counts)"""

_NINE_FIELDS_SQL = """
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0
       ELSE (pos_f1 * (tp + fn) + neg_f1 * (tn + fp)) / (tp + fp + fn + tn) END AS weighted_f1,
  pos_f1, precision_pos, recall_pos, tp, fp, fn, tn, threshold"""

EVALUATE_AT_THRESHOLDS_SQL = "WITH" + _SCORED_SQL + """,
t AS (SELECT * FROM (VALUES (0.5), (0.39276450540186747)) v(threshold)),
counts AS (
  SELECT run_id, model_name, split, threshold,
         CAST(count(*) FILTER (WHERE label = 1 AND coalesce(score >= threshold, false)) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND coalesce(score >= threshold, false)) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND NOT coalesce(score >= threshold, false)) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 0 AND NOT coalesce(score >= threshold, false)) AS BIGINT) AS tn
  FROM scored CROSS JOIN t GROUP BY run_id, model_name, split, threshold
)
SELECT run_id, model_name, split, """ + _NINE_FIELDS_SQL + """
FROM (SELECT *, """ + _RATIO_MACROS_SQL + """ FROM counts)"""

_CANDIDATES_SQL = """
dist AS (
  SELECT run_id, model_name, score,
         row_number() OVER (PARTITION BY run_id, model_name ORDER BY score) - 1 AS r,
         count(*) OVER (PARTITION BY run_id, model_name) AS m
  FROM (SELECT DISTINCT run_id, model_name, score FROM scored
        WHERE split = 'validation' AND score IS NOT NULL)
),
wanted AS (
  SELECT g.run_id, g.model_name, g.m, i AS idx
  FROM (SELECT DISTINCT run_id, model_name, m FROM dist) g, range(0, 200) t(i)
  WHERE i < g.m
),
cand AS (
  SELECT w.run_id, w.model_name, CAST(w.idx AS INTEGER) AS idx, d.score AS candidate
  FROM wanted w JOIN dist d
    ON d.run_id = w.run_id AND d.model_name = w.model_name
   AND d.r = CASE WHEN w.m <= 200 THEN w.idx ELSE (w.idx * (w.m - 1)) // 199 END
)"""

_SWEEP_SQL = """
sweep AS (
  SELECT c.run_id, c.model_name, c.idx, c.candidate,
         CAST(count(*) FILTER (WHERE s.label = 1 AND s.score >= c.candidate) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE s.label = 0 AND s.score >= c.candidate) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE s.label = 1 AND NOT coalesce(s.score >= c.candidate, false)) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE s.label = 0 AND NOT coalesce(s.score >= c.candidate, false)) AS BIGINT) AS tn
  FROM cand c JOIN scored s
    ON s.run_id = c.run_id AND s.model_name = c.model_name AND s.split = 'validation'
  GROUP BY c.run_id, c.model_name, c.idx, c.candidate
),
curve AS (SELECT *, """ + _RATIO_MACROS_SQL + """ FROM sweep)"""

THRESHOLD_CANDIDATES_SQL = "WITH" + _SCORED_SQL + "," + _CANDIDATES_SQL + """
SELECT run_id, model_name, idx, candidate FROM cand"""

THRESHOLD_SWEEP_CURVE_SQL = "WITH" + _SCORED_SQL + "," + _CANDIDATES_SQL + "," + _SWEEP_SQL + """
SELECT run_id, model_name, idx, candidate, tp, fp, fn, tn, precision_pos, recall_pos, pos_f1 FROM curve"""

BEST_THRESHOLD_SQL = "WITH" + _SCORED_SQL + "," + _CANDIDATES_SQL + "," + _SWEEP_SQL + """
SELECT run_id, model_name, candidate AS threshold, pos_f1, tp, fp, fn
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, model_name ORDER BY pos_f1 DESC, candidate) AS rk
      FROM curve)
WHERE rk = 1"""

_FOLDS_SQL = """
fold_counts AS (
  SELECT run_id, model_name, fold,
         CAST(count(*) FILTER (WHERE label = 1 AND coalesce(score >= 0.5, false)) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND coalesce(score >= 0.5, false)) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND NOT coalesce(score >= 0.5, false)) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 0 AND NOT coalesce(score >= 0.5, false)) AS BIGINT) AS tn
  FROM scored WHERE split = 'cv' GROUP BY run_id, model_name, fold
),
fold_ratios AS (
  SELECT run_id, model_name, fold, """ + _NINE_FIELDS_SQL.replace(", threshold", "") + """
  FROM (SELECT *, """ + _RATIO_MACROS_SQL + """ FROM fold_counts)
),
summary AS (
  SELECT run_id, model_name, CAST(count(*) AS INTEGER) AS folds,
         avg(weighted_f1) AS weighted_f1, avg(pos_f1) AS pos_f1,
         avg(precision_pos) AS precision_pos, avg(recall_pos) AS recall_pos
  FROM fold_ratios GROUP BY run_id, model_name
)"""

CV_SUMMARY_SQL = "WITH" + _SCORED_SQL + "," + _FOLDS_SQL + """
SELECT * FROM summary"""

SELECT_BEST_MODEL_SQL = "WITH" + _SCORED_SQL + "," + _FOLDS_SQL + """
SELECT run_id, model_name, weighted_f1
FROM (SELECT *, row_number() OVER (
        PARTITION BY run_id
        ORDER BY weighted_f1 DESC,
                 CASE model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1
                                 WHEN 'gbt' THEN 2 WHEN 'linear_svc' THEN 3 ELSE 4 END,
                 model_name) AS rk
      FROM summary)
WHERE rk = 1"""

TUNED_TEST_EVALUATION_SQL = "WITH" + _SCORED_SQL + "," + _CANDIDATES_SQL + "," + _SWEEP_SQL + """,
best AS (
  SELECT run_id, model_name, candidate AS tuned
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, model_name ORDER BY pos_f1 DESC, candidate) AS rk
        FROM curve) WHERE rk = 1
),
settings AS (
  SELECT DISTINCT s.run_id, s.model_name, 'default' AS setting, 0.5 AS threshold
  FROM scored s WHERE s.split = 'test'
  UNION ALL
  SELECT DISTINCT s.run_id, s.model_name, 'tuned' AS setting, coalesce(b.tuned, 0.5) AS threshold
  FROM scored s LEFT JOIN best b ON b.run_id = s.run_id AND b.model_name = s.model_name
  WHERE s.split = 'test'
),
counts AS (
  SELECT t.run_id, t.model_name, t.setting, t.threshold,
         CAST(count(*) FILTER (WHERE label = 1 AND coalesce(score >= t.threshold, false)) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND coalesce(score >= t.threshold, false)) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND NOT coalesce(score >= t.threshold, false)) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 0 AND NOT coalesce(score >= t.threshold, false)) AS BIGINT) AS tn
  FROM settings t JOIN scored s ON s.run_id = t.run_id AND s.model_name = t.model_name AND s.split = 'test'
  GROUP BY t.run_id, t.model_name, t.setting, t.threshold
)
SELECT run_id, model_name, setting, """ + _NINE_FIELDS_SQL + """
FROM (SELECT *, """ + _RATIO_MACROS_SQL + """ FROM counts)"""

EVALUATE_BY_SITE_SQL = "WITH" + _SCORED_SQL + """,
site AS (SELECT response_id, max(site_id) AS site_id FROM survey_responses GROUP BY response_id),
counts AS (
  SELECT s.run_id, s.model_name, site.site_id, 0.5 AS threshold,
         CAST(count(*) FILTER (WHERE label = 1 AND coalesce(score >= 0.5, false)) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND coalesce(score >= 0.5, false)) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND NOT coalesce(score >= 0.5, false)) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 0 AND NOT coalesce(score >= 0.5, false)) AS BIGINT) AS tn
  FROM scored s JOIN site ON site.response_id = s.response_id
  WHERE s.split = 'test'
  GROUP BY s.run_id, s.model_name, site.site_id
)
SELECT run_id, model_name, site_id, """ + _NINE_FIELDS_SQL + """
FROM (SELECT *, """ + _RATIO_MACROS_SQL + """ FROM counts)"""

CLASS_DISTRIBUTION_BY_SPLIT_SQL = """
SELECT run_id, model_name, split, fold,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS neg,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS pos,
       CAST(count(*) FILTER (WHERE label = 0) + count(*) FILTER (WHERE label = 1) AS BIGINT) AS total
FROM holdout_scores GROUP BY run_id, model_name, split, fold"""

APPLY_DECISION_THRESHOLD_SQL = """
SELECT run_id, model_name, split, response_id, prob, 0.5 AS threshold,
       CAST(CASE WHEN prob IS NULL THEN NULL WHEN prob >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS decision
FROM holdout_scores"""

MARGIN_TO_PROBABILITY_SQL = """
SELECT run_id, model_name, split, response_id, margin, 1 / (1 + exp(-margin)) AS prob
FROM holdout_scores WHERE margin IS NOT NULL"""

CALIBRATION_REPORT_SQL = """
SELECT run_id, model_name, CAST(least(floor(prob * 10), 9) AS INTEGER) AS band, count(*) AS "rows",
       avg(prob) AS mean_prob, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM holdout_scores WHERE split = 'test' AND prob IS NOT NULL AND NOT isnan(prob) GROUP BY ALL"""
