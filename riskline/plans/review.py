"""A closer look at held-out scores: calibration, paired comparison of models, and groups that a model misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.operators.curation import latest_revision
from riskline.operators.isotonic import apply_steps, isotonic_steps
from riskline.operators.running import running_totals
from riskline.plans.holdout import scored_holdout
from riskline.plans.survey import raw_responses
from riskline.schema import FEATURES, RUN_MODEL
from riskline.session import checkpoint_root, work_dir


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows that have a score."""
    return scored_holdout(spark, data_dir).where(F.col("score").isNotNull() & ~F.isnan("score"))


def calibrate_probabilities(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Test rows with a corrected probability, learnt from validation rows and saved per run and model.

    The correction is the non-decreasing function of the score closest to the labels.
    It is written to ``target``, a folder that doesn't exist yet, as one row a step.
    """
    rows = _counted(spark, data_dir)
    target = target or work_dir(spark, "calibration")
    steps = isotonic_steps(rows.where("split = 'validation'"), RUN_MODEL)
    steps.write.parquet(target)
    test = rows.where("split = 'test'").select(*RUN_MODEL, "response_id", "label", "score")
    return apply_steps(test, spark.read.schema(steps.schema).parquet(target), RUN_MODEL, "response_id")


PAIR = ["run_id", "model_a", "model_b"]


def paired_ranking(scored: DataFrame) -> DataFrame:
    """Compare the ranking of each two models of a run over the responses that both scored with one label.

    Returns the area under the ROC curve of both and the standard error of their
    difference, from each response's placement among the other class (DeLong's
    method). ``scored`` has run_id, model_name, response_id, label and score.
    """
    checkpoint_root(scored.sparkSession)
    # A response has one entry for each model of the run.
    models = scored.groupBy("run_id", "response_id").agg(F.collect_set(F.struct("model_name", "label", "score")).alias("models"))
    first = models.select("run_id", "models", F.explode("models").alias("a"))
    both = first.select("run_id", "a", F.explode("models").alias("b")).where("a.model_name < b.model_name and a.label = b.label")
    pairs = both.select("run_id", F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b"), F.col("a.label").alias("label"),
                        F.col("a.score").alias("score_a"), F.col("b.score").alias("score_b")).checkpoint()
    placed = pairs
    for side in ("a", "b"):
        score = f"score_{side}"
        counts = pairs.groupBy(*PAIR, score).agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
        upto = running_totals(counts, PAIR, F.col(score), {"pos_upto": "pos", "neg_upto": "neg"})
        # In half responses: the negatives a positive beats, and (as a negative number) the positives that a negative doesn't lose to.
        placed = placed.join(upto.select(*PAIR, score, (2 * F.col("neg_upto") - F.col("neg")).alias(f"beaten_{side}"),
                                         (F.col("pos") - 2 * F.col("pos_upto")).alias(f"above_{side}")), [*PAIR, score])
    positive, negative = F.col("label") == 1, F.col("label") == 0
    sums = placed.groupBy(*PAIR).agg(
        F.count_if(positive).alias("positives"), F.count_if(negative).alias("negatives"),
        *[F.sum(F.when(positive, F.col(f"beaten_{s}"))).alias(f"beaten_{s}") for s in "ab"],
        F.var_samp(F.when(positive, F.col("beaten_a") - F.col("beaten_b"))).alias("spread_pos"),
        F.var_samp(F.when(negative, F.col("above_a") - F.col("above_b"))).alias("spread_neg")).where("positives > 0 and negatives > 0")
    p, n = F.col("positives").cast("double"), F.col("negatives").cast("double")
    error = F.sqrt(F.col("spread_pos") / (4 * n * n * p) + F.col("spread_neg") / (4 * p * p * n))
    return sums.select(*PAIR, "positives", "negatives", *[(F.col(f"beaten_{s}") / (2 * n * p)).alias(f"auc_{s}") for s in "ab"],
                       F.when((p > 1) & (n > 1), error).alias("std_error"))


def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model of a run ranks the same test rows better than another by more than chance."""
    return paired_ranking(_counted(spark, data_dir).where("split = 'test'"))


def missed_groups(positives: DataFrame, answers: DataFrame, one_in: int = 20, top: int = 20) -> DataFrame:
    """The ``top`` groups, by one answer or two, of which each model misses the largest share.

    ``positives`` has run_id, model_name, response_id and missed; ``answers`` the features
    of each response. Groups of less than one row in ``one_in`` are left out. Two
    answers can only be that frequent together if each is so alone, so pairs are
    made of frequent answers only.
    """
    checkpoint_root(positives.sparkSession)
    total = positives.groupBy(*RUN_MODEL).agg(F.count(F.lit(1)).alias("total"))
    # Adding zero turns a negative zero into the usual one.
    given = F.array(*[F.struct(F.lit(f).alias("feature"), (F.col(f).cast("double") + F.lit(0.0)).alias("value")) for f in sorted(FEATURES)])
    known = F.filter(given, lambda x: x.value.isNotNull() & ~F.isnan(x.value) & (F.abs(x.value) != float("inf")))
    rows = positives.join(answers.select("response_id", known.alias("given")), "response_id").checkpoint()
    single = rows.select(*RUN_MODEL, "response_id", "missed", F.inline("given"))

    def frequent(groups: DataFrame, by: list[str]) -> DataFrame:
        counted = groups.groupBy(*RUN_MODEL, *by).agg(F.count(F.lit(1)).alias("positives"), F.count_if("missed").alias("missed"))
        return counted.join(total, RUN_MODEL).where(F.col("positives") * one_in >= F.col("total")).drop("total")

    ones = frequent(single, ["feature", "value"]).checkpoint()
    held = single.join(ones.select(*RUN_MODEL, "feature", "value"), [*RUN_MODEL, "feature", "value"]).groupBy(*RUN_MODEL, "response_id", "missed") \
        .agg(F.sort_array(F.collect_list(F.struct("feature", "value"))).alias("held"))
    firsts = held.select(*RUN_MODEL, "missed", "held", F.posexplode("held").alias("at", "one"))
    seconds = firsts.select(*RUN_MODEL, "missed", "one", F.explode(F.slice("held", F.col("at") + 2, len(FEATURES))).alias("two"))
    names = ["feature_1", "value_1", "feature_2", "value_2"]
    twos = frequent(seconds.select(*RUN_MODEL, "missed", *[F.col(x).alias(n) for x, n in zip(("one.feature", "one.value", "two.feature", "two.value"), names)]), names)
    every = ones.withColumnsRenamed({"feature": "feature_1", "value": "value_1"}).unionByName(twos, allowMissingColumns=True)
    # A model has a few thousand frequent groups at most, however many rows it scored.
    order = Window.partitionBy(*RUN_MODEL).orderBy(F.desc(F.col("missed") / F.col("positives")), F.desc("positives"), *[F.asc_nulls_first(n) for n in names])
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(*RUN_MODEL, "rank", *names, "positives", "missed")


def weak_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 groups of people, by one or two answers, in which each model misses the largest share of positives."""
    positives = _counted(spark, data_dir).where("split = 'test' and label = 1").select(*RUN_MODEL, "response_id", (F.col("score") < 0.5).alias("missed"))
    return missed_groups(positives, latest_revision(raw_responses(spark, data_dir).select("response_id", "loaded_at", *FEATURES)))
