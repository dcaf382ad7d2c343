"""Does a model trained on earlier interviews hold up on later ones?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.metrics import COUNT_COLS, RATIO_COLS
from riskline.functions.scores import logistic
from riskline.operators.evaluation import evaluate
from riskline.operators.growing_fits import growing_fits
from riskline.operators.models import persist
from riskline.plans.survey import training_rows
from riskline.schema import FEATURES, LABEL
from riskline.session import checkpoint_root

SCHEMA = ("month date, train_rows bigint, test_rows bigint, weighted_f1 double, pos_f1 double, precision_pos double, "
          "recall_pos double, tp bigint, fp bigint, fn bigint, tn bigint, threshold double")


def backtest(rows: DataFrame, when: str, threshold: float = 0.5) -> DataFrame:
    """For each month, evaluate a logistic regression fitted on all earlier months' rows.

    ``rows`` hold a 0/1 ``label``, the features and the time ``when``; months are UTC. A
    month whose earlier months lack a class gives no row.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    month = F.trunc(F.to_utc_timestamp(F.col(when), F.current_timezone()), "month")
    dated = persist(rows.select(month.alias("month"), "label", *FEATURES))
    months = [r["month"] for r in dated.select("month").distinct().orderBy("month").collect()]
    if not months:
        return spark.createDataFrame([], SCHEMA)
    # One row per calendar month, here and below.
    steps = spark.createDataFrame(list(enumerate(months)), "step int, month date")
    stepped = persist(dated.join(F.broadcast(steps), "month"))
    fits = growing_fits(stepped, FEATURES, "label", "step", list(range(1, len(months))))
    if not fits:
        return spark.createDataFrame([], SCHEMA)
    models = spark.createDataFrame([(s, fit.rows, fit.intercept, fit.coefficients.tolist(), fit.means.tolist(), fit.scales.tolist()) for s, fit in fits.items()],
                                   "step int, train_rows bigint, a double, b array<double>, mean array<double>, scale array<double>")
    margin = F.col("a")
    for i, f in enumerate(FEATURES):
        margin = margin + F.col("b")[i] * ((F.col(f) - F.col("mean")[i]) / F.col("scale")[i])
    scored = stepped.join(F.broadcast(models), "step").select("month", "train_rows", "label", logistic(margin).alias("score"))
    found = evaluate(scored, ["month", "train_rows"], [threshold])
    return found.select("month", "train_rows", sum((F.col(c) for c in COUNT_COLS), F.lit(0)).cast("bigint").alias("test_rows"),
                        *RATIO_COLS, *COUNT_COLS, "threshold")


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate on each month of interviews the logistic regression of all months before it."""
    return backtest(training_rows(spark, data_dir).withColumnRenamed(LABEL, "label"), "collected_at")
