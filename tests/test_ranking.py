"""Ranking measures and calibration bands against plain counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.operators.running import running_totals
from riskline.plans import holdout
from tests.oracle import assert_same, duck


def plain_ranking(labels, scores):
    pos, neg = scores[labels == 1], scores[labels == 0]
    auc = (np.sum(pos[:, None] > neg) + np.sum(pos[:, None] == neg) / 2) / (len(pos) * len(neg)) if len(pos) and len(neg) else None
    steps, before = 0.0, 0.0
    for t in np.unique(scores)[::-1]:
        recall = np.mean(pos >= t) if len(pos) else 0
        steps, before = steps + np.mean(labels[scores >= t] == 1) * (recall - before), recall
    return auc, steps if len(pos) else None


def test_ranking_equals_all_pairs(spark, sf_dir):
    got = holdout.ranking_quality(spark, sf_dir).toPandas()
    rows = holdout.scored_holdout(spark, sf_dir).toPandas()
    rows = rows[rows["score"].notna()]
    keys = ["run_id", "model_name", "split", "fold"]
    groups = dict(list(rows.groupby(keys, dropna=False)))
    assert len(got) == len(groups)
    for r in got.itertuples():
        part = next(g for (run, model, split, fold), g in groups.items()
                    if (run, model, split) == (r.run_id, r.model_name, r.split) and (fold == r.fold or (fold != fold and r.fold != r.fold)))
        auc, precision = plain_ranking(part["label"].to_numpy(), part["score"].to_numpy())
        assert (r.positives, r.negatives) == ((part["label"] == 1).sum(), (part["label"] == 0).sum())
        assert r.roc_auc == pytest.approx(auc, abs=1e-12) and r.average_precision == pytest.approx(precision, abs=1e-12)


def test_ranking_of_ties_and_single_classes(spark):
    rows = [("tied", 1, 0.5), ("tied", 0, 0.5), ("tied", 0, 0.5), ("pos", 1, 0.2), ("neg", 0, 0.2), ("none", 1, None), ("none", 0, float("nan"))]
    got = {r["g"]: tuple(r)[1:] for r in holdout.ranking_measures(spark.createDataFrame(rows, "g string, label int, score double"), ["g"]).collect()}
    assert got == {"tied": (1, 2, 0.5, pytest.approx(1 / 3)), "pos": (1, 0, None, 1.0), "neg": (0, 1, None, None)}


def test_running_totals_span_parts(spark):
    rows = spark.range(5000).select((F.col("id") % 7 == 0).cast("int").alias("g"), (-F.col("id")).alias("x"), F.lit(1).alias("n"))
    got = running_totals(rows, ["g"], F.col("x"), {"upto": "n"}).toPandas().sort_values(["g", "x"])
    assert got.groupby("g")["upto"].apply(lambda x: (x.to_numpy() == np.arange(1, len(x) + 1)).all()).all()
    assert len(got) == 5000


def test_calibration_bands(spark, sf_dir):
    assert_same(holdout.calibration_report(spark, sf_dir), duck(sf_dir), holdout.CALIBRATION_REPORT_SQL)
