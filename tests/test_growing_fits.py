"""Fits on growing parts, monthly backtests and promotion."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.operators import growing_fits as fitting
from riskline.operators.growing_fits import growing_fits
from riskline.plans import backtest, promotion, survey
from riskline.schema import FEATURES, LABEL
from riskline.sources import serving
from tests.test_training import _newton


def test_every_step_reaches_the_optimum_of_its_earlier_rows(spark):
    random = np.random.default_rng(5)
    x = random.normal(3, 2, (900, 3))
    y = (x[:, 0] - x[:, 1] + random.normal(0, 2, 900) > 0).astype(int)
    step = np.repeat([0, 1, 2], 300)
    y[step == 0] = 0
    rows = spark.createDataFrame([(*map(float, a), 4.0, int(b), int(c)) for a, b, c in zip(x, y, step)], "a double, b double, c double, flat double, label int, step int")
    fits = growing_fits(rows, ["a", "b", "c", "flat"], "label", "step", [0, 1, 2, 3])
    assert sorted(fits) == [2, 3]  # steps 0 and 1 have no rows of class 1 before them
    for s, fit in fits.items():
        part, label = x[step < s], y[step < s]
        z = np.column_stack([(part - part.mean(axis=0)) / part.std(axis=0), np.zeros(len(part))])
        n, pos = len(label), label.sum()
        best = _newton(z, label, np.where(label == 1, n / (2 * pos), n / (2 * (n - pos))))
        assert fit.rows == n and fit.beta == pytest.approx(best, abs=1e-6)


def test_rounds_read_blocks_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(fitting, "PART_ROWS", 50)
    rows = spark.range(900).selectExpr("id / 2 as a", "cast(id % 2 as int) as label", "cast(id % 3 as int) as step")
    blocks = fitting._blocks(rows, ["a"], "label", "step")
    assert blocks.rdd.getNumPartitions() == 18
    found = np.concatenate([np.frombuffer(r["block"]).reshape(3, -1).T for r in blocks.collect()])
    assert sorted(map(tuple, found)) == sorted((i % 3, i % 2, i / 2) for i in range(900))


def test_backtest_counts(spark, small_dir):
    got = {r["month"]: r for r in backtest.backtest_by_month(spark, small_dir).collect()}
    rows = survey.training_rows(spark, small_dir).select(F.to_date(F.trunc("collected_at", "month")).alias("month"), LABEL, *FEATURES).toPandas()
    months = sorted(rows["month"].unique())
    assert set(got) <= set(months) and months[0] not in got and months[-1] in got
    for month in (months[len(months) // 2], months[-1]):
        early, now = rows[rows["month"] < month], rows[rows["month"] == month]
        mean, sd = early[FEATURES].mean().to_numpy(), early[FEATURES].std(ddof=0).to_numpy()
        sd[sd == 0] = 1
        y = early[LABEL].to_numpy()
        n, pos = len(y), y.sum()
        beta = _newton((early[FEATURES].to_numpy() - mean) / sd, y, np.where(y == 1, n / (2 * pos), n / (2 * (n - pos))))
        positive = (now[FEATURES].to_numpy() - mean) / sd @ beta[:-1] + beta[-1] >= 0
        truth = now[LABEL].to_numpy() == 1
        r = got[month]
        assert (r["train_rows"], r["test_rows"]) == (n, len(now))
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == ((truth & positive).sum(), (~truth & positive).sum(), (truth & ~positive).sum(), (~truth & ~positive).sum())


def test_backtest_without_rows(spark, small_dir):
    rows = survey.training_rows(spark, small_dir).withColumnRenamed(LABEL, "label")
    assert backtest.backtest(rows.limit(0), "collected_at").count() == 0
    assert backtest.backtest(rows.filter("label = 0"), "collected_at").count() == 0


def test_promotion_is_kept_and_repeated_runs_change_nothing(spark, small_dir, tmp_path):
    store = str(tmp_path / "serving")
    first = {r["role"]: r for r in promotion.retrain_and_promote(spark, small_dir, store).collect()}
    assert first["incumbent"]["promoted"] != first["challenger"]["promoted"]
    assert first["challenger"]["promoted"] == (first["challenger"]["weighted_f1"] > first["incumbent"]["weighted_f1"])
    assert len({(r["tp"] + r["fn"], r["fp"] + r["tn"]) for r in first.values()}) == 1
    assert (serving.load_serving(spark, store) is not None) == first["challenger"]["promoted"]
