import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.operators import models
from riskline.schema import FEATURES


def _newton(x, y, w, iters=50):
    """Weighted logistic loss plus |b|^2 / 2 (intercept free), solved by Newton's method."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + reg @ beta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_kept_rows_take_few_tasks(spark):
    # Every pass of a fit starts a task for each partition, and a fit takes hundreds of passes.
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        rows = models.persist(spark.range(1000).selectExpr("id % 100 as k", "id as x").groupBy("k").agg(F.sum("x").alias("x")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert rows.count() == 100 and rows.rdd.getNumPartitions() <= 8


def test_shallow_trees_keep_no_node_ids():
    boosting = models.standard_specs(len(FEATURES))[2]
    assert boosting.family == "boosting" and not boosting.params.get("cacheNodeIds")
