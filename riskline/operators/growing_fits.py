"""Logistic regressions on growing parts of the same rows, fitted together.

Rows carry a step number; the model of step s learns from all rows of smaller steps.
The optimum is that of an L2-regularised logistic regression (C = 1, balanced class
weights, standardised features, free intercept), found by Newton's method: each
round is one pass over the rows that adds up every model's gradient and curvature,
and only these sums, of a fixed size for each model, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.scores import logistic
from riskline.session import checkpoint_root

ROUNDS = 100
#: A model is done when no coefficient moves by more than this.
STILL = 1e-8
#: Rows in each part of the written blocks, about; a task may hold a whole part.
PART_ROWS = 250_000


@dataclass
class LogisticFit:
    """A fitted model: coefficients on standardised features, and the rows it learnt from."""

    rows: int
    means: np.ndarray
    scales: np.ndarray
    weights: tuple[float, float]
    beta: np.ndarray

    @property
    def coefficients(self) -> np.ndarray:
        return self.beta[:-1]

    @property
    def intercept(self) -> float:
        return float(self.beta[-1])


def _starts(rows: DataFrame, features: list[str], label: str, step: str, steps: list[int]) -> dict[int, LogisticFit]:
    """Means, scales and class weights for each step whose earlier rows hold both classes."""
    found = rows.groupBy(step).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos"),
        F.array(*[F.avg(f) for f in features]).alias("mean"), F.array(*[F.var_pop(f) for f in features]).alias("var")).collect()
    out = {}
    for s in steps:
        parts = [r for r in found if r[step] < s]
        n, pos = sum(r["n"] for r in parts), sum(r["pos"] for r in parts)
        if not 0 < pos < n:
            continue
        share = np.array([r["n"] for r in parts])[:, None] / n
        mean, var = (np.array([r[c] for r in parts]) for c in ("mean", "var"))
        whole = (share * mean).sum(axis=0)
        scale = np.sqrt((share * (var + (mean - whole) ** 2)).sum(axis=0))
        out[s] = LogisticFit(n, whole, np.where(scale > 0, scale, 1.0), (n / (2 * (n - pos)), n / (2 * pos)), np.zeros(len(features) + 1))
    return out


def _blocks(rows: DataFrame, features: list[str], label: str, step: str) -> DataFrame:
    """The steps, labels and features as blocks of plain numbers, written once, as handing rows to Python takes most of a round."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in (step, label, *features)], float)
            yield pa.RecordBatch.from_pydict({"block": pa.array([values.tobytes()], pa.binary())})

    checkpoint_root(rows.sparkSession)
    parts = max(8, math.ceil(rows.count() / PART_ROWS))
    return rows.select(step, label, *features).repartition(parts).mapInArrow(pack, "block binary").checkpoint()


def _sums(blocks: DataFrame, fits: dict[int, LogisticFit]) -> dict[int, np.ndarray]:
    """Each model's loss, gradient and curvature at its current coefficients, without the penalty."""
    width = 1 + max(len(fit.beta) for fit in fits.values())

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {s: np.zeros(1 + len(fit.beta) + len(fit.beta) ** 2) for s, fit in fits.items()}
        for block in (x for batch in batches for x in batch.column("block")):
            at, y, *columns = np.frombuffer(block.as_buffer()).reshape(width, -1)
            x = np.column_stack(columns)
            for s, fit in fits.items():
                some = at < s
                z = np.column_stack([(x[some] - fit.means) / fit.scales, np.ones(some.sum())])
                weight, margin = np.where(y[some] == 1, fit.weights[1], fit.weights[0]), z @ fit.beta
                p = np.exp(-np.logaddexp(0, -margin))
                loss = weight @ (np.logaddexp(0, margin) - y[some] * margin)
                total[s] += np.concatenate([[loss], z.T @ (weight * (p - y[some])), ((z * (weight * p * (1 - p))[:, None]).T @ z).ravel()])
        yield pa.RecordBatch.from_pydict({"s": pa.array(list(total), pa.int32()), "part": pa.array([x.tolist() for x in total.values()], pa.list_(pa.float64()))})

    parts = blocks.mapInArrow(add, "s int, part array<double>").select("s", F.posexplode("part"))
    out = {s: np.zeros(1 + len(fit.beta) + len(fit.beta) ** 2) for s, fit in fits.items()}
    for r in parts.groupBy("s", "pos").agg(F.sum("col").alias("x")).collect():
        out[r["s"]][r["pos"]] = r["x"]
    return out


def growing_fits(rows: DataFrame, features: list[str], label: str, step: str, steps: list[int]) -> dict[int, LogisticFit]:
    """One model for each of ``steps``, learnt from all rows of smaller steps.

    Steps whose earlier rows lack a class get none. ``rows`` are read a few times, so
    they should be written or cheap to read.
    """
    fits = _starts(rows, features, label, step, steps)
    if not fits:
        return fits
    blocks = _blocks(rows, features, label, step)
    open_fits, last = dict(fits), {s: (np.inf, fit.beta) for s, fit in fits.items()}
    for _ in range(ROUNDS):
        if not open_fits:
            return fits
        for s, sums in _sums(blocks, open_fits).items():
            fit, size = fits[s], len(features) + 1
            penalty = np.append(np.ones(len(features)), 0.0)
            loss = sums[0] + (penalty * fit.beta ** 2).sum() / 2
            if loss > last[s][0] * (1 + 1e-12):
                fit.beta = (fit.beta + last[s][1]) / 2
                continue
            last[s] = loss, fit.beta
            move = np.linalg.solve(sums[1 + size:].reshape(size, size) + np.diag(penalty), sums[1:1 + size] + penalty * fit.beta)
            fit.beta = fit.beta - move
            if np.abs(move).max() < STILL:
                del open_fits[s]
    raise RuntimeError(f"no optimum after {ROUNDS} rounds for steps {sorted(open_fits)}")


def probability(fit: LogisticFit, features: list[str]) -> Column:
    """A row's class-1 probability under one model, as plain arithmetic."""
    margin = F.lit(fit.intercept)
    for f, b, mean, scale in zip(features, fit.coefficients.tolist(), fit.means.tolist(), fit.scales.tolist(), strict=True):
        margin = margin + F.lit(b) * ((F.col(f) - F.lit(mean)) / F.lit(scale))
    return logistic(margin)
