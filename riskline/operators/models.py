"""Model training with MLlib: the three families, fitting, scoring and cross-validation.

Rows arrive with a bigint label and raw feature columns. The scaler is fitted
on the training part only (population deviation, scale 1 for a constant
feature) and applied as literal arithmetic before the vector is assembled, so
scaling stays inside generated code and the saved scaler is plain numbers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.scores import logistic
from riskline.operators.features import fit_scaler, with_balanced_weight
from riskline.session import work_dir

VECTOR = "features_vec"
WEIGHT = "class_weight"


#: Cached node ids cut the number of passes over the data for deep trees.
TREE_SCHEDULE = {"cacheNodeIds": True, "checkpointInterval": 10}
#: Histogram memory of a tree-growing pass, in MB. It decides which nodes grow together
#: and so which features they draw; it is fixed, so that a model depends on data and seed alone.
NODE_BUDGET_MB = 512
#: Rows in each part of the layout that forests are grown on.
LAYOUT_ROWS = 250_000
#: Fits that run at once in cross-validation.
FITS_AT_ONCE = 3


@dataclass
class ModelSpec:
    """A model family and its settings; ``balanced`` adds per-class weights n / (2 n_c)."""

    name: str
    family: str
    params: dict = field(default_factory=dict)
    balanced: bool = False


def standard_specs(n_features: int) -> list[ModelSpec]:
    """The three families at full size (300 trees, 200 boosting rounds), in declaration order."""
    return [
        ModelSpec("logistic_regression", "logistic", {"maxIter": 2000, "tol": 1e-10}, balanced=True),
        ModelSpec("random_forest", "forest",
                  {"numTrees": 300, "maxDepth": 30, "minInstancesPerNode": 2,
                   "featureSubsetStrategy": str(int(math.floor(math.sqrt(n_features)))), "seed": 42,
                   **TREE_SCHEDULE},
                  balanced=True),
        # Walking a shallow tree takes less time than keeping each row's node.
        ModelSpec("gbt", "boosting", {"maxIter": 200, "stepSize": 0.05, "maxDepth": 3, "seed": 42, "checkpointInterval": 10}),
    ]


def light_specs(n_features: int) -> list[ModelSpec]:
    """Smaller forests and fewer boosting rounds, for quick comparisons."""
    return [
        ModelSpec("logistic_regression", "logistic", {"maxIter": 2000, "tol": 1e-10}, balanced=True),
        ModelSpec("random_forest", "forest",
                  {"numTrees": 40, "maxDepth": 12, "minInstancesPerNode": 2,
                   "featureSubsetStrategy": str(int(math.floor(math.sqrt(n_features)))), "seed": 42},
                  balanced=True),
        ModelSpec("gbt", "boosting", {"maxIter": 30, "stepSize": 0.05, "maxDepth": 3, "seed": 42}),
    ]


def scaler_stats(rows: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and scale per feature, fitted on ``rows``; 21 pairs come back to the driver."""
    return {r["feature_name"]: (r["mean"], r["scale"]) for r in fit_scaler(rows, features).collect()}


def standardise(rows: DataFrame, features: list[str], stats: dict[str, tuple[float, float]],
                keep: list[str]) -> DataFrame:
    cols = [((F.col(f) - F.lit(stats[f][0])) / F.lit(stats[f][1])).alias(f) for f in features]
    return rows.select(*keep, *cols)


def assemble(rows: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=VECTOR).transform(rows)


def estimator(spec: ModelSpec, n_rows_weight: float | None, label: str):
    """A fresh MLlib estimator for the spec; logistic L2 strength follows C = 1 on summed weights."""
    common = {"featuresCol": VECTOR, "labelCol": label}
    if spec.balanced and spec.family in ("logistic", "forest", "svc"):
        common["weightCol"] = WEIGHT
    p = dict(spec.params)
    if spec.family == "logistic":
        c = p.pop("C", 1.0)
        return LogisticRegression(regParam=1.0 / (c * n_rows_weight), elasticNetParam=0.0,
                                  standardization=False, fitIntercept=True, **p, **common)
    if spec.family == "forest":
        return RandomForestClassifier(**p, **common)
    if spec.family == "boosting":
        return GBTClassifier(**p, **common)
    if spec.family == "svc":
        return LinearSVC(standardization=False, **p, **common)
    raise ValueError(f"unknown model family {spec.family}")


def fixed_layout(rows: DataFrame, key: str) -> DataFrame:
    """Deal rows into parts by key and sort them there, so that the layout depends on the rows alone."""
    parts = max(8, math.ceil(rows.count() / LAYOUT_ROWS))
    return rows.repartition(parts, key).sortWithinPartitions(key)


def fit(spec: ModelSpec, train: DataFrame, label: str, key: str = "response_id"):
    """Fit a new model object on assembled rows (weights attached when the spec asks for them).

    Forests draw rows by their place in a partition. They get a fixed layout, and weights
    whose sums are exact in any order, so the same rows and seed give the same trees.
    """
    data = with_balanced_weight(train, label, WEIGHT) if spec.balanced else train
    if spec.family == "forest":
        data = fixed_layout(data.withColumn(WEIGHT, F.round(F.col(WEIGHT) * (1 << 20)) / (1 << 20)) if spec.balanced else data, key)
    total_weight = float(data.count()) if spec.family == "logistic" else None
    est = estimator(spec, total_weight, label)
    if spec.family in ("forest", "boosting") and "maxMemoryInMB" not in spec.params:
        est = est.setMaxMemoryInMB(NODE_BUDGET_MB)
    return est.fit(data)


def positive_score(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Rows with ``score``: the class-1 probability, or the logistic of the margin for a margin model."""
    out = model.transform(rows)
    if "probability" in out.columns:
        score = vector_to_array(F.col("probability")).getItem(1)
    else:
        score = logistic(vector_to_array(F.col("rawPrediction")).getItem(1))
    return out.select(*keep, score.alias("score"))


def persist(df: DataFrame) -> DataFrame:
    """Write a reused intermediate to the shared folder, as Parquet, and continue from it.

    The lineage is cut, so a lost executor recomputes nothing upstream. As small
    shuffle partitions are merged before they are written, later passes take few
    tasks, and they read only the columns that they need.
    """
    path = work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_with_saved(rows: DataFrame, bundle, keep: list[str], prob_col: str, decision_col: str,
                     impute: bool = True) -> DataFrame:
    """Score raw feature columns with a saved bundle; works on batch and streaming DataFrames.

    Missing and non-finite features become 0.0 before scaling (when ``impute``),
    features are standardised with the bundle's scaler, and the decision is
    1.0 when the class-1 probability reaches the bundle's threshold. Margin
    models give their own decision and a null probability.
    """
    from riskline.functions.scores import zero_if_missing
    scaled = []
    for f in bundle.features:
        x = zero_if_missing(F.col(f)) if impute else F.col(f)
        mean, scale = bundle.scaler[f]
        scaled.append(((x - F.lit(mean)) / F.lit(scale)).alias(f"_scaled_{f}"))
    assembler = VectorAssembler(inputCols=[f"_scaled_{f}" for f in bundle.features], outputCol=VECTOR)
    assembled = assembler.transform(rows.select(*keep, *scaled))
    out = bundle.model.transform(assembled)
    if "probability" in out.columns:
        prob = vector_to_array(F.col("probability")).getItem(1)
        decision = F.when(prob >= F.lit(bundle.threshold), F.lit(1.0)).otherwise(F.lit(0.0))
    else:
        prob = F.lit(None).cast("double")
        decision = F.col("prediction").cast("double")
    return out.select(*keep, prob.alias(prob_col), decision.alias(decision_col))
