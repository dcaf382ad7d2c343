"""Feature preparation: scaler fitting and application, class weights, vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.scores import zero_if_missing
from riskline.sources.bundles import Bundle


def fit_scaler(rows: DataFrame, features: list[str]) -> DataFrame:
    """Mean and population standard deviation of each feature (scale 1 for a constant feature).

    One aggregate over the rows; the result has one row per feature.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    stats = rows.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature_name"),
                 F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("sd"))
        for i, f in enumerate(features)])
    out = stats.select(F.inline(entries))
    scale = F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd"))
    return out.select("position", "feature_name", "mean", scale.alias("scale"))


def scaled(x: Column, mean: float, scale: float) -> Column:
    return (x - F.lit(float(mean))) / F.lit(float(scale))


def scaled_zeroing(x: Column, mean: float, raw_scale: float | None) -> Column:
    """(x - mean) / scale, or 0.0 where the scale is exactly zero; a null scale reads as 1."""
    if raw_scale is not None and raw_scale == 0:
        return F.lit(0.0)
    return scaled(x, mean, 1.0 if raw_scale is None else raw_scale)


def apply_scaler(rows: DataFrame, bundle: Bundle, keep: list[str], zeroing: bool = False) -> DataFrame:
    """Standardise every bundle feature present in ``rows`` with the bundle's literals."""
    cols = []
    for f in bundle.features:
        if zeroing:
            cols.append(scaled_zeroing(F.col(f), bundle.means[f], bundle.raw_scales[f]).alias(f))
        else:
            cols.append(scaled(F.col(f), bundle.means[f], bundle.scales[f]).alias(f))
    return rows.select(*keep, *cols)


def linear_margin(bundle: Bundle, impute: bool = True) -> Column:
    """intercept + sum(coefficient * (x - mean) / scale) over the bundle's features."""
    z = F.lit(bundle.intercept).cast("double")
    for f in bundle.features:
        x = zero_if_missing(F.col(f)) if impute else F.col(f)
        coef = bundle.coefficients[f]
        z = z + F.lit(coef).cast("double") * scaled(x, bundle.means[f], bundle.scales[f])
    return z


def balanced_weights(rows: DataFrame, label: str) -> DataFrame:
    """Per class: rows and the balanced weight n / (classes * class size)."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class present, so a window over the whole table is cheap.
    everything = Window.partitionBy(F.lit(1))
    return counts.select(
        F.col(label).cast("bigint").alias("label"), "rows",
        (F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"))


def with_balanced_weight(rows: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach each row's balanced class weight (classes are few: a broadcast lookup)."""
    w = balanced_weights(rows, label).select(F.col("label").alias(label), F.col("weight").alias(weight_col))
    return rows.join(F.broadcast(w), on=label, how="inner")


def assemble(rows: DataFrame, features: list[str], keep: list[str], out: str = "features") -> DataFrame:
    """Pack the given features, in order, into one array<double> column."""
    return rows.select(*keep, F.array(*[F.col(f).cast("double") for f in features]).alias(out))
