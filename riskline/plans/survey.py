"""Jobs over survey responses: curation, profiles, class counts, splits, folds, scaling."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.scores import is_finite
from riskline.operators import curation, features, sampling
from riskline.schema import FEATURES, LABEL
from riskline.session import checkpoint_root, work_dir
from riskline.sources import bundles, storage
from riskline.sources.tables import read_table


def raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid revision of every response: metadata, bigint label, 21 features."""
    return curation.training_rows(raw_responses(spark, data_dir))


CURATED_COLUMNS = curation.META + [LABEL] + FEATURES


def _versions(spark: SparkSession, table_dir: str) -> tuple[int, int]:
    """The latest complete version and the latest of all, 0 for none; a stopped run leaves an incomplete one.

    A version is complete once its quarantine, which is written last, has its success marker.
    """
    versions = sorted((int(n[2:]) for n in storage.child_names(spark, table_dir) if n.startswith("v=")), reverse=True)
    complete = (v for v in versions if "_SUCCESS" in storage.child_names(spark, os.path.join(table_dir, f"v={v:06d}", "quarantine")))
    return next(complete, 0), max(versions, default=0)


def merge_training_table(spark: SparkSession, raw: DataFrame, table_dir: str) -> str:
    """Upsert raw loads into a versioned training table and return the new version's folder.

    The table keeps, per response_id, only its newest load: valid loads in
    ``curated`` (bigint label), rejected ones with their reason in
    ``quarantine``. New loads are merged with the latest version by
    response_id, newest loaded_at winning, and written as the next version;
    rerunning on the same loads writes identical content.
    """
    cols = curation.META + [LABEL] + FEATURES
    incoming = raw.select(*cols)
    current, last = _versions(spark, table_dir)
    if current:
        prev = os.path.join(table_dir, f"v={current:06d}")
        kept = spark.read.parquet(os.path.join(prev, "curated")).select(
            *curation.META, F.col(LABEL).cast("double").alias(LABEL), *FEATURES)
        held = spark.read.parquet(os.path.join(prev, "quarantine")).select(*cols)
        incoming = incoming.unionByName(kept).unionByName(held)
    latest = curation.latest_revision(incoming, columns=cols[1:])
    checked = latest.withColumn("reason", curation.rejection_reason())
    target = os.path.join(table_dir, f"v={last + 1:06d}")
    # Written once; both outputs read the written state, not the lineage.
    checked.write.mode("overwrite").parquet(os.path.join(target, "state"))
    state = spark.read.parquet(os.path.join(target, "state"))
    (state.filter(F.col("reason").isNull())
     .select(*curation.META, F.col(LABEL).cast("bigint").alias(LABEL), *FEATURES)
     .write.mode("overwrite").parquet(os.path.join(target, "curated")))
    state.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    return target


def build_training_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Curate survey responses into the training table (latest valid load per response) with a quarantine."""
    target_dir = table_dir or work_dir(spark, "training-table")
    version = merge_training_table(spark, raw_responses(spark, data_dir), target_dir)
    return spark.read.parquet(os.path.join(version, "curated")).select(*CURATED_COLUMNS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and positive training rows and their total (zeros when there are none)."""
    t = training_rows(spark, data_dir)
    return t.agg(F.count_if(F.col(LABEL) == 0).alias("neg"), F.count_if(F.col(LABEL) == 1).alias("pos")) \
        .withColumn("total", F.col("neg") + F.col("pos"))


def class_distribution_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and positive training rows per collecting site."""
    t = training_rows(spark, data_dir)
    return (t.groupBy("site_id")
            .agg(F.count_if(F.col(LABEL) == 0).alias("neg"), F.count_if(F.col(LABEL) == 1).alias("pos"))
            .withColumn("total", F.col("neg") + F.col("pos")))


def survey_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, non-finite values, range, mean and population spread of the label and each feature.

    Every raw row counts, repeats included; one aggregate pass computes all columns.
    """
    cols = [LABEL] + FEATURES
    raw = raw_responses(spark, data_dir).select(*cols)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = F.col(c)
        fin = F.when(is_finite(x), x)
        aggs += [F.count_if(x.isNull()).alias(f"n{i}"),
                 F.count_if(x.isNotNull() & ~is_finite(x)).alias(f"f{i}"),
                 F.min(fin).alias(f"lo{i}"), F.max(fin).alias(f"hi{i}"),
                 F.avg(fin).alias(f"m{i}"), F.stddev_pop(fin).alias(f"s{i}")]
    stats = raw.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"f{i}").alias("non_finite"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev_pop"))
        for i, c in enumerate(cols)])
    return stats.select(F.inline(entries))


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's mean and population standard deviation over the training rows."""
    return features.fit_scaler(training_rows(spark, data_dir), FEATURES)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class present: training rows and the balanced weight n / (classes * class size)."""
    return features.balanced_weights(training_rows(spark, data_dir), LABEL)


def _keys_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-row keys and labels, checkpointed: ranking reads them three times.

    Only two narrow columns are written, and curation runs once instead of once per reader.
    """
    checkpoint_root(spark)
    return training_rows(spark, data_dir).select("response_id", F.col(LABEL).alias("label")).checkpoint(eager=True)


def stratified_split(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact seeded train/test membership of every training row."""
    t = _keys_and_labels(spark, data_dir)
    return sampling.stratified_split(t, "label", ["response_id"], fraction, seed).select(
        "response_id", "label", "split")


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Seeded fold in 0..k-1 for every training row, keeping the class ratio."""
    t = _keys_and_labels(spark, data_dir)
    return sampling.stratified_folds(t, "label", ["response_id"], k, seed).select("response_id", "label", "fold")


def _scaler_bundle(spark: SparkSession, data_dir: str, bundle_id: int | None) -> bundles.Bundle:
    bid = bundle_id if bundle_id is not None else bundles.default_bundle_id(spark, data_dir, all_features=FEATURES)
    return bundles.load_bundle(spark, data_dir, bid)


def apply_scaler(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> DataFrame:
    """Training rows standardised with a saved bundle's scaler; a zero scale reads as one."""
    b = _scaler_bundle(spark, data_dir, bundle_id)
    out = features.apply_scaler(training_rows(spark, data_dir), b, ["response_id"])
    return out.select("response_id", *FEATURES)


def apply_scaler_zeroing(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> DataFrame:
    """Training rows standardised with a saved bundle's scaler; a zero scale gives 0.0."""
    b = _scaler_bundle(spark, data_dir, bundle_id)
    out = features.apply_scaler(training_rows(spark, data_dir), b, ["response_id"], zeroing=True)
    return out.select("response_id", *FEATURES)


def assemble_feature_vectors(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> DataFrame:
    """Each training row's features packed into one array in a saved bundle's order."""
    bid = bundle_id if bundle_id is not None else bundles.default_bundle_id(spark, data_dir)
    order = bundles.bundle_table(spark, data_dir).filter(F.col("bundle_id") == bid).select("features").first()
    if order is None:
        raise ValueError(f"bundle {bid} not found")
    return features.assemble(training_rows(spark, data_dir), list(order["features"]), ["response_id"])


# Reference SQL (DuckDB dialect) stating what the jobs above return; tests compare against it.

TRAINING_ROWS_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY loaded_at DESC) AS rk
    FROM survey_responses) WHERE rk = 1
),
training AS (
  SELECT response_id, site_id, collected_at, loaded_at,
         CAST(Diabetes_binary AS BIGINT) AS Diabetes_binary, """ + ", ".join(FEATURES) + """
  FROM latest
  WHERE Diabetes_binary IN (0, 1) AND """ + " AND ".join(f"isfinite({f})" for f in FEATURES) + """
)"""

CLASS_DISTRIBUTION_SQL = "WITH" + TRAINING_ROWS_SQL + """
SELECT CAST(count(*) FILTER (WHERE Diabetes_binary = 0) AS BIGINT) AS neg,
       CAST(count(*) FILTER (WHERE Diabetes_binary = 1) AS BIGINT) AS pos,
       CAST(count(*) AS BIGINT) AS total
FROM training"""

CLASS_DISTRIBUTION_BY_SITE_SQL = "WITH" + TRAINING_ROWS_SQL + """
SELECT site_id, CAST(count(*) FILTER (WHERE Diabetes_binary = 0) AS BIGINT) AS neg,
       CAST(count(*) FILTER (WHERE Diabetes_binary = 1) AS BIGINT) AS pos,
       CAST(count(*) AS BIGINT) AS total
FROM training GROUP BY site_id"""

BUILD_TRAINING_TABLE_SQL = "WITH" + TRAINING_ROWS_SQL + """
SELECT * FROM training"""

FIT_SCALER_SQL = "WITH" + TRAINING_ROWS_SQL + ",\nstats AS (" + "\n  UNION ALL ".join(
    f"SELECT {i} AS position, '{f}' AS feature_name, avg({f}) AS mean, stddev_pop({f}) AS sd FROM training"
    for i, f in enumerate(FEATURES)) + """)
SELECT CAST(position AS INTEGER) AS position, feature_name, mean,
       CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale
FROM stats"""

SURVEY_FEATURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isfinite({c})) AS BIGINT) AS non_finite,
       min({c}) FILTER (WHERE isfinite({c})) AS min, max({c}) FILTER (WHERE isfinite({c})) AS max,
       avg({c}) FILTER (WHERE isfinite({c})) AS mean,
       stddev_pop({c}) FILTER (WHERE isfinite({c})) AS stddev_pop
FROM survey_responses""" for c in [LABEL] + FEATURES)

BALANCED_CLASS_WEIGHTS_SQL = "WITH" + TRAINING_ROWS_SQL + """
SELECT Diabetes_binary AS label, CAST(count(*) AS BIGINT) AS rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM training GROUP BY Diabetes_binary"""
