"""Curation of raw survey responses into training rows.

A response may be loaded several times: exact repeats, and revisions that
share ``response_id`` and carry a later ``loaded_at``. Only the latest load of
each response counts. It becomes a training row when its label is 0 or 1 and
all features are present and finite; otherwise it is rejected with the first
failing reason.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.schema import FEATURES, LABEL
from riskline.sources.tables import SCAN_PARTITIONS

KEY = "response_id"
VERSION = "loaded_at"
META = ["response_id", "site_id", "collected_at", "loaded_at"]
#: Loads whose latest revisions one task finds; bounds its memory.
PART_ROWS = 250_000


def latest_revision(df: DataFrame, key: str = KEY, version: str = VERSION,
                    columns: list[str] | None = None) -> DataFrame:
    """Keep the row with the newest version per key.

    One ``max_by`` per column in a grouped aggregate. Its state takes a few
    hundred bytes a key, so rows are first dealt out by key into parts of
    bounded size, where the whole aggregate then runs. Rows tied on the newest
    version are copies, so every column comes from the same load.
    """
    cols = [c for c in (columns or df.columns) if c != key]
    parts = max(SCAN_PARTITIONS, math.ceil(df.select(key).count() / PART_ROWS))
    return df.select(*dict.fromkeys([key, version, *cols])).repartition(parts, key).groupBy(key).agg(*[F.max_by(F.col(c), F.col(version)).alias(c) for c in cols])


def rejection_reason(label: str = LABEL, features: list[str] = FEATURES) -> Column:
    """First failing check of a response: 'label', 'missing' or 'non_finite'; null when valid.

    The feature checks are single ``exists`` expressions over a feature array,
    which keeps the optimizer's constraint inference small however many
    features there are.
    """
    values = F.array(*[F.col(f).cast("double") for f in features])
    any_null = F.exists(values, lambda x: x.isNull())
    any_non_finite = F.exists(values, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    lab = F.col(label)
    return (F.when(lab.isNull() | ~lab.isin(0.0, 1.0), F.lit("label"))
            .when(any_null, F.lit("missing"))
            .when(any_non_finite, F.lit("non_finite")))


def curated_responses(raw: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Latest revision of each response with its rejection reason (null when valid)."""
    cols = META[1:] + [label] + features
    latest = latest_revision(raw.select(*META, label, *features), columns=cols)
    return latest.withColumn("reason", rejection_reason(label, features))


def training_rows(raw: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Valid latest revisions: response metadata, a bigint label and the features."""
    cur = curated_responses(raw, features, label)
    return (cur.filter(F.col("reason").isNull())
            .select(*META, F.col(label).cast("bigint").alias(label), *features))


def rejected_rows(raw: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    cur = curated_responses(raw, features, label)
    return cur.filter(F.col("reason").isNotNull())
