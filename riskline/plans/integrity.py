"""Checks of how survey answers came about."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.plans.survey import training_rows
from riskline.schema import FEATURES
from riskline.session import work_dir
from riskline.sources.tables import SCAN_PARTITIONS

#: Two hashes of 64 bits, so that unlike answers don't meet by chance even among billions of interviews.
_SEEDS = {"one": 1, "two": 2}
#: Distinct sets of answers in a part; each is looked up about ten times there.
PART_SETS = 250_000


def _xor(a, b):
    return a.bitwiseXOR(b)


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table of answers as Parquet, which holds them in few bytes, and continue from the written copy."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def agreeing_rows(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Count for each row the others of its site that agree in all features (same_21), or in all but one (same_20).

    Rows without such a partner are left out. Sets of answers that differ in one
    place are equal once that place is left out, so each distinct set is looked up
    once for each place. Such sets agree in one half of the features at least. They are
    dealt out once by each half, and the places of the other half are looked up where
    they then are, so that a set travels twice rather than once for each place. A set's
    hash is the exclusive or of its answers' hashes, which lets one answer be taken out
    again. Rows are never compared in pairs, and equal ones count as one row from the start.
    """
    # Adding zero turns a negative zero into the usual one.
    rows = _saved(rows.select("response_id", "site_id", *[(F.col(f).cast("double") + F.lit(0.0)).alias(f) for f in features]), "answers")
    hashes = {name: [F.xxhash64(F.lit(seed), F.lit(at), f) for at, f in enumerate(features)] for name, seed in _SEEDS.items()}
    whole = [reduce(_xor, parts).alias(name) for name, parts in hashes.items()]
    sets = _saved(rows.groupBy("site_id", *features).agg(F.count(F.lit(1)).alias("n")), "answer-sets")
    parts = max(SCAN_PARTITIONS, math.ceil(sets.count() / PART_SETS))
    half = len(features) // 2
    found = sets.where("n > 1").select("site_id", *whole, (F.col("n") - 1).alias("same_21"), F.lit(0).cast("long").alias("same_20"))
    for same, other in ((range(half), range(half, len(features))), (range(half, len(features)), range(half))):
        dealt = sets.select("site_id", F.xxhash64(*[features[at] for at in same]).alias("half"), "n", *whole, *[features[at] for at in other]) \
            .repartition(parts, "site_id", "half")
        places = F.array(*[F.struct(F.lit(at).alias("place"), *[_xor(F.col(name), hashes[name][at]).alias(f"{name}_left") for name in _SEEDS]) for at in other])
        alike = Window.partitionBy("site_id", "half", "place", *[f"{name}_left" for name in _SEEDS])
        near = dealt.select("site_id", "half", "n", *_SEEDS, F.inline(places)).withColumn("others", F.sum("n").over(alike) - F.col("n")).where("others > 0")
        found = found.unionByName(near.select("site_id", *_SEEDS, F.lit(0).cast("long").alias("same_21"), F.col("others").alias("same_20")))
    # The two counts of a set come from different parts.
    found = found.groupBy("site_id", *_SEEDS).agg(F.sum("same_21").alias("same_21"), F.sum("same_20").alias("same_20"))
    return rows.select("response_id", "site_id", *whole).join(found, ["site_id", *_SEEDS]).select("response_id", "site_id", "same_21", "same_20")


def copied_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interviews that may be copied or made up: others of the same site gave the same answers, but for one at most."""
    return agreeing_rows(training_rows(spark, data_dir))
