"""Headed CSV files on disk: the label in the first column, numeric features after it.

Spark's CSV reader splits and unquotes cells. The strict loader types every
cell as a double, flags malformed rows through a corrupt-record column and
rejects the input when any row is bad, naming the row's content. The text
reader keeps every cell as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.functions.scores import is_finite

CORRUPT = "_corrupt_record"
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "multiLine": "false"}


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names from the first line of the input (one short line reaches the driver)."""
    first = spark.read.options(**READ_OPTIONS).csv(path).columns
    if len(first) < 2:
        raise ValueError(f"{path}: a labelled CSV needs a label and at least one feature column")
    return first


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every cell as text under the header's names; nothing validated or converted."""
    names = header_of(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_labeled_csv(spark: SparkSession, path: str, strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed rows (bigint label truncated toward zero, double features) and the bad rows.

    A row is bad when its width differs from the header's, a cell is empty or not a
    finite number, or the label truncates to something other than 0 or 1. In
    strict mode any bad row is an error naming its content.
    """
    names = header_of(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names] +
                          [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(schema).options(**READ_OPTIONS)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    typed = raw.select(*[F.trim(F.col(n)).try_cast("double").alias(n) for n in names], CORRUPT)
    values = F.array(*[F.col(n) for n in names])
    label = F.col(names[0])
    bad = (F.col(CORRUPT).isNotNull() | ~F.forall(values, lambda x: is_finite(x))
           | ~((label > -1) & (label < 2)))
    checked = typed.withColumn("_bad", F.coalesce(bad, F.lit(True)))
    bad_rows = checked.filter(F.col("_bad")).select(CORRUPT, *names)
    if strict:
        first_bad = bad_rows.limit(1).collect()
        if first_bad:
            raise ValueError(f"{path}: bad record {first_bad[0].asDict()}")
    good = checked.filter(~F.col("_bad")).select(
        label.cast("bigint").alias(names[0]), *[F.col(n) for n in names[1:]])
    return good, bad_rows


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing it; cells with commas, quotes or line breaks are quoted."""
    (df.write.mode("overwrite")
     .options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false")
     .csv(path))
