"""Exact top-k search by inner product with columnar branch-and-bound.

Each task holds a block of candidate vectors in vertical layout, one array for
each dimension, and adds up the products block by block of dimensions, those
with the most mass first. After each block, Cauchy-Schwarz bounds what a
candidate's remaining dimensions can add; candidates that can't reach the k-th
best score any more are dropped and the survivors are compacted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.llm.common import read

#: Dimensions added between two rounds of pruning.
DIMENSIONS = 16
#: Parts that the queries are dealt into; every candidate is sent to each of them.
QUERY_PARTS = 4
#: Candidates in vertical layout at a time.
CANDIDATE_BLOCK = 4096


def usable(vector: Column | str) -> Column:
    """Whether a vector is there, isn't empty and has finite components only."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def dealt(vectors: DataFrame, key: str, vector: str, parts: int, copies: int, across: bool) -> DataFrame:
    """Deal usable vectors out to a grid of cells: each row goes to one of ``parts`` and is copied ``copies`` times along the other side."""
    part, copy = F.pmod(F.xxhash64(key), F.lit(parts)), F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    rows = vectors.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"),
                                                                         part.alias("part"), copy.alias("copy"))
    return rows.select("key", "vector", (F.col("part") * copies + F.col("copy") if across else F.col("copy") * parts + F.col("part")).alias("cell"))


def top_products(queries: np.ndarray, own: np.ndarray, candidates: np.ndarray, keys: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Each query's best ``k`` candidates as (query's row, candidate's key, product), a query's own key left out."""
    order = np.argsort(-(candidates ** 2).sum(axis=0), kind="stable")
    columns = np.ascontiguousarray(candidates[:, order].T)
    queries = queries[:, order]
    cuts = range(0, len(order), DIMENSIONS)
    rest = np.sqrt(np.array([(columns[c + DIMENSIONS:] ** 2).sum(axis=0) for c in cuts]))
    query_rest = np.sqrt(np.array([(queries[:, c + DIMENSIONS:] ** 2).sum(axis=1) for c in cuts]))
    found = []
    for q, query in enumerate(queries):
        alive = np.flatnonzero(keys != own[q])
        sums = np.zeros(len(alive))
        for step, cut in enumerate(cuts):
            part = columns[cut:cut + DIMENSIONS]
            sums += query[cut:cut + DIMENSIONS] @ (part if len(alive) == part.shape[1] else part[:, alive])
            if len(alive) > k:
                slack = rest[step][alive] * query_rest[step, q] * (1 + 1e-9) + 1e-6
                least = np.partition(sums - slack, len(alive) - k)[len(alive) - k]
                keep = sums + slack >= least
                if keep.mean() < 0.8:
                    alive, sums = alive[keep], sums[keep]
        best = np.lexsort((keys[alive], -sums))[:k]
        found += [(q, int(keys[alive[i]]), float(sums[i])) for i in best]
    return found


def ranked(near: DataFrame, key: str, k: int) -> DataFrame:
    """The best ``k`` rows of each query with their rank, ties to the smaller key."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def search_products(queries: DataFrame, candidates: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """Each query's ``k`` candidates of the highest inner product, ties to the smaller key.

    Returns query_id, rank (from 1), the key and score (double). A query's own key
    is no candidate; unusable vectors take no part, and vectors are only compared
    with those of their own length. Rows with repeated keys count once.
    """
    columns = max(1, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")) // QUERY_PARTS)
    left = dealt(queries, key, vector, QUERY_PARTS, columns, True)
    right = dealt(candidates, key, vector, columns, QUERY_PARTS, False)

    def run(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, wanted in some.drop_duplicates("key").groupby(some["vector"].map(len)):
            near = others[others["vector"].map(len) == width].drop_duplicates("key")
            for start in range(0, len(near), CANDIDATE_BLOCK):
                block = near.iloc[start:start + CANDIDATE_BLOCK]
                own = wanted["key"].to_numpy()
                found += [(own[q], name, score) for q, name, score in top_products(np.stack(wanted["vector"]), own, np.stack(block["vector"]), block["key"].to_numpy(), k)]
        return pd.DataFrame(found, columns=["query_id", key, "score"])

    near = left.groupBy("cell").cogroup(right.groupBy("cell")).applyInPandas(run, f"query_id long, {key} long, score double")
    return ranked(near, key, k)


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by integer inner product for every fiftieth embedding, among all others.

    Components are turned into floor(256 x) first. Returns query_id, rank, vec_id and score.
    """
    whole = read(spark, data_dir, "embeddings").where(usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("embedding"))
    return search_products(whole.where("vec_id % 50 = 0"), whole).select("query_id", "rank", "vec_id", F.round("score").cast("long").alias("score"))
