"""Approximate nearest neighbours by cosine, over robust-pruned directed graphs.

Vectors are dealt into shards of bounded size, and each shard gets a graph. To
place a vector, a greedy search proposes neighbours; pruning then keeps the
nearest and drops those that a kept one is much nearer to, so the edges stay few
and point in different directions. Queries run a beam search in every shard.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.common import read, saved
from riskline.llm.exact_search import ranked, usable

SHARD_ROWS = 4000
#: Queries that meet a shard's graph in one task.
QUERY_ROWS = 20_000
EDGES = 24
BEAM = 64
#: Above one, pruning keeps some longer edges too.
RELAXED = 1.2
BATCH = 256


def beam_search(graph: np.ndarray, points: np.ndarray, wanted: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points that a walk along the graph finds for each wanted vector: places (-1: none) and distances."""
    rows = np.arange(len(wanted))[:, None]
    entry = np.linspace(0, len(points) - 1, min(len(points), 8)).astype(int)
    places = np.full((len(wanted), beam), -1)
    places[:, :len(entry)] = entry[:beam]
    distances = np.where(places >= 0, 1 - np.einsum("qbd,qd->qb", points[places], wanted), np.inf)
    open_ = places >= 0
    seen = np.zeros((len(wanted), len(points) + 1), bool)
    seen[rows, places] = True
    while True:
        ahead = np.where(open_, distances, np.inf)
        step = ahead.argmin(axis=1)
        active = np.flatnonzero(np.isfinite(ahead[rows[:, 0], step]))
        if not len(active):
            return places, distances
        open_[active, step[active]] = False
        near = graph[places[active, step[active]]]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        far = np.where(fresh, 1 - np.einsum("qbd,qd->qb", points[near], wanted[active]), np.inf)
        all_places = np.concatenate([places[active], np.where(fresh, near, -1)], axis=1)
        all_distances = np.concatenate([distances[active], far], axis=1)
        all_open = np.concatenate([open_[active], fresh], axis=1)
        order = np.argsort(all_distances, axis=1, kind="stable")[:, :beam]
        places[active], distances[active], open_[active] = (np.take_along_axis(x, order, axis=1) for x in (all_places, all_distances, all_open))


def pruned(place: int, candidates: np.ndarray, points: np.ndarray, edges: int = EDGES) -> np.ndarray:
    """Neighbours of a point: the nearest first, without those that a chosen one is nearer to by the relaxed factor."""
    candidates = np.unique(candidates[(candidates >= 0) & (candidates != place)])
    distances = 1 - points[candidates] @ points[place]
    order = np.argsort(distances, kind="stable")
    candidates, distances = candidates[order], distances[order]
    between = 1 - points[candidates] @ points[candidates].T
    alive, chosen = np.ones(len(candidates), bool), []
    for i in range(len(candidates)):
        if alive[i]:
            chosen.append(candidates[i])
            if len(chosen) == edges:
                break
            alive &= RELAXED * between[i] > distances
    return np.array(chosen, int)


def build_graph(points: np.ndarray, seed: int = 0) -> np.ndarray:
    """Each unit vector's neighbours, ``EDGES`` at most, padded with -1."""
    n = len(points)
    random = np.random.default_rng(seed)
    graph = np.full((n, EDGES), -1)
    graph[:, :EDGES // 2] = random.integers(0, n, (n, EDGES // 2))
    for batch in np.array_split(random.permutation(n), -(-n // BATCH)):
        proposed, _ = beam_search(graph, points, points[batch])
        back: dict[int, list[int]] = {}
        for place, found in zip(batch.tolist(), proposed, strict=True):
            chosen = pruned(place, np.concatenate([found, graph[place]]), points)
            graph[place] = -1
            graph[place, :len(chosen)] = chosen
            for other in chosen.tolist():
                back.setdefault(other, []).append(place)
        for place, more in back.items():
            own = np.union1d(graph[place][graph[place] >= 0], more)
            chosen = own if len(own) <= EDGES else pruned(place, own, points)
            graph[place] = -1
            graph[place, :len(chosen)] = chosen
    return graph


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Index every usable vector: one row for each shard and vector length, with its keys, unit vectors and graph.

    Equal vectors share a place in the graph and keep all their keys. Null, zero
    and non-finite vectors and null keys are left out; repeated keys count once.
    """
    rows = vectors.where(usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))

    def index(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates("key").sort_values("key")
        points, places = np.unique(unit(np.stack(shard["vector"])), axis=0, return_inverse=True)
        return pd.DataFrame({"shard": [shard["shard"].iloc[0]], "width": [points.shape[1]], "keys": [shard["key"].to_numpy().tobytes()],
                             "places": [places.astype(np.int64).tobytes()], "points": [points.tobytes()], "graph": [build_graph(points).tobytes()]})

    dealt = rows.withColumns({"shard": F.pmod(F.xxhash64("key"), F.lit(shards)), "width": F.size("vector")})
    return dealt.groupBy("shard", "width").applyInPandas(index, "shard long, width int, keys binary, places binary, points binary, graph binary")


def search_index(index: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """Each query's ``k`` nearest keys found, ties to the smaller key: query_id, rank, the key and score (cosine).

    A query's own key is no answer. Unusable queries get no rows.
    """
    wanted = queries.where(usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("width"))
    parts = max(1, math.ceil(wanted.count() / QUERY_ROWS))
    last = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    sent = wanted.withColumns({"part": F.pmod(F.xxhash64("key"), F.lit(parts).cast("long")), "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))})
    held = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def run(some: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(shard):
            row = shard.iloc[0]
            keys, places = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["places"], np.int64)
            points = np.frombuffer(row["points"]).reshape(-1, row["width"])
            graph = np.frombuffer(row["graph"], np.int64).reshape(-1, EDGES)
            order = np.argsort(places, kind="stable")  # keys rise within a place
            starts = np.searchsorted(places[order], np.arange(len(points) + 1))
            some = some.drop_duplicates("key")
            for start in range(0, len(some), BATCH):
                own = some["key"].to_numpy()[start:start + BATCH]
                near, distances = beam_search(graph, points, unit(np.stack(some["vector"].iloc[start:start + BATCH])))
                for name, at, far in zip(own.tolist(), near, distances, strict=True):
                    for place, distance in zip(at[:k + 1].tolist(), far.tolist(), strict=False):
                        if place >= 0:
                            found += [(name, x, 1 - distance) for x in keys[order[starts[place]:min(starts[place + 1], starts[place] + k + 1)]].tolist() if x != name]
        return pd.DataFrame(found, columns=["query_id", key, "score"])

    cell = ["shard", "part", "width"]
    near = sent.groupBy(cell).cogroup(held.groupBy(cell)).applyInPandas(run, f"query_id long, {key} long, score double")
    return ranked(near, key, k)


def nearest_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings found, by cosine, for every fiftieth embedding.

    Returns query_id, rank, vec_id and score.
    """
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return search_index(saved(build_index(vectors)), vectors.where("vec_id % 50 = 0"))
