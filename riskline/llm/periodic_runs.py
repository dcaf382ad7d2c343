"""Stretches of text in which a phrase repeats over and over.

A run is a stretch of words that repeats with some period and can't be made longer.
Each text's suffixes are sorted and linked to their neighbours in that order, each
link as strong as the number of words the two share at their start. Links are
taken from the strongest on, as Kruskal's method takes edges, and unite classes of
suffixes that share that many words. A class keeps its positions in order. Two
positions that become neighbours in a class and lie no further apart than the
words they share are the seed of a run with their distance as its period.
Links too weak to seed a run of the wanted length are never taken, and texts
without any such link aren't sorted at all.
"""

from __future__ import annotations

import itertools
from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.llm.common import by_size, byte_values, mixed

#: The fewest words of a run, and how often its period fits in at least.
LEAST, TIMES = 24, 3

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def least_shared(least: int, times: int) -> int:
    """The fewest words that a run's first position shares with the one a period later."""
    return min(max(least - period, (times - 1) * period) for period in range(1, max(least, 1) + 1))


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of a text sorted by what follows them, and how many words each shares with the next in that order."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    width = 1
    while ranks[-1].max() < n - 1:
        ahead = np.zeros(n, np.int64)
        ahead[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(n + 1) + ahead, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = np.argsort(ranks.pop())
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    while ranks:
        width //= 2
        inside = np.flatnonzero(np.maximum(left, right) < n)
        same = inside[ranks[-1][left[inside]] == ranks[-1][right[inside]]]
        for values in (left, right, shared):
            values[same] += width
        ranks.pop()
    return order, shared


def seeds(order: np.ndarray, shared: np.ndarray, least: int) -> dict[tuple[int, int], int]:
    """The earliest start of each repeated stretch, by its period and end."""
    links = np.flatnonzero(shared >= least)
    links = links[np.argsort(-shared[links], kind="stable")]
    above = {}
    places = {}
    found: dict[tuple[int, int], int] = {}

    def root(one: int) -> int:
        top = one
        while above.setdefault(top, top) != top:
            top = above[top]
        while above[one] != top:
            above[one], one = top, above[one]
        return top

    for link, length in zip(links.tolist(), shared[links].tolist(), strict=True):
        one, other = root(link), root(link + 1)
        small, large = sorted((places.pop(x, None) or [int(order[x])] for x in (one, other)), key=len)
        for place in small:
            at = bisect(large, place)
            for low, high in ((large[at - 1], place) if at else (0, length + 1), (place, large[at]) if at < len(large) else (0, length + 1)):
                if high - low <= length:
                    run = (high - low, high + length)
                    found[run] = min(low, found.get(run, low))
        if 8 * len(small) < len(large):
            for place in small:
                insort(large, place)
        else:
            large = sorted(large + small)
        above[one] = other
        places[other] = large
    return found


def word_runs(words: np.ndarray, least: int = LEAST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """All runs of a text, given by its words' numbers, as (start, length, period) in that order."""
    if len(words) < max(least, 2):
        return []
    shortest: dict[tuple[int, int], int] = {}
    for (period, end), start in seeds(*suffix_order(words), max(least_shared(least, times), 1)).items():
        longest = (start == 0 or words[start - 1] != words[start - 1 + period]) and (end == len(words) or words[end] != words[end - period])
        if longest and end - start >= max(least, times * period):
            shortest[start, end] = min(period, shortest.get((start, end), period))
    return sorted((start, end - start, period) for (start, end), period in shortest.items())


def repeating(words: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """The texts that hold some ``window`` words twice, of texts whose words lie one after another."""
    rows = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    keys, width = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while 2 * width <= window:
        keys[:-width] = mixed(keys[:-width] * np.uint64(0x9E3779B97F4A7C15) + keys[width:])
        width *= 2
    keys, rows = keys[left >= width], rows[left >= width]
    keys ^= mixed(rows.astype(np.uint64) + np.uint64(7))
    order = np.argsort(keys)
    return np.unique(rows[order[1:][keys[order[1:]] == keys[order[:-1]]]])


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that any run only repeats."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(itertools.compress(words, keep.tolist()) if runs else words)


def find_runs(docs: DataFrame, text: str = "text", least: int = LEAST, times: int = TIMES) -> DataFrame:
    """Add to each row the runs of its whole text and the text with each run cut to its first period.

    Words are what ASCII white space parts. ``runs`` holds (start, length, period) in
    words, by start, then period: every run of at least ``least`` words and ``times``
    periods. ``collapsed`` is the rest, joined by single spaces. Null and empty texts
    have no runs and collapse to the empty text; other columns pass unchanged, and
    columns already called runs or collapsed are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    window = max(least_shared(least, times), 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            words = [x.split() for x in byte_values(batch.column(text))]
            counts = np.array([len(x) for x in words])
            numbers = defaultdict(itertools.count().__next__)
            known = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(words)), np.int64, counts.sum())
            ends = np.cumsum(counts)
            runs = [[] for _ in words]
            for row in repeating(known, counts, window).tolist():
                runs[row] = word_runs(known[ends[row] - counts[row]:ends[row]], least, times)
            short = [collapsed(*x).decode("utf-8", "replace") for x in zip(words, runs, strict=True)]
            shown = [[dict(zip(("start", "length", "period"), x, strict=True)) for x in found] for found in runs]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shown, kind), pa.array(short, pa.string())], [*batch.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repetitive run and digests of all runs and of the collapsed text.

    The most repetitive run has the most periods, counted exactly; ties go to the
    smallest start, then period. A document without runs has nulls there.
    """
    found = find_runs(docs.select("doc_id", "text")).drop("text")
    most = F.expr("""array_sort(runs, (a, b) -> case
        when a.length * b.period != b.length * a.period then if(a.length * b.period > b.length * a.period, -1, 1)
        when a.start != b.start then if(a.start < b.start, -1, 1)
        else cast(a.period - b.period as int) end)""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("most", F.get(most, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *(F.col(f"most.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
