"""Runs of repeated phrases, against every stretch and period tried out."""

import hashlib

import numpy as np

from riskline.llm import periodic_runs


def plain_runs(words, least, times):
    """Every run, from trying all periods at all places."""
    n, found = len(words), {}
    for period in range(1, n // max(times, 1) + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, times * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_brute_force():
    random = np.random.default_rng(4)
    for trial in range(300):
        words = random.integers(0, random.integers(1, 5), random.integers(0, 90))
        if trial % 3 == 0 and len(words) > 9:
            words = np.resize(words[:random.integers(2, 9)], len(words))
            words[random.integers(len(words))] = 9
        for least, times in ((24, 3), (6, 2), (1, 2)):
            assert periodic_runs.word_runs(words, least, times) == plain_runs(words.tolist(), least, times)


def test_long_repetition():
    assert periodic_runs.word_runs(np.zeros(30_000, np.int64)) == [(0, 30_000, 1)]
    assert periodic_runs.word_runs(np.resize(np.arange(700), 20_000)) == [(0, 20_000, 700)]


def test_rows_keep_their_columns_and_lose_repeats(spark):
    song, rest = "la la li", "one  two\tthree"
    texts = [f"{rest} {' '.join([song] * 9)} end", rest, None, "", "la " * 23, "la x " * 24]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in periodic_runs.find_runs(docs).collect()}
    assert [found[i]["collapsed"] for i in range(6)] == ["one two three la la li end", "one two three", "", "", " ".join(["la"] * 23), "la x"]
    assert [[tuple(r) for r in found[i]["runs"]] for i in range(6)] == [[(3, 27, 3)], [], [], [], [], [(0, 24, 1)]]
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    text = " ".join(["a b"] * 12 + ["c"] + ["d"] * 24 + ["e"] + ["f"] * 24)
    rows = periodic_runs.run_digests(spark.createDataFrame([(1, text), (None, None)], "doc_id long, text string")).collect()
    one, none = sorted(rows, key=lambda r: r["doc_id"] is None)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(one) == (1, 3, 25, 24, 1, 24000, sha("0,24,2\n25,24,1\n50,24,1\n"), sha("a b c d e f"))
    assert tuple(none) == (None, 0, None, None, None, None, sha(""), sha(""))
