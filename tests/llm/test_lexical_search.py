"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np

from riskline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def plain_search(items, docs, k):
    counted = [(key, Counter(terms(text))) for key, text in docs]
    counted = [(key, c, c.total()) for key, c in counted if c]
    texts, length = len(counted), sum(n for _, _, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    out = {}
    for item, text in items:
        scores = []
        for key, count, n in counted:
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * (75 + 25 * n * texts // length)))
                        for t in terms(text))
            if score > 0 and key is not None:
                scores.append((-score, key))
        out[item] = [(rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return {item: rows for item, rows in out.items() if rows}


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(8)
    words = [f"w{i}é" for i in range(400)]
    draw = lambda n: " ".join(words[min(int(x), 399)] for x in random.exponential(40, n))
    docs = [(i, draw(int(random.integers(1, 120)))) for i in range(1500)]
    docs += [(2000 + i, docs[3][1]) for i in range(60)] + [(3000, None), (3001, ""), (3002, "... --"), (None, draw(20)), (3003, "W1É-w2é_W1é"), (3004, draw(30_000))]
    items = [(i, draw(int(random.integers(1, 40)))) for i in range(90)] + [(100, None), (101, ""), (102, "unheard of"), (103, docs[3][1]), (104, "w3é " * 5)]
    found = {}
    for r in lexical_search.search_texts(spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, n int"),
                                         spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, terms string"), 7).collect():
        found.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    assert {k: sorted(v) for k, v in found.items()} == plain_search(items, docs, 7)


def test_items_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 40)
    items, docs = [(i, f"alpha term{i}") for i in range(12)], [(i, f"term{i} term{i + 1} alpha") for i in range(12)]
    found = lexical_search.search_texts(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string"), 2).collect()
    assert {(r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found} == {(i, *row) for i, rows in plain_search(items, docs, 2).items() for row in rows}


def test_empty_tables(spark):
    items, docs = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lexical_search.search_texts(items.limit(0), docs).count() == 0
    assert lexical_search.search_texts(items, docs.limit(0)).count() == 0
