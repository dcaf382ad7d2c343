"""Fingerprints of texts: equality, likeness and the place of edits."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from riskline.llm import text_tree


def prose(seed, paragraphs=6, size=40):
    random = np.random.default_rng(seed)
    return [" ".join(f"word{i}" for i in random.integers(0, 5000, size)) for _ in range(paragraphs)]


def pairs(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string").select(text_tree.fingerprint("a").alias("a"), text_tree.fingerprint("b").alias("b"))
    return df.select("a", "b", text_tree.likeness("a", "b").alias("near"), text_tree.changed_paragraphs("a", "b").alias("changed")).collect()


def test_root_is_the_hash_of_the_tree(spark):
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    text = "first one\nsecond\n\nthird\n"
    root = sha(sha(sha("first one") + sha("second")) + sha(sha("third") + sha("")))
    assert pairs(spark, [(text, None)])[0]["a"].split(":")[0] == root


def test_equal_texts_alone_share_a_fingerprint(spark):
    texts = ["", None, " ", "\n", "\n\n", "\n\n\n", "a b", "a  b", "a b ", "a\nb", "a\n\nb", "A b", "ü 漢字  x", "a;b,c=d:e f", "a;b,c=d:e  f"]
    found = [r["a"] for r in pairs(spark, [(t, "") for t in texts])]
    assert found[0] == found[1] and len(set(found)) == len(texts) - 1


def test_likeness_and_place_of_edits(spark):
    old = prose(1)
    join = lambda x: "\n".join(x[:3]) + "\n\n" + "\n".join(x[3:])
    new = [*old[:4], old[4].replace(old[4].split()[20], "edited"), old[5]]
    tail = "\n".join(old)[:-len("\n".join(old)) // 3]
    same, edit, other, cut, empty = pairs(spark, [(join(old), join(old)), (join(old), join(new)), (join(old), join(prose(2))), ("\n".join(old), tail + "\n".join(prose(3))[:len(tail) // 2]), ("", "x")])
    assert (same["near"], same["changed"]) == (1.0, [])
    assert 0.9 < edit["near"] < 1 and [tuple(x) for x in edit["changed"]] == [(1, 1)]
    assert other["near"] < 0.02 and len(other["changed"]) == 6
    assert 0.6 < cut["near"] < 0.72
    assert empty["near"] == 0


def test_versions_of_documents(spark):
    rows = [(1, "one two", "one six", "other"), (None, None, None, None), (2, "x" * 50_000 + " y" * 30_000, "x", "y")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, edited string, next string, fingerprint string")
    found = {r["doc_id"]: r for r in text_tree.compare_versions(docs).collect()}
    assert {k: r["n_chars"] for k, r in found.items()} == {1: 7, None: 0, 2: 110_000}
    assert found[None]["near_edited"] == found[None]["near_next"] == 1.0
    assert found[1]["edited_sha256"] == hashlib.sha256(b"one six").hexdigest()
    assert text_tree.compare_versions(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    docs = spark.range(3).select(F.col("id").alias("doc_id"), *(F.lit("a").alias(c) for c in ("text", "edited", "next")))
    plan = text_tree.compare_versions(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
