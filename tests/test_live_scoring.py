"""Tree bundles on a stream, risk factors, late starts and drift, each against plain Python."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskline.operators import trees
from riskline.plans import drift, messages, scoring, survey
from riskline.schema import DECISION_COL, FEATURES, MESSAGE_KEY, PROB_COL
from riskline.sources import bundles
from riskline.streaming import jobs


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def plain_trees(data_dir, bundle_id):
    found = {}
    for r in table(data_dir, "bundle_trees"):
        if r["bundle_id"] == bundle_id:
            found.setdefault(r["tree_no"], {})[r["node_no"]] = r
    return list(found.values())


def walk(tree, scaled):
    node = tree[0]
    while node["left_node"] != -1:
        node = tree[node["left_node"] if scaled[node["feature_name"]] <= node["split_value"] else node["right_node"]]
    return node["node_value"]


@pytest.mark.parametrize("family", ["random_forest", "gbt"])
def test_tree_bundles_score_as_a_plain_walk(spark, odd_dir, tmp_path, family):
    got = jobs.score_message_stream_trained(spark, odd_dir, family, base=str(tmp_path / "out")).collect()
    assert len(got) == len(table(odd_dir, "health_messages"))
    newest = max((b for b in table(odd_dir, "model_bundles") if b["model_name"] == family), key=lambda b: b["created_at"])["bundle_id"]
    scaler = {r["feature_name"].strip(): (r["mean"] or 0.0, r["scale"] or 1.0) for r in table(odd_dir, "bundle_features") if r["bundle_id"] == newest}
    ensemble, threshold = plain_trees(odd_dir, newest), bundles.load_bundle(spark, odd_dir, newest).threshold
    for r in got[::40]:
        scaled = {f: (r[f] - mean) / scale for f, (mean, scale) in scaler.items()}
        total = sum(walk(tree, scaled) for tree in ensemble)
        prob = total / len(ensemble) if family == "random_forest" else 1 / (1 + math.exp(-total))
        assert r[PROB_COL] == pytest.approx(prob, abs=1e-12)
        assert r[DECISION_COL] == (r[PROB_COL] >= threshold)


def test_tree_scoring_needs_no_python_and_no_shuffle(spark, odd_dir):
    bundle = bundles.load_bundle(spark, odd_dir, bundles.latest_bundle_id(spark, odd_dir, "gbt"))
    ensemble = trees.load_trees(spark.read.parquet(f"{odd_dir}/bundle_trees.parquet"), bundle.bundle_id)
    rows = spark.range(1).select(*[F.lit(0.5).alias(f) for f in FEATURES])
    plan = trees.score_with_trees(rows, bundle, ensemble, FEATURES, "p", "d")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    with pytest.raises(ValueError, match="no trees"):
        trees.load_trees(spark.read.parquet(f"{odd_dir}/bundle_trees.parquet"), -1)


def test_trees_are_walked_outside_interpreted_functions(spark, odd_dir):
    bundle = bundles.load_bundle(spark, odd_dir, bundles.latest_bundle_id(spark, odd_dir, "random_forest"))
    ensemble = trees.load_trees(spark.read.parquet(f"{odd_dir}/bundle_trees.parquet"), bundle.bundle_id)[:3]
    rows = spark.range(1).select(*[F.rand().alias(f) for f in FEATURES])
    plan = trees.score_with_trees(rows, bundle, ensemble, FEATURES, "p", "d")._jdf.queryExecution().optimizedPlan().toString()
    sums = [line for line in plan.splitlines() if "aggregate(" in line]
    assert sums and not any("if (" in line for line in sums)


def test_scored_values_are_parsed_once(spark, tmp_path):
    spark.createDataFrame([(0, 1, '{"BMI": 31.5}')], "kafka_partition int, kafka_offset long, value string").write.parquet(str(tmp_path / "scored"))
    parsed = jobs._parse_scored(spark.read.parquet(str(tmp_path / "scored")))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert parsed.first()["BMI"] == 31.5


def split_topic(data_dir, folder, cuts):
    """The input topic cut into landings, as functions that land one part each."""
    rows = pq.read_table(f"{data_dir}/health_messages.parquet").sort_by([("kafka_offset", "ascending")])
    os.makedirs(folder)
    for name in ("model_bundles", "bundle_features"):
        pq.write_table(pq.read_table(f"{data_dir}/{name}.parquet"), f"{folder}/{name}.parquet")
    edges = [0, *[int(rows.num_rows * c) for c in cuts], rows.num_rows]
    names = ["health_messages.parquet", *[f"health_messages-{i}.parquet" for i in range(1, len(cuts) + 1)]]
    return [lambda a=a, b=b, name=name: pq.write_table(rows.slice(a, b - a), f"{folder}/{name}") for a, b, name in zip(edges, edges[1:], names)]


def test_only_messages_after_the_first_start_are_scored(spark, odd_dir, tmp_path):
    folder, base = str(tmp_path / "topic"), str(tmp_path / "scorer")
    land = split_topic(odd_dir, folder, (0.4, 0.7))
    land[0]()
    held = {}
    for r in table(folder, "health_messages"):
        held[r["kafka_partition"]] = max(r["kafka_offset"], held.get(r["kafka_partition"], -1))
    assert jobs.score_from_latest(spark, folder, since=None, base=base).count() == 0
    land[1]()
    first = jobs.score_from_latest(spark, folder, since=None, base=base, restarts=0).count()
    land[2]()
    got = jobs.score_from_latest(spark, folder, since=None, base=base, restarts=1)
    every = messages.score_messages(spark, odd_dir).select(*MESSAGE_KEY, PROB_COL, DECISION_COL).collect()
    want = Counter(tuple(r) for r in every if r["kafka_offset"] > held.get(r["kafka_partition"], -1))
    assert Counter(tuple(r) for r in got.collect()) == want
    assert 0 < first < want.total()


def test_start_at_a_time_includes_late_messages(spark, odd_dir, tmp_path):
    since = "2026-03-06T00:00:00Z"
    rows = spark.read.parquet(f"{odd_dir}/health_messages.parquet").select(*MESSAGE_KEY, (F.col("kafka_timestamp") >= F.lit(since).cast("timestamp")).alias("new")).collect()
    first = {}
    for r in rows:
        if r["new"]:
            first[r["kafka_partition"]] = min(r["kafka_offset"], first.get(r["kafka_partition"], r["kafka_offset"]))
    want = Counter((r["kafka_partition"], r["kafka_offset"]) for r in rows if r["kafka_offset"] >= first.get(r["kafka_partition"], 1 << 62))
    got = jobs.score_from_latest(spark, odd_dir, since, base=str(tmp_path / "scorer")).collect()
    assert Counter((r["kafka_partition"], r["kafka_offset"]) for r in got) == want


def test_source_and_monitor_start_at_the_latest_message(spark, odd_dir, tmp_path):
    assert jobs.read_message_source(spark, odd_dir, "latest", base=str(tmp_path / "a")).count() == 0
    assert jobs.monitor_prediction_stream(spark, odd_dir, "latest", base=str(tmp_path / "b")).count() == 0
    with pytest.raises(ValueError, match="somewhere"):
        jobs.read_message_source(spark, odd_dir, "somewhere", base=str(tmp_path / "c"))


def test_top_risk_factors_equal_brute_force(spark, odd_dir):
    got = {}
    for r in scoring.top_risk_factors(spark, odd_dir).collect():
        got.setdefault(r["response_id"], []).append((r["rank"], r["feature_name"], r["contribution"]))
    listed = [b for b in table(odd_dir, "model_bundles") if b["model_name"] == "logistic_regression"
              and {x.strip() for x in b["feature_list"].split("\n")} >= set(FEATURES)]
    newest = max(listed, key=lambda b: b["created_at"])["bundle_id"]
    params = sorted((r for r in table(odd_dir, "bundle_features") if r["bundle_id"] == newest), key=lambda r: r["position"])
    latest = {}
    for r in table(odd_dir, "survey_responses"):
        if r["response_id"] not in latest or r["loaded_at"] > latest[r["response_id"]]["loaded_at"]:
            latest[r["response_id"]] = r
    want = {}
    for key, r in latest.items():
        parts = []
        for p in params:
            name = p["feature_name"].strip()
            x = r[name] if r[name] is not None and math.isfinite(r[name]) else 0.0
            parts.append((-(p["coefficient"] or 0.0) * (x - (p["mean"] or 0.0)) / (p["scale"] or 1.0), p["position"], name))
        best = sorted(x for x in parts if x[0] < 0)[:3]
        if best:
            want[key] = [(i, name, pytest.approx(-cost)) for i, (cost, _, name) in enumerate(best, 1)]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_equal_contributions_go_by_position(spark):
    bundle = bundles.Bundle(1, "logistic_regression", 0.0, ["a", "b", "c", "d"], 0.5, dict.fromkeys("abcd", 0.0), dict.fromkeys("abcd", 1.0), {}, {"a": 1.0, "b": 2.0, "c": 1.0, "d": None})
    rows = spark.createDataFrame([(1.0, 0.5, 1.0, 9.0), (None, float("nan"), -1.0, 1.0)], "a double, b double, c double, d double")
    found = [[tuple(x) for x in r[0]] for r in rows.select(scoring.risk_factors(bundle, 2)).collect()]
    assert found == [[(1, "a", 1.0), (2, "b", 1.0)], []]


def gap(left, right):
    return max(abs(np.mean(left <= v) - np.mean(right <= v)) for v in np.concatenate([left, right]))


def test_feature_drift_equals_brute_force(spark, odd_dir):
    got = {r["feature_name"]: r for r in drift.feature_drift_report(spark, odd_dir).collect()}
    assert sorted(got) == sorted(FEATURES)
    train = survey.training_rows(spark, odd_dir).select(*FEATURES).toPandas()
    live = messages.decode_health_messages(spark, odd_dir).dropDuplicates(MESSAGE_KEY).select(*FEATURES).toPandas()
    for f in FEATURES:
        known = live[f][np.isfinite(live[f])].to_numpy()
        r = got[f]
        assert (r["train_rows"], r["live_rows"], r["live_missing"]) == (len(train), len(known), len(live) - len(known))
        assert r["train_mean"] == pytest.approx(train[f].mean()) and r["live_mean"] == pytest.approx(known.mean())
        assert r["max_gap"] == pytest.approx(gap(train[f].to_numpy(), known), abs=1e-12)


def test_drift_of_equal_separate_and_empty_sides(spark):
    some = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (2.0, -0.0, None)], "a double, b double, c double")
    other = spark.createDataFrame([(2.0, 7.0, 1.0), (1.0, 8.0, None), (2.0, float("nan"), None)], "a double, b double, c double")
    got = {r["feature_name"]: tuple(r)[1:] for r in drift.compare_features(some, other, ["a", "b", "c"]).collect()}
    assert got["a"][-1] == 0 and got["b"][-1] == 1
    assert got["c"] == (0, 1, 2, None, 1.0, None)
    assert {tuple(r)[1:] for r in drift.compare_features(some.limit(0), other.limit(0), ["a", "b"]).collect()} == {(0, 0, 0, None, None, None)}
