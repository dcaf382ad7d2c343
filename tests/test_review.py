"""Calibration, paired comparison, missed groups and copied interviews, each against plain Python."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from riskline.operators.isotonic import apply_steps, isotonic_steps
from riskline.plans import holdout, integrity, review, survey
from riskline.schema import FEATURES


def plain_isotonic(scores, labels):
    """The value at each distinct score: the largest, over starts up to it, of the smallest mean over ends from it on."""
    at = np.unique(scores)
    n = np.array([np.sum(scores == s) for s in at])
    pos = np.array([labels[scores == s].sum() for s in at])
    mean = lambda a, b: pos[a:b + 1].sum() / n[a:b + 1].sum()
    return at, np.array([max(min(mean(a, b) for b in range(i, len(at))) for a in range(i + 1)) for i in range(len(at))])


def test_isotonic_steps_equal_the_definition(spark):
    draw = np.random.default_rng(5)
    rows = [(g, float(s), int(draw.random() < s), i) for g in ("a", "b") for i, s in enumerate(np.round(draw.random(120), 2))] + [("low", 0.5, 0, 1)]
    table = spark.createDataFrame(rows, "g string, score double, label int, id long")
    steps = isotonic_steps(table.repartition(5), ["g"]).cache()
    asked = [(g, float(s), i) for g in ("a", "b", "low", "none") for i, s in enumerate([-1.0, 0.0, *np.round(draw.random(60), 3), 0.5, 0.5, 2.0])]
    got = apply_steps(spark.createDataFrame(asked, "g string, score double, id long"), steps, ["g"], "id").collect()
    assert len(got) == len(asked) * 3 // 4
    fits = {g: plain_isotonic(*(np.array([r[c] for r in rows if r[0] == g]) for c in (1, 2))) for g in ("a", "b", "low")}
    for r in got:
        at, values = fits[r["g"]]
        assert r["calibrated"] == pytest.approx(values[max(np.searchsorted(at, r["score"], "right") - 1, 0)], abs=1e-12)


def test_calibrated_scores_keep_their_order(spark, sf_dir, tmp_path):
    got = review.calibrate_probabilities(spark, sf_dir, str(tmp_path / "steps")).toPandas()
    rows = holdout.scored_holdout(spark, sf_dir).toPandas().dropna(subset="score")
    tuned = rows[rows["split"] == "validation"].groupby(["run_id", "model_name"])["label"].agg(["sum", "size"])
    test = rows[rows["split"] == "test"].set_index(["run_id", "model_name"]).index
    assert len(got) == test.isin(tuned.index).sum() > 0
    for _, g in got.sort_values("score").groupby(["run_id", "model_name"]):
        assert g["calibrated"].is_monotonic_increasing and g["calibrated"].between(0, 1).all()
        assert (g.groupby("score")["calibrated"].nunique() == 1).all()
    saved = spark.read.parquet(str(tmp_path / "steps")).toPandas().groupby(["run_id", "model_name"])[["positives", "rows"]].sum()
    assert (saved["positives"] == tuned["sum"]).all() and (saved["rows"] == tuned["size"]).all()


def plain_pair(a, b):
    """Areas and standard error from every response's placement; a and b map responses to (label, score)."""
    ids = [i for i in a if i in b and a[i][0] == b[i][0]]
    pos, neg = ([i for i in ids if a[i][0] == label] for label in (1, 0))
    wins = [np.array([[np.sign(m[p][1] - m[q][1]) / 2 + 0.5 for q in neg] for p in pos]) for m in (a, b)]
    d = wins[0] - wins[1]
    error = np.sqrt(np.var(d.mean(1), ddof=1) / len(pos) + np.var(d.mean(0), ddof=1) / len(neg)) if min(len(pos), len(neg)) > 1 else None
    return len(pos), len(neg), wins[0].mean(), wins[1].mean(), error


def test_paired_ranking_equals_all_placements(spark):
    draw = np.random.default_rng(3)
    rows = [(run, model, i, int(i % 3 == 0), float(np.round(draw.random(), 1))) for run in (1, 2) for model in ("x", "y", "z") for i in range(40) if draw.random() < 0.8]
    rows += [(3, m, i, int(i == 0), float(i)) for m in "xy" for i in range(3)] + [(4, m, i, 1, 0.5) for m in "xy" for i in range(3)]
    got = review.paired_ranking(spark.createDataFrame(rows, "run_id long, model_name string, response_id long, label int, score double")).collect()
    models = defaultdict(dict)
    for run, model, i, label, score in rows:
        models[run, model][i] = label, score
    assert {tuple(r)[:3] for r in got} == {(run, *p) for run in (1, 2) for p in combinations("xyz", 2)} | {(3, "x", "y")}
    for r in got:
        assert tuple(r)[3:] == pytest.approx(plain_pair(models[r["run_id"], r["model_a"]], models[r["run_id"], r["model_b"]]), abs=1e-12)


def test_areas_agree_with_the_ranking_report(spark, small_dir):
    areas = {(r["run_id"], r["model_name"]): r["roc_auc"] for r in holdout.ranking_quality(spark, small_dir).where("split = 'test'").collect()}
    got = review.compare_models_paired(spark, small_dir).collect()
    assert got
    for r in got:
        assert (r["auc_a"], r["auc_b"]) == pytest.approx((areas[r["run_id"], r["model_a"]], areas[r["run_id"], r["model_b"]]), abs=0.05)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_missed_groups_equal_a_full_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    latest = {}
    for r in survey.raw_responses(spark, data_dir).collect():
        if r["response_id"] not in latest or r["loaded_at"] > latest[r["response_id"]]["loaded_at"]:
            latest[r["response_id"]] = r
    total, hits, missed = Counter(), Counter(), Counter()
    for r in holdout.scored_holdout(spark, data_dir).where("split = 'test' and label = 1 and score is not null and not isnan(score)").collect():
        model = r["run_id"], r["model_name"]
        total[model] += 1
        answers = latest.get(r["response_id"])
        given = [(f, answers[f]) for f in sorted(FEATURES) if answers and answers[f] is not None and np.isfinite(answers[f])]
        for group in [*((x, ("", -1e9)) for x in given), *combinations(given, 2)]:
            hits[model, group] += 1
            missed[model, group] += r["score"] < 0.5
    want = {}
    for model, n in total.items():
        groups = sorted((-missed[k] / hits[k], -hits[k], k[1]) for k in hits if k[0] == model and hits[k] * 20 >= n)
        want |= {(*model, i + 1): (g, -h) for i, (_, h, g) in enumerate(groups[:20])}
    got = {(r["run_id"], r["model_name"], r["rank"]): (((r["feature_1"], r["value_1"]), (r["feature_2"] or "", -1e9 if r["value_2"] is None else r["value_2"])), r["positives"])
           for r in review.weak_groups(spark, data_dir).collect()}
    assert got == want and got


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_copied_interviews_equal_comparing_all(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = survey.training_rows(spark, data_dir).toPandas()
    want = {}
    for _, site in rows.groupby("site_id"):
        values = site[FEATURES].to_numpy(float)
        for i, response in enumerate(site["response_id"]):
            same = (values == values[i]).sum(1)
            counts = int((same == 21).sum()) - 1, int((same == 20).sum())
            if any(counts):
                want[response] = counts
    got = {r["response_id"]: (r["same_21"], r["same_20"]) for r in integrity.copied_interviews(spark, data_dir).collect()}
    assert got == want


def test_one_differing_answer_of_any_kind(spark):
    rows = [(1, 7, 0.0, 1.0, 2.0), (2, 7, -0.0, 1.0, 2.0), (3, 7, 0.0, 1.0, 3.0), (4, 7, 1.0, 2.0, 0.0), (5, 8, 0.0, 1.0, 2.0), (6, 7, 5.0, 1.0, 3.0)]
    got = integrity.agreeing_rows(spark.createDataFrame(rows, "response_id long, site_id long, a double, b double, c double"), ["a", "b", "c"]).collect()
    assert {tuple(r) for r in got} == {(1, 7, 1, 1), (2, 7, 1, 1), (3, 7, 0, 3), (6, 7, 0, 1)}
