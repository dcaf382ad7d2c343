import pytest

from riskline.plans import holdout
from tests.oracle import assert_same, duck

CASES = [
    (holdout.confusion_matrix, holdout.CONFUSION_MATRIX_SQL),
    (holdout.positive_class_metrics, holdout.POSITIVE_CLASS_METRICS_SQL),
    (holdout.weighted_f1_scores, holdout.WEIGHTED_F1_SQL),
    (holdout.evaluate_at_thresholds, holdout.EVALUATE_AT_THRESHOLDS_SQL),
    (holdout.threshold_candidates, holdout.THRESHOLD_CANDIDATES_SQL),
    (holdout.threshold_sweep_curve, holdout.THRESHOLD_SWEEP_CURVE_SQL),
    (holdout.best_threshold, holdout.BEST_THRESHOLD_SQL),
    (holdout.cv_summary, holdout.CV_SUMMARY_SQL),
    (holdout.select_best_model, holdout.SELECT_BEST_MODEL_SQL),
    (holdout.tuned_test_evaluation, holdout.TUNED_TEST_EVALUATION_SQL),
    (holdout.evaluate_by_site, holdout.EVALUATE_BY_SITE_SQL),
    (holdout.class_distribution_by_split, holdout.CLASS_DISTRIBUTION_BY_SPLIT_SQL),
    (holdout.apply_decision_threshold, holdout.APPLY_DECISION_THRESHOLD_SQL),
    (holdout.margin_to_probability, holdout.MARGIN_TO_PROBABILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _scores(spark, data_dir, split=None):
    """Held-out scores per group, as the jobs compute them."""
    scored = holdout.scored_holdout(spark, data_dir)
    if split:
        scored = scored.filter(scored.split == split)
    out = {}
    for r in scored.select("run_id", "model_name", "split", "score").collect():
        if r["score"] is not None:
            key = (r["run_id"], r["model_name"]) if split else (r["run_id"], r["model_name"], r["split"])
            out.setdefault(key, []).append(r["score"])
    return out


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_candidates_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {}
    for r in holdout.approx_threshold_candidates(spark, data_dir).collect():
        got.setdefault((r["run_id"], r["model_name"]), []).append((r["idx"], r["candidate"]))
    for key, scores in _scores(spark, data_dir, "validation").items():
        distinct = sorted(set(scores))
        m = len(distinct)
        cands = sorted(got[key])
        values = [c for _, c in cands]
        assert values == sorted(values)
        if m <= 200:
            assert values == distinct
            continue
        assert [i for i, _ in cands] == list(range(200))
        pos = {v: i for i, v in enumerate(distinct)}
        for i, c in cands:
            assert c in pos and abs(pos[c] - (i * (m - 1)) // 199) <= 0.01 * m


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_quantiles_within_one_percent(spark, request, folder):
    import bisect
    data_dir = request.getfixturevalue(folder)
    scores = {k: sorted(v) for k, v in _scores(spark, data_dir).items()}
    rows = holdout.approx_score_quantiles(spark, data_dir).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault((r["run_id"], r["model_name"], r["split"]), []).append((r["q"], r["value"]))
    for key, vals in by_group.items():
        s = scores[key]
        n = len(s)
        vals.sort()
        assert [v for _, v in vals] == sorted(v for _, v in vals)
        for q, v in vals:
            lo, hi = bisect.bisect_left(s, v), bisect.bisect_right(s, v)
            # Some rank held by the value lies within 1% of n of q * n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
