import pytest

from riskline.plans import scoring, survey
from riskline.schema import FEATURES
from riskline.sources import bundles
from tests.oracle import assert_same, duck

CASES = [
    (scoring.load_model_bundle, scoring.LOAD_MODEL_BUNDLE_SQL),
    (scoring.bundle_cv_report, scoring.BUNDLE_CV_REPORT_SQL),
    (scoring.predict_probability, scoring.PREDICT_PROBABILITY_SQL),
    (scoring.predict_label_only, scoring.PREDICT_LABEL_ONLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, rel=1e-9, abs_tol=1e-12)


def test_bundle_evaluation_matches_row_by_row(spark, sf_dir):
    out = {r["bundle_id"]: r for r in scoring.score_and_evaluate_bundles(spark, sf_dir).collect()}
    rows = survey.training_rows(spark, sf_dir).collect()
    ids = bundles.bundle_ids(spark, sf_dir, bundles.LINEAR_MODELS)
    assert sorted(out) == ids
    import math
    for bid in ids:
        b = bundles.load_bundle(spark, sf_dir, bid)
        tp = fp = fn = tn = 0
        for r in rows:
            z = b.intercept + sum(b.coefficients[f] * (r[f] - b.means[f]) / b.scales[f] for f in b.features)
            if b.model_name == "linear_svc":
                pred = z > 0
            else:
                pred = 1 / (1 + math.exp(-z)) >= b.threshold
            y = r["Diabetes_binary"]
            tp += y == 1 and pred
            fp += y == 0 and pred
            fn += y == 1 and not pred
            tn += y == 0 and not pred
        got = out[bid]
        assert (got["tp"], got["fp"], got["fn"], got["tn"]) == (tp, fp, fn, tn)
        assert got["threshold"] == (None if b.model_name == "linear_svc" else b.threshold)


def test_missing_bundle_is_an_error(spark, sf_dir):
    with pytest.raises(ValueError):
        bundles.load_bundle(spark, sf_dir, -1)


def test_threshold_defaults(spark, sf_dir):
    t = {r["bundle_id"]: r["threshold"] for r in bundles.bundle_table(spark, sf_dir).collect()}
    # A string threshold is read as its number; a missing or null summary gives 0.5.
    assert t[5300010778] == pytest.approx(0.5429)
    assert t[5300008578] == 0.5 and t[5300003705] == 0.5


def test_incomplete_bundles_are_an_error(spark):
    heads = "bundle_id int, model_name string, features array<string>, _info_threshold double"
    stats = spark.createDataFrame([(1, 0.5), (2, None), (3, 0.5)], "bundle_id int, coefficient double")
    bundles.check_bundles(spark.createDataFrame([(1, "linear_svc", ["a"], None), (2, "gbt", ["a"], 0.4)], heads), stats)
    for row, missing in (((3, "gbt", [], 0.5), "feature list"), ((4, "gbt", ["a"], 0.5), "scaler"), ((2, "linear_svc", ["a"], 0.5), "model")):
        with pytest.raises(ValueError, match=missing):
            bundles.check_bundles(spark.createDataFrame([row], heads), stats)


def test_scaling_by_zero_scales_and_vectors_in_bundle_order(spark, sf_dir):
    rows = {r["response_id"]: r for r in survey.training_rows(spark, sf_dir).collect()}
    for job, zeroing in ((survey.apply_scaler, False), (survey.apply_scaler_zeroing, True)):
        out = job(spark, sf_dir)
        b = bundles.load_bundle(spark, sf_dir, bundles.default_bundle_id(spark, sf_dir, all_features=FEATURES))
        for r in out.limit(200).collect():
            for f in set(b.features) & set(out.columns):
                zero = zeroing and b.raw_scales[f] == 0
                assert r[f] == pytest.approx(0.0 if zero else (rows[r["response_id"]][f] - b.means[f]) / b.scales[f])
    b = bundles.load_bundle(spark, sf_dir, bundles.default_bundle_id(spark, sf_dir))
    for r in survey.assemble_feature_vectors(spark, sf_dir).limit(200).collect():
        assert r["features"] == [rows[r["response_id"]][f] for f in b.features]
