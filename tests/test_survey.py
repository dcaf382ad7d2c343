import pytest
from pyspark.sql import functions as F

from riskline.plans import survey
from tests.oracle import assert_same, duck

CASES = [
    (survey.class_distribution, survey.CLASS_DISTRIBUTION_SQL),
    (survey.class_distribution_by_site, survey.CLASS_DISTRIBUTION_BY_SITE_SQL),
    (survey.training_rows, survey.BUILD_TRAINING_TABLE_SQL),
    (survey.fit_scaler, survey.FIT_SCALER_SQL),
    (survey.survey_feature_profile, survey.SURVEY_FEATURE_PROFILE_SQL),
    (survey.balanced_class_weights, survey.BALANCED_CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_split_sizes_are_exact_and_repeatable(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    split = survey.stratified_split(spark, data_dir)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    n0 = counts.get((0, "train"), 0) + counts.get((0, "test"), 0)
    n1 = counts.get((1, "train"), 0) + counts.get((1, "test"), 0)
    n = n0 + n1
    import math
    n_test = math.ceil(0.2 * n)
    n_train = n - n_test
    base = {0: n0 * n_train // n, 1: n1 * n_train // n}
    rem = {0: n0 * n_train % n, 1: n1 * n_train % n}
    left = n_train - base[0] - base[1]
    for c in sorted([0, 1], key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    assert counts[(0, "train")] == base[0] and counts[(1, "train")] == base[1]
    again = survey.stratified_split(spark, data_dir).repartition(3)
    diff = split.exceptAll(again).count()
    assert diff == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_folds_balanced(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    folds = survey.stratified_kfold(spark, data_dir)
    per = folds.groupBy("label", "fold").count().collect()
    for lab in {r["label"] for r in per}:
        sizes = [r["count"] for r in per if r["label"] == lab]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1
    tot = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert max(tot) - min(tot) <= 1
    assert folds.count() == folds.select("response_id").distinct().count()


def test_scaler_application(spark, sf_dir):
    out = survey.apply_scaler(spark, sf_dir).orderBy("response_id").limit(5).collect()
    raw = survey.training_rows(spark, sf_dir).orderBy("response_id").limit(5).collect()
    from riskline.sources.bundles import load_bundle, default_bundle_id
    from riskline.schema import FEATURES
    b = load_bundle(spark, sf_dir, default_bundle_id(spark, sf_dir, all_features=FEATURES))
    for o, r in zip(out, raw):
        for f in FEATURES:
            assert o[f] == pytest.approx((r[f] - b.means[f]) / b.scales[f])


def test_training_table_upsert(spark, odd_dir, tmp_path):
    from riskline.operators import curation
    raw = survey.raw_responses(spark, odd_dir)
    table = str(tmp_path / "training")
    # First load only the older half of the loads, then everything: the rerun upserts.
    ordered = raw.withColumn("_t", F.unix_micros("loaded_at"))
    median = ordered.approxQuantile("_t", [0.5], 0.0)[0]
    v1 = survey.merge_training_table(spark, ordered.filter(F.col("_t") <= median).drop("_t"), table)
    v2 = survey.merge_training_table(spark, raw, table)
    v3 = survey.merge_training_table(spark, raw, table)
    got = spark.read.parquet(f"{v3}/curated")
    want = survey.training_rows(spark, odd_dir)
    assert got.count() == got.select("response_id").distinct().count()
    assert got.select(*survey.CURATED_COLUMNS).exceptAll(want.select(*survey.CURATED_COLUMNS)).count() == 0
    assert want.select(*survey.CURATED_COLUMNS).exceptAll(got.select(*survey.CURATED_COLUMNS)).count() == 0
    assert spark.read.parquet(f"{v2}/curated").exceptAll(got).count() == 0
    q = spark.read.parquet(f"{v3}/quarantine")
    rejected = curation.rejected_rows(raw)
    assert q.count() == rejected.count()
    assert set(r["reason"] for r in q.select("reason").distinct().collect()) <= {"label", "missing", "non_finite"}


def test_training_table_ignores_a_half_written_version(spark, odd_dir, tmp_path):
    raw, table = survey.raw_responses(spark, odd_dir), str(tmp_path / "table")
    first = spark.read.parquet(survey.merge_training_table(spark, raw, table) + "/curated")
    (tmp_path / "table" / "v=000002" / "state").mkdir(parents=True)
    again = survey.merge_training_table(spark, raw, table)
    assert again.endswith("v=000003")
    assert sorted(map(str, spark.read.parquet(again + "/curated").collect())) == sorted(map(str, first.collect()))
