"""Physical-plan checks: scoring stays in the JVM, evaluations never gather data into one partition."""

import re

import pytest

from riskline.operators import curation
from riskline.plans import holdout, integrity, messages, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [scoring.predict_probability, scoring.predict_label_only,
                                 scoring.score_and_evaluate_bundles, messages.score_messages,
                                 messages.encode_scored_records])
def test_scoring_has_no_python_node(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("job", [holdout.confusion_matrix, holdout.evaluate_at_thresholds,
                                 holdout.threshold_sweep_curve, holdout.best_threshold,
                                 holdout.tuned_test_evaluation, holdout.cv_summary,
                                 holdout.approx_threshold_candidates])
def test_evaluation_never_uses_a_single_partition(spark, sf_dir, job):
    assert "SinglePartition" not in _plan(job(spark, sf_dir))


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(holdout.confusion_matrix(spark, sf_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        columns = line.split("[", 1)[1].split("]", 1)[0]
        assert "prob" in columns and "response_id" not in columns and "fold" not in columns


def test_split_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(holdout.evaluate_by_site(spark, sf_dir))
    assert "EqualTo(split,test)" in plan


def test_answers_are_not_dealt_out_by_place(spark):
    # Each set of answers is looked up once for each place; sending it as often takes most of the disk.
    rows = spark.range(20).selectExpr("id as response_id", "id % 2 as site_id", "id % 3 as a", "id % 4 as b", "id % 5 as c")
    plan = _plan(integrity.agreeing_rows(rows, ["a", "b", "c"]))
    assert "place#" in plan and not re.search(r"hashpartitioning\([^)]*place#", plan)


def test_revisions_are_found_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(curation, "PART_ROWS", 10)
    loads = spark.range(300).selectExpr("id % 100 as response_id", "id as loaded_at", "id * 2 as answer")
    latest = curation.latest_revision(loads)
    assert re.findall(r"hashpartitioning\(response_id#\d+L?, (\d+)\)", _plan(latest)) == ["30"]
    assert {tuple(r) for r in latest.collect()} == {(i, 200 + i, 400 + 2 * i) for i in range(100)}
