import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskline.plans import messages
from riskline.schema import DECISION_COL, FEATURES, LABEL, MESSAGE_KEY, PROB_COL
from riskline.sources.messages import decoded, read_topic
from riskline.streaming import jobs


def _base():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def _bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_read_and_write_message_source(spark, sf_dir):
    got = jobs.read_message_source(spark, sf_dir, base=_base())
    want = decoded(read_topic(spark, sf_dir, "health_messages"))
    cols = ["kafka_partition", "kafka_offset", "kafka_timestamp", "value"]
    assert _bag(got, cols) == _bag(want, cols)
    sink = jobs.write_message_sink(spark, sf_dir, base=_base(), restarts=2)
    assert _bag(sink, ["value"]) == _bag(want, ["value"])


def test_land_health_messages(spark, odd_dir):
    got = jobs.land_health_messages(spark, odd_dir, base=_base())
    topic = read_topic(spark, odd_dir, "health_messages")
    assert got.count() == topic.select(*MESSAGE_KEY).distinct().count()
    assert got.select(*MESSAGE_KEY).distinct().count() == got.count()
    assert got.exceptAll(topic.dropDuplicates(MESSAGE_KEY)).count() == 0


def test_land_resumes_when_files_arrive(spark, odd_dir, tmp_path):
    # The topic arrives in two landings; the stream is stopped in between.
    src = str(tmp_path / "topic")
    os.makedirs(src)
    table = pq.read_table(f"{odd_dir}/health_messages.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src}/health_messages.parquet")
    base = str(tmp_path / "landing")
    first = jobs.land_health_messages(spark, src, base=base, restarts=0).count()
    pq.write_table(table.slice(half - 50), f"{src}/health_messages-0002.parquet")
    got = jobs.land_health_messages(spark, src, base=base, restarts=1)
    topic = read_topic(spark, odd_dir, "health_messages")
    assert 0 < first < got.count()
    assert got.count() == topic.select(*MESSAGE_KEY).distinct().count()


def test_scorer_restart_matches_batch(spark, odd_dir, tmp_path):
    src = str(tmp_path / "topic")
    os.makedirs(src)
    table = pq.read_table(f"{odd_dir}/health_messages.parquet")
    third = table.num_rows // 3
    pq.write_table(table.slice(0, third), f"{src}/health_messages.parquet")
    shutil.copy(f"{odd_dir}/model_bundles.parquet", src)
    shutil.copy(f"{odd_dir}/bundle_features.parquet", src)
    base = str(tmp_path / "scorer")
    jobs.score_stream_restart(spark, src, base=base, restarts=0)
    pq.write_table(table.slice(third), f"{src}/health_messages-0002.parquet")
    got = jobs.score_stream_restart(spark, src, base=base, restarts=2)
    want = messages.score_messages(spark, odd_dir)
    cols = MESSAGE_KEY + FEATURES + [PROB_COL, DECISION_COL]
    g, w = _bag(got, cols), _bag(want, cols)
    assert sum(g.values()) == table.num_rows
    assert g == w
    preview = spark.read.parquet(os.path.join(base, "preview"))
    assert preview.groupBy("batch_id").count().agg(F.max("count")).first()[0] <= 20


def test_score_message_stream_and_preview(spark, sf_dir):
    got = jobs.score_message_stream(spark, sf_dir, base=_base())
    want = messages.score_messages(spark, sf_dir)
    cols = MESSAGE_KEY + FEATURES + [PROB_COL, DECISION_COL]
    assert _bag(got, cols) == _bag(want, cols)
    shown = jobs.console_preview(spark, sf_dir, base=_base())
    assert 0 < shown.count() <= 20 and set(shown.columns) >= {"pred", "label", "prob"}


def test_running_counts_match_batch(spark, odd_dir):
    counts = {r["label"]: r["messages"] for r in jobs.streaming_class_counts(spark, odd_dir, base=_base()).collect()}
    dec = messages.decode_health_messages(spark, odd_dir)
    lab = F.when(F.col(LABEL).isin(0.0, 1.0), F.col(LABEL))
    want = {r["l"]: r["count"] for r in dec.select(lab.alias("l")).groupBy("l").count().collect()}
    assert counts == want

    cm = jobs.streaming_confusion_matrix(spark, odd_dir, base=_base()).collect()
    assert len(cm) == 1
    scored = messages.score_messages(spark, odd_dir).join(
        dec.select(*MESSAGE_KEY, LABEL).dropDuplicates(MESSAGE_KEY), on=MESSAGE_KEY)
    rows = read_topic(spark, odd_dir, "health_messages").count()
    batch = messages.score_topic(read_topic(spark, odd_dir, "health_messages"),
                                 messages.scoring_bundle(spark, odd_dir), keep=["message_value"])
    from riskline.functions.messages import json_doubles, value_text
    y = json_doubles(value_text(F.col("message_value")), [LABEL]).getField(LABEL)
    b = batch.select(y.alias("y"), F.col(DECISION_COL).alias("d")).collect()
    tp = sum(1 for r in b if r["y"] == 1.0 and r["d"] == 1.0)
    fp = sum(1 for r in b if r["y"] == 0.0 and r["d"] == 1.0)
    fn = sum(1 for r in b if r["y"] == 1.0 and r["d"] == 0.0)
    tn = sum(1 for r in b if r["y"] == 0.0 and r["d"] == 0.0)
    r = cm[0]
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, fn, tn)
    assert r["tp"] + r["fp"] + r["fn"] + r["tn"] + r["unlabelled"] == rows


def test_hourly_counts_match_batch(spark, sf_dir):
    got = {r["window_start"]: (r["messages"], r["positives"], r["mean_prob"])
           for r in jobs.hourly_prediction_counts(spark, sf_dir, base=_base()).collect()}
    batch = messages.score_topic(read_topic(spark, sf_dir, "health_messages"),
                                 messages.scoring_bundle(spark, sf_dir), keep=["kafka_timestamp"])
    want = {r["h"]: (r["n"], r["p"], r["m"]) for r in batch.groupBy(
        F.date_trunc("hour", "kafka_timestamp").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(DECISION_COL) == 1.0).alias("p"),
        F.avg(PROB_COL).alias("m")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and got[k][2] == pytest.approx(want[k][2], rel=1e-12)


def test_monitor_matches_batch(spark, odd_dir):
    got = jobs.monitor_prediction_stream(spark, odd_dir, base=_base())
    want = messages.monitor_lines(read_topic(spark, odd_dir, "prediction_messages"))
    cols = MESSAGE_KEY + ["kind", "pred", "label", "prob", "line"]
    assert _bag(got, cols) == _bag(want, cols)


def test_folder_topic_gives_the_same_rows(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/health_messages.parquet")
    folder = tmp_path / "health_messages.parquet"
    folder.mkdir()
    third = -(-table.num_rows // 3)
    for part in range(3):
        pq.write_table(table.slice(part * third, third), folder / f"part-{part}.parquet")
    cols = ["kafka_partition", "kafka_offset", "value"]
    assert _bag(jobs.read_message_source(spark, str(tmp_path), base=_base()), cols) == _bag(jobs.read_message_source(spark, odd_dir, base=_base()), cols)
