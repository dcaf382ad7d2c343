"""Streaming jobs over the message topics.

Each job reads a topic as a stream (a landed folder here, a broker in
production), runs to the end of the available data with its own checkpoint,
and returns what its sink holds. Re-running a job with the same folders
resumes from the checkpoint: the start position applies only to a query that
has none yet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.messages import json_doubles, value_text
from riskline.operators import models, trees
from riskline.plans import messages
from riskline.schema import DECISION_COL, FEATURES, LABEL, MESSAGE_KEY, PROB_COL
from riskline.session import work_dir
from riskline.sources import bundles, storage
from riskline.sources.messages import decoded, landed_topic_stream
from riskline.sources.saved_bundles import load_saved_bundle
from riskline.sources.tables import read_table
from riskline.streaming.runner import (file_sink, latest_by_key, latest_complete, result_log_sink,
                                       run_available)

SCORED_VALUE_SCHEMA = ", ".join(f"{c} double" for c in FEATURES + [PROB_COL, DECISION_COL])


def _folders(spark: SparkSession, base: str | None, name: str) -> tuple[str, str]:
    root = base or work_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def _start_dir(checkpoint: str) -> str:
    """Where a query keeps the position it first started from, beside its checkpoint."""
    return f"{checkpoint}-start"


def read_message_source(spark: SparkSession, data_dir: str, starting: str = "earliest",
                        base: str | None = None) -> DataFrame:
    """The input topic read as a stream, each value decoded as UTF-8, landed with a checkpoint."""
    out, ck = _folders(spark, base, "message-source")
    src = decoded(landed_topic_stream(spark, data_dir, "health_messages", starting, _start_dir(ck)))
    run_available(file_sink(src, out, ck))
    return spark.read.parquet(out).select("kafka_partition", "kafka_offset", "kafka_timestamp", "value")


def write_message_sink(spark: SparkSession, data_dir: str, base: str | None = None,
                       restarts: int = 1) -> DataFrame:
    """Append every message value to a folder sink; restarts resume and add no rows."""
    out, ck = _folders(spark, base, "message-sink")
    src = landed_topic_stream(spark, data_dir, "health_messages").select(
        value_text(F.col("message_value")).alias("value"))
    for _ in range(1 + restarts):
        run_available(file_sink(src, out, ck))
    return spark.read.parquet(out).select("value")


def land_topic(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Land a topic stream into a table exactly once per (partition, offset).

    Each micro-batch drops its own repeats, then anti-joins the landed table on
    the message key (only the key columns are read; the table is partitioned
    by kafka_partition) and appends the rest. A replayed batch finds its rows
    already landed, so restarts never duplicate.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(MESSAGE_KEY)
        if storage.exists(spark, table):
            landed = spark.read.parquet(table).select(*MESSAGE_KEY)
            fresh = fresh.join(landed, on=MESSAGE_KEY, how="left_anti")
        fresh.write.mode("append").partitionBy("kafka_partition").parquet(table)

    run_available(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def land_health_messages(spark: SparkSession, data_dir: str, base: str | None = None,
                         restarts: int = 1) -> DataFrame:
    """Land the input topic once per (partition, offset), resuming after stops without loss or repeats."""
    table, ck = _folders(spark, base, "landed-messages")
    src = landed_topic_stream(spark, data_dir, "health_messages")
    for _ in range(1 + restarts):
        land_topic(src, table, ck)
    return spark.read.parquet(table).select("kafka_partition", "kafka_offset", "kafka_timestamp", "message_value")


def streaming_class_counts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Running message counts per label (0.0, 1.0, or null for anything else), checkpointed."""
    out, ck = _folders(spark, base, "class-counts")
    src = landed_topic_stream(spark, data_dir, "health_messages")
    lab = json_doubles(value_text(F.col("message_value")), [LABEL]).getField(LABEL)
    label = F.when(lab.isin(0.0, 1.0), lab)
    counts = src.select(label.alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("messages"))
    run_available(result_log_sink(counts, out, ck, "complete"))
    return latest_complete(spark, out)


def scored_stream(spark: SparkSession, data_dir: str, bundle_id: int | None = None,
                  keep: list[str] | None = None, bundle_path: str | None = None) -> DataFrame:
    """The input topic as a stream, decoded, imputed and scored.

    With ``bundle_path`` the model is a bundle saved by training (any family);
    otherwise a table-held logistic bundle is scored as literal arithmetic.
    """
    src = landed_topic_stream(spark, data_dir, "health_messages")
    if bundle_path is not None:
        keep = keep if keep is not None else MESSAGE_KEY
        saved = load_saved_bundle(spark, bundle_path)
        imputed = messages.impute(messages.decode_features(src, keep), keep)
        return models.score_with_saved(imputed, saved, keep + FEATURES, PROB_COL, DECISION_COL, impute=False)
    bundle = messages.scoring_bundle(spark, data_dir, bundle_id)
    return messages.score_topic(src, bundle, keep)


def streaming_confusion_matrix(spark: SparkSession, data_dir: str, bundle_id: int | None = None,
                               base: str | None = None) -> DataFrame:
    """A running confusion matrix of stream decisions against the labels messages carry."""
    out, ck = _folders(spark, base, "stream-confusion")
    keep = ["message_value"]
    scored = scored_stream(spark, data_dir, bundle_id, keep)
    lab = json_doubles(value_text(F.col("message_value")), [LABEL]).getField(LABEL)
    d = F.col(DECISION_COL)
    counts = scored.select(lab.alias("y"), d.alias("d")).agg(
        F.count_if((F.col("y") == 1.0) & (F.col("d") == 1.0)).alias("tp"),
        F.count_if((F.col("y") == 0.0) & (F.col("d") == 1.0)).alias("fp"),
        F.count_if((F.col("y") == 1.0) & (F.col("d") == 0.0)).alias("fn"),
        F.count_if((F.col("y") == 0.0) & (F.col("d") == 0.0)).alias("tn"),
        F.count_if(~F.coalesce(F.col("y").isin(0.0, 1.0), F.lit(False))).alias("unlabelled"))
    run_available(result_log_sink(counts, out, ck, "complete"))
    return latest_complete(spark, out)


def hourly_prediction_counts(spark: SparkSession, data_dir: str, bundle_id: int | None = None,
                             lateness: str = "2 days", base: str | None = None) -> DataFrame:
    """Scored messages, positive decisions and mean probability per UTC hour of producer time.

    Event-time windows on kafka_timestamp with a watermark: rows up to
    ``lateness`` behind the newest seen still update their own hour.
    """
    out, ck = _folders(spark, base, "hourly-predictions")
    scored = scored_stream(spark, data_dir, bundle_id, keep=["kafka_timestamp"])
    hourly = (scored.withWatermark("kafka_timestamp", lateness)
              .groupBy(F.window("kafka_timestamp", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count_if(F.col(DECISION_COL) == 1.0).alias("positives"),
                   F.avg(PROB_COL).alias("mean_prob"))
              .select(F.col("w.start").alias("window_start"), "messages", "positives", "mean_prob"))
    run_available(result_log_sink(hourly, out, ck, "update"))
    return latest_by_key(spark, out, ["window_start"]).select("window_start", "messages", "positives", "mean_prob")


def _parse_scored(values: DataFrame) -> DataFrame:
    # A column of its own, so that each value is parsed once and not once per field.
    parsed = values.select(*MESSAGE_KEY, F.from_json("value", SCORED_VALUE_SCHEMA).alias("_j"))
    return parsed.select(*MESSAGE_KEY, *[F.col(f"_j.{c}").alias(c) for c in FEATURES + [PROB_COL, DECISION_COL]])


def start_scorer(scored: DataFrame, data_out: str, data_checkpoint: str, preview_out: str | None = None,
                 preview_checkpoint: str | None = None, preview_rows: int = 20):
    """The stream scorer's two queries: encoded records to the data sink, readable rows to a preview.

    The preview prints at most ``preview_rows`` untruncated rows per micro-batch
    and keeps them in its own folder; it has its own checkpoint and never
    touches the data sink.
    """
    encoded = messages.encode_scored(scored)
    data_q = file_sink(encoded, data_out, data_checkpoint).trigger(availableNow=True).start()
    preview_q = None
    if preview_out is not None:
        shown = messages.display_columns(scored)

        def show_batch(batch: DataFrame, batch_id: int) -> None:
            head = batch.limit(preview_rows)
            head.show(preview_rows, truncate=False)
            head.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(preview_out)

        preview_q = (shown.writeStream.foreachBatch(show_batch)
                     .option("checkpointLocation", preview_checkpoint).trigger(availableNow=True).start())
    data_q.awaitTermination()
    if preview_q is not None:
        preview_q.awaitTermination()
    return data_q, preview_q


def score_message_stream(spark: SparkSession, data_dir: str, bundle_id: int | None = None,
                         base: str | None = None, bundle_path: str | None = None) -> DataFrame:
    """Score every input message as a stream and emit one JSON value per message to a folder sink."""
    root = base or work_dir(spark, "stream-scorer")
    out, ck = os.path.join(root, "scored"), os.path.join(root, "checkpoint")
    start_scorer(scored_stream(spark, data_dir, bundle_id, bundle_path=bundle_path), out, ck)
    return _parse_scored(spark.read.parquet(out))


def score_message_stream_trained(spark: SparkSession, data_dir: str, family: str = "random_forest",
                                 base: str | None = None, bundle_path: str | None = None) -> DataFrame:
    """Score every input message as a stream with the newest saved tree bundle of a family.

    With ``bundle_path`` the model is a folder saved by a training job instead.
    """
    if bundle_path is not None:
        return score_message_stream(spark, data_dir, base=base, bundle_path=bundle_path)
    bundle = bundles.load_bundle(spark, data_dir, bundles.latest_bundle_id(spark, data_dir, family))
    ensemble = trees.load_trees(read_table(spark, data_dir, "bundle_trees", spread_rows=False), bundle.bundle_id)
    imputed = messages.impute(messages.decode_features(landed_topic_stream(spark, data_dir, "health_messages")))
    scored = trees.score_with_trees(imputed, bundle, ensemble, MESSAGE_KEY + FEATURES, PROB_COL, DECISION_COL)
    out, ck = _folders(spark, base, "tree-scorer")
    start_scorer(scored, out, ck)
    return _parse_scored(spark.read.parquet(out))


def score_from_latest(spark: SparkSession, data_dir: str, since: str | None = "2026-03-06T00:00:00Z",
                      bundle_id: int | None = None, base: str | None = None, restarts: int = 1) -> DataFrame:
    """Score only messages that arrive after the scorer's first start, and resume after stops.

    ``since`` says when that start was; without it, it is now, and all that the topic
    holds by then is passed over. Later calls with the same ``base`` go on from there.
    """
    out, ck = _folders(spark, base, "latest-scorer")
    for _ in range(1 + restarts):
        src = landed_topic_stream(spark, data_dir, "health_messages", "latest", _start_dir(ck), since)
        start_scorer(messages.score_topic(src, messages.scoring_bundle(spark, data_dir, bundle_id)), out, ck)
    return _parse_scored(spark.read.parquet(out)).select(*MESSAGE_KEY, PROB_COL, DECISION_COL)


def score_stream_restart(spark: SparkSession, data_dir: str, bundle_id: int | None = None,
                         base: str | None = None, restarts: int = 1) -> DataFrame:
    """The scorer with a data sink and a preview on separate checkpoints, stopped and restarted."""
    root = base or work_dir(spark, "stream-scorer-restart")
    paths = {k: os.path.join(root, k) for k in ("scored", "scored-checkpoint", "preview", "preview-checkpoint")}
    for _ in range(1 + restarts):
        start_scorer(scored_stream(spark, data_dir, bundle_id), paths["scored"], paths["scored-checkpoint"],
                     paths["preview"], paths["preview-checkpoint"])
    return _parse_scored(spark.read.parquet(paths["scored"]))


def console_preview(spark: SparkSession, data_dir: str, bundle_id: int | None = None,
                    base: str | None = None, rows: int = 20) -> DataFrame:
    """Each micro-batch's decisions printed as readable rows; returns the rows shown."""
    root = base or work_dir(spark, "console-preview")
    start_scorer(scored_stream(spark, data_dir, bundle_id), os.path.join(root, "scored"),
                 os.path.join(root, "scored-checkpoint"), os.path.join(root, "preview"),
                 os.path.join(root, "preview-checkpoint"), rows)
    return spark.read.parquet(os.path.join(root, "preview"))


def monitor_prediction_stream(spark: SparkSession, data_dir: str, starting: str = "earliest",
                              base: str | None = None, restarts: int = 1) -> DataFrame:
    """The prediction topic as readable lines, one per message, resuming from its checkpoint."""
    out, ck = _folders(spark, base, "prediction-monitor")
    src = landed_topic_stream(spark, data_dir, "prediction_messages", starting, _start_dir(ck))
    lines = messages.monitor_lines(src)
    for _ in range(1 + restarts):
        run_available(file_sink(lines, out, ck))
    return spark.read.parquet(out).select(*MESSAGE_KEY, "kind", "pred", "label", "prob", "line")
