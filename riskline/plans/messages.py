"""Batch jobs over landed message topics: decoding, imputation, scoring, encoding, reports.

Input messages carry the 21 features (and optionally the label) as a JSON
object. Decoding never drops a message: malformed text gives null fields,
which imputation turns into 0.0 before scaling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.messages import is_json_object, json_doubles, json_keys, value_text
from riskline.functions.scores import is_finite, zero_if_missing
from riskline.plans.scoring import probability_and_decision
from riskline.schema import (DECISION_COL, FEATURES, LABEL, LEGACY_DECISION_COL, MESSAGE_KEY,
                             NEGATIVE_CLASS_NAME, POSITIVE_CLASS_NAME, PROB_COL)
from riskline.sources import bundles
from riskline.sources.messages import read_topic


def decode_features(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages parsed into the nullable feature doubles and the label, by exact key."""
    keep = keep if keep is not None else MESSAGE_KEY
    parsed = json_doubles(value_text(F.col("message_value")), FEATURES + [LABEL])
    return topic.select(*keep, parsed.alias("_j")).select(
        *keep, *[F.col(f"_j.{c}").alias(c) for c in FEATURES + [LABEL]])


def impute(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Features in model order with null, NaN and infinite values replaced by 0.0; label dropped."""
    keep = keep if keep is not None else MESSAGE_KEY
    return decoded.select(*keep, *[zero_if_missing(F.col(c)).alias(c) for c in FEATURES])


def scoring_bundle(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> bundles.Bundle:
    """The logistic bundle used to score messages: the given one, else the lowest complete one."""
    bid = bundle_id if bundle_id is not None else bundles.default_bundle_id(
        spark, data_dir, ("logistic_regression",), all_features=FEATURES)
    return bundles.load_bundle(spark, data_dir, bid)


def score_imputed(imputed: DataFrame, bundle: bundles.Bundle, keep: list[str] | None = None) -> DataFrame:
    """Imputed (unscaled) features plus probability and decision of a logistic bundle."""
    keep = keep if keep is not None else MESSAGE_KEY
    prob, decision = probability_and_decision(bundle, impute=False)
    return imputed.select(*keep, *FEATURES, prob.alias(PROB_COL), decision.alias(DECISION_COL))


def score_topic(topic: DataFrame, bundle: bundles.Bundle, keep: list[str] | None = None) -> DataFrame:
    """Decode, impute and score every message; one output row per input row."""
    keep = keep if keep is not None else MESSAGE_KEY
    return score_imputed(impute(decode_features(topic, keep), keep), bundle, keep)


def encode_scored(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One JSON value per scored message: unscaled features, probability and decision."""
    keep = keep if keep is not None else MESSAGE_KEY
    value = F.to_json(F.struct(*FEATURES, PROB_COL, DECISION_COL))
    return scored.select(*keep, value.alias("value"))


def display_columns(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Integer decision, class name and probability rounded half up to four places."""
    keep = keep if keep is not None else MESSAGE_KEY
    return scored.select(
        *keep, F.col(DECISION_COL).cast("int").alias("pred"),
        F.when(F.col(DECISION_COL) == 1, F.lit(POSITIVE_CLASS_NAME)).otherwise(F.lit(NEGATIVE_CLASS_NAME)).alias("label"),
        F.round(F.col(PROB_COL), 4).alias("prob"))


def decode_health_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input message's 21 feature doubles and label, null where absent or not a JSON number."""
    return decode_features(read_topic(spark, data_dir, "health_messages"))


def impute_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input message's features with missing values as 0.0, in model order, label dropped."""
    return impute(decode_health_messages(spark, data_dir))


def score_messages(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> DataFrame:
    """Every input message scored with a logistic bundle (batch form of the stream scorer)."""
    return score_topic(read_topic(spark, data_dir, "health_messages"), scoring_bundle(spark, data_dir, bundle_id))


def encode_scored_records(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> DataFrame:
    """Each scored message serialised as the output topic's JSON value."""
    return encode_scored(score_messages(spark, data_dir, bundle_id))


def display_predictions(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> DataFrame:
    """Each scored message as integer decision, class name and rounded probability."""
    return display_columns(score_messages(spark, data_dir, bundle_id))


def parse_outcome(topic: DataFrame) -> DataFrame:
    """Per message: 'null_value', 'not_object', 'complete' (21 finite numbers) or 'partial', and a 0/1 label flag."""
    text = value_text(F.col("message_value"))
    parsed = json_doubles(text, FEATURES + [LABEL])
    # The JSON reader takes bad bytes in a string, and stops at the object's end whatever follows.
    whole = F.is_valid_utf8(text) & text.rlike(r"\}[ \t\r\n]*\z") & is_json_object(text)
    complete = F.forall(F.array(*[parsed.getField(c) for c in FEATURES]), lambda x: is_finite(x))
    outcome = (F.when(F.col("message_value").isNull(), F.lit("null_value"))
               .when(~whole, F.lit("not_object"))
               .when(complete, F.lit("complete"))
               .otherwise(F.lit("partial")))
    has_label = F.coalesce(whole & parsed.getField(LABEL).isin(0.0, 1.0), F.lit(False))
    return topic.select(outcome.alias("outcome"), has_label.alias("has_label"))


def message_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input messages counted by parse outcome, with how many carry a 0/1 label."""
    parsed = parse_outcome(read_topic(spark, data_dir, "health_messages"))
    return parsed.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"),
                                         F.count_if("has_label").alias("with_label"))


def decode_predictions(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decision and probability of each prediction message.

    The decision is ``predicted_diabetes`` when that key exists (even when it
    is null), otherwise the older ``prediction`` key. Text that is not a JSON
    object is kind 'raw'; an absent, null or non-number decision is kind
    'passthrough'; the rest are kind 'prediction'.
    """
    keep = keep if keep is not None else MESSAGE_KEY
    text = value_text(F.col("message_value"))
    keys = json_keys(text)
    nums = json_doubles(text, [DECISION_COL, LEGACY_DECISION_COL, PROB_COL])
    has_decision = F.coalesce(F.array_contains(keys, DECISION_COL), F.lit(False))
    decision = F.when(has_decision, nums.getField(DECISION_COL)).otherwise(nums.getField(LEGACY_DECISION_COL))
    decoded = topic.select(*keep, keys.isNull().alias("_raw"), F.when(has_decision, DECISION_COL).otherwise(LEGACY_DECISION_COL).alias("_key"),
                           decision.alias("_d"), nums.getField(PROB_COL).alias("_p"), text.alias("raw"))
    pred, prob = _unless_quoted("_d", F.col("_key")), _unless_quoted("_p", F.lit(PROB_COL))
    kind = (F.when(F.col("_raw"), F.lit("raw"))
            .when(pred.isNull(), F.lit("passthrough"))
            .otherwise(F.lit("prediction")))
    return decoded.select(*keep, kind.alias("kind"), F.when(kind == "prediction", pred).alias("pred"),
                          F.when(kind == "prediction", prob).alias("prob"), "raw")


def _unless_quoted(number: str, key: Column) -> Column:
    """The number, or null where it is a quoted "NaN" or "Infinity", which the JSON reader takes for a number."""
    quoted = F.rlike(F.col("raw"), F.concat(F.lit('"'), key, F.lit(r'"\s*:\s*"')))
    return F.when(~is_finite(F.col(number)) & quoted, F.lit(None)).otherwise(F.col(number))


def prediction_line(pred: Column, prob: Column, kind: Column, raw: Column) -> Column:
    """'prediction=P (CLASS)' plus ' | prob=0.1234' when there is a probability; raw text otherwise, and for a NaN decision."""
    p = F.when(F.abs(pred) < F.lit(2.0 ** 62), pred.cast("bigint"))
    cls = F.when(p == 1, F.lit(POSITIVE_CLASS_NAME)).otherwise(F.lit(NEGATIVE_CLASS_NAME))
    head = F.concat(F.lit("prediction="), p.cast("string"), F.lit(" ("), cls, F.lit(")"))
    tail = F.when(prob.isNotNull(), F.concat(F.lit(" | prob="), F.format_string("%.4f", F.round(prob, 4))))
    line = F.concat(head, F.coalesce(tail, F.lit("")))
    return F.when(kind == "prediction", F.coalesce(line, raw)).otherwise(raw)


def decode_prediction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction message's kind, decision, probability and raw text."""
    return decode_predictions(read_topic(spark, data_dir, "prediction_messages"))


def format_prediction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction message as one readable line."""
    d = decode_prediction_messages(spark, data_dir)
    return d.select(*MESSAGE_KEY, prediction_line(F.col("pred"), F.col("prob"), F.col("kind"), F.col("raw")).alias("line"))


def monitor_lines(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Readable rows of a prediction topic: kind, integer decision, class, rounded probability, line."""
    keep = keep if keep is not None else MESSAGE_KEY
    d = decode_predictions(topic, keep)
    is_pred = F.col("kind") == "prediction"
    p = F.when(is_pred & (F.abs(F.col("pred")) < F.lit(2.0 ** 31)), F.col("pred").cast("int"))
    return d.select(
        *keep, "kind", p.alias("pred"),
        F.when(is_pred, F.when(p == 1, F.lit(POSITIVE_CLASS_NAME)).otherwise(F.lit(NEGATIVE_CLASS_NAME))).alias("label"),
        F.when(is_pred, F.round(F.col("prob"), 4)).alias("prob"),
        prediction_line(F.col("pred"), F.col("prob"), F.col("kind"), F.col("raw")).alias("line"))
