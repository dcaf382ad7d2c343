"""Command line: run one job over a data folder and show or write its result.

    python -m riskline list
    python -m riskline run tuned_test_evaluation --data /data/tables --show 20
    python -m riskline run build_training_table --data /data/tables --out /data/curated
"""

from __future__ import annotations

import argparse
import sys

from riskline.plans import backtest, demo, drift, exports, holdout, integrity, messages, promotion, review, scoring, survey, training
from riskline.session import build_session
from riskline.streaming import jobs as streams
from riskline.streaming import repair

JOBS = {
    fn.__name__: fn for fn in [
        holdout.confusion_matrix, holdout.positive_class_metrics, holdout.weighted_f1_scores,
        holdout.evaluate_at_thresholds, holdout.threshold_candidates, holdout.best_threshold,
        holdout.cv_summary, holdout.select_best_model, holdout.threshold_sweep_curve,
        holdout.tuned_test_evaluation, holdout.evaluate_by_site, holdout.approx_threshold_candidates,
        holdout.approx_score_quantiles, holdout.class_distribution_by_split, holdout.apply_decision_threshold,
        holdout.margin_to_probability,
        survey.class_distribution, survey.class_distribution_by_site, survey.build_training_table,
        survey.survey_feature_profile, survey.fit_scaler, survey.apply_scaler, survey.apply_scaler_zeroing,
        survey.balanced_class_weights, survey.assemble_feature_vectors, survey.stratified_split,
        survey.stratified_kfold,
        scoring.predict_probability, scoring.predict_label_only, scoring.score_and_evaluate_bundles,
        scoring.load_model_bundle, scoring.bundle_cv_report,
        exports.read_survey_csv, exports.load_labeled_survey, exports.validate_survey_lines,
        exports.coerce_survey_cells, exports.first_n_records, exports.publish_survey_records,
        exports.split_offline_online, exports.write_survey_csv,
        messages.decode_health_messages, messages.impute_missing_features, messages.encode_scored_records,
        messages.display_predictions, messages.message_parse_report, messages.decode_prediction_messages,
        messages.format_prediction_lines,
        streams.read_message_source, streams.write_message_sink, streams.land_health_messages,
        streams.streaming_class_counts, streams.streaming_confusion_matrix, streams.hourly_prediction_counts,
        streams.score_message_stream, streams.score_stream_restart, streams.console_preview,
        streams.monitor_prediction_stream, demo.end_to_end_online_demo,
        training.train_logistic, training.train_random_forest, training.train_gbt,
        training.cross_validate_models, training.tune_threshold_and_refit, training.train_select_save_bundle,
        training.save_model_bundle,
        holdout.ranking_quality, holdout.calibration_report, review.calibrate_probabilities, review.compare_models_paired,
        review.weak_groups, integrity.copied_interviews, drift.feature_drift_report, scoring.top_risk_factors,
        backtest.backtest_by_month, promotion.retrain_and_promote, exports.survey_load_report,
        streams.score_message_stream_trained, streams.score_from_latest, repair.repair_message_stream,
        demo.train_offline_score_online,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding one Parquet table per name")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    run.add_argument("--shuffle-partitions", type=int, default=200, help="spark.sql.shuffle.partitions")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = JOBS[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
