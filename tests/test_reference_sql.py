"""Every job with a reference statement returns what the statement returns."""

import pytest

import estimark.jobs as jobs
import estimark.streaming.jobs as stream_jobs
from compare import assert_same
from estimark.operators import metrics_sql as msql
from estimark.operators import prepare_sql as psql
from estimark.plans import default_model_sql as dsql
from estimark.plans import evaluate_sql as esql
from estimark.streaming import jobs_sql as ssql
from estimark.streaming import request_filter

CASES = {
    "scan_issue_files": (jobs.scan_issue_files, psql.SCAN_ISSUE_FILES_SQL),
    "project_from_filename": (jobs.project_from_filename, psql.PROJECT_FROM_FILENAME_SQL),
    "check_required_columns": (jobs.check_required_columns, psql.CHECK_REQUIRED_COLUMNS_SQL),
    "filter_test_split": (jobs.filter_test_split, psql.FILTER_TEST_SPLIT_SQL),
    "coerce_issue_fields": (jobs.coerce_issue_fields, psql.COERCE_ISSUE_FIELDS_SQL),
    "resolve_id_column": (jobs.resolve_id_column, psql.RESOLVE_ID_COLUMN_SQL),
    "projects_without_test_rows": (jobs.projects_without_test_rows, psql.PROJECTS_WITHOUT_TEST_ROWS_SQL),
    "head_per_project": (jobs.head_per_project, psql.HEAD_PER_PROJECT_SQL),
    "route_project_model": (jobs.route_project_model, psql.ROUTE_PROJECT_MODEL_SQL),
    "validate_issue_files": (jobs.validate_issue_files, psql.VALIDATE_ISSUE_FILES_SQL),
    "ingest_issue_files": (jobs.ingest_issue_files, psql.INGEST_ISSUE_FILES_SQL),
    "stream_ingest_issue_files": (stream_jobs.stream_ingest_issue_files, ssql.STREAM_INGEST_ISSUE_FILES_SQL),
    "compose_eval_text": (jobs.compose_eval_text, psql.COMPOSE_EVAL_TEXT_SQL),
    "compose_request_text": (jobs.compose_request_text, psql.COMPOSE_REQUEST_TEXT_SQL),
    "encode_fixed_length": (jobs.encode_fixed_length, psql.ENCODE_FIXED_LENGTH_SQL),
    "encode_requests": (jobs.encode_requests, psql.ENCODE_REQUESTS_SQL),
    "prediction_evidence": (jobs.prediction_evidence, msql.PREDICTION_EVIDENCE_SQL),
    "mae_per_project": (jobs.mae_per_project, msql.MAE_PER_PROJECT_SQL),
    "rmse_per_project": (jobs.rmse_per_project, msql.RMSE_PER_PROJECT_SQL),
    "accuracy_within": (jobs.accuracy_within, msql.ACCURACY_WITHIN_SQL),
    "mdae_per_project": (jobs.mdae_per_project, msql.MDAE_PER_PROJECT_SQL),
    "error_metrics_per_project": (jobs.error_metrics_per_project, msql.ERROR_METRICS_PER_PROJECT_SQL),
    "overall_error_metrics": (jobs.overall_error_metrics, msql.OVERALL_ERROR_METRICS_SQL),
    "error_by_true_points": (jobs.error_by_true_points, msql.ERROR_BY_TRUE_POINTS_SQL),
    "suggestion_error_metrics": (jobs.suggestion_error_metrics, msql.SUGGESTION_ERROR_METRICS_SQL),
    "suggestion_calibration": (jobs.suggestion_calibration, msql.SUGGESTION_CALIBRATION_SQL),
    "worst_predictions_per_project": (jobs.worst_predictions_per_project, msql.WORST_PREDICTIONS_PER_PROJECT_SQL),
    "clamp_nonnegative": (jobs.clamp_nonnegative, msql.CLAMP_NONNEGATIVE_SQL),
    "round_to_half": (jobs.round_to_half, msql.ROUND_TO_HALF_SQL),
    "suggest_estimates": (jobs.suggest_estimates, msql.SUGGEST_ESTIMATES_SQL),
    "raw_score_anomalies": (jobs.raw_score_anomalies, msql.RAW_SCORE_ANOMALIES_SQL),
    "split_counts_per_project": (jobs.split_counts_per_project, msql.SPLIT_COUNTS_PER_PROJECT_SQL),
    "story_point_distribution": (jobs.story_point_distribution, msql.STORY_POINT_DISTRIBUTION_SQL),
    "repeated_issue_keys": (jobs.repeated_issue_keys, msql.REPEATED_ISSUE_KEYS_SQL),
    "score_shift_between_runs": (jobs.score_shift_between_runs, msql.SCORE_SHIFT_BETWEEN_RUNS_SQL),
    "evaluate_supplied_scores": (jobs.evaluate_supplied_scores, esql.EVALUATE_SUPPLIED_SCORES_SQL),
    "write_predictions": (jobs.write_predictions, esql.WRITE_PREDICTIONS_SQL),
    "write_project_metrics": (jobs.write_project_metrics, esql.WRITE_PROJECT_METRICS_SQL),
    "export_recorded_results": (jobs.export_recorded_results, esql.EXPORT_RECORDED_RESULTS_SQL),
    "evaluate_all_runs": (jobs.evaluate_all_runs, esql.EVALUATE_ALL_RUNS_SQL),
    "stream_evaluate_scores": (stream_jobs.stream_evaluate_scores, ssql.STREAM_EVALUATE_SCORES_SQL),
    "best_run_per_project": (jobs.best_run_per_project, esql.BEST_RUN_PER_PROJECT_SQL),
    "compare_run_maes": (jobs.compare_run_maes, esql.COMPARE_RUN_MAES_SQL),
    "fit_project_models": (jobs.fit_project_models, dsql.FIT_PROJECT_MODELS_SQL),
    "score_default_model": (jobs.score_default_model, dsql.SCORE_DEFAULT_MODEL_SQL),
    "evaluate_default_model": (jobs.evaluate_default_model, dsql.EVALUATE_DEFAULT_MODEL_SQL),
    "evaluate_supplied_model": (jobs.evaluate_supplied_model, dsql.EVALUATE_SUPPLIED_MODEL_SQL),
    "evaluate_mean_label_baseline": (jobs.evaluate_mean_label_baseline, dsql.EVALUATE_MEAN_LABEL_BASELINE_SQL),
    "tune_shrinkage_on_validation": (jobs.tune_shrinkage_on_validation, dsql.TUNE_SHRINKAGE_ON_VALIDATION_SQL),
    "estimate_backlog_requests": (jobs.estimate_backlog_requests, dsql.ESTIMATE_BACKLOG_REQUESTS_SQL),
    "stream_estimate_requests": (stream_jobs.stream_estimate_requests, ssql.STREAM_ESTIMATE_REQUESTS_SQL),
    "stream_requests_without_growing_state": (request_filter.stream_requests_without_growing_state, ssql.STREAM_ESTIMATE_REQUESTS_SQL),
    "score_requests": (jobs.score_requests, dsql.SCORE_REQUESTS_SQL),
    "ingest_issue_variants": (jobs.ingest_issue_variants, psql.INGEST_ISSUE_VARIANTS_SQL),
    "check_scoring_adapters": (jobs.check_scoring_adapters, psql.CHECK_SCORING_ADAPTERS_SQL),
    "similar_past_issues": (jobs.similar_past_issues, psql.SIMILAR_PAST_ISSUES_SQL),
    "estimate_story_samples": (jobs.estimate_story_samples, dsql.ESTIMATE_STORY_SAMPLES_SQL),
    "cross_project_errors": (jobs.cross_project_errors, dsql.CROSS_PROJECT_ERRORS_SQL),
}

# Jobs that must stop on the dirty tables (null labels among evaluated lines).
STOPS_ON_ODD = {
    "prediction_evidence", "mae_per_project", "rmse_per_project", "accuracy_within", "mdae_per_project",
    "error_metrics_per_project", "overall_error_metrics", "error_by_true_points", "suggestion_error_metrics",
    "worst_predictions_per_project", "suggestion_calibration", "evaluate_supplied_scores", "write_predictions", "write_project_metrics",
    "export_recorded_results", "evaluate_all_runs", "best_run_per_project", "compare_run_maes", "evaluate_default_model", "evaluate_supplied_model",
    "evaluate_mean_label_baseline", "cross_project_errors", "stream_evaluate_scores",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name", sorted(set(CASES) - STOPS_ON_ODD))
def test_matches_reference_sql_on_dirty_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", sorted(STOPS_ON_ODD))
def test_stops_on_missing_labels(spark, odd_dir, name):
    job, _ = CASES[name]
    with pytest.raises(Exception, match="(?i)label|validation"):
        job(spark, odd_dir).collect()
