"""One entry point per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as Parquet (``issue_files``,
``tracker_issues``, ``model_registry``, ``runs``, ``model_scores``,
``estimate_requests``, ``story_samples``, ``issue_variants``,
``score_adapters``). Run parameters are keyword
arguments with the defaults of the recorded evaluation setup; a job that
evaluates "one run" takes the earliest recorded run unless told otherwise.
Jobs that write outputs put them in ``out_dir`` or, when none is given, in a
fresh folder under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.config import ModelConfig
from estimark.functions.numeric import clamp_nonnegative as clamp_expr
from estimark.functions.numeric import round_to_half as round_expr
from estimark.functions.text import compose_eval_text as eval_text_expr
from estimark.functions.text import compose_request_text as request_text_expr
from estimark.functions.text import is_usable_label
from estimark.operators import metrics as M
from estimark.operators import profile as P
from estimark.operators.adapters import check_scoring_adapters as check_adapters_op
from estimark.operators.encode import encode_fixed_length as encode_op
from estimark.operators.evidence import route_project_model as route_op
from estimark.operators.guards import ValidationError, fail_if_any
from estimark.operators.intervals import mae_intervals
from estimark.operators.edited_copies import link_edited_copies as link_copies_op
from estimark.operators.prepare import canonical_issues, filter_test_split as filter_test_op
from estimark.operators.prepare import head_per_project as head_op
from estimark.operators.ranking import first_n_per_group
from estimark.operators.scoring import WeightTableModel, adapters_of, score_batches, with_model
from estimark.operators.similar import similar_past_issues as similar_op
from estimark.operators.suggest import suggest_estimates as suggest_op
from estimark.operators.suggest import suggestion_calibration as calibration_op
from estimark.operators.suggest import suggestion_error_metrics as suggestion_metrics_op
from estimark.operators.validation import check_required_columns as check_columns_op
from estimark.operators.validation import duplicate_projects
from estimark.operators.validation import projects_without_test_rows as untested_op
from estimark.operators.validation import validate_issue_files as validate_op
from estimark.plans import default_model as DM
from estimark.plans import evaluate as EV
from estimark.plans.inputs import Inputs
from estimark.session import checkpointed, new_output_dir
from estimark.sinks.writers import (
    read_predictions,
    read_project_metrics,
    read_run_summary,
    write_issues_table,
    write_predictions as write_predictions_op,
    write_project_metrics as write_metrics_op,
    write_run_summary as write_summary_op,
)
from estimark.sources.exports import file_projects, scan_issue_files as scan_op
from estimark.sources.tables import Tables
from estimark.sources.variants import canonical_variants, normalize_issue_variants as normalize_op, with_originals


def _inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    return Inputs.from_tables(spark, tables_dir)


def _run(inputs: Inputs, run_id: int | None) -> int:
    return inputs.default_run_id() if run_id is None else run_id


# --- sources, validation and preparation ------------------------------------


def scan_issue_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line with its cells bound by its own file's header."""
    t = Tables(spark, tables_dir)
    return scan_op(t.issue_files, t.tracker_issues)


def project_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, project`` for every export file."""
    return file_projects(Tables(spark, tables_dir).issue_files)


def check_required_columns(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Export files lacking title, storypoint or split_mark."""
    return check_columns_op(Tables(spark, tables_dir).issue_files, strict=strict)


def filter_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose split mark contains 'test' in any case."""
    return filter_test_op(Tables(spark, tables_dir).tracker_issues).select("file_name", "line_no", "split_mark")


def coerce_issue_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and description made usable; labels unchanged."""
    return _inputs(spark, tables_dir).coerced.select("file_name", "line_no", "title", "description", "storypoint")


def resolve_id_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's id column (per file) and issue id."""
    return _inputs(spark, tables_dir).lines.select("file_name", "line_no", "id_column", "issue_id")


def projects_without_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose files hold no test line."""
    t = Tables(spark, tables_dir)
    return untested_op(t.issue_files, t.tracker_issues)


def head_per_project(spark: SparkSession, tables_dir: str, n: int | None = 100) -> DataFrame:
    """Each project's first ``n`` test lines in file order, with rank."""
    return head_op(_inputs(spark, tables_dir).lines, n).select(
        "project", F.col("line_no").alias("row_ord"), "rank"
    )


def route_project_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test line with its project's registered model; no fallback."""
    inputs = _inputs(spark, tables_dir)
    test = filter_test_op(inputs.lines)
    return route_op(test, inputs.model_registry).select(
        "file_name", "line_no", "project", "adapter_id", "base_model_id"
    )


def validate_issue_files(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Every input problem that would stop the evaluation of ``run_id``."""
    inputs = _inputs(spark, tables_dir)
    cfg = inputs.run_config(_run(inputs, run_id))
    return validate_op(
        inputs.issue_files, inputs.lines, inputs.tracker_issues, inputs.model_registry, cfg.limit_test_rows
    )


def ingest_issue_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The canonical issues table, validated and written partitioned by project."""
    inputs = _inputs(spark, tables_dir)
    if inputs.issue_files.isEmpty():
        raise ValidationError("no issue export file found")
    missing = check_columns_op(inputs.issue_files).select(
        F.concat_ws(":", F.lit("missing_column"), "file_name", "missing_column").alias("o")
    )
    shared = duplicate_projects(inputs.issue_files).select(
        F.concat_ws(":", F.lit("same_project"), "file_name", "project").alias("o")
    )
    fail_if_any(missing.unionByName(shared), "issue export files rejected", F.col("o"))
    out = os.path.join(out_dir or new_output_dir(spark, "ingest_issue_files"), "issues")
    issues = canonical_issues(inputs.lines)
    write_issues_table(issues, out)
    # The schema keeps project names that look like numbers as text.
    return spark.read.schema(issues.schema).parquet(out).select(
        "project", "row_ord", "issue_id", "title", "description", "storypoint", "split_mark"
    )


def normalize_issue_variants(spark: SparkSession, tables_dir: str, project: str = "sample") -> DataFrame:
    """The legacy story sample in the canonical issue schema."""
    return normalize_op(Tables(spark, tables_dir).story_samples, project)


def ingest_issue_variants(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copies of issues with renamed columns or merged text, written as a
    canonical issues table, each line checked against the original exports."""
    issues = canonical_variants(Tables(spark, tables_dir).issue_variants)
    checked = with_originals(issues, _inputs(spark, tables_dir).coerced).select(
        "project", F.col("line_no").alias("row_ord"), F.lit(None).cast("string").alias("issue_id"),
        "title", "description", "storypoint", "split_mark", "file_name", "originals", "same_label",
    )
    out = os.path.join(out_dir or new_output_dir(spark, "ingest_issue_variants"), "issues")
    write_issues_table(checked, out)
    return spark.read.schema(checked.schema).parquet(out).select(
        "file_name", F.col("row_ord").alias("line_no"), "project", "title", "description", "storypoint", "split_mark",
        "originals", "same_label",
    )


def link_edited_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each copied line with the original line it came from, edited or not."""
    copies = canonical_variants(Tables(spark, tables_dir).issue_variants)
    return link_copies_op(copies, _inputs(spark, tables_dir).coerced)


# --- text and encoding ------------------------------------------------------


def compose_eval_text(spark: SparkSession, tables_dir: str, use_description: bool = False) -> DataFrame:
    """Evaluation text of every line."""
    return _inputs(spark, tables_dir).coerced.select(
        "file_name", "line_no", eval_text_expr("title", "description", use_description).alias("text")
    )


def compose_request_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every distinct estimate request."""
    reqs = DM.distinct_requests(Tables(spark, tables_dir).estimate_requests)
    return reqs.select("request_id", request_text_expr("title", "description").alias("text"))


def encode_fixed_length(
    spark: SparkSession, tables_dir: str, max_len: int = 20, vocab_size: int = 50_000, use_description: bool = False
) -> DataFrame:
    """``max_len`` token ids and a mask for every line's evaluation text."""
    coerced = _inputs(spark, tables_dir).coerced
    text = eval_text_expr("title", "description", use_description)
    return encode_op(coerced, text, ["file_name", "line_no"], max_len, vocab_size)


def encode_requests(spark: SparkSession, tables_dir: str, max_len: int = 20, vocab_size: int = 50_000) -> DataFrame:
    """``max_len`` token ids and a mask for every distinct request."""
    reqs = DM.distinct_requests(Tables(spark, tables_dir).estimate_requests)
    return encode_op(reqs, request_text_expr("title", "description"), ["request_id"], max_len, vocab_size)


# --- raw scores and suggestions ---------------------------------------------


def _distinct_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        Tables(spark, tables_dir)
        .model_scores.select("run_id", "file_name", "line_no", "y_pred")
        .dropDuplicates(["run_id", "file_name", "line_no"])
    )


def clamp_nonnegative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scores floored at zero (NaN to zero, null stays null)."""
    return _distinct_scores(spark, tables_dir).withColumn("clamped", clamp_expr("y_pred"))


def round_to_half(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scores rounded to half points, ties to even."""
    return _distinct_scores(spark, tables_dir).withColumn("rounded", round_expr("y_pred"))


def suggest_estimates(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, clamp: bool = True, round_half: bool = True
) -> DataFrame:
    """Suggestions with display text for every scored line of a run."""
    rid = _run(_inputs(spark, tables_dir), run_id)
    scores = _distinct_scores(spark, tables_dir).filter(F.col("run_id") == rid).withColumnRenamed("y_pred", "raw")
    return suggest_op(scores, "raw", clamp, round_half).select(
        "run_id", "file_name", "line_no", "raw", "final", "raw_text", "final_text"
    )


def raw_score_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and project: counts, negatives, NaNs, range, unmatched scores."""
    t = Tables(spark, tables_dir)
    return P.raw_score_anomalies(t.model_scores, t.tracker_issues)


def check_scoring_adapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which adapters produced each run's scores, and whether they are the projects' own."""
    t = Tables(spark, tables_dir)
    return check_adapters_op(t.model_scores, t.score_adapters, t.model_registry)


# --- evidence and metrics of one run ----------------------------------------


def _evidence(spark: SparkSession, tables_dir: str, run_id: int | None, passes: int = 1) -> DataFrame:
    """Evidence of a run; materialised once when a metric reads it in
    several passes (the exact median)."""
    inputs = _inputs(spark, tables_dir)
    evidence = EV.evidence_for_run(inputs, _run(inputs, run_id))
    return checkpointed(evidence) if passes > 1 else evidence


def prediction_evidence(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Row evidence of a run."""
    return _evidence(spark, tables_dir, run_id)


def mae_per_project(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return M.mae_per_project(_evidence(spark, tables_dir, run_id))


def rmse_per_project(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return M.rmse_per_project(_evidence(spark, tables_dir, run_id))


def accuracy_within(spark: SparkSession, tables_dir: str, run_id: int | None = None, tol: float = 1.0) -> DataFrame:
    return M.accuracy_within(_evidence(spark, tables_dir, run_id), tol)


def mdae_per_project(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return M.mdae_per_project(_evidence(spark, tables_dir, run_id, passes=3))


def approx_mdae_per_project(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return M.approx_mdae_per_project(_evidence(spark, tables_dir, run_id))


def approx_error_quantiles(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return M.approx_error_quantiles(_evidence(spark, tables_dir, run_id))


def error_metrics_per_project(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return M.error_metrics_per_project(_evidence(spark, tables_dir, run_id, passes=3))


def overall_error_metrics(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return M.overall_error_metrics(_evidence(spark, tables_dir, run_id, passes=3))


def error_by_true_points(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return M.error_by_true_points(_evidence(spark, tables_dir, run_id))


def suggestion_error_metrics(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return suggestion_metrics_op(_evidence(spark, tables_dir, run_id))


def suggestion_calibration(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Per project and shown suggestion: issues, mean true points and MAE."""
    return calibration_op(_evidence(spark, tables_dir, run_id))


def worst_predictions_per_project(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, k: int = 10
) -> DataFrame:
    """The ``k`` rows with the largest error per project (ties by row_ord)."""
    ev = _evidence(spark, tables_dir, run_id)
    top = first_n_per_group(ev, ["project"], [F.col("abs_error").desc(), F.col("row_ord").asc()], k)
    return top.select("project", "rank", "row_ord", "issue_id", "title", "y_true", "y_pred", "abs_error")


# --- whole evaluation runs --------------------------------------------------


def evaluate_supplied_scores(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, out_dir: str | None = None,
    generated_at: str | None = None,
) -> DataFrame:
    """Evaluate one recorded run; writes predictions, metrics and summary."""
    inputs = _inputs(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "evaluate_supplied_scores")
    return EV.evaluate_run(inputs, _run(inputs, run_id), out, generated_at)


def export_recorded_results(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, out_dir: str | None = None,
    generated_at: str | None = None,
) -> DataFrame:
    """Evaluate one run and write its results folder as plain files: predictions
    per project, metrics and summary; returns the predictions read back."""
    inputs = _inputs(spark, tables_dir)
    return EV.export_recorded_results(
        inputs, _run(inputs, run_id), out_dir or new_output_dir(spark, "export_recorded_results"), generated_at
    )


def write_predictions(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write a run's evidence as one CSV per project; returns the files read back."""
    out = out_dir or new_output_dir(spark, "write_predictions")
    evidence = _evidence(spark, tables_dir, run_id)
    write_predictions_op(evidence, out)
    written = evidence.select(F.col("project").alias("for_project")).distinct()
    return (
        read_predictions(spark, out)
        .join(written, "for_project", "left_semi")
        .select("issue_id", "project", "title", "y_true", "y_pred", "abs_error")
    )


def write_project_metrics(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, out_path: str | None = None
) -> DataFrame:
    """Write a run's per-project metrics as one CSV; returns it read back."""
    out = out_path or os.path.join(new_output_dir(spark, "write_project_metrics"), "metrics")
    inputs = _inputs(spark, tables_dir)
    write_metrics_op(M.mae_per_project(EV.validated_evidence(inputs, _run(inputs, run_id))), out)
    return read_project_metrics(spark, out)


def write_run_summary(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, generated_at: str | None = None,
    out_path: str | None = None,
) -> DataFrame:
    """Write a run's one-object JSON summary; returns it read back."""
    inputs = _inputs(spark, tables_dir)
    rid = _run(inputs, run_id)
    n = checkpointed(M.mae_per_project(EV.validated_evidence(inputs, rid))).count()
    out = out_path or os.path.join(new_output_dir(spark, "write_run_summary"), "summary")
    write_summary_op(EV.run_summary(inputs, rid, n, generated_at or EV.now_text()), out)
    return read_run_summary(spark, out, EV.SUMMARY_SCHEMA)


def evaluate_all_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every recorded run evaluated in one job; outputs written per run."""
    return EV.evaluate_all_runs(_inputs(spark, tables_dir), out_dir or new_output_dir(spark, "evaluate_all_runs"))


def best_run_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, the recorded run with the lowest MAE."""
    return EV.best_run_per_project(EV.all_run_metrics(EV.all_runs_evidence(_inputs(spark, tables_dir))))


def compare_run_maes(
    spark: SparkSession, tables_dir: str, run_a: int | None = None, run_b: int | None = None
) -> DataFrame:
    """Two runs side by side per project (default: the two earliest runs)."""
    inputs = _inputs(spark, tables_dir)
    ids = sorted(inputs.run_configs())
    a = ids[0] if run_a is None else run_a
    b = (ids[1] if len(ids) > 1 else ids[0]) if run_b is None else run_b
    return EV.compare_run_maes(EV.all_run_metrics(EV.all_runs_evidence(inputs, sorted({a, b}))), a, b)


def mae_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded run's MAE per project with its 95% interval."""
    return mae_intervals(EV.all_runs_evidence(_inputs(spark, tables_dir)))


def error_by_training_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's error by how closely an issue resembles the training issues."""
    inputs = _inputs(spark, tables_dir)
    return DM.error_by_training_similarity(inputs, EV.all_runs_evidence(inputs))


# --- the default estimator --------------------------------------------------


def fit_project_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the default estimator on training lines; writes and returns the weights."""
    out = os.path.join(out_dir or new_output_dir(spark, "fit_project_models"), "weights")
    return DM.fit_and_write_weights(_inputs(spark, tables_dir), ModelConfig(), out)


def score_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line scored with its own project's default model."""
    inputs = _inputs(spark, tables_dir)
    weights = DM.fit_and_write_weights(
        inputs, ModelConfig(), os.path.join(new_output_dir(spark, "score_default_model"), "weights")
    )
    return DM.score_default_model(inputs, weights, ModelConfig())


def evaluate_default_model(
    spark: SparkSession, tables_dir: str, n: int | None = 100, out_dir: str | None = None
) -> DataFrame:
    """Fit, then MAE per project on each project's first ``n`` test lines."""
    out = out_dir or new_output_dir(spark, "evaluate_default_model")
    return DM.evaluate_default_model(_inputs(spark, tables_dir), out, n)


def evaluate_mean_label_baseline(spark: SparkSession, tables_dir: str, n: int | None = 100) -> DataFrame:
    """MAE per project of predicting the project's mean training label."""
    return DM.evaluate_mean_label_baseline(_inputs(spark, tables_dir), n)


def tune_shrinkage_on_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation MAE per shrinkage value of a fixed grid; the best is chosen."""
    return DM.tune_shrinkage_on_validation(_inputs(spark, tables_dir))


def estimate_backlog_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Suggestions for every distinct request with its project's model."""
    out = out_dir or new_output_dir(spark, "estimate_backlog_requests")
    return DM.estimate_backlog_requests(_inputs(spark, tables_dir), out)


def score_requests(spark: SparkSession, tables_dir: str, project: str = "harborview") -> DataFrame:
    """Every distinct request scored with one fixed project's model."""
    inputs = _inputs(spark, tables_dir)
    weights = DM.fit_and_write_weights(
        inputs, ModelConfig(), os.path.join(new_output_dir(spark, "score_requests"), "weights")
    )
    return DM.score_requests(inputs, weights, project)


def estimate_story_samples(spark: SparkSession, tables_dir: str, project: str = "harborview") -> DataFrame:
    """Suggestions for every story of the legacy sample with one project's model."""
    inputs = _inputs(spark, tables_dir)
    path = os.path.join(new_output_dir(spark, "estimate_story_samples"), "weights")
    return DM.estimate_story_samples(inputs.story_samples, DM.fit_and_write_weights(inputs, ModelConfig(), path), project)


def evaluate_default_model_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default estimator with each recorded run's settings, next to the
    error of that run's own scores."""
    return DM.evaluate_default_model_by_run(_inputs(spark, tables_dir), new_output_dir(spark, "evaluate_default_model_by_run"))


def cross_project_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each project's model estimates every project's test lines."""
    return DM.cross_project_errors(_inputs(spark, tables_dir), new_output_dir(spark, "cross_project_errors"))


def evaluate_joint_model(spark: SparkSession, tables_dir: str, penalty: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Validation error of shared and per-project weights fitted together, next to
    the default fit's."""
    return DM.evaluate_joint_model(_inputs(spark, tables_dir), out_dir or new_output_dir(spark, "evaluate_joint_model"), penalty)


def estimate_backlog_ranges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A range of story points for every distinct request, by past errors."""
    return DM.estimate_backlog_ranges(_inputs(spark, tables_dir), out_dir or new_output_dir(spark, "estimate_backlog_ranges"))


def similar_past_issues(spark: SparkSession, tables_dir: str, k: int = 5, min_similarity: float = 0.3) -> DataFrame:
    """For each distinct request, the labelled issues of its project with the
    most similar titles."""
    inputs = _inputs(spark, tables_dir)
    requests = DM.distinct_requests(inputs.estimate_requests).withColumn("project", F.lower(F.trim("project")))
    return similar_op(requests, inputs.coerced.filter(is_usable_label("storypoint")), k, min_similarity)


# --- a model the user supplies ----------------------------------------------


def _weight_model(spark: SparkSession, inputs: Inputs, job: str) -> WeightTableModel:
    cfg = ModelConfig()
    path = os.path.join(new_output_dir(spark, job), "weights")
    DM.fit_and_write_weights(inputs, cfg, path)
    return WeightTableModel(path, adapters_of(inputs.model_registry), cfg.vocab_size)


def score_supplied_model(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Every evaluated line of a run's setup scored in micro-batches by a
    user model (here: the default estimator's written weights served as one
    adapter per project over a shared base)."""
    inputs = _inputs(spark, tables_dir)
    cfg = inputs.run_config(_run(inputs, run_id))
    evaluated = EV.evaluated_lines(inputs, cfg.limit_test_rows, with_description=cfg.use_description)
    routed = route_op(evaluated, inputs.model_registry)
    text = eval_text_expr("title", "description", cfg.use_description)
    encoded = encode_op(routed, text, ["file_name", "line_no", "project", "base_model_id", "adapter_id"], cfg.max_len)
    model = _weight_model(spark, inputs, "score_supplied_model")
    return score_batches(encoded, model.supplied, ["file_name", "line_no", "project"], cfg.batch_size)


def evaluate_supplied_model(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Evaluate a user model end to end with a recorded run's settings
    (here: the default estimator's written weights served as one adapter per
    project); writes predictions, metrics and summary."""
    inputs = _inputs(spark, tables_dir)
    cfg = inputs.run_config(_run(inputs, run_id))
    model = _weight_model(spark, inputs, "evaluate_supplied_model")
    out = out_dir or new_output_dir(spark, "evaluate_supplied_model")
    return EV.evaluate_model(inputs, model.supplied, cfg, out)


def score_requests_supplied_model(
    spark: SparkSession, tables_dir: str, project: str = "harborview", batch_size: int = 16, max_len: int = 20
) -> DataFrame:
    """Every distinct request scored by a user model for one project, then
    clamped and rounded for display."""
    inputs = _inputs(spark, tables_dir)
    reqs = DM.distinct_requests(inputs.estimate_requests)
    encoded = encode_op(
        with_model(reqs, inputs.model_registry, project),
        request_text_expr("title", "description"),
        ["request_id", "base_model_id", "adapter_id"],
        max_len,
    )
    model = _weight_model(spark, inputs, "score_requests_supplied_model")
    raw = score_batches(encoded, model.supplied, ["request_id"], batch_size).withColumnRenamed("y_pred", "raw")
    return suggest_op(raw, "raw").select(
        "request_id", F.lit(project).alias("project"), "raw", F.col("final").alias("estimate"), "raw_text",
        F.col("final_text").alias("estimate_text"),
    )


# --- profiles of the inputs -------------------------------------------------


def score_shift_between_runs(
    spark: SparkSession, tables_dir: str, run_a: int | None = None, run_b: int | None = None
) -> DataFrame:
    """How two runs' raw scores differ per project on the lines both scored
    (default: the two earliest runs)."""
    inputs = _inputs(spark, tables_dir)
    ids = sorted(inputs.run_configs())
    a = ids[0] if run_a is None else run_a
    b = (ids[1] if len(ids) > 1 else ids[0]) if run_b is None else run_b
    return P.score_shift_between_runs(inputs.model_scores, a, b)


def split_counts_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.split_counts_per_project(_inputs(spark, tables_dir).lines)


def story_point_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.story_point_distribution(_inputs(spark, tables_dir).lines)


def repeated_issue_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.repeated_issue_keys(_inputs(spark, tables_dir).lines)


def approx_distinct_issue_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_distinct_issue_ids(_inputs(spark, tables_dir).lines)
