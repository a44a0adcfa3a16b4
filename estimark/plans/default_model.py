"""Jobs around the default estimator: fitting, evaluating, tuning and
estimating unlabelled requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.config import EvalConfig, ModelConfig
from estimark.functions.numeric import clamp_nonnegative, format_fixed, round_to_half
from estimark.functions.text import (
    compose_eval_text,
    compose_request_text,
    empty_if_missing,
    is_usable_label,
    is_validation_mark,
    token_ids,
)
from estimark.operators.encode import encode_fixed_length
from estimark.operators.evidence import prediction_evidence
from estimark.operators.guards import ValidationError, fail_if_any
from estimark.operators.joins import small_side_join
from estimark.operators.joint_model import fit_joint_weights
from estimark.operators.metrics import mae_per_project, values_at_ranks
from estimark.operators.model import (
    fit_project_models,
    score_ids,
    token_statistics,
    training_lines,
    weights_from_statistics,
    with_token_ids,
)
from estimark.operators.prepare import filter_test_split
from estimark.operators.scoring import WeightTableModel, cross_model_errors
from estimark.operators.similar import similar_past_issues
from estimark.plans.evaluate import (
    all_run_metrics,
    evaluated_lines,
    evidence_with_run,
    now_text,
    scored_lines_all_runs,
    summary_of_config,
)
from estimark.plans.inputs import Inputs
from estimark.operators.validation import raise_on_report, validate_issue_files
from estimark.session import checkpointed
from estimark.sinks.writers import (
    read_project_metrics,
    write_parquet,
    write_predictions,
    write_project_metrics,
    write_run_summary,
)

LINE_KEYS = ["file_name", "line_no"]


def fit_and_write_weights(inputs: Inputs, cfg: ModelConfig, path: str) -> DataFrame:
    """Fit the weights, write them as Parquet and return them read back, so
    scoring starts from the written table rather than the fit's lineage."""
    write_parquet(fit_project_models(inputs.coerced, cfg), path)
    return inputs.spark.read.parquet(path)


def score_default_model(inputs: Inputs, weights: DataFrame, cfg: ModelConfig, lines: DataFrame | None = None) -> DataFrame:
    """``file_name, line_no, project, y_pred`` for every line (or ``lines``)."""
    rows = with_token_ids(lines if lines is not None else inputs.coerced, cfg).select(*LINE_KEYS, "project", "ids")
    return score_ids(rows, weights, LINE_KEYS, cfg.vocab_size)


def default_model_evidence(inputs: Inputs, weights: DataFrame, cfg: ModelConfig, limit: int | None) -> DataFrame:
    """Evidence of the default model on each project's first ``limit`` test lines."""
    evaluated = checkpointed(evaluated_lines(inputs, limit, with_description=cfg.use_description))
    preds = score_default_model(inputs, weights, cfg, evaluated).select(*LINE_KEYS, "y_pred")
    scored = evaluated.join(preds, LINE_KEYS, "left")
    where = F.concat(F.lit("project "), F.col("project"), F.lit(" has no training line"))
    scored = scored.withColumn(
        "y_pred", F.when(F.col("y_pred").isNull(), F.raise_error(where)).otherwise(F.col("y_pred"))
    )
    return prediction_evidence(scored)


def evaluate_default_model(
    inputs: Inputs,
    out_dir: str,
    limit: int | None = 100,
    cfg: ModelConfig = ModelConfig(),
    generated_at: str | None = None,
) -> DataFrame:
    """Fit on training lines, then evaluate on each project's first ``limit``
    test lines. Writes weights, predictions, metrics and a summary; returns
    ``project, test_size, mae``."""
    report = validate_issue_files(
        inputs.issue_files, inputs.lines, inputs.tracker_issues, inputs.model_registry, limit
    )
    raise_on_report(report, "default model evaluation failed validation")
    weights = fit_and_write_weights(inputs, cfg, os.path.join(out_dir, "weights"))
    evaluated = evaluated_lines(inputs, limit).select("project").distinct()
    trained = weights.filter(F.col("component") == "bias").select("project")
    fail_if_any(evaluated.join(trained, "project", "left_anti"), "projects without training lines", F.col("project"))
    evidence = checkpointed(default_model_evidence(inputs, weights, cfg, limit))
    write_predictions(evidence, os.path.join(out_dir, "predictions"))
    metrics_path = os.path.join(out_dir, "metrics")
    write_project_metrics(mae_per_project(evidence), metrics_path)
    metrics = read_project_metrics(inputs.spark, metrics_path)
    run_cfg = EvalConfig(max_len=cfg.max_len, use_description=cfg.use_description, limit_test_rows=limit)
    summary = summary_of_config(inputs.spark, run_cfg, metrics.count(), generated_at or now_text())
    write_run_summary(summary, os.path.join(out_dir, "summary"))
    return metrics.orderBy("project")


def evaluate_mean_label_baseline(inputs: Inputs, limit: int | None = 100) -> DataFrame:
    """Predict each test line as its project's mean training label; MAE per
    project on the first ``limit`` test lines."""
    means = (
        training_lines(inputs.coerced)
        .groupBy("project")
        .agg(F.avg("storypoint").alias("y_pred"))
    )
    evaluated = evaluated_lines(inputs, limit)
    scored = small_side_join(evaluated, means, "project", how="left")
    where = F.concat(F.lit("project "), F.col("project"), F.lit(" has no training line"))
    scored = scored.withColumn(
        "y_pred", F.when(F.col("y_pred").isNull(), F.raise_error(where)).otherwise(F.col("y_pred"))
    )
    return mae_per_project(prediction_evidence(scored))


SHRINKAGE_GRID = (0.1, 1.0, 10.0, 100.0)


def tune_shrinkage_on_validation(
    inputs: Inputs, grid: tuple[float, ...] = SHRINKAGE_GRID, cfg: ModelConfig = ModelConfig()
) -> DataFrame:
    """Validation MAE of the default model for each shrinkage value.

    The training statistics do not depend on the shrinkage, so they are
    computed once; the small weight tables of every grid value are derived
    from them and all grid values score the validation lines in one plan.
    Test lines are never read.
    """
    stats = checkpointed(token_statistics(inputs.coerced, cfg))
    weights = None
    for lam in grid:
        w = weights_from_statistics(stats, lam).withColumn("lambda", F.lit(float(lam)))
        weights = w if weights is None else weights.unionByName(w)
    weights = checkpointed(weights)
    valid = inputs.coerced.filter(is_validation_mark("split_mark") & is_usable_label("storypoint"))
    rows = with_token_ids(valid, cfg).select(*LINE_KEYS, "project", "storypoint", "ids")
    rows = rows.withColumn("lambda", F.explode(F.array(*[F.lit(float(lam)) for lam in grid])))
    preds = score_ids(rows.select(*LINE_KEYS, "lambda", "project", "ids"), weights, LINE_KEYS, cfg.vocab_size, ["lambda"])
    results = (
        rows.join(preds.select(*LINE_KEYS, "lambda", "y_pred"), [*LINE_KEYS, "lambda"])
        .filter(F.col("y_pred").isNotNull())
        .groupBy("lambda")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("storypoint") - F.col("y_pred"))).alias("mae"))
    )
    # One row per grid value, read twice below: materialise it once.
    results = checkpointed(results)
    best = results.agg(F.min_by("lambda", F.struct("mae", "lambda")).alias("_best"))
    return (
        results.join(F.broadcast(best), F.col("lambda") == F.col("_best"), "left")
        .select("lambda", "n", "mae", F.col("_best").isNotNull().alias("chosen"))
        .orderBy("lambda")
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; redeliveries are identical rows."""
    return requests.dropDuplicates(["request_id"])


def request_rows(requests: DataFrame, cfg: ModelConfig, project: F.Column) -> DataFrame:
    """``request_id, project, ids`` with the request text's token ids."""
    text = compose_request_text("title", "description")
    return requests.select("request_id", project.alias("project"), token_ids(text, cfg.vocab_size, cfg.max_len).alias("ids"))


def suggestions(raw: DataFrame) -> DataFrame:
    """``estimate``, ``raw_text`` and ``estimate_text`` for a ``raw`` column."""
    return raw.select(
        "request_id",
        "project",
        "raw",
        round_to_half(clamp_nonnegative("raw")).alias("estimate"),
    ).select("request_id", "project", "raw", "estimate", format_fixed("raw", 3).alias("raw_text"), format_fixed("estimate", 1).alias("estimate_text"))


def estimate_requests(requests: DataFrame, weights: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Suggestions for each distinct request with its own project's model.

    The project is the sent value trimmed and lowercased; a request without
    a project, or whose project has no fitted model, gets nulls.
    """
    trained = weights.filter(F.col("component") == "bias").select(F.col("project").alias("_p"))
    sent = F.lower(F.trim(F.col("project")))
    reqs = distinct_requests(requests).withColumn("project", sent)
    known = small_side_join(reqs, trained, reqs["project"] == F.col("_p"), how="left").withColumn(
        "project", F.when(F.col("_p").isNotNull(), F.col("project"))
    ).drop("_p")
    rows = request_rows(known, cfg, F.col("project"))
    scored = score_ids(rows, weights, ["request_id"], cfg.vocab_size).withColumnRenamed("y_pred", "raw")
    return suggestions(scored)


def estimate_backlog_requests(inputs: Inputs, out_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Fit once, suggest story points for every distinct request, write the
    suggestions table and return it read back."""
    weights = fit_and_write_weights(inputs, cfg, os.path.join(out_dir, "weights"))
    out = os.path.join(out_dir, "suggestions")
    write_parquet(estimate_requests(inputs.estimate_requests, weights, cfg), out)
    return inputs.spark.read.parquet(out)


def weights_of_project(weights: DataFrame, project: str) -> DataFrame:
    """The shared weights and those of one project; fails if it has none."""
    if weights.filter((F.col("component") == "bias") & (F.col("project") == project)).isEmpty():
        raise ValidationError(f"project {project} has no training line")
    return weights.filter(F.col("project").isNull() | (F.col("project") == project))


def score_requests(inputs: Inputs, weights: DataFrame, project: str = "harborview", cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """``request_id, raw``: every distinct request scored with ``project``'s
    model, whatever project the request names."""
    rows = request_rows(distinct_requests(inputs.estimate_requests), cfg, F.lit(project))
    return score_ids(rows, weights_of_project(weights, project), ["request_id"], cfg.vocab_size).select("request_id", F.col("y_pred").alias("raw"))


def estimate_story_samples(
    samples: DataFrame, weights: DataFrame, project: str = "harborview", cfg: ModelConfig = ModelConfig()
) -> DataFrame:
    """``title, user_story, point, raw, estimate`` for every row of a legacy
    story sample, with ``project``'s model.

    Rows with the same token ids are scored once, and ``point`` is never read.
    """
    text = compose_request_text(empty_if_missing("title"), "user_story")
    rows = samples.select("title", "user_story", "point", token_ids(text, cfg.vocab_size, cfg.max_len).alias("ids"))
    texts = rows.select("ids").distinct().withColumn("project", F.lit(project))
    scores = score_ids(texts, weights_of_project(weights, project), ["ids"], cfg.vocab_size)
    return rows.join(scores, "ids").select(
        "title", "user_story", "point", F.col("y_pred").alias("raw"), round_to_half(clamp_nonnegative("y_pred")).alias("estimate")
    )


def evaluate_default_model_by_run(inputs: Inputs, out_dir: str) -> DataFrame:
    """``run_id, project, test_size, default_mae, supplied_mae``: the default
    estimator with each recorded run's settings, next to the run's own scores
    on the same lines.

    Runs with equal text settings share one fit and one scoring of their lines.
    Fails where a run's evaluation would, or when an evaluated project has no
    training line.
    """
    scored = scored_lines_all_runs(inputs)
    settings: dict[tuple[int, bool], list[int]] = {}
    for run_id, run in inputs.run_configs().items():
        settings.setdefault((run.max_len, run.use_description), []).append(run_id)
    supplied, default = evidence_with_run(scored), None
    for n, ((max_len, use_description), run_ids) in enumerate(settings.items()):
        cfg = ModelConfig(max_len=max_len, use_description=use_description)
        weights = fit_and_write_weights(inputs, cfg, os.path.join(out_dir, f"weights-{n}"))
        lines = scored.filter(F.col("run_id").isin(run_ids)).drop("y_pred")
        trained = weights.filter(F.col("component") == "bias").select("project")
        fail_if_any(
            lines.select("run_id", "project").distinct().join(trained, "project", "left_anti"),
            "projects without training lines",
            F.concat(F.lit("run "), F.col("run_id").cast("string"), F.lit(" "), F.col("project")),
        )
        texts = inputs.coerced.join(lines.select(*LINE_KEYS).distinct(), LINE_KEYS, "left_semi")
        preds = score_default_model(inputs, weights, cfg, texts).select(*LINE_KEYS, "y_pred")
        part = evidence_with_run(lines.join(preds, LINE_KEYS, "left"))
        default = part if default is None else default.unionByName(part)
    ours = all_run_metrics(default).withColumnRenamed("mae", "default_mae")
    theirs = all_run_metrics(supplied).select("run_id", "project", F.col("mae").alias("supplied_mae"))
    return ours.join(theirs, ["run_id", "project"]).select("run_id", "project", "test_size", "default_mae", "supplied_mae")


def cross_project_errors(inputs: Inputs, out_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """``model_project, project, test_size, mae``: every test line predicted
    with the model of every project that has training lines."""
    path = os.path.join(out_dir, "weights")
    weights = fit_and_write_weights(inputs, cfg, path)
    projects = [r["project"] for r in weights.filter(F.col("component") == "bias").select("project").collect()]
    model = WeightTableModel(path, {p: p for p in projects}, cfg.vocab_size)
    return cross_model_errors(encoded_test_lines(inputs, cfg), model.supplied, "default", {p: p for p in projects})


def encoded_test_lines(inputs: Inputs, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """``project, storypoint, input_ids, attention_mask`` of all test lines;
    fails, naming the lines, when a label is null or NaN."""
    test = filter_test_split(inputs.coerced)
    fail_if_any(
        test.filter(~is_usable_label("storypoint")),
        "test lines without a label",
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")),
    )
    text = compose_eval_text("title", "description", cfg.use_description)
    return encode_fixed_length(test, text, ["project", "storypoint"], cfg.max_len, cfg.vocab_size)


def validation_lines(coerced: DataFrame) -> DataFrame:
    """Lines marked as validation with a usable label."""
    return coerced.filter(is_validation_mark("split_mark") & is_usable_label("storypoint"))


def evaluate_joint_model(inputs: Inputs, out_dir: str, penalty: float = 1.0, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """``project, n, joint_mae, default_mae``: the validation error of weights
    fitted together next to that of the default fit, for each project with
    training and validation lines. Both weight tables are written."""
    default = fit_and_write_weights(inputs, cfg, os.path.join(out_dir, "weights-default"))
    path = os.path.join(out_dir, "weights-joint")
    write_parquet(fit_joint_weights(inputs.coerced, default.filter(F.col("component") == "bias"), penalty, cfg), path)
    fits = {"joint": inputs.spark.read.parquet(path), "default": default}
    weights = None
    for name, table in fits.items():
        named = table.withColumn("fit", F.lit(name))
        weights = named if weights is None else weights.unionByName(named)
    rows = with_token_ids(validation_lines(inputs.coerced), cfg).select(*LINE_KEYS, "project", "storypoint", "ids")
    rows = rows.withColumn("fit", F.explode(F.array(*map(F.lit, fits))))
    preds = score_ids(rows.select(*LINE_KEYS, "fit", "project", "ids"), weights, LINE_KEYS, cfg.vocab_size, ["fit"])
    scored = rows.join(preds.select(*LINE_KEYS, "fit", "y_pred"), [*LINE_KEYS, "fit"]).filter(F.col("y_pred").isNotNull())
    error = F.abs(F.col("storypoint") - F.col("y_pred"))
    return scored.groupBy("project").agg(
        F.count_if(F.col("fit") == "joint").alias("n"), *[F.avg(F.when(F.col("fit") == f, error)).alias(f"{f}_mae") for f in fits]
    )


def past_error_bounds(inputs: Inputs, weights: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """``project, below, above``: of the default model's errors on the project's
    validation lines (true less predicted), the least that a tenth of them don't
    exceed and the least that nine tenths don't exceed."""
    lines = validation_lines(inputs.coerced)
    preds = score_default_model(inputs, weights, cfg, lines).filter(F.col("y_pred").isNotNull())
    errors = lines.select(*LINE_KEYS, "storypoint").join(preds, LINE_KEYS).select("project", (F.col("storypoint") - F.col("y_pred")).alias("error"))
    found = values_at_ranks(errors, ["project"], "error", lambda n: F.array(F.ceil(n / 10), F.ceil(n * 9 / 10)))
    return found.groupBy("project").agg(F.min("_v").alias("below"), F.max("_v").alias("above"))


def with_range(scored: DataFrame, bounds: DataFrame, raw: str) -> DataFrame:
    """Adds ``low`` and ``high``: ``raw`` plus its project's past errors, 0 at least."""
    ends = {n: F.when(F.col(raw) + F.col(e) < 0, 0.0).otherwise(F.col(raw) + F.col(e)) for n, e in (("low", "below"), ("high", "above"))}
    return small_side_join(scored, bounds, "project", how="left").withColumns(ends).drop("below", "above")


def estimate_backlog_ranges(inputs: Inputs, out_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """``request_id, project, raw, low, high``: each distinct request's estimate
    with the range that held four in five of its project's past true values.

    Writes the weights, the ranges and ``coverage``: per project the number of
    test lines and the share whose true value lies within its range."""
    weights = fit_and_write_weights(inputs, cfg, os.path.join(out_dir, "weights"))
    bounds = checkpointed(past_error_bounds(inputs, weights, cfg))
    ranges = os.path.join(out_dir, "ranges")
    raw = estimate_requests(inputs.estimate_requests, weights, cfg).select("request_id", "project", "raw")
    write_parquet(with_range(raw, bounds, "raw"), ranges)
    test = filter_test_split(inputs.coerced).filter(is_usable_label("storypoint"))
    preds = score_default_model(inputs, weights, cfg, test)
    tested = with_range(test.select(*LINE_KEYS, "storypoint").join(preds, LINE_KEYS), bounds, "y_pred")
    held = F.avg(F.col("storypoint").between(F.col("low"), F.col("high")).cast("double"))
    write_parquet(tested.groupBy("project").agg(F.count(F.lit(1)).alias("n"), held.alias("within")), os.path.join(out_dir, "coverage"))
    return inputs.spark.read.parquet(ranges).select("request_id", "project", "raw", "low", "high")


def error_by_training_similarity(inputs: Inputs, evidence: DataFrame) -> DataFrame:
    """``run_id, project, nearest, n, mae``: errors by how much an evaluated
    line's title resembles the most similar training title of its project.

    ``nearest`` is the share of common words in whole tenths, and 0 below 0.3."""
    lines = evidence.select(F.struct("project", "row_ord").alias("request_id"), "project", "title").distinct()
    found = similar_past_issues(lines, training_lines(inputs.coerced), k=1, min_similarity=0.3)
    # The tiny amount makes up for rounding; no fraction of words is that close.
    tenths = found.select(F.col("request_id.*"), F.floor(F.col("similarity") * 10 + 1e-9).cast("int").alias("nearest"))
    rows = evidence.join(tenths, ["project", "row_ord"], "left").withColumn("nearest", F.coalesce("nearest", F.lit(0)))
    return rows.groupBy("run_id", "project", "nearest").agg(F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"))
