"""Evaluating recorded runs of an external model.

A run is a configuration (``runs`` row) plus the raw scores its model gave
(``model_scores``). Evaluating it means: validate all inputs, take each
project's first N test lines in file order, route each project to its
registered model, attach the run's raw scores, and report row evidence,
per-project MAE and a run summary.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estimark.config import DEFAULT_SCALE, PREDICTION_COLUMNS, EvalConfig
from estimark.operators.evidence import (
    attach_scores,
    prediction_evidence,
    raise_on_missing_scores,
    route_project_model,
    run_scores,
)
from estimark.operators.guards import ValidationError, fail_if_any
from estimark.operators.metrics import mae_per_project
from estimark.operators.prepare import file_id_columns, filter_test_split, head_per_project
from estimark.operators.ranking import PARTIAL_LIMIT_MAX_N, first_n_per_group, rank_within_groups
from estimark.operators.validation import raise_on_report, validate_issue_files
from estimark.plans.inputs import Inputs
from estimark.session import checkpointed
from estimark.sinks.writers import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    PROJECT_PARTITION,
    read_predictions,
    read_project_metrics,
    write_predictions,
    write_project_metrics,
    write_recorded_results,
    write_run_summary,
)
from estimark.sources.prediction_files import read_recorded_lines

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("max_len", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("use_description", T.BooleanType()),
        T.StructField("limit_test_rows", T.IntegerType()),
        T.StructField("projects_evaluated", T.LongType()),
        T.StructField("generated_at", T.StringType()),
        T.StructField("base_model_id", T.StringType()),
    ]
)


def now_text() -> str:
    return _dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")


def evaluated_bound(inputs: Inputs, limit: int | None) -> int | None:
    """Upper bound on evaluated lines: the limit times the number of files."""
    return None if limit is None else limit * inputs.file_count()


# Columns of an evaluated line that evidence needs; the description (the
# widest column) is only carried when the model reads it.
EVALUATED_COLUMNS = ("file_name", "line_no", "project", "issue_id", "title", "storypoint", "split_mark")


def evaluated_lines(inputs: Inputs, limit: int | None, with_description: bool = False) -> DataFrame:
    """Each project's first ``limit`` test lines (coerced), with their rank."""
    cols = [*EVALUATED_COLUMNS, "description"] if with_description else list(EVALUATED_COLUMNS)
    return head_per_project(inputs.coerced.select(*cols), limit)


def _small_evaluated(inputs: Inputs, evaluated: DataFrame, limit: int | None) -> DataFrame:
    """Materialise bounded evaluated lines once, since both the score filter
    and the outer side of the score join read them."""
    bound = evaluated_bound(inputs, limit)
    return checkpointed(evaluated) if bound is not None and bound <= DEFAULT_SCALE.broadcast_max_rows else evaluated


def scored_lines(inputs: Inputs, run_id: int, cfg: EvalConfig, check_routes: bool = False) -> DataFrame:
    """Evaluated lines of a run, routed to their model, with the run's score."""
    evaluated = _small_evaluated(inputs, evaluated_lines(inputs, cfg.limit_test_rows), cfg.limit_test_rows)
    routed = route_project_model(
        evaluated, inputs.model_registry, check=check_routes, registry_rows=inputs.registry_count()
    )
    return attach_scores(routed, run_scores(inputs.model_scores, run_id), evaluated_bound(inputs, cfg.limit_test_rows))


def evidence_for_run(inputs: Inputs, run_id: int) -> DataFrame:
    """Row evidence of one run (no validation beyond the row-level checks)."""
    cfg = inputs.run_config(run_id)
    evaluated = _small_evaluated(inputs, evaluated_lines(inputs, cfg.limit_test_rows), cfg.limit_test_rows)
    scored = attach_scores(
        evaluated, run_scores(inputs.model_scores, run_id), evaluated_bound(inputs, cfg.limit_test_rows)
    )
    return prediction_evidence(scored)


def validate_run(inputs: Inputs, run_id: int, cfg: EvalConfig) -> None:
    """Fail, naming every offence, before anything of the run is written."""
    report = validate_issue_files(
        inputs.issue_files, inputs.lines, inputs.tracker_issues, inputs.model_registry, cfg.limit_test_rows
    )
    raise_on_report(report, f"run {run_id} failed validation")


def run_summary(inputs: Inputs, run_id: int, projects_evaluated: int, generated_at: str) -> DataFrame:
    """The one-row summary of a run."""
    return inputs.runs.filter(F.col("run_id") == F.lit(run_id)).select(
        F.col("max_len").cast("int"),
        F.col("batch_size").cast("int"),
        F.col("use_description").cast("boolean"),
        F.col("limit_test_rows").cast("int"),
        F.lit(projects_evaluated).cast("long").alias("projects_evaluated"),
        F.lit(generated_at).alias("generated_at"),
        "base_model_id",
    )


def validated_evidence(inputs: Inputs, run_id: int) -> DataFrame:
    """Row evidence of a run whose inputs and scores pass every check."""
    cfg = inputs.run_config(run_id)
    validate_run(inputs, run_id, cfg)
    scored = checkpointed(scored_lines(inputs, run_id, cfg))
    raise_on_missing_scores(scored, run_id)
    return prediction_evidence(scored)


def project_id_columns(inputs: Inputs) -> DataFrame:
    """``project, id_column``: the source name of each project's issue id."""
    return file_id_columns(inputs.issue_files).select("project", "id_column").distinct()


def export_recorded_results(inputs: Inputs, run_id: int, out_dir: str, generated_at: str | None = None) -> DataFrame:
    """Evaluate a run like ``evaluate_run`` and write its results as plain files
    straight into ``out_dir``, the layout of a recorded results folder. Returns
    the lines of this run's predictions files, read back."""
    evidence = checkpointed(validated_evidence(inputs, run_id))
    metrics = checkpointed(mae_per_project(evidence))
    summary = run_summary(inputs, run_id, metrics.count(), generated_at or now_text())
    write_recorded_results(evidence, project_id_columns(inputs), metrics, summary, out_dir)
    written = metrics.select(F.concat(F.lit("predictions_"), F.col("project"), F.lit(".csv")).alias("file_name"))
    return read_recorded_lines(inputs.spark, out_dir).join(written, "file_name", "left_semi")


def evaluate_run(
    inputs: Inputs, run_id: int, out_dir: str, generated_at: str | None = None
) -> DataFrame:
    """Evaluate one recorded run end to end and write its outputs.

    Writes ``out_dir/predictions`` (one CSV per project), ``out_dir/metrics``
    (one CSV) and ``out_dir/summary`` (one JSON object); returns the metrics
    ``project, test_size, mae`` as written, sorted by project.
    """
    evidence = validated_evidence(inputs, run_id)
    write_predictions(evidence, os.path.join(out_dir, "predictions"))
    return write_run_reports(inputs, run_id, evidence, out_dir, generated_at)


def write_run_reports(
    inputs: Inputs, run_id: int, evidence: DataFrame, out_dir: str, generated_at: str | None
) -> DataFrame:
    """Write metrics and summary of a run; returns the metrics read back."""
    metrics_path = os.path.join(out_dir, "metrics")
    write_project_metrics(mae_per_project(evidence), metrics_path)
    metrics = read_project_metrics(inputs.spark, metrics_path)
    summary = run_summary(inputs, run_id, metrics.count(), generated_at or now_text())
    write_run_summary(summary, os.path.join(out_dir, "summary"))
    return metrics.orderBy("project")


def summary_of_config(spark, cfg: EvalConfig, projects_evaluated: int, generated_at: str) -> DataFrame:
    """The one-row summary of an evaluation with settings ``cfg``."""
    return spark.range(1).select(
        F.lit(cfg.max_len).cast("int").alias("max_len"),
        F.lit(cfg.batch_size).cast("int").alias("batch_size"),
        F.lit(cfg.use_description).cast("boolean").alias("use_description"),
        F.lit(cfg.limit_test_rows).cast("int").alias("limit_test_rows"),
        F.lit(projects_evaluated).cast("long").alias("projects_evaluated"),
        F.lit(generated_at).alias("generated_at"),
        F.lit(cfg.base_model_id).alias("base_model_id"),
    )


def evaluate_model(
    inputs: Inputs, make_predict_fn, cfg: EvalConfig, out_dir: str, generated_at: str | None = None
) -> DataFrame:
    """Evaluate a model the user supplies, end to end.

    Validates the inputs, takes each project's first ``cfg.limit_test_rows``
    test lines, routes each project to its registered adapter, encodes the
    text to ``cfg.max_len`` token ids and scores it in ``cfg.batch_size``
    micro-batches with ``make_predict_fn(base_model_id, adapter_id)``, then
    writes predictions, metrics and a summary like ``evaluate_run``.
    Returns ``project, test_size, mae``.
    """
    from estimark.functions.text import compose_eval_text
    from estimark.operators.encode import encode_fixed_length
    from estimark.operators.scoring import score_batches

    report = validate_issue_files(
        inputs.issue_files, inputs.lines, inputs.tracker_issues, inputs.model_registry, cfg.limit_test_rows
    )
    raise_on_report(report, "model evaluation failed validation")
    evaluated = _small_evaluated(
        inputs, evaluated_lines(inputs, cfg.limit_test_rows, with_description=cfg.use_description), cfg.limit_test_rows
    )
    routed = route_project_model(evaluated, inputs.model_registry, registry_rows=inputs.registry_count())
    text = compose_eval_text("title", "description", cfg.use_description)
    encoded = encode_fixed_length(
        routed, text, ["file_name", "line_no", "base_model_id", "adapter_id"], cfg.max_len
    )
    scores = score_batches(encoded, make_predict_fn, ["file_name", "line_no"], cfg.batch_size)
    scored = checkpointed(evaluated.join(scores, ["file_name", "line_no"], "left"))
    raise_on_missing_scores(scored)
    evidence = prediction_evidence(scored)
    write_predictions(evidence, os.path.join(out_dir, "predictions"))
    metrics_path = os.path.join(out_dir, "metrics")
    write_project_metrics(mae_per_project(evidence), metrics_path)
    metrics = read_project_metrics(inputs.spark, metrics_path)
    summary = summary_of_config(inputs.spark, cfg, metrics.count(), generated_at or now_text())
    write_run_summary(summary, os.path.join(out_dir, "summary"))
    return metrics.orderBy("project")


# --- resuming a stopped run -------------------------------------------------


def _row_digest() -> F.Column:
    return F.xxhash64(
        F.coalesce(F.col("issue_id"), F.lit("\u0000null")),
        "project",
        "title",
        "y_true",
        "y_pred",
        "abs_error",
    ).cast("decimal(38,0)")


def finished_projects(inputs: Inputs, evidence: DataFrame, predictions_dir: str) -> DataFrame:
    """Projects whose predictions file already holds exactly their evidence.

    A file is finished when it parses, is its project's only file, and has
    the same row count and the same order-independent digest of its rows as
    the evidence; anything else (partial, missing, stale) is recomputed.
    """
    expected = evidence.groupBy("project").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_row_digest()).alias("_d")
    )
    spark = inputs.spark
    try:
        written = read_predictions(spark, predictions_dir, permissive=True)
        found = (
            written.groupBy("for_project")
            .agg(
                F.count(F.lit(1)).alias("_n"),
                F.sum(_row_digest()).alias("_d"),
                F.countDistinct("_file").alias("_files"),
                F.min(F.regexp_extract("_file", "^(.*)/", 1)).alias("_folder"),
                F.sum(F.col("_corrupt").isNotNull().cast("long")).alias("_bad"),
                F.sum((F.col("project") != F.col("for_project")).cast("long")).alias("_moved"),
            )
            .filter("_files = 1 AND _bad = 0 AND _moved = 0")
            .select(F.col("for_project").alias("project"), "_n", "_d", "_folder")
        )
        found.count()
        # An unreadable file next to a complete one has no rows above, but it is
        # in the listing, which reads no file.
        folder = F.regexp_extract("_file", "^(.*)/", 1)
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(predictions_dir)
        single = (
            listed.select(F.col("_metadata.file_path").alias("_file"))
            .groupBy(folder.alias("_folder")).count().filter("count = 1").select("_folder")
        )
        found = found.join(single, "_folder", "left_semi").drop("_folder")
    except Exception as err:  # no readable predictions yet: nothing is finished
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return expected.select("project").limit(0)
        raise
    return expected.join(found, ["project", "_n", "_d"], "left_semi").select("project")


def resume_run(inputs: Inputs, run_id: int, out_dir: str, generated_at: str | None = None) -> DataFrame:
    """Complete a stopped evaluation of ``run_id`` in ``out_dir``.

    Finished project files are kept; partial or missing ones are recomputed
    in full (replacing just those project folders); metrics and summary are
    written once, at the end. Restarting at any point gives the same folder
    as an uninterrupted ``evaluate_run``.
    """
    evidence = validated_evidence(inputs, run_id)
    predictions_dir = os.path.join(out_dir, "predictions")
    done = finished_projects(inputs, evidence, predictions_dir)
    todo = evidence.join(F.broadcast(done), "project", "left_anti")
    if not todo.isEmpty():
        write_predictions(todo, predictions_dir)
    return write_run_reports(inputs, run_id, evidence, out_dir, generated_at)


# --- all runs in one job ----------------------------------------------------


def evaluated_lines_all_runs(inputs: Inputs, configs: dict[int, EvalConfig] | None = None) -> DataFrame:
    """Evaluated (coerced) lines of every recorded run, tagged with ``run_id``.

    Test lines are ranked once; each run keeps the ranks within its own
    limit, so the lines per run equal those of a single-run evaluation.
    """
    configs = inputs.run_configs() if configs is None else configs
    if not configs:
        raise ValidationError("no recorded run")
    limits = [c.limit_test_rows for c in configs.values()]
    test = filter_test_split(inputs.coerced.select(*EVALUATED_COLUMNS))
    if all(n is not None for n in limits) and max(limits) <= PARTIAL_LIMIT_MAX_N:
        ranked = first_n_per_group(test, ["project"], ["line_no", "file_name"], max(limits))
    else:
        ranked = rank_within_groups(test, ["project"], "line_no", ["file_name"])
    run_limits = F.array(
        *[
            F.struct(F.lit(rid).cast("long").alias("run_id"), F.lit(c.limit_test_rows).cast("int").alias("limit"))
            for rid, c in configs.items()
        ]
    )
    return (
        ranked.withColumn("_run", F.explode(run_limits))
        .filter(F.col("_run.limit").isNull() | (F.col("rank") <= F.col("_run.limit")))
        .withColumn("run_id", F.col("_run.run_id"))
        .drop("_run")
    )


def all_runs_evidence(inputs: Inputs, run_ids: list[int] | None = None) -> DataFrame:
    """Evidence rows of every recorded run, or of ``run_ids``, tagged with ``run_id``."""
    return evidence_with_run(scored_lines_all_runs(inputs, run_ids))


def scored_lines_all_runs(inputs: Inputs, run_ids: list[int] | None = None) -> DataFrame:
    """Evaluated lines of every recorded run, or of ``run_ids``, with the run's scores.

    A run failing validation, or lacking a score for an evaluated line,
    fails the job naming the run.
    """
    configs = inputs.run_configs()
    if run_ids is not None:
        if unknown := sorted(set(run_ids) - set(configs)):
            raise ValidationError(f"no recorded run {', '.join(map(str, unknown))}")
        configs = {r: configs[r] for r in run_ids}
    # Ranked once, for the checks and for scoring.
    per_run = checkpointed(evaluated_lines_all_runs(inputs, configs))
    _validate_runs(inputs, configs, per_run)
    scores = inputs.model_scores.select("run_id", "file_name", "line_no", "y_pred").dropDuplicates(
        ["run_id", "file_name", "line_no"]
    )
    scored = checkpointed(per_run.join(scores, ["run_id", "file_name", "line_no"], "left"))
    fail_if_any(
        scored.filter(F.col("y_pred").isNull()).select("run_id").distinct(),
        "runs with evaluated lines lacking a score",
        F.col("run_id").cast("string"),
    )
    return scored


def evidence_with_run(scored: DataFrame) -> DataFrame:
    """``prediction_evidence`` keeping the ``run_id`` column."""
    where = F.concat(F.col("file_name"), F.lit(" line "), F.col("line_no").cast("string"))
    return scored.select(
        "run_id",
        F.col("line_no").alias("row_ord"),
        "issue_id",
        "project",
        "title",
        F.when(
            F.col("storypoint").isNull() | F.isnan("storypoint"),
            F.raise_error(F.concat(F.lit("null or NaN label for evaluated line "), where)),
        )
        .otherwise(F.col("storypoint"))
        .alias("y_true"),
        F.when(F.isnan("y_pred"), F.raise_error(F.concat(F.lit("NaN score for evaluated line "), where)))
        .otherwise(F.col("y_pred"))
        .alias("y_pred"),
    ).withColumn("abs_error", F.abs(F.col("y_true") - F.col("y_pred")))


def _validate_runs(inputs: Inputs, configs: dict[int, EvalConfig], per_run: DataFrame) -> None:
    # Checks that do not depend on the limit are the same for every run.
    report = validate_issue_files(
        inputs.issue_files, inputs.lines, inputs.tracker_issues, inputs.model_registry, 0
    ).filter(F.col("check") != "missing_label")
    bad_labels = per_run.filter(F.col("storypoint").isNull() | F.isnan("storypoint")).select(
        F.col("run_id").cast("string").alias("run"),
        F.concat_ws(":", F.lit("missing_label"), "file_name", F.col("line_no").cast("string")).alias("what"),
    )
    run_ids = F.array(*[F.lit(str(r)) for r in configs])
    general = report.select(
        F.explode(run_ids).alias("run"),
        F.concat_ws(":", "check", "file_name", F.coalesce("detail", F.lit(""))).alias("what"),
    )
    fail_if_any(
        general.unionByName(bad_labels),
        "runs failed validation",
        F.concat(F.lit("run "), F.col("run"), F.lit(" "), F.col("what")),
    )


def all_run_metrics(evidence: DataFrame) -> DataFrame:
    """``run_id, project, test_size, mae`` from all-runs evidence."""
    return (
        evidence.groupBy("run_id", "project")
        .agg(F.count(F.lit(1)).alias("test_size"), F.avg("abs_error").alias("mae"))
        .orderBy("run_id", "project")
    )


def evaluate_all_runs(inputs: Inputs, out_dir: str, generated_at: str | None = None) -> DataFrame:
    """Evaluate every recorded run in one job.

    Writes, per run, ``out_dir/run_id=<id>/`` predictions, metrics and
    summary, and returns ``run_id, project, test_size, mae``.
    """
    evidence = all_runs_evidence(inputs)
    spark = inputs.spark
    write_predictions_by_run(evidence, os.path.join(out_dir, "predictions"))
    metrics = all_run_metrics(evidence)
    metrics_dir = os.path.join(out_dir, "metrics")
    (
        metrics.repartition("run_id")
        .sortWithinPartitions("run_id", "project")
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("run_id")
        .csv(metrics_dir)
    )
    counts = metrics.groupBy("run_id").agg(F.count(F.lit(1)).alias("projects_evaluated"))
    stamp = generated_at or now_text()
    summary = inputs.runs.join(counts, "run_id", "left").select(
        "run_id",
        F.col("max_len").cast("int"),
        F.col("batch_size").cast("int"),
        F.col("use_description").cast("boolean"),
        F.col("limit_test_rows").cast("int"),
        F.coalesce("projects_evaluated", F.lit(0)).cast("long").alias("projects_evaluated"),
        F.lit(stamp).alias("generated_at"),
        "base_model_id",
    )
    (
        summary.repartition("run_id")
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .partitionBy("run_id")
        .json(os.path.join(out_dir, "summary"))
    )
    schema = "project STRING, test_size BIGINT, mae DOUBLE, run_id BIGINT"
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .schema(schema)
        .csv(metrics_dir)
        .select("run_id", "project", "test_size", "mae")
        .orderBy("run_id", "project")
    )


def write_predictions_by_run(evidence: DataFrame, out_dir: str) -> None:
    """One headered CSV per run and project, rows in file order."""
    (
        evidence.withColumn(PROJECT_PARTITION, F.col("project"))
        .repartition("run_id", PROJECT_PARTITION)
        .sortWithinPartitions("run_id", PROJECT_PARTITION, "row_ord")
        .select(*PREDICTION_COLUMNS, "run_id", PROJECT_PARTITION)
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("run_id", PROJECT_PARTITION)
        .csv(out_dir)
    )


def best_run_per_project(run_metrics: DataFrame) -> DataFrame:
    """Per project, the run with the smallest MAE (ties to the smaller run)."""
    best = F.min_by(F.struct("run_id", "test_size", "mae"), F.struct("mae", "run_id"))
    return (
        run_metrics.groupBy("project")
        .agg(best.alias("_b"))
        .select("project", "_b.run_id", "_b.test_size", "_b.mae")
        .orderBy("project")
    )


def compare_run_maes(run_metrics: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Projects evaluated in both runs, with sizes, MAEs and mae_b - mae_a."""
    a = run_metrics.filter(F.col("run_id") == run_a).select(
        "project", F.col("test_size").alias("test_size_a"), F.col("mae").alias("mae_a")
    )
    b = run_metrics.filter(F.col("run_id") == run_b).select(
        "project", F.col("test_size").alias("test_size_b"), F.col("mae").alias("mae_b")
    )
    return (
        a.join(b, "project")
        .select("project", "test_size_a", "mae_a", "test_size_b", "mae_b", (F.col("mae_b") - F.col("mae_a")).alias("mae_diff"))
        .orderBy("project")
    )
