"""Row-level evidence of an evaluation run and the model routing it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.config import DEFAULT_SCALE
from estimark.operators.guards import fail_if_any
from estimark.operators.joins import small_side_join

KEYS = ["file_name", "line_no"]

EVIDENCE_COLUMNS = ("row_ord", "issue_id", "project", "title", "y_true", "y_pred", "abs_error")


def run_scores(model_scores: DataFrame, run_id: int) -> DataFrame:
    """``file_name, line_no, y_pred`` of one run; retried writes count once.

    Rows agreeing on (run_id, file_name, line_no) are copies, so any one of
    them stands for all.
    """
    return model_scores.filter(F.col("run_id") == F.lit(run_id)).select(*KEYS, "y_pred")


def attach_scores(evaluated: DataFrame, scores: DataFrame, evaluated_bound: int | None) -> DataFrame:
    """Give each evaluated line its score (null when the run has none).

    With a proven bound on the evaluated lines (a per-project limit times the
    number of files) the scores are first cut down by a broadcast semi-join,
    so only the few matching score rows are de-duplicated and joined. Without
    a bound both sides are hashed on the line key once and joined.
    """
    if evaluated_bound is not None and evaluated_bound <= DEFAULT_SCALE.broadcast_max_rows:
        keys = evaluated.select(*KEYS)
        matched = scores.join(F.broadcast(keys), KEYS, "left_semi").dropDuplicates(KEYS)
        return evaluated.join(F.broadcast(matched), KEYS, "left")
    return evaluated.join(scores.dropDuplicates(KEYS), KEYS, "left")


def prediction_evidence(scored: DataFrame) -> DataFrame:
    """Evidence rows from evaluated lines with their scores.

    ``scored`` carries file_name, line_no, project, issue_id, title (coerced),
    storypoint and y_pred. A line without a score, or a null or NaN label or
    score, fails the job naming the line. Predictions are raw: negatives stay.
    """
    where = F.concat(F.col("file_name"), F.lit(" line "), F.col("line_no").cast("string"))
    y_pred = F.when(
        F.col("y_pred").isNull(), F.raise_error(F.concat(F.lit("no score for evaluated line "), where))
    ).when(F.isnan("y_pred"), F.raise_error(F.concat(F.lit("NaN score for evaluated line "), where))).otherwise(
        F.col("y_pred")
    )
    y_true = F.when(
        F.col("storypoint").isNull() | F.isnan("storypoint"),
        F.raise_error(F.concat(F.lit("null or NaN label for evaluated line "), where)),
    ).otherwise(F.col("storypoint"))
    return scored.select(
        F.col("line_no").alias("row_ord"),
        "issue_id",
        "project",
        "title",
        y_true.alias("y_true"),
        y_pred.alias("y_pred"),
    ).withColumn("abs_error", F.abs(F.col("y_true") - F.col("y_pred")))


def missing_scores(scored: DataFrame) -> DataFrame:
    """Evaluated lines without a score."""
    return scored.filter(F.col("y_pred").isNull()).select("file_name", "line_no", "project")


def raise_on_missing_scores(scored: DataFrame, run_id: int | None = None) -> None:
    fail_if_any(
        missing_scores(scored),
        ("" if run_id is None else f"run {run_id}: ") + "evaluated lines without a score",
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")),
    )


def route_project_model(
    test_lines: DataFrame, model_registry: DataFrame, check: bool = True, registry_rows: int | None = None
) -> DataFrame:
    """Each test line with its own project's registered model.

    The registry holds one row per project and is joined by broadcast after a
    size check. There is no fallback: when ``check`` is on, a line whose
    project has no registry row fails the job naming the project.
    """
    registry = model_registry.select("project", "adapter_id", "base_model_id")
    routed = small_side_join(test_lines, registry, on="project", how="left", known_rows=registry_rows)
    if check:
        fail_if_any(
            routed.filter(F.col("adapter_id").isNull()).select("project").distinct(),
            "no registered model for project",
            F.col("project"),
        )
    return routed
