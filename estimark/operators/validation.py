"""Checks that stop an evaluation run, reported all at once.

Each check returns the offending rows as a DataFrame; ``validate_issue_files``
gathers them into one report that is evaluated before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estimark.config import REQUIRED_COLUMNS
from estimark.functions.text import is_test_mark, project_from_filename
from estimark.operators.guards import fail_if_any
from estimark.operators.prepare import head_per_project

REPORT_COLUMNS = ("file_name", "project", "check", "detail")


def check_required_columns(issue_files: DataFrame, strict: bool = False) -> DataFrame:
    """``file_name, missing_column`` for every required column a header lacks.

    Names match exactly (case-sensitive, untrimmed). In strict mode the call
    raises, naming every such file and column.
    """
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = issue_files.select(
        "file_name", F.explode(F.array_except(required, F.col("header"))).alias("missing_column")
    )
    if strict:
        fail_if_any(
            missing,
            "export files lack required columns",
            F.concat_ws(":", "file_name", "missing_column"),
        )
    return missing


def projects_without_test_rows(issue_files: DataFrame, tracker_issues: DataFrame) -> DataFrame:
    """Projects (from the file list, so empty files count) with no test line."""
    projects = issue_files.select(project_from_filename("file_name").alias("project")).distinct()
    tested = (
        tracker_issues.filter(is_test_mark("split_mark"))
        .select("file_name")
        .distinct()
        .select(project_from_filename("file_name").alias("project"))
    )
    return projects.join(tested, "project", "left_anti")


def duplicate_projects(issue_files: DataFrame) -> DataFrame:
    """``file_name, project`` of every file whose project another file shares."""
    files = issue_files.select("file_name", project_from_filename("file_name").alias("project"))
    per_project = Window.partitionBy("project")
    return files.withColumn("_n", F.count(F.lit(1)).over(per_project)).filter("_n > 1").drop("_n")


def validate_issue_files(
    issue_files: DataFrame,
    lines: DataFrame,
    tracker_issues: DataFrame,
    model_registry: DataFrame,
    limit_test_rows: int | None,
) -> DataFrame:
    """Every problem that would stop an evaluation run, one row per offence.

    Columns ``file_name, project, check, detail``; clean input gives no rows.
    ``lines`` is ``issue_lines(issue_files, tracker_issues)``.
    """
    files = issue_files.select(
        "file_name", "header", project_from_filename("file_name").alias("project")
    )
    missing_column = files.select(
        "file_name",
        "project",
        F.lit("missing_column").alias("check"),
        F.explode(F.array_except(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), F.col("header"))).alias(
            "detail"
        ),
    )
    same_project = duplicate_projects(issue_files).select(
        "file_name", "project", F.lit("same_project").alias("check"), F.lit(None).cast("string").alias("detail")
    )
    untested = projects_without_test_rows(issue_files, tracker_issues)
    no_test_rows = files.join(untested, "project", "left_semi").select(
        "file_name", "project", F.lit("no_test_rows").alias("check"), F.lit(None).cast("string").alias("detail")
    )
    registered = model_registry.select("project").distinct()
    no_model = files.join(registered, "project", "left_anti").select(
        "file_name", "project", F.lit("no_model").alias("check"), F.lit(None).cast("string").alias("detail")
    )
    evaluated = head_per_project(lines.select("file_name", "line_no", "project", "storypoint", "split_mark"), limit_test_rows)
    missing_label = evaluated.filter(F.col("storypoint").isNull() | F.isnan("storypoint")).select(
        "file_name",
        "project",
        F.lit("missing_label").alias("check"),
        F.col("line_no").cast("string").alias("detail"),
    )
    return (
        missing_column.unionByName(same_project)
        .unionByName(no_test_rows)
        .unionByName(no_model)
        .unionByName(missing_label)
    )


def raise_on_report(report: DataFrame, what: str) -> None:
    """Fail when the validation report has any row, naming the offences."""
    fail_if_any(
        report,
        what,
        F.concat_ws(":", "check", "file_name", F.coalesce(F.col("detail"), F.lit(""))),
    )
