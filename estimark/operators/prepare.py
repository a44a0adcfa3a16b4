"""Preparing issue lines: projects, ids, split selection and field coercion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.config import ID_CANDIDATES
from estimark.functions.text import (
    empty_if_missing,
    is_test_mark,
    null_if_missing_word,
    project_from_filename,
)
from estimark.operators.joins import small_side_join
from estimark.operators.ranking import first_n_per_group
from estimark.operators.guards import ValidationError
from estimark.sources.exports import id_column_of


def file_id_columns(issue_files: DataFrame) -> DataFrame:
    """``file_name, project, id_column, has_description`` per export file."""
    return issue_files.select(
        "file_name",
        project_from_filename("file_name").alias("project"),
        id_column_of("header").alias("id_column"),
        F.array_contains("header", "description").alias("has_description"),
    )


def issue_lines(issue_files: DataFrame, tracker_issues: DataFrame, file_count: int | None = None) -> DataFrame:
    """Every export line bound by its header, with project and issue id.

    Columns: file_name, line_no, project, id_column, issue_id, the cells
    title, description, storypoint and split_mark (null when the file's
    header lacks them) and has_description. The id is taken from the file's
    id column only; columns are never combined per row.

    The file table (one row per export file) is joined once, by broadcast
    after a size check; ``file_count`` skips the count when it is known.
    Fails when there is no file.
    """
    n_files = issue_files.count() if file_count is None else file_count
    if n_files == 0:
        raise ValidationError("no issue export file found")
    files = issue_files.select(
        "file_name",
        "header",
        project_from_filename("file_name").alias("project"),
        id_column_of("header").alias("id_column"),
        F.array_contains("header", "description").alias("has_description"),
    )
    joined = small_side_join(tracker_issues, files, on="file_name", known_rows=n_files)

    def cell(name: str):
        return F.when(F.array_contains("header", name), F.col(name))

    issue_id = F.lit(None).cast("string")
    for cand in reversed(ID_CANDIDATES):
        issue_id = F.when(F.col("id_column") == cand, F.col(cand).cast("string")).otherwise(issue_id)
    return joined.select(
        "file_name",
        "line_no",
        "project",
        "id_column",
        issue_id.alias("issue_id"),
        cell("title").alias("title"),
        cell("description").alias("description"),
        cell("storypoint").cast("double").alias("storypoint"),
        cell("split_mark").alias("split_mark"),
        "has_description",
    )


def resolve_id_column(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, id_column, issue_id`` for every line."""
    return lines.select("file_name", "line_no", "id_column", "issue_id")


def filter_test_split(df: DataFrame, split_col: str = "split_mark") -> DataFrame:
    """Lines whose split mark, lowercased, contains 'test' ('latest' too)."""
    return df.filter(is_test_mark(split_col))


def coerce_issue_fields(lines: DataFrame) -> DataFrame:
    """Usable text: title and description '' when null or a missing-value
    word (and description '' when the file has none); the label unchanged."""
    return lines.withColumns(
        {
            "title": empty_if_missing("title"),
            "description": F.when(F.col("has_description"), empty_if_missing("description")).otherwise(F.lit("")),
        }
    )


def canonical_issues(lines: DataFrame) -> DataFrame:
    """The canonical issues schema.

    ``project, row_ord, issue_id, title, description, storypoint,
    split_mark``; text cells equal to a missing-value word become null.
    """
    return lines.select(
        "project",
        F.col("line_no").alias("row_ord"),
        "issue_id",
        null_if_missing_word("title").alias("title"),
        F.when(F.col("has_description"), null_if_missing_word("description")).alias("description"),
        "storypoint",
        null_if_missing_word("split_mark").alias("split_mark"),
    )


def head_per_project(lines: DataFrame, n: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` test lines of each project in file order (all when
    ``n`` is None), with their 1-based rank.

    The split filter comes first, so other lines between test lines take no
    rank. Lines are ordered by line number, then file name.
    """
    test = filter_test_split(lines)
    return first_n_per_group(test, ["project"], ["line_no", "file_name"], n, rank_col)
