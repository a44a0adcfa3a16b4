"""Profiles of the inputs: split counts, label distributions, repeated ids
and raw score checks. All are partial aggregates; distinct counts are
planned by Spark as a two-level aggregate keyed by the counted value, so a
hot project does not land in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estimark.functions.text import project_from_filename, split_category


def split_counts_per_project(lines: DataFrame) -> DataFrame:
    """``project, split, n_lines, n_distinct_ids`` per project and split."""
    return (
        lines.withColumn("split", split_category("split_mark"))
        .groupBy("project", "split")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("issue_id").alias("n_distinct_ids"))
        .orderBy("project", "split")
    )


def story_point_distribution(lines: DataFrame) -> DataFrame:
    """``project, split, storypoint, n_lines, share``; null and NaN labels
    form one group with a null label."""
    point = F.when(F.isnan("storypoint"), F.lit(None).cast("double")).otherwise(F.col("storypoint"))
    counts = (
        lines.withColumn("split", split_category("split_mark"))
        .withColumn("storypoint", point)
        .groupBy("project", "split", "storypoint")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    per_split = Window.partitionBy("project", "split")
    return counts.withColumn("share", F.col("n_lines") / F.sum("n_lines").over(per_split)).orderBy(
        "project", "split", "storypoint"
    )


def repeated_issue_keys(lines: DataFrame) -> DataFrame:
    """Issue ids on two or more lines of a project, with label agreement."""
    return (
        lines.filter(F.col("issue_id").isNotNull())
        .groupBy("project", "issue_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("storypoint").alias("n_labels"),
            F.min("line_no").alias("first_line"),
        )
        .filter(F.col("n_lines") > 1)
        .withColumn("conflicting", F.col("n_labels") > 1)
        .orderBy("project", "issue_id")
    )


def approx_distinct_issue_ids(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``project, n_lines, approx_ids`` with a HyperLogLog++ distinct count
    (relative standard deviation ``rsd``); null ids are not counted."""
    return (
        lines.groupBy("project")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.approx_count_distinct("issue_id", rsd).alias("approx_ids"))
        .orderBy("project")
    )


def raw_score_anomalies(model_scores: DataFrame, tracker_issues: DataFrame) -> DataFrame:
    """Per run and project: score counts, negatives, NaNs, the range of
    non-NaN scores and scores pointing at no issue line.

    Retried score writes count once. Scores and lines are joined on the line
    key, which spreads evenly whatever the project sizes.
    """
    scores = model_scores.select("run_id", "file_name", "line_no", "y_pred").dropDuplicates(
        ["run_id", "file_name", "line_no"]
    )
    known = tracker_issues.select("file_name", "line_no").distinct().withColumn("_known", F.lit(True))
    joined = scores.join(known, ["file_name", "line_no"], "left").withColumn(
        "project", project_from_filename("file_name")
    )
    finite = F.when(~F.isnan("y_pred"), F.col("y_pred"))
    return (
        joined.groupBy("run_id", "project")
        .agg(
            F.count(F.lit(1)).alias("n_scores"),
            F.sum((F.col("y_pred") < 0).cast("long")).alias("n_negative"),
            F.sum(F.isnan("y_pred").cast("long")).alias("n_nan"),
            F.min(finite).alias("min_pred"),
            F.max(finite).alias("max_pred"),
            F.sum(F.col("_known").isNull().cast("long")).alias("n_unmatched"),
        )
        .orderBy("run_id", "project")
    )


def score_shift_between_runs(model_scores: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Per project, how run ``run_b``'s raw scores differ from run
    ``run_a``'s on the lines both scored: ``n_common``, ``mean_shift`` (b - a),
    ``mean_abs_shift`` and ``max_abs_shift``. Retried score writes count
    once; NaN scores are left out. The runs are joined on the line key."""
    def run(rid: int, name: str) -> DataFrame:
        return (
            model_scores.filter((F.col("run_id") == F.lit(rid)) & ~F.isnan("y_pred"))
            .select("file_name", "line_no", F.col("y_pred").alias(name))
            .dropDuplicates(["file_name", "line_no"])
        )

    both = run(run_a, "_a").join(run(run_b, "_b"), ["file_name", "line_no"])
    shift = F.col("_b") - F.col("_a")
    return (
        both.withColumn("project", project_from_filename("file_name"))
        .groupBy("project")
        .agg(
            F.count(F.lit(1)).alias("n_common"),
            F.avg(shift).alias("mean_shift"),
            F.avg(F.abs(shift)).alias("mean_abs_shift"),
            F.max(F.abs(shift)).alias("max_abs_shift"),
        )
        .orderBy("project")
    )
