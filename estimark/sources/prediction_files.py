"""Reading prediction files, and checking them against a metrics file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.operators.guards import ValidationError
from estimark.sinks.writers import CSV_READ_OPTIONS, PROJECT_PARTITION, read_project_metrics
from estimark.sources.exports import by_header, id_column_of, read_headered_csvs

_HEADERED = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "mode")}


def read_prediction_files(spark: SparkSession, predictions_dir: str) -> DataFrame:
    """Prediction files of a folder (one ``for_project=<p>`` folder per
    project), each file's columns bound by its own header names."""
    _, rows = read_headered_csvs(
        spark,
        predictions_dir,
        options=_HEADERED,
        base_path=predictions_dir,
        partitions=(PROJECT_PARTITION,),
    )
    text = ("issue_id", "project", "title")
    numbers = ("y_true", "y_pred", "abs_error")
    return rows.select(
        PROJECT_PARTITION,
        *[by_header(c).alias(c) for c in text],
        *[by_header(c).cast("double").alias(c) for c in numbers],
    )


def read_recorded_lines(spark: SparkSession, results_dir: str) -> DataFrame:
    """Each line of the ``predictions_<project>.csv`` files of a results folder.

    ``file_name, position`` (from 1), ``id_column, issue_id, project, title,
    y_true, y_pred, abs_error``. Each file's columns are bound by its own header,
    in which the id column keeps its source name or is absent; ids are as written.
    Other files of the folder are not read; a folder without predictions fails.
    """
    options = _HEADERED | {"pathGlobFilter": "predictions_*.csv"}
    _, rows = read_headered_csvs(spark, results_dir, options=options, what="predictions file")
    rows = rows.withColumn("id_column", id_column_of("header"))
    issue_id = F.element_at("_cells", F.array_position("header", F.col("id_column")).cast("int"))
    return rows.select(
        "file_name",
        F.col("line_no").alias("position"),
        "id_column",
        F.when(F.col("id_column").isNotNull(), issue_id).alias("issue_id"),
        by_header("project").alias("project"),
        F.coalesce(by_header("title"), F.lit("")).alias("title"),
        *[by_header(c).cast("double").alias(c) for c in ("y_true", "y_pred", "abs_error")],
    )


def read_recorded_results(spark: SparkSession, results_dir: str) -> DataFrame:
    """``read_recorded_lines`` as one evidence table: ``project, id_column,
    issue_id, title, y_true, y_pred, abs_error``. An id written as 'nan' or empty
    is null."""
    issue_id = F.when(~F.col("issue_id").isin("nan", ""), F.col("issue_id")).alias("issue_id")
    return read_recorded_lines(spark, results_dir).select("project", "id_column", issue_id, "title", "y_true", "y_pred", "abs_error")


def metrics_from_prediction_files(spark: SparkSession, predictions_dir: str, metrics_path: str) -> DataFrame:
    """``project, test_size, mae, mae_recorded, agree`` per prediction file.

    Files are read by header name. MAE is recomputed from ``y_true`` and ``y_pred`` (not from the stored
    error); ``agree`` is true when the metrics file has the project and the
    two differ by at most 1e-9 relative.
    """
    try:
        preds = read_prediction_files(spark, predictions_dir)
    except ValidationError as err:
        raise ValidationError(f"no prediction file under {predictions_dir}") from err
    recomputed = preds.groupBy(F.col(PROJECT_PARTITION).alias("project")).agg(
        F.count(F.lit(1)).alias("test_size"),
        F.avg(F.abs(F.col("y_true") - F.col("y_pred"))).alias("mae"),
    )
    recorded = read_project_metrics(spark, metrics_path).select("project", F.col("mae").alias("mae_recorded"))
    tol = F.lit(1e-9) * F.greatest(F.abs("mae"), F.abs("mae_recorded"))
    agree = F.coalesce(F.abs(F.col("mae") - F.col("mae_recorded")) <= tol, F.lit(False))
    return (
        recomputed.join(recorded, "project", "left")
        .select("project", "test_size", "mae", "mae_recorded", agree.alias("agree"))
        .orderBy("project")
    )
