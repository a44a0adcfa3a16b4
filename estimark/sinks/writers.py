"""Output files of an evaluation run and the canonical issues table.

CSV dialect: headered, fields quoted with '"' and quotes inside doubled,
edge spaces kept (Spark trims them on write unless told not to), empty text
written as "" and null as an empty field, so both survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estimark.config import PREDICTION_COLUMNS
from estimark.operators.joins import small_side_join
from estimark.sinks.shared_files import write_text_files

# Partition column naming each project's predictions folder; the file itself
# keeps its own ``project`` column.
PROJECT_PARTITION = "for_project"

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("issue_id", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("y_true", T.DoubleType()),
        T.StructField("y_pred", T.DoubleType()),
        T.StructField("abs_error", T.DoubleType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("test_size", T.LongType()),
        T.StructField("mae", T.DoubleType()),
    ]
)

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    # An unquoted empty field is null and a quoted one ("") is empty text:
    # the reader's null marker must differ from the empty string for that.
    "nullValue": "\u0000",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_predictions(evidence: DataFrame, out_dir: str) -> None:
    """One headered CSV per project under ``out_dir/for_project=<project>``.

    Rows are in ``row_ord`` (file) order. Only the projects present in
    ``evidence`` are replaced; other projects' folders stay. Each project is
    written by one task, which is what one file per project means.
    """
    (
        evidence.withColumn(PROJECT_PARTITION, F.col("project"))
        .repartition(PROJECT_PARTITION)
        .sortWithinPartitions(PROJECT_PARTITION, "row_ord")
        .select(*PREDICTION_COLUMNS, PROJECT_PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy(PROJECT_PARTITION)
        .csv(out_dir)
    )


def read_predictions(spark: SparkSession, out_dir: str, permissive: bool = False) -> DataFrame:
    """Read a predictions folder back, binding columns by header name.

    With ``permissive`` a malformed row does not fail the read; it shows up
    in the ``_corrupt`` column instead, and an unreadable file is skipped
    (used to spot partial files).
    """
    fields = [*PREDICTIONS_SCHEMA.fields]
    if permissive:
        fields.append(T.StructField("_corrupt", T.StringType()))
    fields.append(T.StructField(PROJECT_PARTITION, T.StringType()))
    reader = spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false").option("basePath", out_dir)
    if permissive:
        reader = (
            reader.option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt")
            .option("ignoreCorruptFiles", "true")
        )
    return reader.schema(T.StructType(fields)).csv(out_dir).withColumn("_file", F.col("_metadata.file_path"))


def write_project_metrics(metrics: DataFrame, path: str) -> None:
    """``project, test_size, mae`` sorted by project, one CSV file in ``path``
    replacing any earlier one. The metrics table has one row per project."""
    (
        metrics.select("project", "test_size", "mae")
        .coalesce(1)
        .sortWithinPartitions("project")
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .csv(path)
    )


def read_project_metrics(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .schema(METRICS_SCHEMA)
        .csv(path)
    )


def write_run_summary(summary: DataFrame, path: str) -> None:
    """The one-row summary as one JSON object; null values are written as null."""
    summary.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_run_summary(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_issues_table(issues: DataFrame, path: str, mode: str = "overwrite") -> None:
    """The canonical issues table as Parquet partitioned by project.

    Rows are range-partitioned on (project, row_ord): a large project is
    split over many tasks, each task holds a contiguous run of one or a few
    projects, so files stay few and large and are sorted in file order.
    """
    (
        issues.repartitionByRange("project", "row_ord")
        .sortWithinPartitions("project", "row_ord")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("project")
        .parquet(path)
    )


def recorded_prediction_lines(evidence: DataFrame, id_columns: DataFrame) -> DataFrame:
    """``file, place, line`` of one flat ``predictions_<project>.csv`` per project
    of ``evidence``, lines in ``row_ord`` order under a header.

    ``id_columns`` (project, id_column) names the id column of each project; it is
    left out where that is null. A null or empty id is written as 'nan'.
    """
    columns = list(PREDICTION_COLUMNS[1:])
    rows = small_side_join(evidence, id_columns, "project")
    issue_id = F.when(F.col("issue_id") != "", F.col("issue_id")).otherwise("nan").alias("issue_id")
    with_id, without = (F.to_csv(F.struct(*x), CSV_WRITE_OPTIONS) for x in ([issue_id, *columns], columns))
    file = F.concat(F.lit("predictions_"), F.col("project"), F.lit(".csv")).alias("file")
    lines = rows.select(file, F.col("row_ord").alias("place"), F.when(F.col("id_column").isNull(), without).otherwise(with_id).alias("line"))
    projects = small_side_join(evidence.select("project").distinct(), id_columns, "project")
    headers = projects.select(file, F.lit(-(1 << 62)).alias("place"), F.concat_ws(",", "id_column", *map(F.lit, columns)).alias("line"))
    return lines.unionByName(headers)


def write_recorded_results(evidence: DataFrame, id_columns: DataFrame, metrics: DataFrame, summary: DataFrame, out_dir: str) -> None:
    """A run's results as plain files straight in ``out_dir``: a predictions file
    per project (see ``recorded_prediction_lines``), ``mae_per_project.csv`` sorted
    by project and ``summary.json``. They appear only once all are written."""
    metrics_file = F.lit("mae_per_project.csv").alias("file")
    # One row per project.
    rank = F.row_number().over(Window.orderBy("project")).cast("long")
    rows = metrics.select(metrics_file, rank.alias("place"), F.to_csv(F.struct("project", "test_size", "mae"), CSV_WRITE_OPTIONS).alias("line"))
    header = evidence.sparkSession.range(1).select(metrics_file, F.lit(0).cast("long").alias("place"), F.lit("project,test_size,mae").alias("line"))
    one = F.to_json(F.struct(*summary.columns), {"ignoreNullFields": "false"})
    described = summary.select(F.lit("summary.json").alias("file"), F.lit(0).cast("long").alias("place"), one.alias("line"))
    lines = recorded_prediction_lines(evidence, id_columns)
    write_text_files(lines.unionByName(header).unionByName(rows).unionByName(described), out_dir)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
