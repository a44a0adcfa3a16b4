"""Raw CSV exports ingested as they are dropped into a folder.

The stream carries only the names of new files. Each micro-batch reads its files
by their own headers, adds the accepted ones to the issues table, partitioned by
project, and records what became of each file. An accepted file brings a project
of its own, so a batch that is replayed after a failure replaces exactly what it
wrote before.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estimark.functions.text import project_from_filename
from estimark.operators.guards import ValidationError
from estimark.operators.prepare import canonical_issues, issue_lines
from estimark.operators.validation import check_required_columns
from estimark.session import checkpointed
from estimark.sinks.writers import write_issues_table
from estimark.sources.exports import read_export_csvs
from estimark.streaming.jobs import ISSUE_COLUMNS

FILES = "file_name string, project string, reason string, batch_id long"
ISSUES = "project string, row_ord long, issue_id string, title string, description string, storypoint double, split_mark string"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty as long as nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def judged_files(headers: DataFrame, taken: DataFrame) -> DataFrame:
    """``file_name, project, reason`` of each file: null if it is accepted.

    A file is rejected if its header lacks a required column, or if an accepted
    file already has its project: one in ``taken`` (project), or an earlier one by
    name."""
    missing = check_required_columns(headers).groupBy("file_name").agg(
        F.concat_ws(";", F.sort_array(F.collect_list(F.concat(F.lit("missing_column:"), "missing_column")))).alias("missing")
    )
    files = headers.select("file_name", project_from_filename("file_name").alias("project")).join(missing, "file_name", "left")
    files = files.join(taken.select("project", F.lit(True).alias("taken")).distinct(), "project", "left")
    turn = F.row_number().over(Window.partitionBy("project", F.col("missing").isNull()).orderBy("file_name"))
    reason = F.coalesce("missing", F.when(F.col("taken") | (turn > 1), "same_project"))
    return files.withColumn("reason", reason).select("file_name", "project", "reason")


def csv_export_stream(
    spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest of the CSV files that arrive in ``folder``.

    ``out_dir/issues`` is the canonical issues table, and ``out_dir/files`` has one
    row per file with the reason if it was rejected. Besides what ``judged_files``
    rejects these are files without a header or with a quoted field that never
    ends. Files without a byte are passed over. Files must be moved in whole.
    """
    issues, files = os.path.join(out_dir, "issues"), os.path.join(out_dir, "files")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.collect())  # the names of a batch's files
        if not paths:
            return
        unfinished: list[str] = []
        judged = spark.createDataFrame([], "file_name string, project string, reason string")
        try:
            headers, lines = read_export_csvs(spark, paths, unfinished)
        except ValidationError:
            headers = None  # none of them has a header
        if headers is not None:
            earlier = _table(spark, files, FILES).filter((F.col("batch_id") < batch_id) & F.col("reason").isNull())
            judged = checkpointed(judged_files(headers, earlier))
            good = headers.join(judged.filter("reason IS NULL").select("file_name"), "file_name", "left_semi")
            if not good.isEmpty():
                rows = canonical_issues(issue_lines(good, lines))
                write_issues_table(rows.withColumn("issue_id", F.when(F.col("issue_id") != "", F.col("issue_id"))), issues)
        ends = [os.path.basename(p) for p in unfinished]
        names = spark.createDataFrame([(os.path.basename(p),) for p in paths], "file_name string")
        unread = names.join(judged, "file_name", "left_anti").select(
            "file_name", project_from_filename("file_name").alias("project"),
            F.when(F.col("file_name").isin(ends), "quote_without_end").otherwise("no_header").alias("reason"),
        )
        judged.unionByName(unread).coalesce(1).write.mode("overwrite").parquet(os.path.join(files, f"batch_id={batch_id}"))

    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.load(folder)
        .select("path")
        .writeStream.foreachBatch(ingest)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "files"))
        .trigger(**({"availableNow": True} if available_now else {"processingTime": "30 seconds"}))
        .start()
    )


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(issues, files) that a stream has written to ``out_dir`` so far."""
    issues = _table(spark, os.path.join(out_dir, "issues"), ISSUES).select(*ISSUE_COLUMNS)
    return issues, _table(spark, os.path.join(out_dir, "files"), FILES)
