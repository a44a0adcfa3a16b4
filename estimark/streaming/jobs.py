"""Streaming jobs and their ``(spark, tables_dir)`` entry points.

Sources are file streams over Parquet: a landing folder that receives new
files, or a single table file (watched through a glob matching only it).
Each job runs until the source is drained (``availableNow``) and returns its
output table; started with another trigger it runs continuously.

Exactly-once output:

* ingest writes with the file sink, whose commit log makes every micro-batch
  appear once, even when a batch is replayed after a failure;
* request estimation and score evaluation write each micro-batch with
  ``foreachBatch`` into a place that a replay of the same batch replaces.

De-duplication state (one key per request, line or score) grows with the
number of distinct keys, so the streams use the RocksDB state store (kept on
local disk, backed up to the checkpoint) unless the session already names a
state store provider.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.config import ModelConfig
from estimark.operators.guards import require_number
from estimark.operators.prepare import canonical_issues, issue_lines
from estimark.operators.validation import check_required_columns, duplicate_projects
from estimark.plans import default_model as DM
from estimark.plans.evaluate import evaluated_lines_all_runs
from estimark.plans.inputs import Inputs
from estimark.session import new_output_dir
from estimark.sources.tables import Tables

ISSUE_COLUMNS = ("project", "row_ord", "issue_id", "title", "description", "storypoint", "split_mark")
SUGGESTION_COLUMNS = ("request_id", "project", "raw", "estimate", "raw_text", "estimate_text")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file
    through a glob that matches only that file."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, like: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet file stream with the schema of ``like``."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Choose the RocksDB state store when no provider is configured."""
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def _drain(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


# --- ingest -----------------------------------------------------------------


def ingest_stream(
    spark: SparkSession,
    issue_files: DataFrame,
    lines_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest stream; returns its streaming queries: one for
    accepted lines, unless every file is rejected, and one for rejected ones.

    Lines of files that pass validation are appended to ``out_dir/issues``
    (partitioned by project); lines of rejected files go to
    ``out_dir/rejected`` with the reason. A line delivered twice with the
    same file and line number is written once.
    """
    use_disk_state_store(spark)
    missing = check_required_columns(issue_files).select(
        "file_name", F.concat(F.lit("missing_column:"), "missing_column").alias("reason")
    )
    shared = duplicate_projects(issue_files).select("file_name", F.lit("same_project").alias("reason"))
    reasons = missing.unionByName(shared).groupBy("file_name").agg(
        F.concat_ws(";", F.sort_array(F.collect_set("reason"))).alias("reason")
    )
    verdicts = issue_files.join(reasons, "file_name", "left")
    good = verdicts.filter(F.col("reason").isNull()).drop("reason")
    bad = verdicts.filter(F.col("reason").isNotNull()).select("file_name", "reason")

    like = spark.read.parquet(lines_path)
    arriving = read_stream(spark, lines_path, like, max_files_per_trigger)
    key = ["file_name", "line_no"]

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    started = []
    if not good.isEmpty():
        canonical = canonical_issues(issue_lines(good, arriving.dropDuplicates(key)))
        # A batch makes one file per project and million lines, not one per task.
        canonical = canonical.repartition("project", F.floor(F.col("row_ord") / 1_000_000))
        started.append(
            canonical.writeStream.format("parquet")
            .partitionBy("project")
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "issues"))
            .trigger(**trigger)
            .start(os.path.join(out_dir, "issues"))
        )
    rejected_lines = arriving.join(F.broadcast(bad), "file_name").select(*key, "reason").dropDuplicates(key)
    started.append(
        rejected_lines.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "rejected"))
        .trigger(**trigger)
        .start(os.path.join(out_dir, "rejected"))
    )
    return started


def stream_ingest_issue_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest export lines as a stream into the canonical issues table."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "stream_ingest_issue_files")
    for q in ingest_stream(spark, t.issue_files, t.path("tracker_issues"), out):
        _drain(q)
    schema = canonical_issues(issue_lines(t.issue_files, t.tracker_issues)).schema
    try:
        return spark.read.schema(schema).parquet(os.path.join(out, "issues")).select(*ISSUE_COLUMNS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema).select(*ISSUE_COLUMNS)  # every file was rejected


# --- estimate requests --------------------------------------------------------


def request_stream(
    spark: SparkSession,
    weights: DataFrame,
    requests_path: str,
    out_dir: str,
    cfg: ModelConfig = ModelConfig(),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the request estimation stream; returns the streaming query.

    Requests are de-duplicated by ``request_id`` over the whole stream
    (redeliveries can be arbitrarily late, so no watermark drops anything),
    scored with the fitted ``weights`` and appended to
    ``out_dir/suggestions``; each micro-batch goes to its own
    ``batch_id=<n>`` folder, which a replay of that batch overwrites.
    """
    use_disk_state_store(spark)
    like = spark.read.parquet(requests_path)
    stream = read_stream(spark, requests_path, like, max_files_per_trigger).dropDuplicates(["request_id"])
    target = os.path.join(out_dir, "suggestions")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        DM.estimate_requests(batch, weights, cfg).write.mode("overwrite").parquet(
            os.path.join(target, f"batch_id={batch_id}")
        )

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "requests"))
        .trigger(**trigger)
        .start()
    )


def fitted_weights(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The weights in ``out_dir``, fitted on the first run: a restarted stream
    goes on with the model it began with."""
    path = os.path.join(out_dir, "weights")
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return DM.fit_and_write_weights(Inputs.from_tables(spark, tables_dir), ModelConfig(), path)


def stream_estimate_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimate requests as they arrive, each request exactly once."""
    out = out_dir or new_output_dir(spark, "stream_estimate_requests")
    weights = fitted_weights(spark, tables_dir, out)
    _drain(request_stream(spark, weights, Tables(spark, tables_dir).path("estimate_requests"), out))
    return read_suggestions(spark, out)


def read_suggestions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "suggestions")).select(*SUGGESTION_COLUMNS)


# --- running evaluation metrics ---------------------------------------------


def score_stream(
    spark: SparkSession,
    evaluated: DataFrame,
    scores_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the running-metrics stream; returns the streaming query.

    ``evaluated`` holds each run's evaluated lines (run_id, file_name,
    line_no, project, storypoint). A score counts once (repeats are dropped
    by key) and only when its line is evaluated for its run; if its value or
    label is null or NaN the stream fails, naming run, file and line. The per-run,
    per-project totals are kept as streaming state and the whole metrics
    table is rewritten after every micro-batch.
    """
    use_disk_state_store(spark)
    like = spark.read.parquet(scores_path)
    stream = read_stream(spark, scores_path, like, max_files_per_trigger).dropDuplicates(
        ["run_id", "file_name", "line_no"]
    )
    lines = evaluated.select("run_id", "file_name", "line_no", "project", "storypoint")
    counted = stream.join(lines, ["run_id", "file_name", "line_no"])
    where = F.format_string("score or label of run %d, %s line %d", "run_id", "file_name", "line_no")
    error = F.abs(require_number(F.col("storypoint"), where) - require_number(F.col("y_pred"), where))
    totals = counted.groupBy("run_id", "project").agg(F.count(F.lit(1)).alias("test_size"), F.sum(error).alias("_sum"))
    target = os.path.join(out_dir, "metrics")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("run_id", "project", "test_size", (F.col("_sum") / F.col("test_size")).alias("mae")).write.mode(
            "overwrite"
        ).parquet(target)

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "scores"))
        .trigger(**trigger)
        .start()
    )


def stream_evaluate_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep per-run, per-project MAE current while scores stream in."""
    inputs = Inputs.from_tables(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "stream_evaluate_scores")
    evaluated = spark.read.parquet(_write_evaluated(inputs, out))
    _drain(score_stream(spark, evaluated, Tables(spark, tables_dir).path("model_scores"), out))
    return spark.read.parquet(os.path.join(out, "metrics")).orderBy("run_id", "project")


def _write_evaluated(inputs: Inputs, out_dir: str) -> str:
    """The static side of the stream, written once so every micro-batch
    joins against a table instead of recomputing the ranking."""
    path = os.path.join(out_dir, "evaluated_lines")
    evaluated_lines_all_runs(inputs).select("run_id", "file_name", "line_no", "project", "storypoint").write.mode(
        "overwrite"
    ).parquet(path)
    return path
