"""Streaming jobs: redeliveries count once, and stopping and restarting from
the checkpoint neither loses nor repeats output. All rows are made up for
the tests."""

import datetime as dt
import os
import shutil

import pytest

from builders import LINE_SCHEMA, T0, line, write_tables
from estimark.config import ModelConfig
from estimark.plans import default_model as DM
from estimark.plans.evaluate import evaluated_lines_all_runs
from estimark.plans.inputs import Inputs
from estimark.streaming import jobs as S

REQ_SCHEMA = ("request_id BIGINT, project STRING, title STRING, description STRING, submitted_at TIMESTAMP, "
              "received_at TIMESTAMP")


def drop_file(spark, rows, schema, folder, name):
    """Land one Parquet file named ``name`` in ``folder``, as an uploader would."""
    staging = os.path.join(folder + "-staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def tables(spark, tmp_path):
    files = [("p.csv", ["issuekey", "title", "storypoint", "split_mark"]), ("bad.csv", ["title", "split_mark"])]
    lines = [
        line("p.csv", 1, "alpha", 2.0, "train", issuekey="P-1"),
        line("p.csv", 2, "beta", 4.0, "test", issuekey="P-2"),
        line("p.csv", 3, "gamma", 6.0, "test", issuekey="P-3"),
        line("bad.csv", 1, "x", None, "test"),
    ]
    scores = [(1, "p.csv", 2, 3.0, T0), (1, "p.csv", 3, 1.0, T0)]
    return write_tables(spark, str(tmp_path / "t"), files, lines, scores=scores)


def test_requests_exactly_once_across_restarts(spark, tables, tmp_path):
    inputs = Inputs.from_tables(spark, tables)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    late = T0 + dt.timedelta(days=3)
    weights = DM.fit_and_write_weights(inputs, ModelConfig(), os.path.join(out, "weights"))
    drop_file(spark, [(1, "p", "alpha", None, T0, T0), (2, "P ", "beta", "", T0, T0)], REQ_SCHEMA, landing, "a")
    S._drain(S.request_stream(spark, weights, landing, out, max_files_per_trigger=1))
    first = {r.request_id for r in S.read_suggestions(spark, out).collect()}
    assert first == {1, 2}
    # A late redelivery of request 1 and a request received days late.
    drop_file(spark, [(1, "p", "alpha", None, T0, late), (3, "p", "gamma", None, T0, late)], REQ_SCHEMA, landing, "b")
    S._drain(S.request_stream(spark, weights, landing, out, max_files_per_trigger=1))
    S._drain(S.request_stream(spark, weights, landing, out, max_files_per_trigger=1))  # nothing new
    rows = S.read_suggestions(spark, out).collect()
    assert sorted(r.request_id for r in rows) == [1, 2, 3]
    batch = {r.request_id: tuple(r) for r in DM.estimate_requests(
        spark.read.parquet(landing), weights).collect()}
    assert {r.request_id: tuple(r) for r in rows} == batch


def test_ingest_stream_skips_repeats_and_reports_bad_files(spark, tables, tmp_path):
    inputs = Inputs.from_tables(spark, tables)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    rows = inputs.tracker_issues.collect()
    drop_file(spark, [tuple(r) for r in rows[:2]], LINE_SCHEMA, landing, "a")
    for q in S.ingest_stream(spark, inputs.issue_files, landing, out):
        S._drain(q)
    drop_file(spark, [tuple(r) for r in rows[1:]], LINE_SCHEMA, landing, "b")  # line 2 delivered twice
    for q in S.ingest_stream(spark, inputs.issue_files, landing, out):
        S._drain(q)
    issues = spark.read.parquet(os.path.join(out, "issues")).collect()
    assert sorted((r.project, r.row_ord) for r in issues) == [("p", 1), ("p", 2), ("p", 3)]
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    assert [(r.file_name, r.reason) for r in rejected] == [("bad.csv", "missing_column:storypoint")]


def test_running_metrics_count_each_score_once(spark, tables, tmp_path):
    inputs = Inputs.from_tables(spark, tables)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    schema = "run_id BIGINT, file_name STRING, line_no BIGINT, y_pred DOUBLE, scored_at TIMESTAMP"
    evaluated = evaluated_lines_all_runs(Inputs(spark=spark, issue_files=inputs.issue_files.filter("file_name = 'p.csv'"),
                                                tracker_issues=inputs.tracker_issues, runs=inputs.runs))
    drop_file(spark, [(1, "p.csv", 2, 3.0, T0), (1, "p.csv", 1, 9.0, T0)], schema, landing, "a")
    S._drain(S.score_stream(spark, evaluated, landing, out))
    first = spark.read.parquet(os.path.join(out, "metrics")).collect()
    assert [(r.test_size, r.mae) for r in first] == [(1, 1.0)]  # the train line's score is ignored
    drop_file(spark, [(1, "p.csv", 2, 3.0, T0), (1, "p.csv", 3, 1.0, T0)], schema, landing, "b")  # retry + new
    S._drain(S.score_stream(spark, evaluated, landing, out))
    rows = spark.read.parquet(os.path.join(out, "metrics")).collect()
    assert [(r.run_id, r.project, r.test_size, r.mae) for r in rows] == [(1, "p", 2, 3.0)]
