"""Reading recorded results, and comparing models over several settings. All
rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

import estimark.jobs as jobs
from compare import assert_same
from estimark.config import ModelConfig
from estimark.operators.guards import ValidationError
from estimark.operators.metrics import mae_per_project
from estimark.plans import default_model as DM
from estimark.plans.evaluate_sql import EVALUATE_ALL_RUNS_SQL
from estimark.plans.inputs import Inputs
from estimark.sinks.writers import write_recorded_results
from estimark.sources.prediction_files import read_recorded_lines, read_recorded_results

FILES = {
    "predictions_007.csv": 'key,project,title,y_true,y_pred,abs_error\nA-1,007," a ""b"", \\\nc ",3,2.5,0.5\nnan,007,na,1,1,0\n,007,"",1,1,0\n',
    "predictions_x y.csv": "y_pred,project,title,y_true,abs_error\n0.1,x y,t,0.30000000000000004,0.2\n",
    "mae_per_project.csv": "project,test_size,mae\n007,3,0.2\n",
    "summary.json": "{}\n",
}


def test_recorded_results(spark, tmp_path):
    with pytest.raises(ValidationError, match="no predictions file"):
        read_recorded_results(spark, str(tmp_path))
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    rows = {tuple(r) for r in read_recorded_results(spark, str(tmp_path)).collect()}
    assert rows == {
        ("007", "key", "A-1", ' a "b", \\\nc ', 3.0, 2.5, 0.5),
        ("007", "key", None, "na", 1.0, 1.0, 0.0),
        ("007", "key", None, "", 1.0, 1.0, 0.0),
        ("x y", None, None, "t", 0.30000000000000004, 0.1, 0.2),
    }


def test_results_folder_appears_whole_or_not_at_all(spark, tmp_path):
    """Project 007 has ids, 'x y' has none; the files of one earlier run are replaced."""
    (tmp_path / "summary.json").write_text("old")
    schema = "row_ord LONG, issue_id STRING, project STRING, title STRING, y_true DOUBLE, y_pred DOUBLE, abs_error DOUBLE"
    rows = [(2, None, "007", ' a "b", \\\r\nc ', 3.0, 2.5, 0.5), (1, "A,1", "007", "", 1.0, 0.1, 0.9), (9, "z", "x y", "é", 0.0, 1e-7, 1e-7)]
    evidence = spark.createDataFrame(rows, schema)
    ids = spark.createDataFrame([("007", "key"), ("x y", None), ("other", "id")], "project STRING, id_column STRING")
    summary = spark.createDataFrame([(20, None)], "max_len INT, limit_test_rows INT")

    def fail(name):
        raise OSError(name)

    broken = evidence.withColumn("title", F.udf(fail, "string")("title"))
    with pytest.raises(Exception, match="OSError"):
        write_recorded_results(broken, ids, mae_per_project(evidence), summary, str(tmp_path))
    assert os.listdir(tmp_path) == ["summary.json"] and (tmp_path / "summary.json").read_text() == "old"

    write_recorded_results(evidence, ids, mae_per_project(evidence), summary, str(tmp_path))
    assert {p.name: p.read_bytes().decode() for p in tmp_path.iterdir()} == {
        "predictions_007.csv": 'key,project,title,y_true,y_pred,abs_error\n"A,1",007,"",1.0,0.1,0.9\nnan,007," a ""b"", \\\r\nc ",3.0,2.5,0.5\n',
        "predictions_x y.csv": "project,title,y_true,y_pred,abs_error\nx y,é,0.0,1.0E-7,1.0E-7\n",
        "mae_per_project.csv": "project,test_size,mae\n007,2,0.7\nx y,1,1.0E-7\n",
        "summary.json": '{"max_len":20,"limit_test_rows":null}\n',
    }
    read = read_recorded_lines(spark, str(tmp_path)).orderBy("file_name", "position").collect()
    assert [(r.position, r.issue_id, r.title) for r in read] == [(1, "A,1", ""), (2, "nan", rows[0][3]), (1, None, "é")]


def test_default_model_by_run(spark, sf_small, out_dir):
    got = jobs.evaluate_default_model_by_run(spark, sf_small)
    assert got.columns == ["run_id", "project", "test_size", "default_mae", "supplied_mae"]
    assert_same(got.drop("default_mae").withColumnRenamed("supplied_mae", "mae"), sf_small, EVALUATE_ALL_RUNS_SQL)
    inputs = Inputs.from_tables(spark, sf_small)
    run_id, run = max(inputs.run_configs().items())
    cfg = ModelConfig(max_len=run.max_len, use_description=run.use_description)
    weights = DM.fit_and_write_weights(inputs, cfg, os.path.join(out_dir, "weights"))
    want = {r.project: r.mae for r in mae_per_project(DM.default_model_evidence(inputs, weights, cfg, run.limit_test_rows)).collect()}
    assert {r.project: r.default_mae for r in got.filter(got.run_id == run_id).collect()} == pytest.approx(want)
