"""Resuming a stopped evaluation gives the folder of an uninterrupted run.
All rows are made up for the tests."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from builders import T0, line, write_tables
from estimark.plans import evaluate as EV
from estimark.plans.inputs import Inputs
from estimark.sinks.writers import read_predictions, write_predictions


@pytest.fixture()
def inputs(spark, tmp_path):
    files = [(f"{p}.csv", ["issuekey", "title", "storypoint", "split_mark"]) for p in "abcd"]
    lines, scores = [], []
    for p in "abcd":
        for n in range(1, 8):
            lines.append(line(f"{p}.csv", n, f'{p} "t{n}", x', float(n), "test" if n % 2 else "train",
                              issuekey=f"{p}-{n}"))
            scores.append((1, f"{p}.csv", n, n / 3, T0))
    return Inputs.from_tables(spark, write_tables(spark, str(tmp_path / "t"), files, lines, scores=scores))


def folder_contents(spark, out):
    preds = read_predictions(spark, os.path.join(out, "predictions"))
    rows = sorted(tuple(r) for r in preds.select("for_project", "issue_id", "title", "y_true", "y_pred").collect())
    files = sorted(os.path.relpath(f, out) .split("/")[1] for f in glob.glob(os.path.join(out, "predictions", "*", "*.csv")))
    metrics = sorted(tuple(r) for r in spark.read.option("header", True).csv(os.path.join(out, "metrics")).collect())
    return rows, files, metrics


def test_resume_equals_uninterrupted(spark, inputs, tmp_path):
    clean = str(tmp_path / "clean")
    EV.evaluate_run(inputs, 1, clean, generated_at="2026-01-01 00:00:00")
    stopped = str(tmp_path / "stopped")
    ev = EV.evidence_for_run(inputs, 1)
    write_predictions(ev.filter(F.col("project").isin("a", "b")), os.path.join(stopped, "predictions"))
    for path in glob.glob(os.path.join(stopped, "predictions", "for_project=b", "*.csv")):
        with open(path, "r+b") as fh:  # a stop in the middle of writing b
            fh.truncate(os.path.getsize(path) // 2)
    got = EV.resume_run(inputs, 1, stopped, generated_at="2026-01-01 00:00:00")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in EV.evaluate_run(
        inputs, 1, str(tmp_path / "again"), generated_at="2026-01-01 00:00:00").collect()]
    assert folder_contents(spark, stopped) == folder_contents(spark, clean)
    EV.resume_run(inputs, 1, stopped, generated_at="2026-01-01 00:00:00")  # restarting again changes nothing
    assert folder_contents(spark, stopped) == folder_contents(spark, clean)
