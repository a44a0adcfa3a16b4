"""Inputs and settings at the edges: many columns, many offenders, names that
look like numbers, successive models. All rows are made up for the tests."""

import os

import numpy as np
import pytest

import estimark.jobs as jobs
import estimark.streaming.jobs as stream_jobs
from builders import T0, line, write_tables
from estimark.operators.guards import ValidationError
from estimark.operators.scoring import SuppliedModel, score_batches
from estimark.plans import evaluate as EV
from estimark.plans.inputs import Inputs
from estimark.sources.exports import read_export_csvs

HEADER = ["issuekey", "title", "storypoint", "split_mark"]


def tables(spark, folder, names, registry=None, score=True):
    lines = [line(f, n, f"t{n}", float(n), "test" if n % 2 else "train", issuekey=f"k{n}") for f in names for n in range(1, 7)]
    scores = [(1, f, n, n + 1.0, T0) for f in names for n in (1, 3, 5)] if score else []
    return write_tables(spark, str(folder), [(f, HEADER) for f in names], lines, registry=registry, scores=scores)


def test_each_model_returns_its_own_scores(spark, tmp_path):
    encoded = spark.createDataFrame(
        [(k, "base", "ab"[k % 2], [1, 2], [1, 1]) for k in range(4)],
        "k INT, base_model_id STRING, adapter_id STRING, input_ids ARRAY<INT>, attention_mask ARRAY<INT>",
    ).coalesce(1)
    for number in range(12):
        got = score_batches(encoded, lambda base, adapter, n=number: lambda ids, mask: np.full(len(ids), float(n)), ["k"])
        assert {r.y_pred for r in got.collect()} == {float(number)}
    loads = str(tmp_path / "loads")

    def load_base(name):
        with open(loads, "a") as file:
            file.write(name + "\n")
        return 10.0

    model = SuppliedModel(load_base, lambda base, adapter: lambda ids, mask: np.full(len(ids), base + ord(adapter)))
    got = {r.k: r.y_pred for r in score_batches(encoded, model, ["k"]).collect()}
    assert got == {k: 10.0 + ord("ab"[k % 2]) for k in range(4)}
    assert open(loads).read() == "base\n"


def test_any_number_of_worst_predictions(spark, sf_small):
    few = jobs.worst_predictions_per_project(spark, sf_small, k=3).collect()
    many = jobs.worst_predictions_per_project(spark, sf_small, k=1001).collect()
    assert sorted(few) == sorted(r for r in many if r["rank"] <= 3)


def test_wide_headers_blank_cells_and_missing_labels(spark, tmp_path):
    names = ["", "issuekey", "title", "storypoint", "split_mark", *(f"extra{k}" for k in range(195))]
    rows = [["0", "A-1", "first", "NA", "train"], ["1", "A-2", "second", "3", "test"]]
    path = tmp_path / "Wide.csv"
    path.write_text("\n".join(",".join(r + [""] * (len(names) - len(r))) for r in [names, *rows]) + "\n")
    files, lines = read_export_csvs(spark, [str(path)])
    assert files.first().header == names
    assert [(r.issuekey, r.title, r.storypoint, r.split_mark) for r in lines.orderBy("line_no").collect()] == [
        ("A-1", "first", None, "train"), ("A-2", "second", 3.0, "test"),
    ]
    path.write_text("title,storypoint,split_mark\na,abc,train\n")
    with pytest.raises(Exception, match="abc"):
        read_export_csvs(spark, [str(path)])[1].collect()


def test_every_offender_is_named(spark, tmp_path):
    names = [f"file{k:02}.csv" for k in range(60)]
    folder = write_tables(spark, str(tmp_path), [(f, ["title", "split_mark"]) for f in names], [])
    with pytest.raises(ValidationError) as failure:
        jobs.ingest_issue_files(spark, folder)
    assert all(f in str(failure.value) for f in names)


def test_reports_fail_with_the_evaluation(spark, tmp_path):
    folder = tables(spark, tmp_path / "t", ["a.csv"], registry=["other"])
    for k, job in enumerate((jobs.write_project_metrics, jobs.write_run_summary)):
        out = str(tmp_path / f"out{k}")
        with pytest.raises(ValidationError):
            job(spark, folder, out_path=out)
        assert not os.path.exists(out)


def test_project_names_stay_text(spark, tmp_path):
    folder = tables(spark, tmp_path / "t", ["007.csv", "a .csv"])
    want = {"007", "a "}
    assert {r.project for r in jobs.ingest_issue_files(spark, folder).collect()} == want
    assert {r.project for r in stream_jobs.stream_ingest_issue_files(spark, folder).collect()} == want
    out = str(tmp_path / "all")
    assert {r.project for r in jobs.evaluate_all_runs(spark, folder, out).collect()} == want


def test_stream_reports_lines_when_every_file_is_bad(spark, tmp_path):
    lines = [line("a.csv", n, "t", 1.0, "test") for n in range(3)]
    folder = write_tables(spark, str(tmp_path / "t"), [("a.csv", ["title"])], lines)
    out = str(tmp_path / "out")
    assert stream_jobs.stream_ingest_issue_files(spark, folder, out).count() == 0
    assert spark.read.parquet(os.path.join(out, "rejected")).count() == 3


def test_unknown_runs_are_refused(spark, tmp_path):
    inputs = Inputs.from_tables(spark, tables(spark, tmp_path, ["a.csv"]))
    with pytest.raises(ValidationError, match="no recorded run 9"):
        EV.all_runs_evidence(inputs, [1, 9])
