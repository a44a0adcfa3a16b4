"""Export files, ids, limits and validation, on small tables the tests
write. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

import estimark.jobs as jobs
from builders import line, write_tables
from estimark.operators.guards import ValidationError
from estimark.plans.inputs import Inputs
from estimark.sinks.writers import read_predictions, write_predictions
from estimark.sources.exports import read_export_csvs


@pytest.fixture()
def tables(spark, tmp_path):
    files = [
        ("Alpha.CSV", ["key", "id", "title", "storypoint", "split_mark"]),
        ("beta.tsv.csv", ["issuekey", "split_mark", "title", "description", "storypoint"]),
        ("gamma.csv", ["title", "storypoint", "split_mark"]),
    ]
    lines = [
        # Descending keys with train lines between test lines.
        line("Alpha.CSV", 10, "a-30", 3.0, "test", id_="30", key="900"),
        line("Alpha.CSV", 11, "a-29", 5.0, "train", id_="29", key="901"),
        line("Alpha.CSV", 12, "a-28", 8.0, "TEST", id_=None, key="902"),
        line("Alpha.CSV", 14, "a-27", 2.0, "latest", id_="27", key="903"),
        line("Alpha.CSV", 13, "a-26", 1.0, "train", id_="26", key="904"),
        line("beta.tsv.csv", 1, "NA", 2.0, "Train", description=" \t", issuekey="B-1"),
        line("beta.tsv.csv", 2, "  spaced, \"quoted\" \\ ünï  ", 3.0, "Test ", description="x\ny",
             issuekey="B-2"),
        line("beta.tsv.csv", 3, None, 5.0, "test", description="null", issuekey="B-3"),
        line("gamma.csv", 1, "g", 1.0, "train"),
        line("gamma.csv", 2, "g2", 2.0, "test"),
    ]
    scores = [(1, f, n, 1.0 + n / 10, None) for f, n in
              [("Alpha.CSV", 10), ("Alpha.CSV", 12), ("Alpha.CSV", 14), ("beta.tsv.csv", 2), ("beta.tsv.csv", 3),
               ("gamma.csv", 2), ("gamma.csv", 2)]]
    scores = [(r, f, n, y, __import__("datetime").datetime(2025, 1, 2)) for r, f, n, y, _ in scores]
    return write_tables(spark, str(tmp_path / "tables"), files, lines, scores=scores)


def test_ids_come_from_one_column_per_file(spark, tables):
    got = {(r.file_name, r.line_no): (r.id_column, r.issue_id) for r in jobs.resolve_id_column(spark, tables).collect()}
    assert got[("Alpha.CSV", 10)] == ("id", "30")
    assert got[("Alpha.CSV", 12)] == ("id", None)  # never filled from key
    assert got[("beta.tsv.csv", 1)] == ("issuekey", "B-1")
    assert got[("gamma.csv", 1)] == (None, None)


@pytest.mark.parametrize("n,want", [(2, [10, 12]), (100, [10, 12, 14]), (None, [10, 12, 14])])
def test_first_test_lines_in_file_order(spark, tables, n, want):
    rows = jobs.head_per_project(spark, tables, n).filter(F.col("project") == "alpha").orderBy("rank").collect()
    assert [r.row_ord for r in rows] == want
    assert [r.rank for r in rows] == list(range(1, len(want) + 1))


def test_coerced_titles_and_descriptions(spark, tables):
    got = {(r.file_name, r.line_no): (r.title, r.description) for r in jobs.coerce_issue_fields(spark, tables).collect()}
    assert got[("beta.tsv.csv", 1)] == ("", " \t")
    assert got[("beta.tsv.csv", 3)] == ("", "")
    assert got[("beta.tsv.csv", 2)][0] == "  spaced, \"quoted\" \\ ünï  "
    assert got[("Alpha.CSV", 10)][1] == ""


def test_evaluation_end_to_end_writes_files(spark, tables, out_dir):
    metrics = jobs.evaluate_supplied_scores(spark, tables, out_dir=out_dir).collect()
    assert [(r.project, r.test_size) for r in metrics] == [("alpha", 3), ("beta.tsv", 2), ("gamma", 1)]
    back = read_predictions(spark, os.path.join(out_dir, "predictions")).collect()
    assert sorted(r.title for r in back if r.project == "beta.tsv") == ["", "  spaced, \"quoted\" \\ ünï  "]
    assert {r.project for r in back} == {"alpha", "beta.tsv", "gamma"}
    summary = spark.read.json(os.path.join(out_dir, "summary")).first().asDict()
    assert summary["projects_evaluated"] == 3 and summary["limit_test_rows"] == 100
    assert len(summary) == 7


def test_null_limit_is_written_as_null(spark, tmp_path, out_dir):
    from builders import T0

    t = write_tables(
        spark, str(tmp_path / "t"), [("a.csv", ["title", "storypoint", "split_mark"])],
        [line("a.csv", 1, "x", 1.0, "test")], runs=[(7, "base/test", 20, 16, False, None, T0)],
        scores=[(7, "a.csv", 1, 1.5, T0)],
    )
    jobs.evaluate_supplied_scores(spark, t, out_dir=out_dir).collect()
    text = open([os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(out_dir, "summary"))
                 for f in fs if f.endswith(".json")][0]).read()
    assert '"limit_test_rows":null' in text


def test_missing_score_fails_naming_the_line(spark, tmp_path, out_dir):
    from builders import T0

    t = write_tables(
        spark, str(tmp_path / "t"), [("a.csv", ["title", "storypoint", "split_mark"])],
        [line("a.csv", 1, "x", 1.0, "test"), line("a.csv", 2, "y", 1.0, "test")],
        scores=[(1, "a.csv", 1, 1.5, T0)],
    )
    with pytest.raises(ValidationError, match="a.csv:2"):
        jobs.evaluate_supplied_scores(spark, t, out_dir=out_dir)
    assert not os.path.exists(os.path.join(out_dir, "predictions"))


def test_validation_reports_every_offence_before_writing(spark, tmp_path, out_dir):
    files = [
        ("a.csv", ["title", "split_mark"]),
        ("A.CSV", ["title", "storypoint", "split_mark"]),
        ("b.csv", ["title", "storypoint", "split_mark"]),
        ("c.csv", ["title", "storypoint", "split_mark"]),
    ]
    lines = [
        line("a.csv", 1, "x", None, "test"),
        line("A.CSV", 1, "x", None, "test"),
        line("b.csv", 1, "x", 1.0, "train"),
        line("c.csv", 1, "x", 1.0, "test"),
    ]
    t = write_tables(spark, str(tmp_path / "t"), files, lines, registry=["a", "b"])
    report = {(r.file_name, r.check, r.detail) for r in jobs.validate_issue_files(spark, t).collect()}
    assert report == {
        ("a.csv", "missing_column", "storypoint"),
        ("a.csv", "same_project", None),
        ("A.CSV", "same_project", None),
        ("b.csv", "no_test_rows", None),
        ("c.csv", "no_model", None),
        ("a.csv", "missing_label", "1"),
        ("A.CSV", "missing_label", "1"),
    }
    with pytest.raises(ValidationError, match="no_model:c.csv"):
        jobs.evaluate_supplied_scores(spark, t, out_dir=out_dir)
    assert not os.path.exists(out_dir)
    with pytest.raises(ValidationError, match="same_project"):
        jobs.ingest_issue_files(spark, t, out_dir=out_dir)
    with pytest.raises(ValidationError, match="a.csv:storypoint"):
        jobs.check_required_columns(spark, t, strict=True)
    assert [r.project for r in jobs.projects_without_test_rows(spark, t).collect()] == ["b"]


def test_unregistered_project_fails_routing(spark, tables):
    t = Inputs.from_tables(spark, tables)
    from estimark.operators.evidence import route_project_model

    registry = t.model_registry.filter(F.col("project") != "gamma")
    with pytest.raises(ValidationError, match="gamma"):
        route_project_model(t.lines.filter(F.col("split_mark").contains("test")), registry)


def test_no_files_fails(spark, tmp_path):
    t = write_tables(spark, str(tmp_path / "t"), [], [])
    with pytest.raises(ValidationError, match="no issue export file"):
        jobs.scan_issue_files(spark, t).collect()


def test_predictions_csv_round_trip(spark, tmp_path):
    titles = ["comma, inside", 'say "hi"', "back\\slash", "trailing  ", "  leading", "ünïcödé 😀", "", "a\nb"]
    rows = [(i, None if i % 3 == 0 else f"K-{i}", "p", t, 1.0 + i, 0.1 * i - 1, abs(1.0 + i - (0.1 * i - 1)))
            for i, t in enumerate(titles)]
    ev = spark.createDataFrame(
        rows, "row_ord BIGINT, issue_id STRING, project STRING, title STRING, y_true DOUBLE, y_pred DOUBLE, "
              "abs_error DOUBLE")
    out = str(tmp_path / "pred")
    write_predictions(ev, out)
    back = [tuple(r) for r in read_predictions(spark, out).select(
        "issue_id", "project", "title", "y_true", "y_pred", "abs_error").collect()]
    assert back == [r[1:] for r in rows]  # same values, file order kept


def test_only_the_written_projects_are_replaced(spark, tmp_path):
    schema = ("row_ord BIGINT, issue_id STRING, project STRING, title STRING, y_true DOUBLE, y_pred DOUBLE, "
              "abs_error DOUBLE")
    out = str(tmp_path / "pred")
    write_predictions(spark.createDataFrame([(1, "a", "p", "t", 1.0, 1.0, 0.0), (1, "b", "q", "t", 1.0, 1.0, 0.0)],
                                            schema), out)
    write_predictions(spark.createDataFrame([(2, "c", "p", "t", 2.0, 1.0, 1.0)], schema), out)
    got = sorted((r.project, r.issue_id) for r in read_predictions(spark, out).collect())
    assert got == [("p", "c"), ("q", "b")]


def test_raw_csv_exports_bind_by_header(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "One.csv").write_text(
        'issuekey,title,storypoint,split_mark\nA-1,"Title, with comma",3,test\nA-2,"say ""hi""",5,train\n'
    )
    (folder / "two.csv").write_text(
        'split_mark,storypoint,description,title\ntest,8,"multi\nline",plain\n'
    )
    files, lines = read_export_csvs(spark, [str(folder / "One.csv"), str(folder / "two.csv")])
    headers = {r.file_name: r.header for r in files.collect()}
    assert headers["two.csv"] == ["split_mark", "storypoint", "description", "title"]
    got = {(r.file_name, r.line_no): r for r in lines.collect()}
    assert got[("One.csv", 1)].title == "Title, with comma" and got[("One.csv", 1)].storypoint == 3.0
    assert got[("One.csv", 2)].title == 'say "hi"'
    assert got[("two.csv", 1)].title == "plain" and got[("two.csv", 1)].description == "multi\nline"
    assert got[("two.csv", 1)].split_mark == "test" and got[("two.csv", 1)].issuekey is None


def test_malformed_label_in_raw_export_fails(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "bad.csv").write_text("title,storypoint,split_mark\nx,abc,test\n")
    _, lines = read_export_csvs(spark, str(folder / "bad.csv"))
    with pytest.raises(Exception, match="(?i)cast|abc"):
        lines.collect()


def test_no_matching_export_file_fails(spark, tmp_path):
    with pytest.raises(ValidationError, match="no export file matches"):
        read_export_csvs(spark, str(tmp_path / "missing" / "*.csv"))


def test_prediction_files_bind_by_header(spark, tmp_path):
    from estimark.sources.prediction_files import metrics_from_prediction_files

    folder = tmp_path / "out"
    for project, body in {
        "a": 'issue_id,project,title,y_true,y_pred,abs_error\nK-1,a,"x, ""y""",3.0,1.0,2.0\n,a,"",1.0,1.5,0.5\n',
        # Columns in another order, as a hand-edited file might have them.
        "b": "y_pred,y_true,project,title,issue_id,abs_error\n4.0,2.0,b,t,K-9,2.0\n",
    }.items():
        (folder / "predictions" / f"for_project={project}").mkdir(parents=True)
        (folder / "predictions" / f"for_project={project}" / "part-0.csv").write_text(body)
    (folder / "metrics").mkdir()
    (folder / "metrics" / "part-0.csv").write_text("project,test_size,mae\na,2,1.25\nb,1,2.5\n")
    got = {r.project: tuple(r) for r in metrics_from_prediction_files(
        spark, str(folder / "predictions"), str(folder / "metrics")).collect()}
    assert got == {"a": ("a", 2, 1.25, 1.25, True), "b": ("b", 1, 2.0, 2.5, False)}
