"""The default estimator and the micro-batch scorer: formulas, invariants and
agreement between the join scorer and the batch scorer. All rows are made up
for the tests."""

import math

import pytest
from pyspark.sql import functions as F

import estimark.jobs as jobs
from builders import T0, line, write_tables
from estimark.config import ModelConfig
from estimark.operators.encode import encode_fixed_length
from estimark.operators.model import fit_project_models, score_ids, with_token_ids
from estimark.operators.scoring import WeightTableModel, score_batches
from estimark.plans.inputs import Inputs


@pytest.fixture()
def tables(spark, tmp_path):
    files = [("p.csv", ["title", "storypoint", "split_mark"]), ("q.csv", ["title", "storypoint", "split_mark"])]
    lines = [
        line("p.csv", 1, "fix login bug", 2.0, "train"),
        line("p.csv", 2, "login page", 4.0, "train"),
        line("p.csv", 3, "login login", 6.0, "test"),
        line("p.csv", 4, "!!!", 1.0, "test"),
        line("q.csv", 1, "login", 10.0, "train"),
        line("q.csv", 2, "new page", 20.0, "validation"),
        line("q.csv", 3, "login page", 5.0, "test"),
    ]
    return write_tables(spark, str(tmp_path / "t"), files, lines,
                        scores=[(1, f, n, 1.0, T0) for f, n in [("p.csv", 3), ("p.csv", 4), ("q.csv", 3)]])


def weights_of(df):
    return {(r.component, r.project, r.token_id): (r.n, r.value) for r in df.collect()}


def test_weights_follow_the_formulas(spark, tables):
    cfg = ModelConfig(shrinkage=1.0)
    inputs = Inputs.from_tables(spark, tables)
    w = weights_of(fit_project_models(inputs.coerced, cfg))
    ids = {r.t: r.i for r in with_token_ids(
        spark.createDataFrame([(t,) for t in ["login", "page", "fix", "bug"]], "title STRING"), cfg, "title"
    ).select(F.col("title").alias("t"), F.col("ids")[0].alias("i")).collect()}
    assert w[("bias", "p", None)] == (2, 3.0)
    assert w[("bias", "q", None)] == (1, 10.0)
    # r: p line1 = -1, p line2 = +1, q line1 = 0; "login" occurs in all three
    assert w[("base", None, ids["login"])] == (3, pytest.approx((-1 + 1 + 0) / (3 + 1)))
    assert w[("base", None, ids["page"])] == (1, pytest.approx(1 / 2))
    assert w[("delta", "p", ids["page"])] == (1, pytest.approx((1 - 0.5) / 2))


def test_predictions_and_text_without_tokens(spark, tables):
    preds = {(r.file_name, r.line_no): r.y_pred for r in jobs.score_default_model(spark, tables).collect()}
    assert preds[("p.csv", 4)] == 3.0  # no token: the bias
    # q: bias 10; base[login] = 0 / 4, base[page] = 1 / 2, no q weight for page
    assert preds[("q.csv", 3)] == pytest.approx(10.0 + (0.0 + 0.5) / 2)


def test_test_labels_never_change_the_model(spark, tables, tmp_path):
    inputs = Inputs.from_tables(spark, tables)
    changed = inputs.tracker_issues.withColumn(
        "storypoint", F.when(F.col("split_mark") == "test", F.lit(99.0)).otherwise(F.col("storypoint"))
    )
    other = Inputs(spark=spark, issue_files=inputs.issue_files, tracker_issues=changed)
    cfg = ModelConfig()
    assert weights_of(fit_project_models(inputs.coerced, cfg)) == weights_of(fit_project_models(other.coerced, cfg))


def test_scores_do_not_depend_on_partitioning(spark, tables):
    inputs = Inputs.from_tables(spark, tables)
    cfg = ModelConfig()
    w = fit_project_models(inputs.coerced, cfg)
    rows = with_token_ids(inputs.coerced, cfg).select("file_name", "line_no", "project", "ids")
    a = {(r.file_name, r.line_no): r.y_pred for r in score_ids(rows, w, ["file_name", "line_no"], cfg.vocab_size).collect()}
    b = {(r.file_name, r.line_no): r.y_pred
         for r in score_ids(rows.repartition(5), w, ["file_name", "line_no"], cfg.vocab_size).collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k]) for k in a)


@pytest.mark.parametrize("batch_size", [1, 2, 16])
def test_batch_scorer_agrees_with_join_scorer(spark, tables, tmp_path, batch_size):
    inputs = Inputs.from_tables(spark, tables)
    cfg = ModelConfig()
    path = str(tmp_path / "weights")
    fit_project_models(inputs.coerced, cfg).write.parquet(path)
    weights = spark.read.parquet(path)
    rows = with_token_ids(inputs.coerced, cfg).select("file_name", "line_no", "project", "ids")
    joined = {(r.file_name, r.line_no): r.y_pred
              for r in score_ids(rows, weights, ["file_name", "line_no"], cfg.vocab_size).collect()}
    enc = encode_fixed_length(
        inputs.coerced.withColumn("base_model_id", F.lit("base")).withColumn("adapter_id", F.col("project")),
        F.col("title"), ["file_name", "line_no", "base_model_id", "adapter_id"], cfg.max_len,
    ).repartition(3)
    model = WeightTableModel(path, {"p": "p", "q": "q"}, cfg.vocab_size)
    batched = {(r.file_name, r.line_no): r.y_pred
               for r in score_batches(enc, model.supplied, ["file_name", "line_no"], batch_size).collect()}
    assert batched.keys() == joined.keys()
    assert all(math.isclose(batched[k], joined[k], rel_tol=1e-9, abs_tol=1e-12) for k in joined)


def test_shrinkage_grid_never_reads_test_labels(spark, tables):
    rows = jobs.tune_shrinkage_on_validation(spark, tables).collect()
    assert [r["lambda"] for r in rows] == [0.1, 1.0, 10.0, 100.0]
    assert sum(r.chosen for r in rows) == 1
    assert all(r.n == 1 for r in rows)


def test_requests_get_their_projects_model(spark, tmp_path):
    files = [("p.csv", ["title", "storypoint", "split_mark"])]
    lines = [line("p.csv", 1, "alpha", 2.0, "train"), line("p.csv", 2, "beta", 4.0, "train")]
    reqs = [
        (1, " P ", "alpha", None, T0, T0),
        (2, None, "alpha", "", T0, T0),
        (3, "zzz", "alpha", "", T0, T0),
        (1, " P ", "alpha", None, T0, T0),  # redelivery
        (4, "p", "", None, T0, T0),
    ]
    t = write_tables(spark, str(tmp_path / "t"), files, lines, requests=reqs)
    got = {r.request_id: r for r in jobs.estimate_backlog_requests(spark, t).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    # bias 3; alpha: r = -1, base = -1/2, delta = (-1 + 1/2) / 2 = -1/4
    assert got[1].project == "p" and got[1].raw == pytest.approx(2.25)
    assert got[1].estimate == 2.0 and got[1].raw_text == "2.250" and got[1].estimate_text == "2.0"
    assert got[2].project is None and got[2].raw is None and got[2].estimate_text is None
    assert got[3].project is None
    assert got[4].raw == 3.0
