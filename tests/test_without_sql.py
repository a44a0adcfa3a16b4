"""Queries without a reference statement, checked against brute force, an
exact equivalent or a round trip on the real tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

import estimark.jobs as jobs
from estimark.plans import evaluate as EV
from estimark.plans.inputs import Inputs


def test_approx_median_is_a_member_within_rank_bounds(spark, sf_mid):
    approx = {r.project: r for r in jobs.approx_mdae_per_project(spark, sf_mid).collect()}
    errors = {}
    for r in jobs.prediction_evidence(spark, sf_mid).collect():
        errors.setdefault(r.project, []).append(r.abs_error)
    assert approx.keys() == errors.keys()
    for p, vals in errors.items():
        ordered = sorted(vals)
        n = len(ordered)
        assert approx[p].n == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == approx[p].approx_mdae]
        assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_approx_distinct_ids_within_five_percent(spark, sf_mid):
    exact = {
        r.project: r.k
        for r in jobs.resolve_id_column(spark, sf_mid)
        .join(jobs.project_from_filename(spark, sf_mid), "file_name")
        .groupBy("project")
        .agg(F.countDistinct("issue_id").alias("k"))
        .collect()
    }
    for r in jobs.approx_distinct_issue_ids(spark, sf_mid).collect():
        assert abs(r.approx_ids - exact[r.project]) <= 0.05 * exact[r.project]


def test_supplied_model_scores_equal_the_join_scorer(spark, sf_small):
    batch = {(r.file_name, r.line_no): r.y_pred for r in jobs.score_supplied_model(spark, sf_small).collect()}
    joined = {(r.file_name, r.line_no): r.y_pred for r in jobs.score_default_model(spark, sf_small).collect()}
    assert batch and all(math.isclose(v, joined[k], rel_tol=1e-9, abs_tol=1e-12) for k, v in batch.items())


def test_supplied_request_scores_equal_the_join_scorer(spark, sf_small):
    batch = {r.request_id: r for r in jobs.score_requests_supplied_model(spark, sf_small).collect()}
    joined = {r.request_id: r.raw for r in jobs.score_requests(spark, sf_small).collect()}
    assert batch.keys() == joined.keys()
    for k, r in batch.items():
        assert math.isclose(r.raw, joined[k], rel_tol=1e-9, abs_tol=1e-12)
        assert r.estimate >= 0 and (r.estimate * 2).is_integer()


def test_run_summary_round_trip(spark, sf_small, out_dir):
    inputs = Inputs.from_tables(spark, sf_small)
    run_id = inputs.default_run_id()
    got = jobs.write_run_summary(spark, sf_small, generated_at="2026-01-02 03:04:05",
                                 out_path=os.path.join(out_dir, "summary")).first().asDict()
    run = inputs.runs.filter(F.col("run_id") == run_id).first()
    assert got == {
        "max_len": run.max_len,
        "batch_size": run.batch_size,
        "use_description": run.use_description,
        "limit_test_rows": run.limit_test_rows,
        "projects_evaluated": jobs.mae_per_project(spark, sf_small).count(),
        "generated_at": "2026-01-02 03:04:05",
        "base_model_id": run.base_model_id,
    }


@pytest.mark.parametrize("run_index", [0, 1, 2, 3])
def test_all_runs_equal_single_runs(spark, sf_small, run_index):
    inputs = Inputs.from_tables(spark, sf_small)
    run_id = sorted(inputs.run_configs())[run_index]
    together = {(r.project, r.test_size, round(r.mae, 9))
                for r in EV.all_run_metrics(EV.all_runs_evidence(inputs)).filter(F.col("run_id") == run_id).collect()}
    alone = {(r.project, r.test_size, round(r.mae, 9)) for r in jobs.mae_per_project(spark, sf_small, run_id).collect()}
    assert together == alone


def test_supplied_model_evaluation_equals_default_model_evaluation(spark, sf_small):
    inputs = Inputs.from_tables(spark, sf_small)
    cfg = inputs.run_config(inputs.default_run_id())
    assert (cfg.max_len, cfg.use_description) == (20, False)
    supplied = {(r.project, r.test_size): r.mae for r in jobs.evaluate_supplied_model(spark, sf_small).collect()}
    default = {(r.project, r.test_size): r.mae
               for r in jobs.evaluate_default_model(spark, sf_small, n=cfg.limit_test_rows).collect()}
    assert supplied.keys() == default.keys()
    assert all(math.isclose(v, default[k], rel_tol=1e-9, abs_tol=1e-12) for k, v in supplied.items())


def test_jobs_write_their_outputs(spark, sf_small, out_dir):
    import glob
    import json

    inputs = Inputs.from_tables(spark, sf_small)
    runs = sorted(inputs.run_configs())
    all_out = os.path.join(out_dir, "all")
    metrics = jobs.evaluate_all_runs(spark, sf_small, out_dir=all_out).collect()
    projects = {r.project for r in metrics}
    for run_id in runs:
        folders = {os.path.basename(p) for p in glob.glob(os.path.join(all_out, "predictions", f"run_id={run_id}", "*"))}
        assert folders == {f"for_project={p}" for p in projects}
        for folder in folders:
            assert len(glob.glob(os.path.join(all_out, "predictions", f"run_id={run_id}", folder, "*.csv"))) == 1
        assert len(glob.glob(os.path.join(all_out, "metrics", f"run_id={run_id}", "*.csv"))) == 1
        (summary_file,) = glob.glob(os.path.join(all_out, "summary", f"run_id={run_id}", "*.json"))
        summary = json.loads(open(summary_file).read())
        assert len(summary) == 7 and summary["limit_test_rows"] == inputs.run_config(run_id).limit_test_rows
    default_out = os.path.join(out_dir, "default")
    jobs.evaluate_default_model(spark, sf_small, out_dir=default_out).collect()
    for part in ("weights", "predictions", "metrics", "summary"):
        assert glob.glob(os.path.join(default_out, part, "*")), part
