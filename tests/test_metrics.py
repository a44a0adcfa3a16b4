"""Metric operators against hand-worked values and brute force. All rows are
made up for the tests."""

import math
import random
import statistics

import pytest

from estimark.operators import metrics as M
from estimark.operators.ranking import first_n_per_group, rank_within_groups

SCHEMA = "project STRING, row_ord BIGINT, y_true DOUBLE, y_pred DOUBLE, abs_error DOUBLE"


def evidence(spark, errors_by_project):
    rows = []
    for p, errs in errors_by_project.items():
        for i, e in enumerate(errs):
            rows.append((p, i, 3.0, 3.0 + e, abs(e)))
    return spark.createDataFrame(rows, SCHEMA)


def test_four_metrics_on_known_errors(spark):
    ev = evidence(spark, {"a": [0.0, 1.0, -2.0, 5.0]})
    row = M.error_metrics_per_project(ev).first()
    assert row.test_size == 4 and row.mae == 2.0
    assert math.isclose(row.rmse, math.sqrt(7.5))
    assert row.mdae == 1.5 and row.accuracy == 0.5
    acc = M.accuracy_within(ev).first()
    assert (acc.n, acc.n_within, acc.accuracy) == (4, 2, 0.5)


def test_mae_not_above_rmse(spark):
    rnd = random.Random(3)
    ev = evidence(spark, {p: [rnd.uniform(-9, 9) for _ in range(30)] for p in "abc"})
    mae = {r.project: r.mae for r in M.mae_per_project(ev).collect()}
    rmse = {r.project: r.rmse for r in M.rmse_per_project(ev).collect()}
    assert all(mae[p] <= rmse[p] + 1e-12 for p in mae)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    groups = {
        "hot": [round(rnd.uniform(0, 50), 1) for _ in range(3001)],
        "even": [rnd.choice([0.0, 1.0, 2.0, 2.0, 3.5]) for _ in range(40)],
        "one": [7.0],
        "two": [1.0, 4.0],
        "ties": [2.0] * 11,
    }
    ev = evidence(spark, groups)
    got = {r.project: r.mdae for r in M.mdae_per_project(ev).collect()}
    assert got == {p: statistics.median(v) for p, v in groups.items()}
    pooled = [v for vs in groups.values() for v in vs]
    overall = M.overall_error_metrics(ev).first()
    assert overall.mdae == statistics.median(pooled)
    assert overall.n == len(pooled)
    assert math.isclose(overall.mean_project_mae, statistics.mean(statistics.mean(v) for v in groups.values()))


def test_approximate_quantiles_are_members_within_rank_bounds(spark):
    rnd = random.Random(5)
    vals = [rnd.uniform(0, 100) for _ in range(2000)]
    ev = evidence(spark, {"a": vals})
    row = M.approx_error_quantiles(ev).first()
    ordered = sorted(vals)
    n = len(vals)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert v in vals
        rank = ordered.index(v) + 1
        assert abs(rank - math.ceil(q * n)) <= 0.01 * n
    assert row.p50 <= row.p90 <= row.p99


def test_metrics_fail_on_nan_errors(spark):
    ev = spark.createDataFrame([("a", 1, 1.0, float("nan"), float("nan"))], SCHEMA)
    with pytest.raises(Exception, match="NaN"):
        M.mae_per_project(ev).collect()


def test_block_ranking_equals_window_ranking(spark):
    rnd = random.Random(9)
    rows = []
    for p, n in (("hot", 900), ("small", 30)):
        for ln in rnd.sample(range(100_000), n):
            rows.append((p, ln, "f1" if ln % 2 else "f2"))
    df = spark.createDataFrame(rows, "project STRING, line_no BIGINT, file_name STRING")
    blocked = rank_within_groups(df, ["project"], "line_no", ["file_name"], block_width=997)
    got = {(r.project, r.line_no): r.rank for r in blocked.collect()}
    want = {}
    for p in ("hot", "small"):
        for i, ln in enumerate(sorted(x[1] for x in rows if x[0] == p)):
            want[(p, ln)] = i + 1
    assert got == want
    top = first_n_per_group(df, ["project"], ["line_no", "file_name"], 5)
    assert sorted((r.project, r.rank) for r in top.collect()) == sorted(
        (p, k) for p in ("hot", "small") for k in range(1, 6)
    )


@pytest.mark.parametrize("seed", [4, 5])
def test_exact_median_narrowing_rounds(spark, seed):
    rnd = random.Random(seed)
    groups = {
        "hot": [rnd.uniform(0, 1000) for _ in range(20001)],
        "tied": [3.0] * 5000 + [rnd.uniform(0, 9) for _ in range(101)],
        "even": [float(rnd.randint(0, 40)) for _ in range(6000)],
        "small": [1.0, 2.0, 10.0],
    }
    ev = evidence(spark, groups)
    got = M.exact_median(ev, ["project"], "abs_error", "m", max_band_rows=50)
    assert {r.project: r.m for r in got.collect()} == {p: statistics.median(v) for p, v in groups.items()}
    pooled = M.exact_median(ev, [], "abs_error", "m", max_band_rows=50).first().m
    assert pooled == statistics.median([v for vs in groups.values() for v in vs])
