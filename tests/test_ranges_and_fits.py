"""Joint weights, ranges of estimates and intervals of errors against NumPy. All
rows are made up for the tests."""

import collections
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import estimark.jobs as jobs
from builders import line, write_tables
from estimark.config import ModelConfig
from estimark.operators.intervals import mae_intervals
from estimark.operators.model import training_lines, with_token_ids
from estimark.plans import default_model as DM
from estimark.plans.inputs import Inputs

WORDS = ["fix", "login", "page", "slow", "crash", "report", "always", "together"]
HEADER = ["issuekey", "title", "storypoint", "split_mark"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rnd, lines = random.Random(6), []
    for file, n in (("big.csv", 90), ("small.csv", 25), ("untrained.csv", 5)):
        for k in range(n):
            words = rnd.choices(WORDS[:6], k=rnd.randrange(5)) + WORDS[6:] * (k % 7 == 0)
            mark = "test" if file == "untrained.csv" else ["train", "train", "validation", "test"][k % 4]
            lines.append(line(file, k, " ".join(words), float(rnd.choice([1, 2, 3, 8])), mark))
    lines.append(line("big.csv", 900, "fix", float("nan"), "train"))
    requests = [(k, p, "fix page", "", None, None) for k, p in enumerate([" BIG", "small", "untrained", None])]
    folder = str(tmp_path_factory.mktemp("tables"))
    return write_tables(spark, folder, [(f, HEADER) for f in ("big.csv", "small.csv", "untrained.csv")], lines, requests=requests)


def by_project(rows):
    out = collections.defaultdict(list)
    for r in rows:
        out[r.project].append(r)
    return out


def test_joint_weights_equal_a_dense_solution(spark, tables, out_dir):
    got = {r.project: r for r in jobs.evaluate_joint_model(spark, tables, penalty=0.5, out_dir=out_dir).collect()}
    inputs, cfg = Inputs.from_tables(spark, tables), ModelConfig()
    train, valid = (with_token_ids(x, cfg).collect() for x in (training_lines(inputs.coerced), DM.validation_lines(inputs.coerced)))
    bias = {p: np.mean([r.storypoint for r in rows]) for p, rows in by_project(train).items()}
    place = {}
    for r in train:
        for t in r.ids:
            place.setdefault((None, t), len(place))
            place.setdefault((r.project, t), len(place))

    def parts(r):
        out = np.zeros(len(place))
        for t in r.ids:
            for key in ((None, t), (r.project, t)):
                if key in place:
                    out[place[key]] += 1 / len(r.ids)
        return out

    a, y = np.array([parts(r) for r in train]), np.array([r.storypoint - bias[r.project] for r in train])
    weights = np.linalg.solve(a.T @ a + 0.5 * np.eye(len(place)), a.T @ y)
    assert set(got) == {"big", "small"}
    for project, rows in by_project(valid).items():
        error = np.mean([abs(r.storypoint - bias[project] - parts(r) @ weights) for r in rows])
        assert got[project].n == len(rows) and got[project].joint_mae == pytest.approx(error, rel=1e-9)
    written = {(r.project, r.token_id): r.value for r in spark.read.parquet(os.path.join(out_dir, "weights-joint")).collect() if r.component != "bias"}
    assert written == pytest.approx({key: weights[k] for key, k in place.items()}, abs=1e-9)


def test_ranges_hold_the_middle_of_past_errors(spark, tables, out_dir):
    got = {r.request_id: r for r in jobs.estimate_backlog_ranges(spark, tables, out_dir=out_dir).collect()}
    inputs, cfg = Inputs.from_tables(spark, tables), ModelConfig()
    weights = spark.read.parquet(os.path.join(out_dir, "weights"))
    valid = DM.validation_lines(inputs.coerced)
    preds = DM.score_default_model(inputs, weights, cfg, valid).join(valid.select("file_name", "line_no", "storypoint"), ["file_name", "line_no"])
    for request_id, project in ((0, "big"), (1, "small")):
        errors = sorted(r.storypoint - r.y_pred for r in preds.collect() if r.project == project)
        low, high = (errors[math.ceil(len(errors) * share / 10) - 1] for share in (1, 9))
        r = got[request_id]
        assert (r.project, r.low, r.high) == (project, pytest.approx(max(0, r.raw + low)), pytest.approx(max(0, r.raw + high)))
    assert [(got[k].raw, got[k].low, got[k].high) for k in (2, 3)] == [(None, None, None)] * 2
    coverage = spark.read.parquet(os.path.join(out_dir, "coverage")).collect()
    assert {r.project for r in coverage} == {"big", "small", "untrained"}


def test_mae_intervals(spark):
    rnd = np.random.default_rng(1)
    groups = {"even": rnd.random(150), "skewed": np.exp(2 * rnd.standard_normal(100)), "one": np.array([2.5]), "equal": np.ones(30)}
    rows = [(1, p, k, 0.0, float(e), float(e)) for p, errors in groups.items() for k, e in enumerate(errors)]
    evidence = spark.createDataFrame(rows, "run_id LONG, project STRING, row_ord LONG, y_true DOUBLE, y_pred DOUBLE, abs_error DOUBLE")
    got = {r.project: r for r in mae_intervals(evidence.repartition(5)).collect()}
    again = {r.project: r for r in mae_intervals(evidence.orderBy(F.desc("abs_error")).coalesce(1)).collect()}
    for project, errors in groups.items():
        r = got[project]
        assert (r.test_size, r.mae) == (len(errors), pytest.approx(errors.mean()))
        assert (r.low, r.high) == pytest.approx((again[project].low, again[project].high))
        assert errors.min() - 1e-9 <= r.low <= r.mae <= r.high <= errors.max() + 1e-9
    for project in ("even", "skewed"):
        errors, r = groups[project], got[project]
        means = rnd.choice(errors, (50_000, len(errors))).mean(axis=1)
        assert 0.01 < (means < r.low).mean() < 0.05 and 0.01 < (means > r.high).mean() < 0.05


def test_error_by_training_similarity(spark, tables):
    """Nearest titles by comparing each evaluated line with all training lines."""
    inputs = Inputs.from_tables(spark, tables)
    evidence = inputs.coerced.filter("split_mark = 'test'").selectExpr(
        "1L AS run_id", "project", "line_no AS row_ord", "title", "double(line_no) AS abs_error"
    )
    titles = collections.defaultdict(set)
    for r in training_lines(inputs.coerced).collect():
        titles[r.project].add(frozenset(r.title.split()))
    want = collections.defaultdict(list)
    for r in evidence.collect():
        own = set(r.title.split())
        near = max((10 * len(own & t) // len(own | t) for t in titles[r.project] if own | t), default=0)
        want[r.project, near if near >= 3 else 0].append(r.abs_error)
    got = DM.error_by_training_similarity(inputs, evidence).collect()
    assert {(r.project, r.nearest): (r.n, r.mae) for r in got} == {k: (len(v), pytest.approx(np.mean(v))) for k, v in want.items()}
