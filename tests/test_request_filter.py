"""The request stream with a filter of fixed size. All requests are made up for
the tests."""

import os

import pytest

from builders import T0, line, write_tables
from estimark.plans import default_model as DM
from estimark.streaming import request_filter as R
from estimark.streaming.jobs import fitted_weights, read_suggestions
from test_streaming import REQ_SCHEMA, drop_file


def request(k):
    return (k, "p", ["alpha", "beta", "gamma"][(k or 0) % 3], None, T0, T0)


def test_filter_knows_every_request_and_few_others(spark):
    ids = spark.range(4000).withColumnRenamed("id", "request_id")
    seen = R.with_requests(None, ids, words=1000)
    seen = R.with_requests(seen, ids.selectExpr("request_id + 4000000 AS request_id").limit(1), words=1000)
    assert seen.count() <= 1000
    assert R.perhaps_seen(seen, ids, words=1000).count() == 4000
    others = ids.selectExpr("request_id - 10000 AS request_id")
    assert R.perhaps_seen(seen, others, words=1000).count() < 80


@pytest.mark.parametrize("words", [2, R.WORDS])  # two words are soon full: every request is looked up
def test_each_request_once_after_restarts_and_replays(spark, tmp_path, words):
    lines = [line("p.csv", k, t, p, "train", issuekey=f"P-{k}") for k, t, p in ((1, "alpha", 2.0), (2, "beta", 4.0))]
    tables = write_tables(spark, str(tmp_path / "t"), [("p.csv", ["issuekey", "title", "storypoint", "split_mark"])], lines)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    weights = fitted_weights(spark, tables, out)

    def run():
        R.filtered_request_stream(spark, weights, landing, out, max_files_per_trigger=1, words=words).awaitTermination()
        return sorted(r.request_id for r in read_suggestions(spark, out).collect())

    drop_file(spark, [request(k) for k in (*range(60), 5)], REQ_SCHEMA, landing, "a")
    assert run() == [*range(60)]
    for name, first in (("b", 30), ("c", 0), ("d", 50)):  # each sends earlier requests again
        drop_file(spark, [request(k) for k in range(first, first + 70)], REQ_SCHEMA, landing, name)
    assert run() == [*range(120)]
    commits = os.path.join(out, "_checkpoints", "filtered_requests", "commits")
    for name in ("3", ".3.crc"):  # as if the run had stopped before its last commit
        os.remove(os.path.join(commits, name))
    assert run() == [*range(120)]
    versions = [n for n in os.listdir(os.path.join(out, "_request_filter")) if n.startswith("after-")]
    assert len(versions) <= 3
    want = {r.request_id: tuple(r) for r in DM.estimate_requests(spark.read.parquet(landing), weights).collect()}
    assert {r.request_id: tuple(r) for r in read_suggestions(spark, out).collect()} == want
