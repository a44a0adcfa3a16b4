"""Similar titles against comparing all pairs. All titles are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from estimark.operators import similar

ISSUES = "project STRING, file_name STRING, line_no LONG, title STRING, storypoint DOUBLE"


def titles(rnd, n):
    """Titles of which most words are among a few frequent ones."""
    return [" ".join(f"w{int(rnd.paretovariate(0.7)) % 300}" for _ in range(rnd.randint(1, 9))) for _ in range(n)]


@pytest.mark.parametrize("group_size, k, least", [(1, 1, 0.3), (4, 3, 0.3), (2, 2, 0.55), (256, 2, 1.0)])
def test_nearest_titles_are_those_of_all_pairs(spark, monkeypatch, group_size, k, least):
    monkeypatch.setattr(similar, "GROUP_SIZE", group_size)
    rnd = random.Random(7)
    issues = [(f"p{i % 2}", f"f{i % 3}", i // 3, t, float(i)) for i, t in enumerate(titles(rnd, 700))]
    asked = [(i, f"p{i % 3}", t) for i, t in enumerate([*titles(rnd, 150), "unknown w1", "", "w1 w1 W1"])]
    want = set()
    for i, project, title in asked:
        own, found = set(title.lower().split()), []
        for other, file, line, text, point in issues:
            words = set(text.split())
            share = len(own & words) / len(own | words)
            if other == project and own and share >= least:
                found.append((-share, line, file, point))
        want |= {(i, rank, file, line, -share, point) for rank, (share, line, file, point) in enumerate(sorted(found)[:k], 1)}
    requests = spark.createDataFrame(asked, "request_id LONG, project STRING, title STRING")
    got = similar.similar_past_issues(requests, spark.createDataFrame(issues, ISSUES), k, least).collect()
    assert len(got) == len(want) > 20
    assert {tuple(r) for r in got} == want


def test_compared_pairs_grow_no_faster_than_the_issues(spark, monkeypatch):
    """Titles of frequent words only: their pairs grow with the square of the rows."""
    monkeypatch.setattr(similar, "GROUP_SIZE", 16)
    compared = []
    for n in (4_000, 32_000):
        words = F.array_sort(F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.pmod(F.xxhash64("id", i), F.lit(60)).cast("string"))))
        sets = similar.checkpointed(spark.range(n).select(F.col("id").alias("set"), F.lit("p").alias("project"), words.alias("words")))
        filed = similar._groups(similar._numbered(sets, similar._dictionary(sets)), 0.5).filter("NOT wide")
        asked = filed.filter("set % 10 = 0").select("group")
        compared.append(asked.join(filed, "group").count() / n)
    assert compared[1] < 3 * compared[0]


def test_equal_titles_fill_the_places_by_line(spark):
    """More equal titles than places, next to one that is less similar."""
    issues = [("p", "f", line, "Fix login page", 1.0) for line in range(9, 0, -1)] + [("p", "f", 0, "fix login", 2.0)]
    requests = spark.createDataFrame([(1, "p", "login page: fix"), (2, "q", "fix login")], "request_id LONG, project STRING, title STRING")
    got = similar.similar_past_issues(requests, spark.createDataFrame(issues, ISSUES), 3).collect()
    assert sorted((r.request_id, r.rank, r.line_no, r.similarity) for r in got) == [(1, 1, 1, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)]


def test_words_are_compared_only_where_marks_allow_it(spark):
    """Most pairs of a group have too few common words, which marks show at once."""
    sets = spark.createDataFrame([(i, "p", sorted(set(t.split()))) for i, t in enumerate(titles(random.Random(5), 50))], "set LONG, project STRING, words ARRAY<STRING>")
    numbered = similar._numbered(sets, similar._dictionary(sets))
    plan = similar._similar_sets(numbered, numbered, 2, 0.3)._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert 0 < condition.index("bit_count") < condition.index("array_intersect")
