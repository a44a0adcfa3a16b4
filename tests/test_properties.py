"""Column rules against plain Python statements of the same rules, on
generated values."""

import hashlib
import math

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estimark.functions.numeric import clamp_nonnegative, format_fixed, round_to_half
from estimark.functions.text import is_blank, project_from_filename, token_ids

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
halves = st.integers(min_value=-4000, max_value=4000).map(lambda k: k / 4)  # exact quarter points: ties
scores = st.lists(st.one_of(finite, halves, st.just(float("nan")), st.just(-0.0)), min_size=1, max_size=40)


def py_clamp(x):
    return 0.0 if math.isnan(x) or x < 0 else x


@SETTINGS
@given(scores)
def test_clamp_round_and_format(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    rows = df.select(
        clamp_nonnegative("x").alias("c"),
        round_to_half("x").alias("r"),
        format_fixed("x", 3).alias("f3"),
    ).collect()
    for x, row in zip(xs, rows):
        assert row.c == py_clamp(x) or (math.isnan(x) and row.c == 0.0)
        if math.isnan(x):
            assert math.isnan(row.r)
        else:
            assert row.r == round(x * 2) / 2
            assert row.f3 == f"{x:.3f}"


names = st.text(alphabet="abcXYZ._- 1", min_size=1, max_size=12)


@SETTINGS
@given(st.lists(names, min_size=1, max_size=30))
def test_project_names(spark, files):
    def py_project(name):
        i = name.rfind(".")
        return (name[:i] if i > 0 else name).lower()

    df = spark.createDataFrame([(f,) for f in files], "f STRING")
    got = [r[0] for r in df.select(project_from_filename("f")).collect()]
    assert got == [py_project(f) for f in files]


spaces = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       　"
texts = st.text(alphabet=spaces + "aZ9é,.-_'\"", max_size=30)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=30))
def test_blank_rule_is_pythons_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(is_blank("v")).collect()]
    assert got == [v.strip() == "" for v in values]


words = st.text(alphabet="abcdeé ÀÉ09-_,.!?\n\t", max_size=60)


@SETTINGS
@given(st.lists(words, min_size=1, max_size=20))
def test_token_ids(spark, values):
    def py_ids(text, max_len=20, vocab=50_000):
        toks = regex.findall(r"[\p{L}\p{N}]+", text.lower())[:max_len]
        return [1 + int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % vocab for t in toks]

    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(token_ids(F.col("v"), 50_000, 20)).collect()]
    assert got == [py_ids(v) for v in values]
