"""Edge cases of the text, split, id, rounding and format rules, on rows the
tests build. All rows are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from estimark.functions.numeric import clamp_nonnegative, format_fixed, round_to_half
from estimark.functions.text import (
    compose_eval_text,
    compose_request_text,
    is_test_mark,
    project_from_filename,
    split_category,
)
from estimark.operators.encode import encode_fixed_length
from estimark.operators.evidence import prediction_evidence


def test_project_from_filename(spark):
    names = ["Cobalt.Reef.CSV", "umberloom.tsv.csv", "My.Project.CSV", "plain", ".hidden", "a b.csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name STRING")
    got = [r[0] for r in df.select(project_from_filename("file_name")).collect()]
    assert got == ["cobalt.reef", "umberloom.tsv", "my.project", "plain", ".hidden", "a b"]


def test_test_split_is_a_substring_match(spark):
    marks = ["test", "TEST", "latest", "Test ", "train", "validation", "valid", None]
    df = spark.createDataFrame([(m,) for m in marks], "m STRING")
    kept = [r[0] for r in df.filter(is_test_mark("m")).collect()]
    assert kept == ["test", "TEST", "latest", "Test "]


def test_split_categories(spark):
    marks = ["Test ", "Train", " train ", "valid", "Validation", "dev", None]
    df = spark.createDataFrame([(m,) for m in marks], "m STRING")
    got = [r[0] for r in df.select(split_category("m")).collect()]
    assert got == ["test", "train", "train", "validation", "validation", "other", "other"]


def test_blank_description_is_dropped_for_evaluation_but_kept_for_requests(spark):
    df = spark.createDataFrame(
        [("t", " \t"), ("t", "body"), ("t", ""), ("t", " \x1c"), ("t", " x ")], "title STRING, d STRING"
    )
    ev = [r[0] for r in df.select(compose_eval_text("title", "d", True)).collect()]
    assert ev == ["t", "t\n\nbody", "t", "t", "t\n\n x "]
    assert [r[0] for r in df.select(compose_eval_text("title", "d", False)).collect()] == ["t"] * 5
    req = [r[0] for r in df.select(compose_request_text("title", "d")).collect()]
    assert req == ["t\n\n \t", "t\n\nbody", "t", "t\n\n \x1c", "t\n\n x "]


def test_request_text_with_null_description(spark):
    df = spark.createDataFrame([("NA", None)], "title STRING, d STRING")
    assert df.select(compose_request_text("title", "d")).first()[0] == "NA"


def test_encoding_is_fixed_length(spark):
    texts = ["", " ".join(f"w{i}" for i in range(20)), " ".join(f"w{i}" for i in range(21)), "Ünïcode, wörds!"]
    df = spark.createDataFrame(list(enumerate(texts)), "k INT, text STRING")
    rows = encode_fixed_length(df, F.col("text"), ["k"], max_len=20).orderBy("k").collect()
    assert [len(r.input_ids) for r in rows] == [20, 20, 20, 20]
    assert [sum(r.attention_mask) for r in rows] == [0, 20, 20, 2]
    assert rows[0].input_ids == [0] * 20
    assert rows[1].input_ids == rows[2].input_ids
    assert all(0 < i <= 50_000 for i in rows[3].input_ids[:2])


def test_token_id_hash(spark):
    # id = 1 + (first 8 hex digits of md5, unsigned) mod V
    import hashlib

    df = spark.createDataFrame([("hello",)], "text STRING")
    got = encode_fixed_length(df, F.col("text"), [], max_len=3).first().input_ids
    want = 1 + int(hashlib.md5(b"hello").hexdigest()[:8], 16) % 50_000
    assert got == [want, 0, 0]


def test_clamp(spark):
    df = spark.createDataFrame([(-0.5,), (float("nan"),), (None,), (2.0,)], "x DOUBLE")
    assert [r[0] for r in df.select(clamp_nonnegative("x")).collect()] == [0.0, 0.0, None, 2.0]


def test_round_to_half_ties_to_even(spark):
    xs = [0.25, 0.75, 1.25, 2.25, -0.75, 1.3, float("nan"), None]
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    got = [r[0] for r in df.select(round_to_half("x")).collect()]
    assert got[:6] == [0.0, 1.0, 1.0, 2.0, -1.0, 1.5]
    assert math.isnan(got[6]) and got[7] is None


def test_formats(spark):
    df = spark.createDataFrame([(0.0625,), (-1.5,), (12345.6785,), (2.25,)], "x DOUBLE")
    three = [r[0] for r in df.select(format_fixed("x", 3)).collect()]
    one = [r[0] for r in df.select(format_fixed("x", 1)).collect()]
    assert three == ["0.062", "-1.500", "12345.678", "2.250"]
    assert one == ["0.1", "-1.5", "12345.7", "2.2"]


def test_evidence_keeps_negative_raw_predictions(spark):
    df = spark.createDataFrame(
        [("f", 1, "p", "k-1", "t", 1.0, -0.5)],
        "file_name STRING, line_no BIGINT, project STRING, issue_id STRING, title STRING, storypoint DOUBLE, "
        "y_pred DOUBLE",
    )
    row = prediction_evidence(df).first()
    assert (row.y_pred, row.abs_error) == (-0.5, 1.5)


@pytest.mark.parametrize("bad", [None, float("nan")])
def test_evidence_fails_on_missing_label_or_score(spark, bad):
    df = spark.createDataFrame(
        [("f", 1, "p", "k-1", "t", bad, 1.0), ("f", 2, "p", "k-2", "t", 1.0, bad)],
        "file_name STRING, line_no BIGINT, project STRING, issue_id STRING, title STRING, storypoint DOUBLE, "
        "y_pred DOUBLE",
    )
    with pytest.raises(Exception, match="line"):
        prediction_evidence(df).collect()
