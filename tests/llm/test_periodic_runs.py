"""Periodic runs against comparing all words at all distances. All texts are made
up for the tests."""

import hashlib
import random

import pytest

from estimark.llm.periodic_runs import periodic_runs, run_report


def plain_runs(words, least=24, exponent=3):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(least, exponent * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    out = [None, "", " \n", "a", "a " * 23, "a " * 24, "é b\t" * 5000, "x " * 30 + "y " * 30]
    for _ in range(400):
        words = []
        for _ in range(rnd.randrange(5)):
            part = [rnd.choice("abcdefgh"[: rnd.choice([1, 2, 3, 8])]) for _ in range(rnd.randrange(1, 30))]
            words += part * rnd.choice([1, 3, 5]) + part[: rnd.randrange(len(part) + 1)]
        out.append(rnd.choice([" ", "\n "]).join(words))
    return out


def test_periodic_runs(spark, texts):
    rows = [(k % 50, t, "own") for k, t in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, runs STRING").repartition(3)
    got = periodic_runs(docs)
    assert got.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    seen = {r.text: r for r in got.collect()}
    for text in texts:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in seen[text].runs] == runs
        assert seen[text].n_words == len(words)
        assert seen[text].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_run_report(spark):
    """Two runs of exponent 10 and 8, and a text without runs."""
    text = " ".join(["a", "b", "c"] * 10 + ["d", "e", "f"] * 8)
    rows = run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id LONG, text STRING")).collect()
    digest = [hashlib.sha256(t).hexdigest() for t in (b"0,30,3\n30,24,3\n", b"a b c d e f", b"")]
    assert sorted(map(tuple, rows)) == [(1, 2, 0, 30, 3, 10_000, digest[0], digest[1]), (2, 0, *[None] * 4, digest[2], digest[2])]


def test_shorter_runs_are_refused(spark):
    with pytest.raises(ValueError, match="24 words"):
        periodic_runs(spark.createDataFrame([], "text STRING"), min_length=10)
