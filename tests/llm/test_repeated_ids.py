"""Rows that repeat an id, with the same text or another. All rows are made up
for the tests."""

import random

from estimark.llm.near_duplicates import keep_one_per_class, near_duplicate_classes
from estimark.llm.passages import remove_repeated_passages
from estimark.llm.warc import read_archives, write_archives


def words(rnd, n):
    return [f"w{rnd.randrange(5000)}" for _ in range(n)]


def test_passages_are_cut_by_each_rows_own_text(spark):
    rnd = random.Random(1)
    passage, copied, alone = words(rnd, 60), words(rnd, 80), words(rnd, 70)
    texts = [
        (1, copied), (1, passage + words(rnd, 10)),
        (2, copied), (2, alone), (2, alone), (2, []),  # the first of these goes whole, its namesakes stay
        (3, words(rnd, 200) + passage), (3, ["short"]), (3, words(rnd, 5) + passage), (3, words(rnd, 5) + passage),
    ]
    seen, want = {}, []
    for doc_id, text in texts:
        for at in range(len(text) - 49):
            seen.setdefault(tuple(text[at : at + 50]), doc_id)
    for doc_id, text in texts:
        gone = {at + k for at in range(len(text) - 49) if seen[tuple(text[at : at + 50])] < doc_id for k in range(50)}
        want.append((doc_id, len(text), [w for k, w in enumerate(text) if k not in gone]))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts], "doc_id LONG, text STRING").repartition(3)
    for most in (1000, 1):
        got = [(r.doc_id, r.n_words, r.text.split()) for r in remove_repeated_passages(docs, max_bucket=most).collect()]
        assert sorted(got) == sorted(want)


def test_near_duplicates_are_judged_by_each_rows_own_text(spark):
    rnd = random.Random(2)
    first, second, alone = (" ".join(words(rnd, 100)) for _ in range(3))
    rows = [(1, first, "a"), (1, second, "b"), (2, first + " more", "c"), (2, alone, "d"), (3, second, "e"), (3, second, "e"), (4, None, "f"), (4, "", "g"), (None, first, "h")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING").repartition(3)
    got = sorted((r.doc_id or 0, r.class_id or 0) for r in near_duplicate_classes(docs).collect())
    assert got == [(0, 0), (1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (3, 1), (4, 4), (4, 4)]
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    left = sorted(r.source for r in kept.collect())
    assert left in (["a", "b", "d", "f", "h"], ["a", "b", "d", "g", "h"])


def test_archives_have_one_record_per_row(spark, out_dir):
    rows = [(1, "u", "same"), (1, "u", "same"), (1, "v", "other"), (2, "u", "same"), (2, "u", "same"), (2, "w", "third")]
    write_archives(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING"), out_dir)
    got = [(r.page_id, r.url, r.record_type, r.refers_to) for r in read_archives(spark, out_dir).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, "u", "revisit", 2)] * 2 + [(1, "v", "response", None)] + [(2, "u", "response", None)] * 2 + [(2, "w", "response", None)], key=str
    )
