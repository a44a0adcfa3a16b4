"""Phrases against counting in plain Python. All texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

import estimark.llm.phrases as phrases
from estimark.llm.phrases import collocations, frequent_prefixes

SCHEMA = "lang STRING, text STRING, phrase STRING, n INT"


def plain_collocations(rows, least, top):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for at in range(len(w)):
                for size in range(1, min(4, len(w) - at) + 1):
                    counts[lang or "und"][tuple(w[at : at + size])] += 1
    out = []
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {
            p[b : b + size]
            for p, a in found.items() for size in range(2, len(p)) for b in range(len(p) - size + 1)
            if 100 * a >= 80 * n[p[b : b + size]]
        }
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    vocabulary = [f"w{k}" for k in range(30)] + ["Été", "the", "THE", "of"]
    out = []
    for k in range(300):
        words = rnd.choices(vocabulary, [1] * 30 + [2, 20, 3, 15], k=rnd.randrange(60))
        text = "".join(w + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for w in words)
        out.append((rnd.choice(["en", "en", "fr", None]), text, "own", k))
    return [*out, ("en", None, None, None), ("de", "", "x", 1), ("en", "of the end of the day " * 200, "x", 1)]


@pytest.mark.parametrize("hot", [1, 1 / 400])
def test_collocations(spark, rows, monkeypatch, hot):
    monkeypatch.setattr(phrases, "HOT_PART", hot)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = collocations(docs, min_count=5, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 5, 40)


def test_collocations_of_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_frequent_prefixes():
    rnd = random.Random(4)
    rows = [tuple(rnd.randrange(1, 4) for _ in range(3)) for _ in range(200)] + [(2, 0, 0)] * 5
    weight = [rnd.randrange(1, 4) for _ in rows]
    want = collections.Counter()
    for row, w in zip(rows, weight):
        for size in range(1, 4):
            if row[size - 1]:
                want[row[:size]] += w
    keys = [np.array(c, np.uint64) for c in zip(*rows)]
    got = {rows[row][:size]: n for row, size, n in frequent_prefixes(keys, np.array(weight), 20)}
    assert got == {p: n for p, n in want.items() if n >= 20}
