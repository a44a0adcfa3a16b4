"""Corpus operators against plain Python on small texts. All texts, labels and
pages are made up for the tests."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from estimark.llm import language_model
from estimark.llm.decontamination import benchmark_overlaps
from estimark.llm.language_model import score_texts
from estimark.llm.licences import licence_notices
from estimark.llm.mixing import mix_sources, mixing_report
from estimark.llm.near_duplicates import keep_one_per_class, near_duplicate_classes
from estimark.llm.nearest import top_k_products
from estimark.llm.passages import remove_repeated_passages
from estimark.llm.quality import fit_quality, sampled_slots, score_quality
from estimark.llm.token_counts import SegmentTree, TokenCounter, apply_edit, count_tokens_after_edits, read_vocabulary
from estimark.llm.warc import read_archives, read_record, write_archives
from estimark.llm.words import split_words, word_hashes

DOCS = "doc_id LONG, text STRING, source STRING, size INT"


def words(rnd, n, vocabulary=5000):
    return [f"w{rnd.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    passage, base = words(rnd, 70), words(rnd, 300)
    out = {k: words(rnd, rnd.randrange(1, 400)) for k in range(40)}
    for k in range(5, 12):
        out[k] = out[k][:50] + passage + out[k][50:]
    for k in range(20, 26):  # near copies of one text
        out[k] = [w if rnd.random() > 0.01 else "changed" for w in base]
    out[30], out[31], out[32] = base, base, ["same"] * 200
    rows = [(k, " ".join(w), f"s{k % 3}", k) for k, w in out.items()]
    return [*rows, (50, None, None, None), (51, "", "s1", 0), (52, " \n\t", None, 1), (None, "no id", "s1", 1)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3)


def test_repeated_passages(spark, docs, texts):
    seen, want = {}, {}
    for doc_id, text, *_ in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        w, gone = (text or "").split(), set()
        for at in range(len(w) - 49):
            if seen.setdefault(tuple(w[at : at + 50]), doc_id) < doc_id:
                gone.update(range(at, at + 50))
        want[doc_id] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    for most in (1000, 2):
        rows = remove_repeated_passages(docs, max_bucket=most)
        assert rows.columns == ["doc_id", "text", "source", "size", "n_words", "n_removed"]
        assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in rows.collect() if r.doc_id is not None} == want
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_near_duplicates(docs, texts):
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got.pop(None) is None and len(got) == len(texts) - 1
    assert {got[k] for k in (*range(20, 26), 30, 31)} == {20}
    assert got[50] == got[51] == 50
    assert all(got[k] == k for k in range(20))
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 8
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_duplicates_among_texts_that_quote_one_passage(spark):
    """Forty texts are mostly one passage, but only near duplicates of their own partner."""
    rnd = random.Random(8)
    passage, rows, want = words(rnd, 200), [], {}
    for k in range(40):
        both = words(rnd, 20) + passage
        rows += [(k, " ".join(words(rnd, 20) + both)), (k + 100, " ".join(words(rnd, 20) + both))]
        want |= {k: k, k + 100: k}
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    assert {r.doc_id: r.class_id for r in got.collect()} == want


def test_near_duplicates_with_long_passages_added_in_different_places(spark):
    rnd, rows = random.Random(11), []
    for k, vocabulary in enumerate((5000, 100)):  # few words also meet by chance
        both = words(rnd, 6000, vocabulary)
        for n, at in enumerate((500, 5500)):
            rows.append((2 * k + n, " ".join(both[:at] + words(rnd, 600, vocabulary) + both[at:])))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    assert {r.doc_id: r.class_id for r in got.collect()} == {0: 0, 1: 0, 2: 2, 3: 2}


def test_benchmark_overlaps(spark, docs, texts):
    rnd = random.Random(6)
    item = dict((t[0], t[1]) for t in texts)[7].split()[60:90]
    changed = [w if k % 13 not in (3, 9) else "other" for k, w in enumerate(item)]
    items = [(1, " ".join(changed)), (2, " ".join(words(rnd, 40))), (3, None), (4, "w1"), (None, "")]
    benchmark = spark.createDataFrame(items, "item_id LONG, text STRING")
    for block in (8_000_000, 10):
        found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, benchmark, block_chars=block).collect()}
        assert found == {(k, 1) for k in range(5, 12) if len(dict((t[0], t[1]) for t in texts)[k].split()) > 70}
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_benchmark_overlaps_whatever_case_and_punctuation(spark):
    """The items and texts are made up for the test."""
    item = "L'été dernier, nous avons trouvé une œuvre étrange dans la forêt près du château; elle était signée."
    rows = [
        (1, "un deux " + item.upper() + " trois"),
        (2, "un - deux " + item.replace(",", " ,").replace(";", " ;").replace(".", " .")),
        (3, item.replace("été", "«été»").replace(",", "").replace(";", "")),
        (4, "rien de tout cela ici , vraiment rien du tout , à aucun endroit de ce texte"),
        (5, "QUE FONT ( 2 + 2 ) ?"),
    ]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    benchmark = spark.createDataFrame([(1, item), (2, "que font ( 2 + 2 ) ?")], "item_id LONG, text STRING")
    found = {(r.doc_id, r.item_id): (r.begin, r.n_words, r.n_equal) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(1, 1): (2, 17, 17), (2, 1): (3, 19, 17), (3, 1): (0, 17, 17), (5, 2): (0, 8, 8)}


def test_mixing(spark):
    rnd = random.Random(7)
    rows = [(k, "x " * rnd.randrange(30), ["a", "b", "c", None][min(3, rnd.randrange(6))], k) for k in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    report = mixing_report(docs).toPandas()
    assert len(report) == 3000 and report["target"].groupby(report.source_size).first().sum() == pytest.approx(1.5 * report["size"].sum())
    for size, part in report.groupby("source_size"):
        assert part.target.iloc[0] <= 2 * size and abs(part.taken.sum() - part.target.iloc[0]) <= 30
    assert (report.taken <= 2 * report["size"]).all()
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    assert copies == {r.doc_id: r.copies for r in report.itertuples() if r.copies}
    assert mixing_report(docs.limit(0)).count() == 0


def test_top_k_products(spark):
    rnd = np.random.default_rng(8)
    vectors = rnd.integers(-9, 9, (400, 6))
    vectors[50:200] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (900, None), (901, [1, None])], "vec_id LONG, vector ARRAY<LONG>")
    got = collections.defaultdict(list)
    for r in top_k_products(table, "vec_id % 20 = 0", pivots=12, block_rows=40).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 400, 20):
        best = sorted((-int(vectors[q] @ vectors[k]), k) for k in range(400) if k != q)[:5]
        assert got[q] == [(k, -s) for s, k in best]
    assert top_k_products(table.limit(0), "true").count() == 0
    assert top_k_products(table.limit(2), "true").count() == 2


def test_language_model(docs, texts):
    held_out = F.col("doc_id") % 7 == 2
    got = {r.doc_id: r for r in score_texts(docs, held_out).collect()}
    split = {t[0]: [*(t[1] or "").lower().split(), None] for t in texts}
    count = collections.Counter(w for k, ws in split.items() if k is None or k % 7 != 2 for w in ws)
    n, v = sum(count.values()), len(count)
    for k, ws in split.items():
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(ws), sum(w in count for w in ws), n)
        assert got[k].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in ws))
        assert got[k].score < 0 and got[k].held_out == (k is not None and k % 7 == 2)
    assert score_texts(docs.limit(0), held_out).count() == 0


def test_language_model_mixes_bit_predictors(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 3)
    monkeypatch.setattr(language_model, "PIECE_BYTES", 5000)
    rnd = random.Random(10)
    split = {k: words(rnd, rnd.randrange(300), 90) for k in range(60)}
    code = {w: int(word_hashes(split_words(pa.array([w])))[0]) for ws in split.values() for w in ws} | {None: int(language_model.END)}
    texts = {k: [*ws, None] for k, ws in split.items()}
    single = collections.Counter(w for k, ws in texts.items() if k % 5 for w in ws)
    signed = {w: h - (h >> 63 << 64) for w, h in code.items()}
    common = set(sorted(single, key=lambda w: (-single[w], signed[w]))[:3]) - {None}

    def contexts(ws):
        language = "start"
        for before, w in zip([None, *ws], ws):
            yield (("any",), ("language", language), ("before", before)), w, f"{code[w] >> 48:016b}"
            language = w if w in common else language

    seen = collections.Counter(
        (c, bits[:n]) for k, ws in texts.items() if k % 5 for three, _, bits in contexts(ws) for c in three for n in range(17)
    )
    same_code = collections.Counter()
    for w, n in single.items():
        same_code[code[w] >> 48] += n

    def score(ws):
        total, tokens = 0.0, list(contexts(ws))
        weights = {g: [float(x) for x in language_model.START[:, g]] for g in range(16)}
        energy = dict.fromkeys(range(16), language_model.INERTIA)
        for begin in range(0, len(tokens), language_model.BLOCK):
            slope = collections.Counter()
            for three, w, bits in tokens[begin : begin + language_model.BLOCK]:
                total += math.log(max(single[w], 1) / (same_code[code[w] >> 48] + 1))
                for n, bit in enumerate(bits):
                    zeros, ones = ([seen[c, bits[:n] + b] + 0.4 for c in three] for b in "01")
                    logits = [math.log(o / z) for z, o in zip(zeros, ones)]
                    gate = min(15, seen[three[2], bits[:n]].bit_length())
                    p = 1 / (1 + math.exp(-sum(x * y for x, y in zip(logits, weights[gate]))))
                    total += math.log(p if bit == "1" else 1 - p)
                    energy[gate] += sum(x * x for x in logits)
                    for i, x in enumerate(logits):
                        slope[gate, i] += (int(bit) - p) * x
            for (gate, i), x in slope.items():
                weights[gate][i] += x / energy[gate]
        return total / math.log(10)

    docs = spark.createDataFrame([(k, " ".join(ws)) for k, ws in split.items()], "doc_id LONG, text STRING").repartition(4)
    for r in score_texts(docs, F.col("doc_id") % 5 == 0).collect():
        assert r.score == pytest.approx(score(texts[r.doc_id]), rel=1e-5)


def test_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(docs, labels.filter("doc_id % 2 = 0"))
    judged = score_quality(docs, model).join(labels.filter("doc_id % 2 = 1"), "doc_id").toPandas()
    clean = judged[(judged.quality == 1) & (judged.toxic == 0)]
    assert clean.keep.mean() > 0.95
    assert (~judged[judged.quality == 0].keep).mean() > 0.8
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "a " * 50000)], "doc_id LONG, text STRING")
    assert score_quality(odd, fit_quality(odd, labels.limit(0))).count() == 3
    assert score_quality(odd.limit(0), model).count() == 0


def test_licences(spark):
    rows = [(1, "Intro.\nReleased under the MIT license\nmore"), (2, "This work is licensed under the GNU General Public License, version 3."), (3, "a licence for nothing"), (4, None), (5, "")]
    got = {(r.doc_id, r.licence) for r in licence_notices(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()}
    assert got == {(1, "MIT"), (2, "GPL-3.0")}


def test_neighbouring_licences_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = [
        ("GPL-2.0", gnu.format("program", "General", "2")), ("GPL-3.0", gnu.format("program", "General", "3")),
        ("LGPL-2.1", gnu.format("library", "Lesser General", "2.1")), ("LGPL-3.0", gnu.format("library", "Lesser General", "3")),
        ("AGPL-3.0", gnu.format("program", "Affero General", "3")), ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
        ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."), ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
        ("CC-BY-4.0", cc.format("")), ("CC-BY-ND-4.0", cc.format("-NoDerivatives")), ("CC-BY-NC-4.0", cc.format("-NonCommercial")),
        ("CC-BY-NC-SA-4.0", cc.format("-NonCommercial-ShareAlike")), ("CC-BY-NC-ND-4.0", cc.format("-NonCommercial-NoDerivatives")),
    ]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(notices)], "doc_id LONG, text STRING")
    assert sorted((r.doc_id, r.licence) for r in licence_notices(docs).collect()) == [(k, name) for k, (name, _) in enumerate(notices)]


def test_token_counts_follow_edits(spark):
    counter, rnd = TokenCounter(read_vocabulary()), random.Random(9)
    pieces = ["a", "Word", "  ", "\n", " ", "'s", "12", "é", "!", "foo bar", " \t x", "   "]
    for _ in range(60):
        text = "".join(rnd.choices(pieces, k=rnd.randrange(1500)))
        tree = SegmentTree(*counter.leaves(text))
        for _ in range(5):
            begin, new = rnd.randrange(len(text) + 2), "".join(rnd.choices(pieces, k=rnd.choice([0, 1, 4, 200])))
            text, tree, _ = apply_edit(counter, text, tree, begin, begin + rnd.choice([0, 2, 500]), new)
            assert tree.total == (len(text), SegmentTree(*counter.leaves(text)).total[1])
    docs = spark.createDataFrame([(1, "one two"), (2, None), (3, "x")], "doc_id LONG, text STRING")
    edits = spark.createDataFrame([(1, 1, 0, 3, "three"), (2, 1, 0, 0, "new"), (9, 1, 0, 0, "?")], "doc_id LONG, seq INT, begin INT, end INT, text STRING")
    got = {r.doc_id: (r.n_chars, r.n_edits) for r in count_tokens_after_edits(docs, edits, read_vocabulary()).collect()}
    assert got == {1: (9, 1), 2: (3, 1), 3: (1, 0)}


def test_archives_round_trip(spark, out_dir):
    rows = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (3, None, None), (4, "u", ""), (5, "é", "x" * 3_000_000), (None, "n", "same")]
    write_archives(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING"), out_dir)
    got = {r.page_id: r for r in read_archives(spark, out_dir).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None),
    }
    for k, _, html in rows:
        assert got[k].payload_bytes == len(html or "")
        if got[k].record_type == "response":
            assert bytes(got[k].payload) == (html or "").encode()
    one = got[5]
    with open(one.bundle.removeprefix("file:"), "rb") as file:
        block = read_record(file.read(), one.frame, one.offset)[1]
    assert hashlib.sha1(block.partition(b"\r\n\r\n")[2]).digest() == hashlib.sha1(rows[4][2].encode()).digest()


def test_quality_learns_from_some_documents_at_any_size():
    for n_docs in (0, 1, 20_000, 10**6, 50 * 10**9, 10**13):
        assert 1 <= sampled_slots(n_docs, 20_000) <= 1 << 20
    assert sampled_slots(10**6, 20_000) == (1 << 20) // 50


def test_near_duplicates_with_words_changed_all_over(spark):
    """Pairs of texts of which every n-th word differs."""
    rnd, rows, want = random.Random(12), [], {}
    for k, (n, step) in enumerate([(100, 33), (200, 20), (1000, 15), (300, 6), (200, 4)]):
        text = words(rnd, n)
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join("other" if at % step == step // 2 else w for at, w in enumerate(text)))]
        want |= {2 * k: 2 * k, 2 * k + 1: 2 * k + (step < 9)}
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    assert {r.doc_id: r.class_id for r in got.collect()} == want
