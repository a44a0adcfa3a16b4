"""Token files against encoding whole texts. All texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from estimark.llm.token_files import TextEncoder, read_token_files, write_token_files

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizers")

TEXTS = ["", " ", "a", " a", "a  b", "a   b \n\n c", "it's  we'll\n x", "a\n  b\r\n", "é ü, (x) <|endoftext|>!", "1 2_3 _x", "\x1c a \xa0b", "日本 語", None]


def whole(name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_encode_as_whole_ones(name):
    rnd = random.Random(1)
    texts = TEXTS + ["".join(rnd.choices("ab' \n\t.,1éÀ ", k=rnd.randrange(40))) for _ in range(2000)]
    encoder = TextEncoder(os.path.join(TOKENIZERS, name), kept=100)
    for _ in range(2):
        ids, at = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == whole(name, texts)


@pytest.mark.parametrize("end_id, bits", [(2, 16), (None, 16), (70_000, 32)])
def test_token_files(spark, out_dir, end_id, bits):
    rows = [(k * 7 % len(TEXTS) - 3, t, k) for k, t in enumerate(TEXTS)] + [(None, "no id", 0), (1, "zz", 0), (1, "aa", 1)]
    name = "byte_bpe_50k.json"
    write_token_files(spark.createDataFrame(rows, "doc_id LONG, text STRING, ids INT").repartition(5), out_dir, os.path.join(TOKENIZERS, name), end_id)
    assert {r.bits for r in spark.read.parquet(os.path.join(out_dir, "files")).collect()} == {bits}
    got = sorted(read_token_files(spark, out_dir).collect(), key=lambda r: r.start + r.n_tokens / 1e6)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = [ids + [end_id] * (end_id is not None) for ids in whole(name, [r[1] for r in ordered])]
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == sorted(r[0] for r in rows if r[0] is not None)
    assert [i for r in got for i in np.frombuffer(r.ids, "<u4").tolist()] == [i for ids in want for i in ids]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert got[0].doc_id is None


def test_token_files_of_no_documents(spark, out_dir):
    docs = spark.createDataFrame([], "doc_id LONG, text STRING")
    write_token_files(docs, out_dir, os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    assert read_token_files(spark, out_dir).count() == 0
