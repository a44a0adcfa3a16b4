"""What the language model's pieces and shards tell each other about words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from estimark.llm import language_model

SHARDS = 3


@pytest.fixture(scope="module")
def dealt():
    """Three pieces of text made up for the test: few words are frequent, most are rare."""
    rnd = np.random.default_rng(3)
    pieces = []
    for number in range(3):
        texts = [" ".join(f"w{k:05}" for k in rnd.zipf(1.2, 400) % 60000) for _ in range(300)]
        rows = pa.table({"doc_id": np.arange(300), "text": texts, "held_out": np.arange(300) % 7 == 2})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as stream:
            stream.write_table(rows)
        pieces.append(pa.record_batch({"piece": [number], "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())}))
    return pieces


def asked_and_answered(dealt):
    common = np.zeros(0, np.uint64)
    asked = pa.Table.from_batches(list(language_model._ask(common, SHARDS)(iter(dealt))))
    return asked, pa.concat_tables([language_model._answer(asked.filter(pc.equal(asked["shard"], k))) for k in range(SHARDS)])


def test_counts_take_less_room_than_texts(dealt):
    asked, answers = asked_and_answered(dealt)
    assert asked.nbytes + answers.nbytes < 0.8 * sum(x.nbytes for x in dealt)


def test_large_shards_are_added_up_range_by_range(dealt, monkeypatch):
    def scores():
        table = language_model._CommonTable(np.zeros(0, np.uint64), {}, 10**6)
        _, answers = asked_and_answered(dealt)
        return [language_model._score(table, 1000)(pa.Table.from_batches([x]), answers.filter(pc.equal(answers["piece"], k))) for k, x in enumerate(dealt)]

    whole = scores()
    monkeypatch.setattr(language_model, "RANGE_PAIRS", 5000)
    assert scores() == whole
