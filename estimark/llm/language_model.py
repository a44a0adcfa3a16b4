"""Scoring texts with a language model that mixes bit predictors.

A text is its words in lower case and one end. Each word has a code of 16 bits
from its hash, and the model predicts one bit after another. Three predictors
know how often training went on with a one from the same place in the code: one
from that place alone, one together with the last very common word, which tells
the language, and one together with the word before. Their predictions are added
in the logistic domain. A gate chooses the weights by how much training has on
the bit after the word before, and each text refines its weights as it is read:
after every ``BLOCK`` tokens they follow the errors made in these. Words that
share a code are told apart by their frequency.

All counts are exact and kept for every context, so they grow with the training
texts. The contexts that the few very common words make are one table of bounded
size, which every task gets. The others stay distributed: texts are dealt out to
pieces and contexts to shards, each piece sends the codes it has after a word to
the word's shard, which adds up what all pieces have and sends back how often
training took another way at each bit of these codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.llm.words import Words, pieces, split_bytes, text_bytes, word_hashes
from estimark.session import checkpointed, ship_package

COMMON = 62
PIECE_BYTES = 6 << 20
SHARDS = 256  # more only where a shard would serve over 32 pieces' worth of text
RANGE_PAIRS = 1 << 20
END = np.uint64(0x0123456789ABCDEF)
CODES = 1 << 16
UNSEEN = 0.4  # added to the counts of zeros and of ones
BLOCK = 64
TOGETHER = 64  # texts mixed at once, few enough for a processor's cache
GATES = 16
INERTIA = 1000.0  # the more, the slower a text's weights leave the first ones
# First weights of the three predictors by gate: the word before counts for more,
# the more training has after it.
_TRUST = np.arange(GATES) / (np.arange(GATES) + 1)
START = np.stack([0 * _TRUST, 1 - _TRUST, _TRUST]).astype(np.float32)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Hashes of all words with an end after each text, and where texts begin."""
    data, at = text_bytes(texts)
    words = split_bytes(_LOWER[data], at)
    out = np.full(len(words) + len(texts), END)
    out[np.arange(len(words)) + words.text] = word_hashes(words)
    return out, words.first + np.arange(len(words.first)), words


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, limit=8 << 20):
        word, n = np.unique(_tokens(piece.column("text"))[0], return_counts=True)
        yield pa.record_batch({"word": word.view(np.int64), "n": n})


def _most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``COMMON`` most frequent words of a task's (word, c), and a row without
    a word that has the sum of all counts and how many words there are."""
    word, c, total, distinct = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 0
    for batch in batches:
        more = batch.column("c").to_numpy()
        total, distinct = total + int(more.sum()), distinct + len(more)
        word, c = np.append(word, batch.column("word").to_numpy()), np.append(c, more)
        best = np.lexsort((word, -c))[:COMMON]
        word, c = word[best], c[best]
    yield pa.record_batch({"word": pa.array([*word.tolist(), None], pa.int64()), "c": np.append(c, total), "distinct": np.append(np.zeros(len(c), np.int64), distinct)})


def _before(values: np.ndarray, first: np.ndarray, start) -> np.ndarray:
    """The value of the token before each one, ``start`` for a text's first."""
    out = np.roll(values, 1)
    out[first[:-1]] = start
    return out


def _rank(token: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Each token's number among the common ones, from 1; 0 for others."""
    at = np.searchsorted(common, token)
    return np.where(np.append(common, END)[at] == token, at + 1, 0) * (token != END)


def _spoken(rank: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The rank of the last common word before each token, which tells the language."""
    last = np.append(0, np.maximum.accumulate(np.where(rank > 0, np.arange(1, len(rank) + 1), 0))[:-1])
    return np.where(last > np.repeat(first[:-1], np.diff(first)), rank[last - 1], 0)


def _codes(token: np.ndarray) -> np.ndarray:
    return (token >> np.uint64(48)).astype(np.int64)


def _followers(token: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct tokens in order, each token's place among them, and the pair it
    makes with the one before: that one's place times ``CODES``, plus its own code.
    A text's first token follows ``END``."""
    word, of = np.unique(token, return_inverse=True)
    return word, of, _before(of, first, np.searchsorted(word, END)) * CODES + _codes(token)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs: their number, then the
    first bytes of all values, the second bytes and so on, compressed."""
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    return bytes([values.itemsize]) + zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), 1)


def _unpacked(data: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(raw.T).view(f"u{data[0]}").ravel()


def _distinct(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of many numbers below ``size``, and each one's place in them."""
    there, place = np.zeros(size, bool), np.empty(size, np.int32)
    there[values] = True
    some = np.flatnonzero(there)
    place[some] = np.arange(len(some))
    return some, place[values]


def _common_counts(common: np.ndarray):
    """How often each code comes in each context of common words: a row for each
    language and then for each frequent word before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2 * len(common) + 2) * CODES, np.uint32)
        for piece in pieces(batches, limit=PIECE_BYTES):
            token, first, _ = _tokens(piece.column("text"))
            rank, code = _rank(token, common), _codes(token)
            before = _before(np.where(token == END, 0, np.where(rank > 0, rank, -1)), first, 0)
            after = (before + len(common) + 1) * CODES + code
            np.add.at(table, _spoken(rank, first) * CODES + code, np.uint32(1))
            np.add.at(table, after[before >= 0], np.uint32(1))
        rows = [(k, _packed(row)) for k, row in enumerate(table.reshape(-1, CODES)) if row.any()]
        yield pa.record_batch({"context": pa.array([k for k, _ in rows], pa.int64()), "counts": pa.array([c for _, c in rows], pa.binary())})

    return run


def _added(parts: pa.Table) -> pa.Table:
    total = np.zeros(CODES, np.int64)
    for part in parts.column("counts"):
        total += _unpacked(part.as_py()).astype(np.int64)
    return pa.table({"context": parts.column("context")[:1], "counts": pa.array([_packed(total)], pa.binary())})


class _CommonTable:
    """Counts by context, from packed rows that are only spread out where they are used."""

    def __init__(self, common: np.ndarray, rows: dict[int, bytes], total: int):
        self.common, self.rows, self.total = common, rows, total

    @cached_property
    def upto(self) -> np.ndarray:
        """For each context, how often codes below each number came. The last row
        is for all contexts together."""
        languages = len(self.common) + 1
        out = np.zeros((2 * languages + 1, CODES + 1), np.min_scalar_type(self.total))
        for k, row in self.rows.items():
            out[k, 1:] = np.cumsum(_unpacked(row), dtype=out.dtype)
        out[-1] = out[:languages].sum(axis=0, dtype=out.dtype)
        return out

    def ways(self, context, code: np.ndarray) -> Iterator[np.ndarray]:
        """How often each context was followed by a code that starts with the same
        0, 1, ... 16 bits as the given one."""
        flat, begin = self.upto.ravel(), context * (CODES + 1)
        for bit in range(17):
            at = begin + (code >> (16 - bit) << (16 - bit))
            yield (flat[at + (CODES >> bit)] - flat[at]).astype(np.int64)


def _deal(limit: int):
    """Each task's texts in pieces of about ``limit`` bytes, compressed whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        task = TaskContext.get().partitionId() << 32
        for number, piece in enumerate(pieces(batches, limit=limit)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, piece.schema, options=options) as stream:
                stream.write_batch(piece)
            yield pa.record_batch({"piece": [task + number], "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return run


def _texts(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


def _ask(common: np.ndarray, shards: int):
    """The codes that each piece has after words that are not common, for each shard
    of these words, with their counts in the piece's training texts."""

    def codes_of(number: int, piece: pa.Table) -> pa.RecordBatch:
        token, first, _ = _tokens(piece.column("text").combine_chunks())
        word, _, after = _followers(token, first)
        rare = (_rank(word, common) == 0) & (word != END)
        some = rare[after // CODES]
        training = np.repeat(~piece.column("held_out").to_numpy(), np.diff(first))
        pairs, place = np.unique(after[some], return_inverse=True)
        counts = np.bincount(place[training[some]], minlength=len(pairs))
        word, sizes = word[rare], np.bincount(pairs // CODES, minlength=len(rare))[rare]
        shard, begin = np.unique((word >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), return_index=True)
        begin, upto = np.append(begin, len(word)), np.append(0, np.cumsum(sizes))
        words, codes = ([slice(*x) for x in zip(at[:-1], at[1:])] for at in (begin, upto[begin]))
        return pa.record_batch(
            {
                "shard": shard.astype(np.int64),
                "piece": np.full(len(shard), number),
                "words": pa.array([_packed(np.diff(word[x], prepend=np.uint64(0))) for x in words], pa.binary()),
                "sizes": pa.array([_packed(sizes[x]) for x in words], pa.binary()),
                "codes": pa.array([_packed(pairs[x] % CODES) for x in codes], pa.binary()),
                "counts": pa.array([_packed(counts[x]) for x in codes], pa.binary()),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch.column("piece").to_pylist(), batch.column("texts")):
                yield codes_of(number, _texts(packed))

    return run


def _other_ways(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each bit of a pair's code, how often training had the same context and
    earlier bits but not this one. Pairs are sorted."""
    out, above = np.empty((16, len(pairs)), np.min_scalar_type(counts.sum())), None
    for bit in range(17):
        begin = np.flatnonzero(np.diff(pairs >> (16 - bit), prepend=-1))
        here = np.repeat(np.add.reduceat(counts, begin), np.diff(np.append(begin, len(pairs))))
        if bit:
            out[bit - 1] = above - here
        above = here
    return out


def _shared_bits(pairs: np.ndarray) -> np.ndarray:
    """With how many bits each pair's code starts like the one before it, 0 if that
    has another context. Up to there, both have the same other ways."""
    digits = np.frexp((pairs[1:] ^ pairs[:-1]).astype(np.float64))[1]
    return np.append(np.zeros(min(1, len(pairs)), np.int64), np.maximum(16 - digits, 0))


def _order(shared: np.ndarray, came: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the other ways of some pairs are sent: rare words first, as small numbers
    pack well together, and without those that a pair shares with the one before.
    Returns the order and which numbers of each bit are sent."""
    order = np.argsort(came, kind="stable")
    return order, np.arange(16)[:, None] >= shared[order]


def _answer(asked: pa.Table) -> pa.Table:
    """For each piece that asked a shard, what all pieces have: how often each of its
    words came, and the other ways at each bit of its codes, most of them 0. The
    words of a large shard are added up range by range, in a block each."""
    words = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in asked.column("words").to_pylist()]
    sizes, codes, counts = ([_unpacked(x) for x in asked.column(k).to_pylist()] for k in ("sizes", "codes", "counts"))
    every, which = np.unique(np.concatenate(words), return_inverse=True)
    word_ends, ends = (np.cumsum([len(x) for x in parts])[:-1] for parts in (words, codes))
    owner, codes, counts = np.repeat(which.astype(np.int32), np.concatenate(sizes)), np.concatenate(codes), np.concatenate(counts)
    came, lengths, blocks = np.zeros(len(every), np.int64), [], []
    for some in np.array_split(np.arange(len(every)), 1 + len(owner) // RANGE_PAIRS):
        mine = np.flatnonzero((owner >= some[0]) & (owner <= some[-1]))
        pairs, place = np.unique(owner[mine].astype(np.int64) * CODES + codes[mine], return_inverse=True)
        total = np.bincount(place, weights=counts[mine]).astype(np.int64)
        came[some] = np.bincount(pairs // CODES - some[0], weights=total)
        others = _other_ways(pairs, total)
        places = np.split(place, np.searchsorted(mine, ends))
        sent = [(at, *_order(_shared_bits(pairs[at]), came[pairs[at] // CODES])) for at in places]
        lengths.append([len(at) for at in places])
        blocks.append([_packed(others[:, at[order]][needed]) for at, order, needed in sent])
    return pa.table(
        {
            "piece": asked.column("piece"),
            "shard": asked.column("shard"),
            "came": pa.array([_packed(came[at]) for at in np.split(which, word_ends)], pa.binary()),
            "lengths": pa.array(list(zip(*lengths)), pa.list_(pa.int32())),
            "others": pa.array(list(zip(*blocks)), pa.list_(pa.binary())),
        }
    )


def _received(answers: pa.Table, pairs: np.ndarray, came: np.ndarray) -> Iterator[np.ndarray]:
    """The other ways at each bit of a piece's pairs; ``came`` is how often each
    pair's word came."""
    shared, begin = _shared_bits(pairs), 0
    others = np.zeros((16, len(pairs)), np.min_scalar_type(came.max(initial=0)))
    for lengths, blocks in zip(answers.column("lengths").to_pylist(), answers.column("others").to_pylist()):
        for n, block in zip(lengths, blocks):
            order, needed = _order(shared[begin : begin + n], came[begin : begin + n])
            part = np.zeros(needed.shape, others.dtype)
            part[needed] = _unpacked(block)
            others[:, begin + order] = part
            begin += n
    for bit, own in enumerate(others):
        yield own[np.maximum.accumulate(np.where(shared <= bit, np.arange(len(own)), 0))]


def _logits(ways: Iterator[np.ndarray], gated: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """The logit of each bit of some codes being as it is, given how often training
    went each way; how often it had the whole code; and, if asked for, the gate of
    each bit, which is how many binary digits the number of times has that training
    was there."""
    above = next(ways)
    logits, gates = np.empty((len(above), 16), np.float32), np.empty((len(above), 16), np.uint8) if gated else None
    for bit, here in enumerate(ways):
        logits[:, bit] = np.log(((here + UNSEEN) / (above - here + UNSEEN)).astype(np.float32))
        if gated:
            gates[:, bit] = np.minimum(np.frexp(above.astype(np.float32))[1], GATES - 1)
        above = here
    return logits, above, gates


def _mixed(first: np.ndarray, inputs) -> np.ndarray:
    """The log probability of each text's codes. ``inputs`` gives, for some tokens,
    the three predictors' logits that each of the 16 bits is as it is, and gates."""
    size, out = np.diff(first), np.zeros(len(first) - 1)
    order = np.argsort(-size, kind="stable")
    for texts in np.split(order, range(TOGETHER, len(order), TOGETHER)):
        weights = np.repeat(START[:, None], len(texts), axis=1)
        energy = np.full(weights.shape[1:], INERTIA, np.float32)
        for begin in range(0, size[texts[0]], BLOCK):
            active = texts[: np.count_nonzero(size[texts] > begin)]  # the longest come first
            n = np.minimum(size[active] - begin, BLOCK)
            edge = np.cumsum(n) - n
            now = np.arange(n.sum()) + np.repeat(first[active] + begin - edge, n)
            logits, gate = inputs(now)
            at = (np.repeat(np.arange(len(active)) * GATES, n)[:, None] + gate).ravel()
            mine = weights[:, : len(active)]
            right = sum(x * w.ravel().take(at, mode="clip") for x, w in zip(logits, mine))
            right = 1 / (1 + np.exp(-np.maximum(right, -50)))
            out[active] += np.add.reduceat(np.log(right), edge * 16, dtype=np.float64)
            left = np.count_nonzero(size[active] > begin + BLOCK)  # texts that go on have whole blocks
            at, wrong, logits = at[: left * BLOCK * 16], 1 - right[: left * BLOCK * 16], [x[: left * BLOCK * 16] for x in logits]
            energy[:left] += np.bincount(at, sum(x * x for x in logits), left * GATES).reshape(left, GATES)
            for x, w in zip(logits, weights):
                w[:left] += np.bincount(at, wrong * x, left * GATES).reshape(left, GATES) / energy[:left]
    return out


def _score(table: _CommonTable, distinct: int):
    """Sums over each text of a piece, given what shards know of the piece's words."""

    def run(packed: pa.Table, answers: pa.Table) -> pa.Table:
        piece = _texts(packed.column("texts")[0])
        token, first, words = _tokens(piece.column("text").combine_chunks())
        word, of, after = _followers(token, first)
        after, after_of = np.unique(after, return_inverse=True)
        rank = _rank(word, table.common)
        spoken, spoken_of = _distinct(_spoken(rank[of], first) * CODES + _codes(token), len(table.upto) * CODES)
        row, rare = rank + len(table.common) + 1, (rank == 0) & (word != END)
        came = table.upto[row, -1].astype(np.int64)
        answers = answers.sort_by("shard")  # shards are ranges of words
        parts = [_unpacked(x) for x in answers.column("came").to_pylist()]
        came[rare] = np.concatenate([np.zeros(0, np.int64), *parts])

        def ways():
            context = after // CODES
            asked = rare[context]
            here, out = came[context[asked]], np.empty(len(after), np.int64)
            others = _received(answers, after[asked], here)
            for bit, often in enumerate(table.ways(row[context[~asked]], after[~asked] % CODES)):
                if bit:
                    here = here - next(others)
                out[asked], out[~asked] = here, often
                yield out.copy()

        follows, _, gates = _logits(ways(), gated=True)
        language, *_ = _logits(table.ways(spoken // CODES, spoken % CODES))
        anywhere, same_code, _ = _logits(table.ways(len(table.upto) - 1, spoken % CODES))

        def inputs(now):
            one, two = spoken_of[now], after_of[now]
            return [x.take(at, axis=0).ravel() for x, at in ((anywhere, one), (language, one), (follows, two))], gates.take(two, axis=0)

        count = came[of]
        chance = np.log10(np.maximum(count, 1) / (same_code[spoken_of] + 1))
        size = np.add.reduceat(np.append(words.end - words.start, 0), words.first[:-1]) * (words.counts > 0)
        return pa.table(
            {
                "doc_id": piece.column("doc_id"),
                "held_out": piece.column("held_out"),
                "n_tokens": np.diff(first),
                "n_known": np.add.reduceat(count > 0, first[:-1], dtype=np.int64),
                "n_bytes": size + np.diff(first),
                "base_score": np.add.reduceat(np.log10((count + 1) / (table.total + distinct + 1)), first[:-1]),
                "score": _mixed(first, inputs) / np.log(10) + np.add.reduceat(chance, first[:-1]),
            }
        )

    return run


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Score all ``docs`` (doc_id, text) with a model of those not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training has),
    train_tokens, base_score (log10 probability by add-one word frequencies),
    score (log10 probability by the model) and bits_per_byte. A null text is
    empty, a null ``held_out`` false. The scores of rows that share a doc_id are
    added. One model scores all texts, so those it learned from score higher.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.filter("NOT held_out").select("text")
    counts = training.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("c"))
    top = counts.mapInArrow(_most_frequent, "word long, c long, distinct long").collect()
    total, distinct = (sum(r[k] for r in top if r["word"] is None) for k in ("c", "distinct"))
    best = sorted((-r["c"], r["word"]) for r in top if r["word"] is not None)[:COMMON]
    common = np.setdiff1d(np.array([w for _, w in best], np.int64).view(np.uint64), [END])

    rows = training.mapInArrow(_common_counts(common), "context long, counts binary").groupBy("context").applyInArrow(_added, "context long, counts binary")
    table = _CommonTable(common, {r["context"]: bytes(r["counts"]) for r in rows.collect()}, total)

    n = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PIECE_BYTES
    # Written once, as the answers to a piece only fit the same texts in the same order.
    dealt = checkpointed(docs.mapInArrow(_deal(PIECE_BYTES), "piece long, texts binary"))
    asked = dealt.mapInArrow(_ask(common, max(min(n, SHARDS), n // 32)), "shard long, piece long, words binary, sizes binary, codes binary, counts binary")
    answers = asked.groupBy("shard").applyInArrow(_answer, "piece long, shard long, came binary, lengths array<int>, others array<binary>")
    each = dealt.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(
        _score(table, distinct), "doc_id long, held_out boolean, n_tokens long, n_known long, n_bytes long, base_score double, score double"
    )
    sums = each.groupBy("doc_id").agg(F.max("held_out").alias("held_out"), *[F.sum(x).alias(x) for x in ("n_tokens", "n_known", "n_bytes", "base_score", "score")])
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
        (-F.col("score") * np.log2(10).item() / F.col("n_bytes")).alias("bits_per_byte"),
    )
