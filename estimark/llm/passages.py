"""Removing passages that documents share.

A window is ``size`` consecutive words of one document. Every word covered by a
window whose words also stand, in the same order, in a document with a smaller
id is removed; windows are judged on the documents as given.

Comparing all windows would move each word ``size`` times. Instead each window
is known by its minimiser, the least hash among its runs of a few words, and
neighbouring windows with one minimiser form a super-k-mer:

1. The minimisers of all documents are counted. Those found in one document
   only can't belong to a shared window and are dropped; nothing but hashes has
   moved so far.
2. Each remaining super-k-mer travels as one packed string of words to the
   bucket of its minimiser, where sorting its windows by a 128-bit digest finds
   each one's first document.
3. Buckets over ``max_bucket`` strings (a passage or near copies in very many
   documents) are counted by window over all tasks instead, with the same
   result.

Of documents with the same text only the first takes part: every window of the
others stands in it. A hash of the text goes with each id, as ids may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.llm.words import (
    Words, mix, pieces, seeds, shingle_hashes, split_words, text_bytes, window_starts, word_hashes,
)
from estimark.session import checkpointed, ship_package

MINIMISER_WORDS = 6


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[: len(out) - span], out[span:])
        span *= 2
    return np.minimum(out[: len(out) - (width - span)], out[width - span :]) if width > span else out


def _minimisers(size: int):
    """(doc_id, text_hash, minimiser, start, windows): the super-k-mers of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column("text"))
            at = window_starts(words, size)
            if not len(at):
                continue
            runs = shingle_hashes(word_hashes(words), MINIMISER_WORDS)
            least = _least_in_window(runs, size - MINIMISER_WORDS + 1)[at]
            text = words.text[at]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
            head = np.flatnonzero(new)
            yield pa.record_batch(
                {
                    "doc_id": piece.column("doc_id").take(pa.array(text[head])),
                    "text_hash": piece.column("text_hash").take(pa.array(text[head])),
                    "minimiser": least[head].view(np.int64),
                    "start": (at[head] - words.first[text[head]]).astype(np.int32),
                    "windows": np.diff(np.append(head, len(at))).astype(np.int32),
                }
            )

    return run


def _packed(size: int):
    """One row per listed super-k-mer with its words as one string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column("text"))
            listed = piece.column("parts")
            doc = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy(zero_copy_only=False))
            part = {k: listed.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("minimiser", "start", "windows", "common")}
            begin = words.first[doc] + part["start"]
            stop = begin + part["windows"] + size - 2
            raw = words.data.tobytes()
            yield pa.record_batch(
                {
                    "minimiser": part["minimiser"],
                    "common": part["common"],
                    "doc_id": piece.column("doc_id").take(pa.array(doc)),
                    "text_hash": piece.column("text_hash").take(pa.array(doc)),
                    "start": part["start"],
                    "text": pa.array([raw[a:b].decode() for a, b in zip(words.start[begin], words.end[stop])], pa.string()),
                }
            )

    return run


def _digests(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each window starts, and its 128-bit digest in two halves.

    A sum of word hashes times powers of an odd number, taken from running
    totals, is the same wherever a window stands once divided by its power."""
    at, hashes, halves = window_starts(words, size), word_hashes(words), []
    for by in seeds(2, salt=100):
        up = np.cumprod(np.full(len(hashes) + 1, by), dtype=np.uint64)
        down = np.cumprod(np.full(len(hashes) + 1, np.uint64(pow(int(by), -1, 1 << 64))), dtype=np.uint64)
        total = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(mix(hashes ^ by) * up[:-1], out=total[1:])
        halves.append((total[at + size] - total[at]) * down[at])
    return at, halves[0], halves[1]


def _runs(doc: np.ndarray, text: np.ndarray, start: np.ndarray, size: int) -> pa.RecordBatch:
    """Word ranges covered by windows, given in order, with overlaps merged."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
    head = np.flatnonzero(new)
    last = np.append(head[1:], len(doc)) - 1 if len(doc) else head
    begin, end = start[head].astype(np.int32), (start[last] + size).astype(np.int32)
    return pa.record_batch({"doc_id": doc[head], "text_hash": text[head], "begin": begin, "end": end})


def _sorted_buckets(size: int):
    """Word ranges to remove, from packed strings that arrive bucket by bucket."""

    def judge(rows: pa.Table) -> pa.RecordBatch:
        words = split_words(rows.column("text").combine_chunks())
        at, high, low = _digests(words, size)
        row = words.text[at]
        doc, text = (rows.column(n).to_numpy()[row] for n in ("doc_id", "text_hash"))
        start = rows.column("start").to_numpy()[row] + at - words.first[row]
        order = np.lexsort((doc, low, high))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
        first = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        repeated = np.zeros(len(order), dtype=bool)
        repeated[order] = doc[order] > first
        return _runs(doc[repeated], text[repeated], start[repeated], size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for piece in pieces(batches, limit=1 << 20):
            keys = piece.column("minimiser").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
            if held and (cut or keys[0] != held[-1].column("minimiser")[-1].as_py()):
                yield judge(pa.Table.from_batches([*held, piece.slice(0, cut)]))
                held = []
            elif cut:
                yield judge(pa.Table.from_batches([piece.slice(0, cut)]))
            held.append(piece.slice(cut))
        if held:
            yield judge(pa.Table.from_batches(held))

    return run


def _windows(size: int):
    """(high, low, doc_id, text_hash, begin) of every window of the packed strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=1 << 20):
            words = split_words(piece.column("text"))
            at, high, low = _digests(words, size)
            row = words.text[at]
            yield pa.record_batch(
                {
                    "high": high.view(np.int64),
                    "low": low.view(np.int64),
                    "doc_id": piece.column("doc_id").take(pa.array(row)),
                    "text_hash": piece.column("text_hash").take(pa.array(row)),
                    "begin": (piece.column("start").to_numpy()[row] + at - words.first[row]).astype(np.int32),
                }
            )

    return run


def repeated_ranges(docs: DataFrame, size: int = 50, max_bucket: int = 1000) -> DataFrame:
    """(doc_id, text_hash, begin, end): word ranges of ``docs`` (doc_id, text) that
    are covered by windows also found in a document with a smaller id. Ranges may
    overlap. ``text_hash`` tells apart texts that share an id."""
    if size < MINIMISER_WORDS:
        raise ValueError(f"a window has {MINIMISER_WORDS} words at least")
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").filter("doc_id IS NOT NULL")
    ship_package(docs.sparkSession)
    key = ["doc_id", "text_hash"]
    texts = docs.select(*key, F.md5("text").alias("digest"))
    # Written first, as are the windows below, so that the join deals both sides
    # itself and can split a text or window that a large part of the rows has.
    first = checkpointed(texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    copies = checkpointed(texts.join(first, "digest").filter("doc_id > first").select(*key))
    parts = checkpointed(
        docs.mapInArrow(_minimisers(size), "doc_id long, text_hash long, minimiser long, start int, windows int").join(copies, key, "left_anti")
    )
    shared = (
        parts.groupBy("minimiser")
        .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
        .filter("a < b")
        .select("minimiser", (F.col("n") > max_bucket).alias("common"))
    )
    # A set, as rows may be repeated whole.
    wanted = parts.join(shared, "minimiser").groupBy(*key).agg(F.collect_set(F.struct("minimiser", "start", "windows", "common")).alias("parts"))
    packed = checkpointed(
        docs.join(wanted, key)
        .select(*key, "text", "parts")
        .mapInArrow(_packed(size), "minimiser long, common boolean, doc_id long, text_hash long, start int, text string")
    )
    usual = (
        packed.filter("NOT common")
        .select("minimiser", *key, "start", "text")
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(_sorted_buckets(size), "doc_id long, text_hash long, begin int, end int")
    )
    windows = packed.filter("common").select(*key, "start", "text").mapInArrow(_windows(size), "high long, low long, doc_id long, text_hash long, begin int")
    firsts = checkpointed(
        windows.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").drop("last")
    )
    common = windows.join(firsts, ["high", "low"]).filter("doc_id > first").select(*key, "begin", (F.col("begin") + size).alias("end"))
    whole = copies.select(*key, F.lit(0).alias("begin"), F.lit(None).cast("int").alias("end"))
    return usual.unionByName(common).unionByName(whole)


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            column = piece.column("text")
            words, (raw, at) = split_words(column), text_bytes(column)
            listed = piece.column("_ranges")
            many = listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(many)), many)
            flat = listed.flatten()
            count = words.counts
            end = flat.field("end").fill_null(-1).to_numpy(zero_copy_only=False)
            # A copy of a whole text has windows only if it is long enough.
            end = np.where(end < 0, np.where(count[doc] >= size, count[doc], 0), end)
            edge = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edge, words.first[doc] + flat.field("begin").to_numpy(zero_copy_only=False), 1)
            np.add.at(edge, words.first[doc] + end, -1)
            gone = np.cumsum(edge[:-1]) > 0
            removed = np.add.reduceat(np.append(gone, False), words.first[:-1], dtype=np.int64) * (count > 0)
            texts = column.to_pylist()
            for i in np.flatnonzero(removed):
                a, b = words.first[i], words.first[i + 1]
                # A removed word goes with the space after it.
                until = np.append(words.start[a + 1 : b], at[i + 1])
                new = np.append(True, gone[a + 1 : b] != gone[a : b - 1])
                head = np.flatnonzero(new)
                last = np.append(head[1:], b - a) - 1
                kept = [raw[words.start[a + x] : until[y]].tobytes() for x, y in zip(head, last) if not gone[a + x]]
                texts[i] = (raw[at[i] : words.start[a]].tobytes() + b"".join(kept)).decode()
            changed = {"text": pa.array(texts, pa.string()), "n_words": pa.array(count.astype(np.int64)), "n_removed": pa.array(removed)}
            kept = [n for n in piece.schema.names if n != "_ranges"]
            yield pa.record_batch({n: piece.column(n) for n in kept} | changed)

    return run


def remove_repeated_passages(docs: DataFrame, size: int = 50, max_bucket: int = 1000) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the words that a window of ``size``
    words shares with a document of smaller id, with ``n_words`` before and
    ``n_removed``; columns of these two names are replaced.

    Documents without such words keep their text as it is, null texts too. A
    row whose doc_id is null keeps its text and causes no removal. Rows that
    repeat a doc_id don't cut each other; each is cut by its own text.
    """
    docs = docs.drop("n_words", "n_removed")
    ranges = (
        repeated_ranges(docs, size, max_bucket)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("begin", "end")).alias("_ranges"))
    )
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    same = (docs["doc_id"] == ranges["doc_id"]) & (F.xxhash64(docs["text"]) == ranges["text_hash"])
    rows = docs.join(ranges, same, "left").select(*(docs[c] for c in docs.columns), "_ranges")
    return rows.mapInArrow(_cut(size), schema)
