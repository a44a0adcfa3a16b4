"""Collocations: phrases of two to four words that stay together.

Counting every phrase would shuffle each text several times over, and nearly all
phrases are rare. Instead:

1. Words and pairs of neighbouring words are counted, pairs by a 64-bit hash.
2. Each place whose leading pair is frequent becomes a suffix pointer: up to four
   words from there to the end of the piece. Equal ones of a batch are added up,
   and all travel to the partition of their leading pair.
3. There a multikey three-way quicksort splits them by language, first word, second
   word and so on. The size of a partition of equal words is the phrase's count,
   and a partition smaller than ``min_count`` is left unsorted.

A pair that holds a large part of all places would fill one partition. The phrases
of such pairs are added up like ordinary counts, which has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estimark.llm.words import Words, mix, packed_words, pieces, seeds, split_bytes, split_words, text_bytes, word_hashes
from estimark.session import checkpointed, ship_package

LONGEST = 4
# Frequent pairs are known to the tasks by a bit each in a table of this many bits.
# Where two pairs share a bit, some rare suffixes travel too; counts stay exact.
FILTER_BITS = 1 << 26
# A pair is hot if it is more than this part of all words or stands in more places
# than a task should hold; of the latter there are a million at most.
HOT_PART, HOT_PLACES, MOST_HOT = 1 / 4096, 10_000_000, 1 << 20
# Bytes of text that a task handles at once.
PIECE = 2 << 20

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[[10, 11, 12, 13, *b".,;:!?"]] = 10


class _Places:
    """The words of a batch and the phrases that begin at each."""

    def __init__(self, piece: pa.RecordBatch):
        data, at = text_bytes(piece.column("text"))
        self.words: Words = split_bytes(_FOLDED[data], at)
        text = self.words.text
        self.language = piece.column("language").to_numpy().view(np.uint64)[text]
        self.lang = piece.column("lang")
        self.text = text
        self.hashes = word_hashes(self.words)
        line = np.append(0, np.cumsum(self.words.data == 10))[self.words.start] + text
        # How many of the next words are in the same piece.
        self.room = np.zeros(len(line), np.int64)
        for k in range(1, LONGEST):
            self.room[: len(line) - k] += line[k:] == line[: len(line) - k]

    def phrase(self, size: int, at: np.ndarray) -> np.ndarray:
        """A hash of the ``size`` words from each place on, and of the language."""
        out = self.language[at].copy()
        for k, by in enumerate(seeds(size, salt=200)):
            out += self.hashes[at + k] * by
        return mix(out)

    def rows(self, at: np.ndarray, size: np.ndarray) -> dict[str, pa.Array]:
        """``lang`` and ``phrase`` of the ``size`` words from each place on."""
        if not len(at):
            return {"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string())}
        data, begin = packed_words(self.words)
        raw, last = data.tobytes(), at + size - 1
        end = begin[last] + self.words.end[last] - self.words.start[last]
        texts = [raw[a:b] for a, b in zip(begin[at].tolist(), end.tolist())]
        return {"lang": self.lang.take(pa.array(self.text[at])), "phrase": pa.array(texts, pa.string())}


def _added_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key stands first, and how often it occurs."""
    return np.unique(keys, return_index=True, return_counts=True)[1:]


def _words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a batch: words by (lang, phrase), all words by (lang) and pairs by
    their hash."""
    for piece in pieces(batches, limit=PIECE):
        places = _Places(piece)
        if not len(places.words):
            continue
        first, n = _added_up(places.phrase(1, np.arange(len(places.words))))
        one = places.rows(first, np.ones(len(first), np.int64))
        yield pa.record_batch(one | {"pair": pa.nulls(len(n), pa.int64()), "n": n})
        totals = pa.table({"lang": places.lang, "n": places.words.counts}).group_by("lang").aggregate([("n", "sum")])
        none = {"phrase": pa.nulls(len(totals), pa.string()), "pair": pa.nulls(len(totals), pa.int64())}
        yield pa.record_batch({"lang": totals["lang"].combine_chunks(), **none, "n": totals["n_sum"].combine_chunks()})
        pair, n = np.unique(places.phrase(2, np.flatnonzero(places.room)), return_counts=True)
        none = {"lang": pa.nulls(len(n), pa.string()), "phrase": pa.nulls(len(n), pa.string())}
        yield pa.record_batch({**none, "pair": pair.view(np.int64), "n": n})


def _suffixes(filter_: Broadcast, hot: np.ndarray):
    """(lang, phrase, pair, n): up to four words from each place on whose leading
    pair is frequent and not hot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = filter_.value
        for piece in pieces(batches, limit=PIECE):
            places = _Places(piece)
            at = np.flatnonzero(places.room)
            pair = places.phrase(2, at)
            slot = (pair % np.uint64(FILTER_BITS)).astype(np.int64)
            use = (frequent[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool) & ~np.isin(pair, hot)
            at, pair = at[use], pair[use]
            size = np.minimum(places.room[at], LONGEST - 1) + 1
            keys = pair.copy()
            for k in range(3, LONGEST + 1):
                keys[size == k] = places.phrase(k, at[size == k])
            first, n = _added_up(keys)
            yield pa.record_batch(places.rows(at[first], size[first]) | {"pair": pair[first].view(np.int64), "n": n})

    return run


def _hot_phrases(hot: np.ndarray):
    """(lang, phrase, n): phrases of a batch that begin with a hot pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=PIECE):
            places = _Places(piece)
            at = np.flatnonzero(places.room)
            at = at[np.isin(places.phrase(2, at), hot)]
            for k in range(2, LONGEST + 1):
                some = at[places.room[at] >= k - 1]
                first, n = _added_up(places.phrase(k, some))
                yield pa.record_batch(places.rows(some[first], np.full(len(first), k)) | {"n": n})

    return run


def frequent_prefixes(keys: list[np.ndarray], weight: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(row, columns, total weight) of every prefix of the rows of ``keys`` (one
    array per column; 0 ends a row) that weighs at least ``least``, by multikey
    three-way quicksort of pointers to the rows."""
    order, found = np.arange(len(weight)), []
    parts = [(0, len(order), 0)]
    while parts:
        begin, end, depth = parts.pop()
        rows = order[begin:end]
        if weight[rows].sum() < least:
            continue
        column = keys[depth][rows]
        pivot = column[len(column) // 2]
        less, more = column < pivot, column > pivot
        same = rows[~(less | more)]
        low = begin + np.count_nonzero(less)
        high = low + len(same)
        order[begin:low], order[high:end] = rows[less], rows[more]
        order[low:high] = same
        parts += [(begin, low, depth), (high, end, depth)]
        if pivot:
            total = int(weight[same].sum())
            if total >= least:
                found.append((int(same[0]), depth + 1, total))
                if depth + 1 < len(keys):
                    parts.append((low, high, depth + 1))
    return found


def _sorted_suffixes(least: int):
    """(lang, phrase, n) of frequent phrases, from suffixes that arrive pair by pair."""

    def count(rows: pa.Table) -> pa.RecordBatch:
        words = split_words(rows.column("phrase").combine_chunks())
        hashes = np.append(word_hashes(words) | np.uint64(1), np.uint64(0))
        keys = [rows.column("language").to_numpy().view(np.uint64) | np.uint64(1)]
        for k in range(LONGEST):
            keys.append(hashes[np.where(words.counts > k, words.first[:-1] + k, len(words))])
        found = [f for f in frequent_prefixes(keys, rows.column("n").to_numpy(), least) if f[1] > 2]
        row, depth, n = np.array(found, np.int64).reshape(-1, 3).T
        raw, last = words.data.tobytes(), words.first[row] + depth - 2
        texts = [raw[a:b] for a, b in zip(words.start[words.first[row]].tolist(), words.end[last].tolist())]
        lang = rows.column("lang").combine_chunks().take(pa.array(row))
        return pa.record_batch({"lang": lang, "phrase": pa.array(texts, pa.string()), "n": n})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for piece in pieces(batches, "phrase", PIECE):
            pair = piece.column("pair").to_numpy()
            cut = int(np.searchsorted(pair, pair[-1]))  # the last pair may go on
            if cut or (held and pair[0] != held[-1].column("pair")[-1].as_py()):
                if held or cut:
                    yield count(pa.Table.from_batches([*held, piece.slice(0, cut)]))
                held = []
            held.append(piece.slice(cut))
        if held:
            yield count(pa.Table.from_batches(held))

    return run


def phrase_counts(docs: DataFrame, min_count: int = 30) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of all words and phrases of up to four words that occur
    at least ``min_count`` times, and ``lang, n`` with the number of all words.

    Letters A to Z are lower-cased. Phrases don't reach over line ends and the
    marks ``.,;:!?``. A null ``lang`` is ``und``, a null text has no words.
    """
    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")
    counts = rows.mapInArrow(_words_and_pairs, "lang string, phrase string, pair long, n long")
    counts = counts.groupBy("lang", "phrase", "pair").agg(F.sum("n").alias("n"))
    counts = checkpointed(counts.filter(f"n >= {min_count} OR (phrase IS NULL AND pair IS NULL)"))
    totals = counts.filter("phrase IS NULL AND pair IS NULL").select("lang", "n")
    pairs = counts.filter("pair IS NOT NULL").select("pair", "n")

    slot = F.pmod(F.col("pair"), F.lit(FILTER_BITS)) + 1
    bits = pairs.groupBy(F.bitmap_bucket_number(slot).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    frequent = np.zeros(FILTER_BITS // 8, np.uint8)
    for k, block in bits.collect():
        frequent[(k - 1) * 4096 : k * 4096] = np.frombuffer(block, np.uint8)
    words = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    most = max(min(words * HOT_PART, HOT_PLACES), words / MOST_HOT)
    hot = np.array([r[0] for r in pairs.filter(F.col("n") > most).select("pair").collect()], np.int64).view(np.uint64)

    filter_ = docs.sparkSession.sparkContext.broadcast(frequent)
    usual = (
        rows.mapInArrow(_suffixes(filter_, hot), "lang string, phrase string, pair long, n long")
        .withColumn("language", F.xxhash64("lang"))
        .repartition("pair")
        .sortWithinPartitions("pair")
        .mapInArrow(_sorted_suffixes(min_count), "lang string, phrase string, n long")
    )
    common = rows.mapInArrow(_hot_phrases(hot), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    phrases = usual.unionByName(common.filter(f"n >= {min_count}")) if len(hot) else usual
    singles = counts.filter("phrase IS NOT NULL").select("lang", "phrase", "n")
    return checkpointed(phrases.unionByName(singles)), totals


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two where that scores least; the
    parts occur ``l`` and ``r`` times, and ``score`` is 2,000,000 a / (l + r),
    rounded down: a million if no part is ever seen without the other. The
    earliest cut counts on a tie. ``n`` is the number of words in the language. A
    phrase within a longer one that occurs at least 0.8 times as often is left out.
    Ties in score go to the more frequent phrase, then by the phrase's bytes.
    """
    counts, totals = phrase_counts(docs, min_count)
    words = F.split("phrase", " ")
    phrases = counts.withColumn("w", words).filter(F.size("w") > 1).withColumnRenamed("n", "a")

    def part(begin, size):
        return F.array_join(F.slice("w", begin, size), " ")

    cuts = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # As decimals, since the product may pass 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div CAST(l + r AS DECIMAL(20, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(w) - 1), s -> transform(sequence(1, size(w) - s + 1), b -> array_join(slice(w, b, s), ' '))))"
    )
    within = phrases.filter(F.size("w") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
    within = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(within, ["lang", "phrase"], "left").filter("longer IS NULL OR 100 * longer < 80 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
