"""Stretches of words that repeat with a period.

A run is a stretch of consecutive words whose words ``period`` apart are equal,
that holds the period ``min_exponent`` times and no neighbouring word extends.
Each text is compressed into a grammar first, so that a passage is searched once
however often it stands in the text:

1. Re-Pair: pairs of neighbouring symbols that occur again are replaced by a new
   symbol, the most frequent ones first, until no pair repeats. What is left is
   paired up neighbour by neighbour.
2. For each symbol, the runs across the boundary of its two halves are found once.
3. They are translated to all places that the symbol stands for, and stretches of
   one run are merged.

Texts of a batch are handled together: equal words of different texts are
different symbols, so no pair and no run crosses from one text into the next.
Memory follows the batch, or its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estimark.llm.words import Words, joined_words, mix, pieces, split_words, word_hashes
from estimark.session import ship_package

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))
# Runs of this many words have four equal words, one period apart, beside any
# boundary within them; shorter ones may not.
LEAST_WORDS = 24


class _Parts:
    """Where each symbol of a grammar stands: ``symbol``, and the words ``begin``,
    ``middle`` and ``end`` of its halves. Symbols under ``least`` words are left out."""

    def __init__(self, least: int):
        self.least = least
        self.found: list[tuple[np.ndarray, ...]] = []

    def add(self, symbol, begin, middle, end) -> None:
        long = end - begin >= self.least
        self.found.append(tuple(x[long] for x in (symbol, begin, middle, end)))

    def all(self) -> list[np.ndarray]:
        return [np.concatenate(x) for x in zip(*self.found)] if self.found else [np.zeros(0, np.int64)] * 4


def _chosen(at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which of the pairs to replace: those that outrank both overlapping ones.
    ``at`` are places of repeated pairs in order, ``rank`` a number per pair."""
    near = np.diff(at) == 1
    higher = np.ones(len(at), dtype=bool)
    higher[1:] &= ~near | (rank[1:] >= rank[:-1])
    higher[:-1] &= ~near | (rank[:-1] >= rank[1:])
    # In a row of one symbol every second pair is taken.
    new = np.ones(len(at), dtype=bool)
    new[1:] = ~near | (rank[1:] != rank[:-1])
    head = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    return higher & ((np.arange(len(at)) - head) % 2 == 0)


def grammar(words: np.ndarray, first: np.ndarray, least: int) -> list[np.ndarray]:
    """Symbols of the texts ``words[first[i]:first[i + 1]]``; see ``_Parts``.

    Equal numbers of different texts must not occur."""
    parts, n = _Parts(least), len(words)
    line, begin = words.astype(np.int64), np.arange(n)
    free = int(line.max()) + 1 if n else 0
    names, symbols = np.zeros(0, np.int64), np.zeros(0, np.int64)  # pairs that have a symbol
    maybe = np.arange(max(0, n - 1))  # places of pairs that may occur again
    while len(maybe):
        pair = line[maybe] << 32 | line[maybe + 1]
        kinds, kind, count = np.unique(pair, return_inverse=True, return_counts=True)
        again = count[kind] > 1
        maybe, pair, kind = maybe[again], pair[again], kind[again]
        if not len(maybe):
            break
        rank = np.empty(len(kinds), np.int64)
        rank[np.lexsort((mix(kinds.view(np.uint64)), count))] = np.arange(len(kinds))
        take = _chosen(maybe, rank[kind])
        at, pair = maybe[take], pair[take]
        wanted, which = np.unique(pair, return_inverse=True)
        place = np.searchsorted(names, wanted)
        known = np.zeros(len(wanted), dtype=bool)
        inside = place < len(names)
        known[inside] = names[place[inside]] == wanted[inside]
        symbol = np.empty(len(wanted), np.int64)
        symbol[known] = symbols[place[known]]
        symbol[~known] = free + np.arange((~known).sum())
        free += int((~known).sum())
        names = np.insert(names, place[~known], wanted[~known])
        symbols = np.insert(symbols, place[~known], symbol[~known])
        stop = np.append(begin, n)
        parts.add(symbol[which], begin[at], begin[at + 1], stop[at + 2])
        line[at] = symbol[which]
        stays = np.ones(len(line), dtype=bool)
        stays[at + 1] = False
        new = np.zeros(len(line), dtype=bool)
        new[maybe] = True  # a pair left for the next turn
        new[at] = True
        new[at[at > 0] - 1] = True
        line, begin, maybe = line[stays], begin[stays], np.flatnonzero(new[stays])
        maybe = maybe[maybe < len(line) - 1]
    text = np.searchsorted(first, begin, side="right") - 1
    while len(begin):
        heads = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        turn = np.arange(len(begin)) - np.repeat(heads, np.diff(np.append(heads, len(begin))))
        at = np.flatnonzero((turn[:-1] % 2 == 0) & (text[1:] == text[:-1]))
        if not len(at):
            break
        parts.add(free + np.arange(len(at)), begin[at], begin[at + 1], np.append(begin, n)[at + 2])
        free += len(at)
        begin, text = np.delete(begin, at + 1), np.delete(text, at + 1)
    return parts.all()


class _Stretches:
    """Names of all stretches of 1, 2, 4, ... words: equal stretches share a name,
    and those that occur once have a negative one of their own."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        alone = -1 - np.arange(n + 1)
        level = np.append(words.astype(np.int64), alone[n])
        self.levels, size = [level], 1
        while True:
            at = np.arange(n) if size == 1 else np.flatnonzero(level[:n] >= 0)
            at = at[at + size < n]
            at = at[level[at + size] >= 0]
            _, name, count = np.unique(level[at] << 32 | level[at + size], return_inverse=True, return_counts=True)
            again = count[name] > 1
            level = alone.copy()
            level[at[again]] = name[again]
            if not again.any() and len(self.levels) > 2:
                break
            self.levels.append(level)
            size *= 2

    def same_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are equal; ``a < b``."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            same += (self.levels[k][a + same] == self.levels[k][b + same]).astype(np.int64) << k
        return same

    def same_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and before ``b`` are equal; ``a < b``."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            at = a - same - (1 << k)
            equal = (self.levels[k][np.maximum(at, 0)] == self.levels[k][np.maximum(at, 0) + b - a]) & (at >= 0)
            same += equal.astype(np.int64) << k
        return same


def _each(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts (2, 0, 3): owners (0, 0, 2, 2, 2) and turns (0, 1, 0, 1, 2)."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def _across(stretches: _Stretches, begin, middle, end, least: int, exponent: int) -> tuple[np.ndarray, ...]:
    """(part, start, end, period) of the runs across the middle of each part.

    At least half of such a run lies on one side of the middle, so at least
    ``period / 2`` words there (and four) equal those one period away. Periods
    are searched by these stretches, longer ones for longer periods."""
    n, found = len(stretches.levels[0]), []
    for k in range(2, len(stretches.levels)):
        level, size = stretches.levels[k], 1 << k
        low, high = (1, 16) if k == 2 else (4 * size // 2, 4 * size)
        wide = np.flatnonzero(end - begin >= exponent * low)
        again = np.flatnonzero(level >= 0)
        places = np.sort(level[again] * n + again)
        most = np.minimum(high - 1, (end - begin)[wide] // exponent)
        for at, sign in ((middle[wide], 1), (middle[wide] - size, -1)):
            name = np.where(at >= 0, level[np.maximum(at, 0)], -1)
            use = name >= 0
            base = (name * n + at)[use]
            reach = most[use]
            left, right = (base + low, base + reach) if sign > 0 else (base - reach, base - low)
            # A stretch of the same name only: others are over n apart or clipped here.
            left, right = np.maximum(left, name[use] * n), np.minimum(right, name[use] * n + n - 1)
            lo, hi = np.searchsorted(places, left), np.searchsorted(places, right, side="right")
            owner, turn = _each(np.maximum(hi - lo, 0))
            period = np.abs(places[lo[owner] + turn] - base[owner])
            part = wide[use][owner]
            found.append((part, middle[part] if sign > 0 else middle[part] - period, period))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    part, x, period = (np.concatenate(f) for f in zip(*found))
    start = np.maximum(x - stretches.same_before(x, x + period), begin[part])
    stop = np.minimum(x + period + stretches.same_after(x, x + period), end[part])
    ok = (stop - start >= np.maximum(least, exponent * period)) & (start < middle[part]) & (stop > middle[part])
    part, start, stop, period = part[ok], start[ok], stop[ok], period[ok]
    return _shortest_periods(part, start, stop, period)


def _shortest_periods(part, start, stop, period) -> tuple[np.ndarray, ...]:
    """A stretch has all multiples of its period too; only the least stays."""
    order = np.lexsort((period, stop, start, part))
    part, start, stop, period = part[order], start[order], stop[order], period[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (part[1:] != part[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    return part[new], start[new], stop[new], period[new]


def find_runs(words: np.ndarray, first: np.ndarray, least: int = 24, exponent: int = 3) -> tuple[np.ndarray, ...]:
    """(start, end, period) of all runs in the texts ``words[first[i]:first[i + 1]]``,
    by start, then period. Equal numbers of different texts must not occur."""
    symbol, begin, middle, end = grammar(words, first, least)
    if not len(symbol):
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    _, one, kind = np.unique(symbol, return_index=True, return_inverse=True)
    part, start, stop, period = _across(_Stretches(words), begin[one], middle[one], end[one], least, exponent)
    # To every place of the symbol.
    places = np.argsort(kind, kind="stable")
    many = np.bincount(kind, minlength=len(one))
    owner, turn = _each(many[part])
    move = begin[places[(np.cumsum(many) - many)[part[owner]] + turn]] - begin[one][part[owner]]
    start, stop, period = start[owner] + move, stop[owner] + move, period[owner]
    # Stretches of one run lie within it.
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + stop)
    whole = np.ones(len(order), dtype=bool)
    whole[1:] = (period * (len(words) + 1) + stop)[1:] > reach[:-1]
    _, start, stop, period = _shortest_periods(np.zeros(whole.sum(), np.int64), start[whole], stop[whole], period[whole])
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _texts_with_runs(least: int, exponent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=2 << 20):
            words = split_words(piece.column("text"))
            own = mix(word_hashes(words) ^ mix(words.text.astype(np.uint64)))
            numbers = np.unique(own, return_inverse=True)[1]
            start, stop, period = find_runs(numbers, words.first, least, exponent)
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, stop, -1)
            kept = np.cumsum(edge[:-1]) == 0
            text = np.searchsorted(words.first, start, side="right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(x) for x in (start - words.first[text], stop - start, period)], ["start", "length", "period"]
            )
            runs = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(piece) + 1)).astype(np.int32), spans)
            left = Words(words.data, words.start[kept], words.end[kept], np.append(0, np.cumsum(kept))[words.first])
            added = {"n_words": pa.array(words.counts.astype(np.int64)), "runs": runs, "collapsed": joined_words(left)}
            yield pa.record_batch({n: piece.column(n) for n in piece.schema.names} | added)

    return run


def periodic_runs(docs: DataFrame, min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """``docs`` (text, ...) with ``n_words``, ``runs`` (start, length, period; in
    words, by start, then period) and ``collapsed``, the text's words joined by
    one space without those that a run repeats: of each run the first period stays.

    A null or empty text has no runs and an empty ``collapsed``. Rows are judged
    one by one, so repeated rows and ids don't matter; columns of the three new
    names are replaced. Texts stay where they are, nothing is shuffled.
    """
    if min_length < LEAST_WORDS or min_exponent < 3:
        raise ValueError(f"runs have {LEAST_WORDS} words and 3 periods at least")
    docs = docs.drop("n_words", "runs", "collapsed")
    ship_package(docs.sparkSession)
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    return docs.mapInArrow(_texts_with_runs(min_length, min_exponent), schema)


def run_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the run that repeats its period most often
    (then the first, then the shortest period), and digests of all runs and of the
    collapsed text, for each row of ``docs`` (doc_id, text)."""
    rows = periodic_runs(docs.select("doc_id", "text"))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    most = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length")))
    )
    best = rows.withColumns({"listed": F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), "most": most})
    start, period = -F.col("most")["col2"], -F.col("most")["col3"]
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        F.col("most.length").alias("length"),
        period.alias("period"),
        F.expr("(1000 * most.length) div (-most.col3)").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
