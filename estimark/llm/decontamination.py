"""Finding benchmark passages in documents, also when words were changed.

A spaced seed hashes some of the words in a short span and ignores the others,
at fixed positions. The seeds of all benchmark items are looked up among those
of the documents. Around each hit the item is laid over the document and equal
words are counted, so substituted words don't hide a passage.

Words are compared in lower case and without punctuation and symbols. Texts are
read twice: with the words that are nothing but those, and without them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.llm.words import Words, mix, pieces, seeds, split_words, window_starts, word_hashes
from estimark.session import checkpointed, ship_package

# 1: the word counts, 0: it is ignored. Among them they find every passage of
# 13 words of which any two were replaced.
MASKS = ("110111", "11010011")
PASSAGE = 13
# With these also every item of 6 to 12 words of which a fifth was replaced. They
# meet by chance more often, so only such items are looked up by them.
SHORT_MASKS = ("1111", "11011")
LEAST = 6


def _readings(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """(words, their hashes, their places in their text), first of all words and
    then without those that are only punctuation and symbols."""
    # In upper case first: Greek has two small sigmas.
    lower = pc.utf8_lower(pc.utf8_upper(texts))
    words = split_words(lower)
    dotted = split_words(pc.replace_substring_regex(lower, r"[\p{P}\p{S}]", "."))
    kept = dotted.data != ord(".")
    at = np.append(0, np.cumsum(kept))
    start, end = at[dotted.start], at[dotted.end]
    bare, whole = np.flatnonzero(start < end), np.flatnonzero(start == end)
    first = np.searchsorted(bare, words.first)
    spoken = Words(dotted.data[kept], start[bare], end[bare], first)
    hashes = np.empty(len(words), dtype=np.uint64)
    hashes[bare] = word_hashes(spoken)
    hashes[whole] = word_hashes(Words(words.data, words.start[whole], words.end[whole], words.first))
    inside = np.arange(len(words)) - words.first[words.text]
    yield words, hashes, inside
    yield spoken, hashes[bare], inside[bare]


def _seeds(words: Words, hashes: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    at = window_starts(words, len(mask))
    out = np.zeros(len(at), dtype=np.uint64)
    for k, by in enumerate(seeds(len(mask), salt=500)):
        if mask[k] == "1":
            out += hashes[at + k] * by
    return at, mix(out)


def _overlap(doc: np.ndarray, item: np.ndarray, shift: int, similarity: float) -> tuple[int, int, int] | None:
    """(first word, words, equal words) of the passage that ``item``, laid over
    ``doc`` from word ``shift`` on, has in common with it; None if too few are equal."""
    a, b = max(0, shift), min(len(doc), shift + len(item))
    size = min(PASSAGE, len(item))
    if b - a < size:
        return None
    total = np.append(0, np.cumsum(doc[a:b] == item[a - shift : b - shift]))
    good = np.flatnonzero(total[size:] - total[:-size] >= similarity * size)
    if not len(good):
        return None
    start, stop = int(good[0]), int(good[-1]) + size
    return a + start, stop - start, int(total[stop] - total[start])


def _search(items: list[tuple[int, str]], similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = []
        for tests, test_hashes, _ in _readings(pa.array([t for _, t in items], pa.string())):
            tables = []
            short = (tests.counts >= LEAST) & (tests.counts < PASSAGE)
            for mask in (*MASKS, *SHORT_MASKS):
                at, seed = _seeds(tests, test_hashes, mask)
                if mask in SHORT_MASKS:
                    at, seed = at[short[tests.text[at]]], seed[short[tests.text[at]]]
                if not len(at):
                    continue
                order = np.argsort(seed)
                sieve = np.zeros(1 << 22, dtype=bool)
                sieve[seed >> np.uint64(42)] = True
                tables.append((mask, seed[order], at[order], sieve))
            known.append((tests, test_hashes, tests.text, tables))
        for piece in pieces(batches):
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for (tests, test_hashes, item_of, tables), (words, hashes, which) in zip(known, _readings(piece.column("text"))):
                doc_of, found = words.text, []
                for mask, seeds_known, places, sieve in tables:
                    at, seed = _seeds(words, hashes, mask)
                    maybe = np.flatnonzero(sieve[seed >> np.uint64(42)])
                    at, seed = at[maybe], seed[maybe]
                    left, right = np.searchsorted(seeds_known, seed), np.searchsorted(seeds_known, seed, side="right")
                    many = right - left
                    place = places[np.repeat(left, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
                    at = np.repeat(at, many)
                    doc, item = doc_of[at], item_of[place]
                    found.append(np.stack([doc, item, (at - words.first[doc]) - (place - tests.first[item])], axis=1))
                for doc, item, shift in np.unique(np.concatenate(found), axis=0).tolist() if found else ():
                    whole = slice(words.first[doc], words.first[doc + 1])
                    test = test_hashes[tests.first[item] : tests.first[item + 1]]
                    hit = _overlap(hashes[whole], test, shift, similarity)
                    if hit and hit[2] > best.get((doc, item), (0, 0, 0))[2]:
                        begin, end = which[whole][[hit[0], hit[0] + hit[1] - 1]].tolist()
                        best[doc, item] = begin, end - begin + 1, hit[2]
            at = [k[0] for k in best]
            yield pa.record_batch(
                {
                    "doc_id": piece.column("doc_id").take(pa.array(at, pa.int64())),
                    "item_id": pa.array([items[k[1]][0] for k in best], pa.int64()),
                    **{name: pa.array([v[n] for v in best.values()], pa.int32()) for n, name in enumerate(("begin", "n_words", "n_equal"))},
                }
            )

    return run


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of a bounded size, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, block_chars: int = 8_000_000) -> DataFrame:
    """(doc_id, item_id, begin, n_words, n_equal): the longest common passage of
    each document with each benchmark item it overlaps.

    ``docs`` has (doc_id, text) and ``benchmark`` (item_id, text). An overlap has
    13 words in a row, or the whole item if that is shorter, of which
    ``similarity`` are equal in place, whatever their case and punctuation.
    ``begin`` and ``n_words`` count all words of the document. Items under 6 words are too common to be
    evidence and take no part, nor do null texts. A larger benchmark is searched
    in blocks of ``block_chars``, each over all documents.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text IS NOT NULL")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    columns = "doc_id long, item_id long, begin int, n_words int, n_equal int"
    out = docs.sparkSession.createDataFrame([], columns)
    for n, block in enumerate(_blocks(items, block_chars)):
        found = texts.mapInArrow(_search(block, similarity), columns)
        out = found if not n else checkpointed(out.union(found))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that overlap no benchmark item, all columns kept."""
    leaks = benchmark_overlaps(docs, benchmark, similarity).select("doc_id").filter("doc_id IS NOT NULL").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
