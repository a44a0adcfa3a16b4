"""Near duplicates by order MinHash.

Each distinct text is a set of five-word shingles, each labelled with how many
times it occurred before in that text. A sketch takes the ``PICKS`` labelled
shingles of least hash and keeps them in text order, so it agrees between texts
that have the same passages in the same order. Texts that share a sketch are
candidates, and an alignment of their words decides.

A large group of texts with one sketch is first compared with a few central
texts. That joins near copies of one text. What such a group still holds of
different classes, as when unrelated texts quote one passage, is compared
wherever two texts share one of their rarest shingles, as all near duplicates do.

Texts are near duplicates when the aligned words, each counted once, are at least
``similarity`` of all their words. At 0.8 this allows one word in nine to differ,
wherever it stands; comparing sets of shingles would allow far fewer, as each
changed word spoils five of them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estimark.llm.components import connected_components
from estimark.llm.words import mix, pieces, seeds, shingle_hashes, split_words, window_starts, word_hashes
from estimark.session import checkpointed, ship_package

SHINGLE = 5
SKETCHES = 16
PICKS = 3
PIVOTS = 8


def _occurrence_labels(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """How often each value occurred before in the same text."""
    order = np.lexsort((value, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[order][1:] != text[order][:-1]) | (value[order][1:] != value[order][:-1])
    head = np.flatnonzero(new)
    out = np.empty(len(order), dtype=np.uint64)
    out[order] = np.arange(len(order)) - head[np.cumsum(new) - 1]
    return out


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, sketch) rows, ``SKETCHES`` for each text with a shingle."""
    for piece in pieces(batches):
        words = split_words(piece.column("text"))
        at = window_starts(words, SHINGLE)
        if not len(at):
            continue
        shingle = shingle_hashes(word_hashes(words), SHINGLE)[at]
        text, slot = np.unique(words.text[at], return_inverse=True)
        head = np.searchsorted(slot, np.arange(len(text)))
        labelled = mix(shingle + _occurrence_labels(slot, shingle) * seeds(1, 7)[0])
        for k, seed in enumerate(seeds(SKETCHES, 20)):
            value = mix(labelled ^ seed)
            places = np.full((PICKS, len(text)), len(value))
            for pick in range(PICKS):
                least = np.minimum.reduceat(value, head)
                found = np.flatnonzero(value == least[slot])
                owner, one = np.unique(slot[found], return_index=True)
                fresh = least[owner] != ~np.uint64(0)  # else the text has no more shingles
                places[pick, owner[fresh]] = found[one][fresh]
                value[found] = ~np.uint64(0)
            places.sort(axis=0)
            kept = np.append(shingle, np.uint64(0))[places]
            sketch = np.full(len(text), seed)
            for pick in range(PICKS):
                sketch = mix(sketch + kept[pick])
            yield pa.record_batch({"doc_id": piece.column("doc_id").take(pa.array(text)), "sketch": sketch.view(np.int64)})


def distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, shingle, size): every shingle of each text once, and how many it has."""
    for piece in pieces(batches):
        words = split_words(piece.column("text"))
        at = window_starts(words, SHINGLE)
        text, shingle = words.text[at], shingle_hashes(word_hashes(words), SHINGLE)[at]
        order = np.lexsort((shingle, text))
        text, shingle = text[order], shingle[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
        text, shingle = text[new], shingle[new]
        size = np.bincount(text, minlength=piece.num_rows)[text]
        yield pa.record_batch({"doc_id": piece.column("doc_id").take(pa.array(text)), "shingle": shingle.view(np.int64), "size": size})


def aligned_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words of ``a`` matched in order with words of ``b``; after a difference the
    nearest pair of equal words that are followed by equal words takes up the
    match again."""
    i = j = total = 0
    pairs_a, pairs_b = shingle_hashes(a, 2), shingle_hashes(b, 2)
    while i < len(a) and j < len(b):
        n = min(len(a) - i, len(b) - j)
        differ = a[i : i + n] != b[j : j + n]
        same = int(differ.argmax()) if differ.any() else n
        total += same
        i, j = i + same, j + same
        reach, u = 8, np.zeros(0, np.int64)
        while not len(u):
            x, y = pairs_a[i : i + reach], pairs_b[j : j + reach]
            if reach <= 64:
                u, v = np.nonzero(x[:, None] == y[None, :])
            else:
                _, u, v = np.intersect1d(x, y, return_indices=True)  # where each comes first
            if not len(u) and reach >= max(len(pairs_a) - i, len(pairs_b) - j):
                return total
            reach *= 8
        k = int(np.argmin(u + v))
        i, j = i + int(u[k]), j + int(v[k])
    return total


def words_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Words of ``a`` and ``b`` in the longest chain of shingles that both have in
    the same order. Unlike the nearest match, it is not led astray by common
    words in a long passage that only one of them has."""
    labelled = []
    for words in (a, b):
        shingle = shingle_hashes(words, SHINGLE)
        labelled.append(mix(shingle + _occurrence_labels(np.zeros(len(shingle), np.int64), shingle) * seeds(1, 7)[0]))
    _, p, q = np.intersect1d(*labelled, assume_unique=True, return_indices=True)
    order = np.argsort(p)
    p, q = p[order], q[order].tolist()
    ends: list[int] = []  # the least last place in b of a chain of each length
    last: list[int] = []  # which shingle that is
    previous = []
    for k, at in enumerate(q):
        length = bisect_left(ends, at)
        previous.append(last[length - 1] if length else -1)
        ends[length : length + 1], last[length : length + 1] = [at], [k]
    if not last:
        return 0
    chain = [last[-1]]
    while previous[chain[-1]] >= 0:
        chain.append(previous[chain[-1]])
    steps = np.minimum(-np.diff(p[chain]), -np.diff(np.array(q)[chain]))
    return SHINGLE + int(np.minimum(steps, SHINGLE).sum())


def _verify(similarity: float):
    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        enough = similarity / (1 + similarity) * (len(a) + len(b)) - 1e-6
        if min(len(a), len(b)) < enough:
            return False
        return aligned_words(a, b) >= enough or words_in_order(a, b) >= enough

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text_a", 1 << 20):
            hashed = []
            for column in ("text_a", "text_b"):
                words = split_words(piece.column(column))
                hashed.append(np.split(word_hashes(words), words.first[1:-1]))
            keep = np.array([similar(a, b) for a, b in zip(*hashed)], dtype=bool)
            yield piece.select(["a", "b"]).filter(pa.array(keep))

    return run


def _central_pairs(shared: DataFrame) -> DataFrame:
    """Each text of ``shared`` (doc_id, sketch) with ``PIVOTS`` of those that
    share a sketch with it: the ones that share most sketches with most texts."""
    central = shared.groupBy("doc_id").agg(F.sum("n").alias("met"))
    first = Window.partitionBy("sketch").orderBy(F.desc("met"), F.xxhash64("doc_id"), "doc_id")
    pivots = (
        shared.join(central, "doc_id")
        .select("sketch", "doc_id", "met", F.row_number().over(first).alias("place"))
        .filter(F.col("place") <= PIVOTS)
        .select("sketch", F.col("doc_id").alias("pivot"))
    )
    met = shared.join(pivots, "sketch").filter("doc_id <> pivot")
    # Each pair once, ``a`` being the text that the other is central for.
    pair = met.groupBy(F.least("doc_id", "pivot").alias("low"), F.greatest("doc_id", "pivot").alias("high")).agg(F.min("doc_id").alias("a"))
    return pair.select("a", (F.col("low") + F.col("high") - F.col("a")).alias("b"))


def _chained(links: DataFrame) -> DataFrame:
    """Fewer links with the same classes, from those of ``_central_pairs``: a text
    is linked to the first of its central texts, and these to one another in turn.
    Near copies have the same central texts, so most such links are equal. A text
    has ``SKETCHES * PIVOTS`` central texts at most."""
    line = links.groupBy("a").agg(F.array_sort(F.collect_set("b")).alias("b")).select(F.concat(F.array("a"), "b").alias("line"))
    steps = F.expr("transform(sequence(1, size(line) - 1), k -> struct(line[k - 1] AS a, line[k] AS b))")
    return line.select(F.explode(steps).alias("step")).select(F.least("step.a", "step.b").alias("a"), F.greatest("step.a", "step.b").alias("b")).distinct()


def _with_class(rows: DataFrame, links: DataFrame) -> DataFrame:
    classes = connected_components(links).toDF("doc_id", "component")
    return rows.join(classes, "doc_id", "left").select(*rows.columns, F.coalesce("component", "doc_id").alias("class"))


def _rarest_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, shingle, size, rest): as many of the rarest shingles of each text as
    it takes for any two near duplicates to have one in common. ``size`` counts
    the text's shingles and ``rest`` those from this one on, rarest first."""
    every = checkpointed(texts.mapInArrow(distinct_shingles, "doc_id long, shingle long, size long"))
    common = every.groupBy("shingle").agg(F.count("*").alias("texts"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("texts", "shingle"))
    needed = F.col("size") - F.ceil(F.col("size") * similarity - 1e-6) + 1
    return every.join(common, "shingle").withColumn("rank", rank).filter(F.col("rank") <= needed).filter("texts > 1").selectExpr("doc_id", "shingle", "size", "size - rank + 1 AS rest")


def _pairs_between_classes(rows: DataFrame, similarity: float) -> DataFrame:
    """Texts of ``rows`` (doc_id, class, shingle, size, rest) that share a shingle
    and not a class. If it is the rarest that they share, they have no more than
    ``rest`` in common, which has to be enough for a link. One of the two is
    always outside the largest class of the shingle, so a large class is never
    laid against itself."""
    enough = (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-6
    sizes = rows.groupBy("shingle", "class").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("classes"))
    mixed = largest.filter("classes > 1").drop("classes")
    rest = rows.join(mixed, "shingle").filter("class <> largest").select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "class", "size", "rest")))
    return (
        rest.join(rows, "shingle")
        .filter("class <> other_class")
        .filter(F.least("rest", "other_rest") >= enough)
        .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))
        .distinct()
    )


def near_duplicate_links(docs: DataFrame, distinct: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(a, b), a < b: links among the ``docs`` (doc_id, text) listed in ``distinct``
    (doc_id), whose texts should all differ. They connect near duplicates; two
    linked texts may be so through a third.

    Groups of up to ``PIVOTS`` + 1 texts with one sketch are compared in full.
    """
    ship_package(docs.sparkSession)
    text = docs.select("doc_id", "text")

    def verified(pairs: DataFrame) -> DataFrame:
        both = checkpointed(pairs).join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b")
        return checkpointed(both.select("a", "b", "text_a", "text_b").mapInArrow(_verify(similarity), "a long, b long"))

    found = checkpointed(text.mapInArrow(sketches, "doc_id long, sketch long").join(distinct, "doc_id", "left_semi"))
    sizes = found.groupBy("sketch").agg(F.count("*").alias("n")).filter("n > 1")
    shared = checkpointed(found.join(sizes, "sketch"))
    links = checkpointed(_chained(verified(_central_pairs(shared))))

    large = checkpointed(_with_class(shared.filter(F.col("n") > PIVOTS + 1), links))
    mixed = large.groupBy("sketch").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    unsettled = checkpointed(large.join(mixed, "sketch", "left_semi").select("doc_id", "class").distinct())
    rare = _rarest_shingles(text.join(unsettled, "doc_id", "left_semi"), similarity)
    return links.union(verified(_pairs_between_classes(checkpointed(rare.join(unsettled, "doc_id")), similarity)))


def _ids_repeat(docs: DataFrame) -> bool:
    return not docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").isEmpty()


def _classes_of_texts(docs: DataFrame, similarity: float) -> DataFrame:
    """(digest, doc_id, class_id, is_first) for each distinct text of ``docs``
    (doc_id, text), whose ids may repeat: its least id, the least id of its class,
    and whether it stands for the class. The texts are compared under numbers of
    their own, which moves each of them once more."""
    texts = docs.groupBy(F.md5("text").alias("digest")).agg(F.min("doc_id").alias("doc_id"), F.any_value("text").alias("text"))
    texts = checkpointed(texts.withColumn("number", F.monotonically_increasing_id()))
    numbered = texts.select(F.col("number").alias("doc_id"), "text")
    classes = connected_components(near_duplicate_links(numbered, numbered.select("doc_id"), similarity))
    named = checkpointed(
        texts.join(classes, texts["number"] == classes["id"], "left").select("digest", "doc_id", F.coalesce("component", "number").alias("component"))
    )
    least = named.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.min(F.struct("doc_id", "digest")).alias("first"))
    return named.join(least, "component").select("digest", "doc_id", "class_id", (F.struct("doc_id", "digest") == F.col("first")).alias("is_first"))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs`` (doc_id, text): documents
    linked directly or through others share a class, named by its least id.

    Equal texts always share a class, null counting as empty; texts under five
    words have no other near duplicates. A row without doc_id gets no class
    (null) and links nothing. Rows that repeat a doc_id are classed by their own
    texts. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    known = docs.filter("doc_id IS NOT NULL")
    digests = docs.select("doc_id", F.md5("text").alias("digest"))
    if _ids_repeat(docs):
        named = _classes_of_texts(known, similarity).select("digest", "class_id")
    else:
        first = checkpointed(digests.filter("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first")))
        classes = connected_components(near_duplicate_links(known, first.select(F.col("first").alias("doc_id")), similarity))
        named = first.join(classes, first["first"] == classes["id"], "left").select("digest", F.coalesce("component", "first").alias("class_id"))
    return digests.join(named, "digest", "left").select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def keep_one_per_class(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each class, that with the least id; rows without
    doc_id stay. All columns are kept. Where several texts have that id, that of
    least digest stays, and one of the rows that repeat both id and text."""
    if not _ids_repeat(docs):
        others = near_duplicate_classes(docs, similarity).filter("doc_id <> class_id").select("doc_id")
        return docs.join(others, "doc_id", "left_anti").select(docs.columns)
    text = F.coalesce("text", F.lit(""))
    known = docs.filter("doc_id IS NOT NULL")
    texts = _classes_of_texts(known.select(F.col("doc_id").cast("long"), text.alias("text")), similarity)
    first = texts.filter("is_first").select(F.col("doc_id").alias("_first"), F.col("digest").alias("_digest"))
    same = (known["doc_id"] == first["_first"]) & (F.md5(text) == first["_digest"])
    kept = known.join(first, same).dropDuplicates(["_first", "_digest"]).select(*(known[c] for c in docs.columns))
    return kept.union(docs.filter("doc_id IS NULL"))
