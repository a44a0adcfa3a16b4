"""Judging documents with a model learned from weak labels.

Heuristic labellers each fire on a document or not. Expectation-maximisation
over all documents estimates how often each labeller fires on bad and on good
ones, from their overlaps alone, and gives each document the probability that
its votes imply. A linear model over hashed features learns those probabilities
from a bounded sample, so it also judges by words and shapes that no labeller
names.

There are two such models: for junk (symbol noise, shouting, tables, repeated
words) and for abuse. One abuse labeller holds English insults by kind; others
hold the words and word beginnings that a sample of labelled documents shows to
be typical of abuse, in whatever language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.llm.words import Words, mix, pieces, seeds, split_bytes, split_words, text_bytes, word_hashes
from estimark.session import ship_package

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
SAMPLE_DOCS = 20_000
SAMPLE_SLOTS = 1 << 20

# Plain English insults by kind.
INSULTS = {
    "person": "idiot moron loser clown scum fool jerk imbecile bastard bitch asshole",
    "trait": "stupid pathetic worthless disgusting dumb retarded filthy vile",
    "thing": "trash garbage crap shit filth rubbish fuck fucking",
}
# A labeller of junk fires when its share is above the value here.
JUNK_LABELLERS = {"symbols": 0.1, "shouting": 0.5, "no_letters": 0.15, "repeats": 0.2, "one_word": 0.25, "odd_words": 0.3}
ABUSE_LABELLERS = (*INSULTS, "typical_word", "typical_beginning", "typical_repeat")
BEGINNINGS = (5, 7)  # bytes
TERM_BITS = 44

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_PLAIN = _LETTER.copy()
_PLAIN[[*range(48, 58), *b" \t\n\r\x0b\x0c.,;:'\"?!()-/"]] = True
_LOWER = np.where(_LETTER, np.arange(256), 32).astype(np.uint8)
_LOWER[65:91] += 32


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags))
    return total[at[1:]] - total[at[:-1]]


def _shares(data: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """For each text the share of symbols, capitals and so on."""
    words = split_bytes(data, at)
    hashes, text, n = word_hashes(words), words.text, np.maximum(words.counts, 1)
    letters = np.append(0, np.cumsum(_LETTER[data]))
    odd = np.append(0, np.cumsum(~_PLAIN[data]))
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.argsort((hashes >> np.uint64(24)) | (text.astype(np.uint64) << np.uint64(40)))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    head = np.flatnonzero(new)
    most = np.zeros(len(at) - 1, dtype=np.int64)
    np.maximum.at(most, text[order][head], np.diff(np.append(head, len(order))))
    return {
        "symbols": _per_text(~_PLAIN[data], at) / np.maximum(np.diff(at), 1),
        "shouting": _per_text(_UPPER[data], at) / np.maximum(letters[at[1:]] - letters[at[:-1]], 1),
        "no_letters": _per_text(letters[words.end] == letters[words.start], words.first) / n,
        "repeats": _per_text(again, words.first) / n,
        "one_word": np.where(n >= 20, most / n, 0),
        "odd_words": _per_text(odd[words.end] > odd[words.start], words.first) / n,
    }


def _terms(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term, kind) triples: a text's lower-case words (kind 0),
    their beginnings (1), and beginnings that it uses three times or more (2).
    A term is a hash of TERM_BITS bits."""
    plain = split_bytes(_LOWER[data], at)
    low = np.uint64((1 << TERM_BITS) - 1)
    text, term, kind = [], [], []

    def add(owner: np.ndarray, hashes: np.ndarray, of: int) -> None:
        one, n = np.unique(owner.astype(np.uint64) << np.uint64(TERM_BITS) | hashes & low, return_counts=True)
        for k, some in ((of, one), *(((2, one[n >= 3]),) if of else ())):
            text.append((some >> np.uint64(TERM_BITS)).astype(np.int64))
            term.append((some + np.uint64(k)) & low)
            kind.append(np.full(len(some), k))

    add(plain.text, word_hashes(plain), 0)
    for size in BEGINNINGS:
        start = plain.start[plain.end - plain.start > size]
        add(plain.text[plain.end - plain.start > size], word_hashes(Words(plain.data, start, start + size, plain.first)), 1)
    return np.concatenate(text), np.concatenate(term), np.concatenate(kind)


def _describe(texts: pa.Array, typical: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Votes on junk and on abuse, one bit for each labeller, and the distinct
    hashed features of all texts with where each text's begin."""
    data, at = text_bytes(texts)
    n, shares = len(texts), _shares(data, at)
    junk = sum((shares[name] > least).astype(np.int64) << k for k, (name, least) in enumerate(JUNK_LABELLERS.items()))
    text, term, kind = _terms(data, at)
    hits = [np.isin(term, _terms(*text_bytes(pa.array([w])))[1]) & (kind == 0) for w in INSULTS.values()]
    found = typical[np.minimum(np.searchsorted(typical, term), len(typical) - 1)] == term if len(typical) else np.zeros(len(term), bool)
    hits += [found & (kind == k) for k in range(3)]
    abuse = sum((np.bincount(text[h], minlength=n) > 0).astype(np.int64) << k for k, h in enumerate(hits))
    # Each share counts as a feature too, on a scale of ten steps.
    every = np.arange(n)
    scale = [mix((v * 10).astype(np.uint64) + seed) for v, seed in zip(shares.values(), seeds(len(shares)))]
    owner = np.concatenate([text, np.tile(every, len(scale) + 1)]).astype(np.uint64)
    slot = np.concatenate([term, *scale, np.full(n, seeds(1, 99)[0])]) & np.uint64(FEATURES - 1)
    one = np.unique(owner << np.uint64(FEATURE_BITS) | slot)
    feature = (one & np.uint64(FEATURES - 1)).astype(np.int64)
    return junk, abuse, feature, np.searchsorted(one >> np.uint64(FEATURE_BITS), np.arange(n + 1))


@dataclass
class LabelModel:
    """How often each labeller fires on bad and on good documents, and the
    share of bad ones."""

    on_bad: np.ndarray
    on_good: np.ndarray
    bad: float

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """That a document is bad, given a row of votes (1: fired)."""
        fired = np.log(self.on_bad / self.on_good)
        silent = np.log((1 - self.on_bad) / (1 - self.on_good))
        return _sigmoid(np.log(self.bad / (1 - self.bad)) + votes @ fired + (1 - votes) @ silent)


def fit_label_model(votes: np.ndarray, count: np.ndarray, false_alarms: float, turns: int = 50) -> LabelModel:
    """Expectation-maximisation over distinct rows of votes and their counts.

    Labellers fire on ``false_alarms`` of the good documents at most and on a
    tenth of the bad ones at least. Without these bounds two kinds of bad
    documents could end up as the two classes."""
    n = votes.shape[1]
    model = LabelModel(np.full(n, 0.5), np.full(n, false_alarms), 0.1)
    for _ in range(turns):
        bad = model.probability(votes) * count
        good = count - bad
        model = LabelModel(
            np.clip((bad @ votes + 1) / (bad.sum() + 2), 0.1, 0.98),
            np.clip((good @ votes + 0.1) / (good.sum() + 10), false_alarms / 10, false_alarms),
            float(np.clip(bad.sum() / count.sum(), 0.001, 0.9)),
        )
    return model


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50).astype(np.float64)))


def _parts(features: pa.ChunkedArray, docs: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document, feature) pairs of a few documents at a time."""
    done = 0
    for chunk in features.chunks:
        for begin in range(0, len(chunk), docs):
            part = chunk.slice(begin, docs)
            many = part.value_lengths().to_numpy(zero_copy_only=False)
            yield np.repeat(np.arange(done, done + len(part), dtype=np.int32), many), part.flatten().to_numpy()
            done += len(part)


def fit_linear(features: pa.ChunkedArray, target: np.ndarray, turns: int = 200) -> np.ndarray:
    """Weights of a logistic model over sets of features.

    Features whose mean target is within four standard errors of the overall
    mean are left out; the others are fitted by accelerated gradient steps,
    scaled by how common each is."""
    count, mean = np.zeros(FEATURES), np.zeros(FEATURES)
    for doc, feature in _parts(features):
        count += np.bincount(feature, minlength=FEATURES)
        mean += np.bincount(feature, target[doc], FEATURES)
    mean /= np.maximum(count, 1)
    spread = np.sqrt(max(target.var(), 1e-6) / np.maximum(count, 1))
    telling = (count > 2) & (np.abs(mean - target.mean()) > 4 * spread) | (count == len(target))
    kept = [(doc[telling[feature]], feature[telling[feature]]) for doc, feature in _parts(features)]
    doc, feature = (np.concatenate(x) for x in zip(*kept))
    names, feature = np.unique(feature, return_inverse=True)
    count = count[names]
    step = 4 * len(target) / np.bincount(doc).max() / count
    weight = ahead = np.zeros(len(names))
    for turn in range(turns):
        guess = _sigmoid(np.bincount(doc, ahead[feature], len(target)))
        slope = np.bincount(feature, (guess - target)[doc], len(names)) / len(target) + 1e-5 * ahead
        new = ahead - step * slope
        weight, ahead = new, new + turn / (turn + 3) * (new - weight)
    out = np.zeros(FEATURES)
    out[names] = weight
    return out


def typical_terms(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Sorted hashes of words and beginnings found in at least four documents
    labelled toxic, 95% of all labelled documents that have them.

    At most ``sample_docs`` labels (doc_id, toxic) are used, those that hash
    lowest; a null label is none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            text, term, _ = _terms(*text_bytes(piece.column("text")))
            toxic = piece.column("toxic").to_numpy()[text]
            yield pa.record_batch({"term": term.view(np.int64), "toxic": toxic.astype(np.int64)})

    known = labels.select("doc_id", "toxic").filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("long").alias("toxic"))
    counts = rows.mapInArrow(run, "term long, toxic long").groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    found = counts.filter("bad >= 4 AND bad >= 0.95 * n").select("term").toPandas()["term"]
    return np.sort(found.to_numpy(dtype=np.int64).view(np.uint64))


@dataclass
class QualityModel:
    """Weights over hashed features for junk and abuse, and the typical terms."""

    weights: np.ndarray
    typical: np.ndarray


def _votes_of(code: np.ndarray, labellers: int) -> np.ndarray:
    return code[:, None] >> np.arange(labellers) & 1


def sampled_slots(n_docs: int, sample_docs: int) -> int:
    """How many of the ``SAMPLE_SLOTS`` groups of documents to learn from: one at
    least, whatever the number of documents."""
    return max(1, int(min(1.0, sample_docs / max(n_docs, 1)) * SAMPLE_SLOTS))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Votes are counted over all documents. The linear models are fitted on about
    ``sample_docs`` of them, chosen by a hash of the text. Without documents all
    weights are 0, and every document is kept.
    """
    ship_package(docs.sparkSession)
    typical = typical_terms(docs, labels, sample_docs)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            junk, abuse, _, _ = _describe(piece.column("text"), typical)
            yield pa.record_batch({"junk": junk, "abuse": abuse})

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            junk, abuse, feature, first = _describe(piece.column("text"), typical)
            features = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(feature, pa.int32()))
            yield pa.record_batch({"junk": junk, "abuse": abuse, "features": features})

    texts = docs.select("text")
    counted = texts.mapInArrow(votes, "junk long, abuse long").groupBy("junk", "abuse").count().toPandas()
    n_docs = int(counted["count"].sum())
    chosen = texts.filter(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_SLOTS)) < sampled_slots(n_docs, sample_docs)).limit(2 * sample_docs)
    rows = chosen.mapInArrow(examples, "junk long, abuse long, features array<int>").toArrow()
    if n_docs and not rows.num_rows:  # very few different texts, none of them chosen
        rows = texts.limit(sample_docs).mapInArrow(examples, "junk long, abuse long, features array<int>").toArrow()
    weights = np.zeros((2, FEATURES), dtype=np.float32)
    if rows.num_rows:
        for k, (name, labellers, false_alarms) in enumerate((("junk", len(JUNK_LABELLERS), 0.001), ("abuse", len(ABUSE_LABELLERS), 0.01))):
            model = fit_label_model(_votes_of(counted[name].to_numpy(), labellers), counted["count"].to_numpy(), false_alarms)
            weights[k] = fit_linear(rows.column("features"), model.probability(_votes_of(rows.column(name).to_numpy(), labellers)))
    return QualityModel(weights, typical)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``junk_score`` and ``abuse_score`` (probabilities) and
    ``keep``: neither is over a half. Columns of ``docs`` with these names are
    replaced. A null text counts as empty."""
    docs = docs.drop("junk_score", "abuse_score", "keep")
    schema = docs.withColumns({"junk_score": F.lit(0.0), "abuse_score": F.lit(0.0)}).schema
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, typical = shared.value.weights, shared.value.typical
        for piece in pieces(batches):
            _, _, feature, first = _describe(piece.column("text"), typical)
            scores = [pa.array(_sigmoid(np.add.reduceat(w[feature], first[:-1]))) for w in weights]
            yield pa.RecordBatch.from_arrays([*piece.columns, *scores], [*piece.schema.names, "junk_score", "abuse_score"])

    return docs.mapInArrow(run, schema).withColumn("keep", F.expr("junk_score <= 0.5 AND abuse_score <= 0.5"))
