"""Token counts that follow edits.

A text is cut into leaves of a few hundred characters at places where a
tokenizer splits it anyway, so token counts of leaves add up. A segment tree
keeps the sums of characters and tokens over the leaves. An edit walks down the
tree to the leaf it begins in, tokenizes from there until its own splits meet an
old leaf's edge again, and updates the sums above; the rest of the text is not
looked at.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.session import ship_package

# How byte-level BPE vocabularies of this kind split a text into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 256
_REMEMBERED = 1 << 20


class _Counts(dict):
    """Tokens of each pre-token, counted when first asked for."""

    def __init__(self, encoding):
        self._encode = encoding.encode_ordinary

    def __missing__(self, part: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        n = self[part] = len(self._encode(part))
        return n


class TokenCounter:
    """Splits texts and counts tokens with a vocabulary file of ranks."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT):
        import regex
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        encoding = tiktoken.Encoding("counts", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self._split = regex.compile(pattern)
        self._counts = _Counts(encoding)

    def leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of each leaf. A leaf begins only after a
        character that is no space: what came before can't change its splits."""
        parts = self._split.findall(text)
        if not parts:
            return [], []
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        tokens = np.cumsum(np.fromiter(map(self._counts.__getitem__, parts), np.int64, len(parts)))
        free = np.flatnonzero(~np.fromiter(map(str.isspace, parts), bool, len(parts)))
        wanted = np.searchsorted(ends[free], np.arange(LEAF_CHARS, ends[-1], LEAF_CHARS))
        last = np.append(free[np.unique(wanted[wanted < len(free)])], len(parts) - 1)
        last = np.unique(last)
        return np.diff(ends[last], prepend=0).tolist(), np.diff(tokens[last], prepend=0).tolist()

    def until_edge(self, text: str, begin: int, edges: set[int], settled: int) -> tuple[list[int], list[int], int]:
        """Leaves from ``begin`` to the first split at one of ``edges`` that is
        at ``settled`` or later, and that place."""
        chars, tokens, size, n, at = [], [], 0, 0, begin
        for match in self._split.finditer(text, begin):
            size += match.end() - match.start()
            n += self._counts[match[0]]
            at = match.end()
            free = not text[at - 1].isspace()
            if free and size >= LEAF_CHARS or at in edges and at > settled:
                chars.append(size)
                tokens.append(n)
                size = n = 0
            if at in edges and at > settled:
                return chars, tokens, at
        if size:
            chars.append(size)
            tokens.append(n)
        return chars, tokens, len(text)


class SegmentTree:
    """Sums over a row of leaves; node k has the children 2k and 2k + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.leaves, self.size = len(chars), 1 << max(0, (len(chars) - 1)).bit_length()
        self.sums = np.zeros((2 * self.size, 2), dtype=np.int64)
        self.sums[self.size : self.size + len(chars)] = np.stack([chars, tokens], axis=1).reshape(-1, 2)
        width = self.size
        while width > 1:
            self.sums[width // 2 : width] = self.sums[width : 2 * width].reshape(-1, 2, 2).sum(1)
            width //= 2

    @property
    def total(self) -> tuple[int, int]:
        return int(self.sums[1, 0]), int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int]:
        """(leaf, where it begins) for the character at ``place``."""
        node, begin = 1, 0
        while node < self.size:
            node *= 2
            if place >= begin + self.sums[node, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return node - self.size, begin

    def leaf(self, k: int) -> tuple[int, int]:
        return int(self.sums[self.size + k, 0]), int(self.sums[self.size + k, 1])

    def put(self, k: int, chars: int, tokens: int) -> None:
        node = self.size + k
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> SegmentTree:
        """The tree with leaves ``first`` to ``last`` replaced. Unless there are
        more new ones than old ones, only the sums above them change; old leaves
        that are left over become empty."""
        if len(chars) <= last - first + 1:
            for k in range(first, last + 1):
                new = k - first < len(chars)
                self.put(k, chars[k - first] if new else 0, tokens[k - first] if new else 0)
            return self
        rest = self.sums[self.size : self.size + self.leaves].tolist()
        rest[first : last + 1] = [list(x) for x in zip(chars, tokens)]
        return SegmentTree([r[0] for r in rest], [r[1] for r in rest])


def apply_edit(counter: TokenCounter, text: str, tree: SegmentTree, begin: int, end: int, new: str) -> tuple[str, SegmentTree, int]:
    """Replace ``text[begin:end]`` by ``new``: the new text, its tree, and how many
    characters were tokenized. Places outside the text are moved to its ends."""
    begin = min(max(begin, 0), len(text))
    end = min(max(end, begin), len(text))
    edited = text[:begin] + new + text[end:]
    if not text:
        return edited, SegmentTree(*counter.leaves(edited)), len(edited)
    # The character before the edit must be in the first leaf, as its split may move.
    first, start = tree.find(max(begin - 1, 0))
    moved = len(new) - (end - begin)
    edges, last, at = {}, first, start
    settled = begin + len(new)
    while last < tree.leaves:
        at += tree.leaf(last)[0]
        if at >= end:
            edges[at + moved] = last
            # A few leaves will do; if no split meets them, look further.
            if len(edges) == 8 or last == tree.leaves - 1:
                chars, tokens, stop = counter.until_edge(edited, start, set(edges), settled)
                if stop in edges or last == tree.leaves - 1:
                    return edited, tree.replace(first, edges.get(stop, tree.leaves - 1), chars, tokens), stop - start
        last += 1
    raise AssertionError("the last leaf ends the text")


def count_tokens_after_edits(docs: DataFrame, edits: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, tokens_before, tokens, n_chars, n_edits, chars_read) per document.

    ``edits`` has (doc_id, seq, begin, end, text) and is applied in order of
    ``seq``, each to the text that the ones before it left; ``chars_read`` is what
    the edits had to tokenize. A null text is empty, a null replacement deletes,
    and edits with another null or of unknown documents are ignored. ``ranks`` is
    the content of the tokenizer's vocabulary file.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    whole = edits.filter("doc_id IS NOT NULL AND seq IS NOT NULL AND begin IS NOT NULL AND end IS NOT NULL")
    change = F.struct(*[F.col(c).cast("long").alias(c) for c in ("seq", "begin", "end")], F.coalesce("text", F.lit("")).alias("text"))
    listed = whole.groupBy("doc_id").agg(F.array_sort(F.collect_list(change)).alias("edits"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).join(listed, "doc_id", "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(vocabulary.value)
        for batch in batches:
            out = []
            for doc_id, text, changes in batch.itertuples(index=False):
                tree = SegmentTree(*counter.leaves(text))
                before, read, n = tree.total[1], 0, 0
                for edit in changes if changes is not None else ():
                    text, tree, more = apply_edit(counter, text, tree, edit["begin"], edit["end"], edit["text"])
                    read, n = read + more, n + 1
                chars, tokens = tree.total
                out.append((doc_id, before, tokens, chars, n, read))
            frame = pd.DataFrame(out, columns=["doc_id", "tokens_before", "tokens", "n_chars", "n_edits", "chars_read"])
            yield frame.astype({"doc_id": "Int64"})

    return rows.mapInPandas(run, "doc_id long, tokens_before long, tokens long, n_chars long, n_edits long, chars_read long")


def read_vocabulary(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
