"""Token ids of a corpus as flat files that readers can map into memory.

A folder of token files holds, for each range of documents,

* ``<name>.ids``: the ids of its documents one after another, as unsigned
  little-endian numbers of 16 bits, or of 32 where the vocabulary needs them;
* ``<name>.offsets``: 64-bit numbers, where each document begins in it and, at
  last, where it ends;
* ``<name>.docs``: the documents' ids as 64-bit numbers;

and ``files``, a Parquet table with one row per range, in the documents' order.
Its ``base`` is the number of ids in all ranges before, so a document's place in
the whole corpus is its range's base plus its offset.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estimark.llm.words import pieces
from estimark.session import ship_package
from estimark.sinks.shared_files import file_system, mapped

NO_ID = -(1 << 63)  # stands for a null doc_id


class TextEncoder:
    """Encodes texts. Strings of special tokens in a text are ordinary text.

    Byte-level tokenizers never join what stands before a space and a letter with
    what follows, so texts are cut there, and the ids of up to ``2 * kept``
    cuttings are remembered."""

    def __init__(self, tokenizer_file: str, kept: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the work
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        rules = json.loads(self.tokenizer.to_str())
        split = rules["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        self.cut = re.compile(r"(?= \w)") if plain and not rules["normalizer"] and not rules["post_processor"] else None
        self.kept = kept
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, parts: list[str]) -> list[bytes]:
        """The ids of different ``parts``, as 32-bit numbers."""
        known = [self.recent.get(p) or self.older.get(p) for p in parts]
        new = [k for k, ids in enumerate(known) if ids is None]
        # Parts that begin with a space and a letter can follow any other.
        joined = [k for k in new if self.cut and self.cut.match(parts[k])]
        alone = [k for k in new if not self.cut or not self.cut.match(parts[k])]
        for begin in range(0, len(alone), 10_000):
            some = alone[begin : begin + 10_000]
            for k, e in zip(some, self.tokenizer.encode_batch_fast([parts[k] for k in some], add_special_tokens=False)):
                known[k] = array("I", e.ids).tobytes()
        for begin in range(0, len(joined), 200):
            some = joined[begin : begin + 200]
            e = self.tokenizer.encode("".join([parts[k] for k in some]), add_special_tokens=False)
            ids, start = array("I", e.ids).tobytes(), [o[0] for o in e.offsets]
            ends = accumulate(len(parts[k]) for k in some)
            cuts = [0, *(4 * bisect_left(start, x) for x in ends)]
            for k, at, stop in zip(some, cuts, cuts[1:]):
                known[k] = ids[at:stop]
        if self.cut:
            if len(self.recent) > self.kept:
                self.recent, self.older = {}, self.recent
            self.recent.update((parts[k], known[k]) for k in new if len(parts[k]) < 100)
        return known

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, where each text begins and ends in them)."""
        listed = texts.fill_null("").to_pylist()
        parts = [self.cut.split(t) for t in listed] if self.cut else [[t] for t in listed]
        flat = pa.array(list(chain.from_iterable(parts)), pa.string()).dictionary_encode()
        known = self._ids(flat.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(known), np.uint32)
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        kind = flat.indices.to_numpy()
        many = size[kind]
        end = np.append(0, np.cumsum(many))
        at = np.arange(end[-1]) + np.repeat((np.cumsum(size) - size)[kind] - end[:-1], many)
        return ids[at], end[np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int64)]


@lru_cache(1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this Python worker, loaded once."""
    return TextEncoder(tokenizer_file)


def _written(folder: str, tokenizer_file: str, end_id: int | None):
    """Writes a partition's files; one row about them. A repeated task writes new
    files, and only those of the task that Spark accepts get into the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        kind = np.dtype("<u2" if max(encoder.vocabulary - 1, end_id or 0) < 1 << 16 else "<u4")
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        fs, root = file_system(folder)
        total = rows = 0
        with (
            fs.open_output_stream(f"{root}/{name}.ids") as ids_file,
            fs.open_output_stream(f"{root}/{name}.offsets") as offsets_file,
            fs.open_output_stream(f"{root}/{name}.docs") as docs_file,
        ):
            for piece in pieces(batches):
                ids, at = encoder.encode(piece.column("text"))
                if end_id is not None:
                    ids = np.insert(ids, at[1:], end_id)
                    at = at + np.arange(len(at))
                ids_file.write(ids.astype(kind).tobytes())
                offsets_file.write((total + at[:-1]).astype("<i8").tobytes())
                docs_file.write(piece.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                total, rows = total + len(ids), rows + len(piece)
            offsets_file.write(np.array([total], "<i8").tobytes())
        yield pa.record_batch(
            {"place": pa.array([TaskContext.get().partitionId()], pa.int32()), "name": [name], "bits": pa.array([8 * kind.itemsize], pa.int32()), "n_docs": [rows], "n_ids": [total]}
        )

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Encode ``docs`` (doc_id, text) into token files in the new folder ``path``,
    in ascending order of doc_id, rows without one first; ``end_id``, if given,
    follows each document. A null text is empty. Rows that repeat a doc_id all
    count, in the order of their texts.

    ``tokenizer_file``, a file of the ``tokenizers`` library, must be readable on
    all workers, and ``path`` by pyarrow's file systems. A failed task may leave
    files that the table doesn't list.
    """
    ship_package(docs.sparkSession)
    fs, root = file_system(path)
    fs.create_dir(root)
    columns = "place int, name string, bits int, n_docs long, n_ids long"
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(_written(path, tokenizer_file, end_id), columns).write.parquet(os.path.join(path, "written"))
    # One row per file: small enough for one task to add up.
    written = docs.sparkSession.read.schema(columns).parquet(os.path.join(path, "written")).filter("n_docs > 0")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    bases = written.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    bases.write.parquet(os.path.join(path, "files"))


def _documents(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, docs = (
                    mapped(f"{folder}/{row['name']}.{end}", kind) for end, kind in (("ids", f"<u{row['bits'] // 8}"), ("offsets", "<i8"), ("docs", "<i8"))
                )
                begin = 0
                while begin < len(docs):
                    # About a million ids at a time, or one document.
                    stop = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + (1 << 20), side="right")) - 1)
                    stop = min(stop, len(docs))
                    at = offsets[begin : stop + 1]
                    block = ids[at[0] : at[-1]].astype("<u4")
                    binary = pa.Array.from_buffers(
                        pa.large_binary(), stop - begin, [None, pa.py_buffer(4 * (at - at[0])), pa.py_buffer(block)]
                    )
                    doc_id = docs[begin:stop]
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(doc_id, mask=doc_id == NO_ID),
                            "start": row["base"] + at[:-1],
                            "n_tokens": np.diff(at),
                            "ids": binary.cast(pa.binary()),
                        }
                    )
                    begin = stop

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document in a folder of token
    files; ``start`` counts the ids of all documents before it, and ``ids`` are
    unsigned little-endian 32-bit numbers. Each file is mapped by one task."""
    ship_package(spark)
    files = spark.read.parquet(os.path.join(path, "files"))
    numbered = files.withColumn("_at", F.row_number().over(Window.orderBy("base", "place")) - 1)
    spread = numbered.repartitionById(max(1, files.count()), F.col("_at").cast("int")).select("name", "bits", "base")
    return spread.mapInArrow(_documents(path), "doc_id long, start long, n_tokens long, ids binary")
