"""Records of CSV files, read by many tasks per file.

A quoted field may span lines, so a line says on its own neither where a record
begins nor which number it has. Two passes over the lines settle both without
moving them:

1. Each block of a file counts its records and says whether it ends within
   quotes, once for a block that begins within quotes and once for one that
   doesn't. In the order of the blocks this gives how each one really begins.
2. Each block then joins its lines to records. Only records that cross from one
   block into the next are put together in a shuffle.

A field is quoted if it begins with a quote; a quote within it is doubled.
Quotes elsewhere are ordinary characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.operators.guards import ValidationError
from estimark.session import ship_package

BLOCK = ["path", "block"]


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a quoted field goes on after ``line``, which begins within one if
    ``quoted`` says so and else with a new field."""
    at = 0
    while True:
        if not quoted:
            if not line.startswith('"', at):
                at = line.find(',"', at) + 1
                if not at:
                    return False
            at += 1
        at = line.find('"', at)
        if at < 0:
            return True
        doubled = line.startswith('""', at)
        at += 2 if doubled else 1
        quoted = doubled
        if not doubled:
            at = line.find(',"', at) + 1
            if not at:
                return False


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str]]:
    """((path, block), line) in file order. A return that ends no line stays."""
    for batch in batches:
        for path, block, text in zip(*(batch.column(n).to_pylist() for n in (*BLOCK, "value"))):
            yield (path, block), text


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many records begin in each block and whether it ends within quotes, if
    it begins outside (0) or within (1) them."""
    ends: dict[tuple[str, int], list[int]] = {}
    for key, text in _lines(batches):
        seen = ends.setdefault(key, [0, 0, 0, 1])
        plain = '"' not in text
        for k in (0, 2):
            seen[k] += not seen[k + 1] and text not in ("", "\r")
            if not plain:
                seen[k + 1] = int(ends_quoted(text, bool(seen[k + 1])))
    rows = [(*key, *seen) for key, seen in ends.items()]
    yield pa.RecordBatch.from_pylist([dict(zip((*BLOCK, "n0", "end0", "n1", "end1"), r)) for r in rows], _BLOCKS)


_BLOCKS = pa.schema([("path", pa.string()), ("block", pa.int64()), *[(n, pa.int64()) for n in ("n0", "end0", "n1", "end1")]])
_RECORDS = pa.schema([("path", pa.string()), ("record", pa.int64()), ("block", pa.int64()), ("text", pa.string())])


def _records(begins: dict[tuple[str, int], tuple[int, bool]], parts: bool):
    """Records that lie in one block, or the ``parts`` of those that cross blocks.
    ``begins`` gives the records before each block and whether it begins within
    quotes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        key, held, number, quoted, part = None, [], 0, False, False
        for new, text in _lines(batches):
            if new != key:
                if held and parts:
                    rows.append((key[0], number, key[1], "\n".join(held)))
                key, held = new, []
                number, quoted = begins[key]
                number, part = number - 1, quoted
            if not quoted:
                if text in ("", "\r"):
                    continue
                number += 1
            held.append(text)
            quoted = ends_quoted(text, quoted) if '"' in text else quoted
            if not quoted:
                if part == parts:
                    rows.append((key[0], number, key[1], "\n".join(held)))
                held, part = [], False
            if len(rows) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RECORDS.types)], schema=_RECORDS)
                rows = []
        if held and parts:
            rows.append((key[0], number, key[1], "\n".join(held)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RECORDS.types)], schema=_RECORDS)

    return run


def _joined(lines: DataFrame, begins: dict[tuple[str, int], tuple[int, bool]]) -> DataFrame:
    """``path, record, text`` of whole blocks of lines."""
    columns = "path string, record long, block long, text string"
    whole = lines.mapInArrow(_records(begins, False), columns).select("path", "record", "text")
    if any(quoted for _, quoted in begins.values()):  # some record crosses blocks
        parts = F.transform(F.sort_array(F.collect_list(F.struct("block", "text"))), lambda p: p["text"])
        crossing = lines.mapInArrow(_records(begins, True), columns)
        whole = whole.unionByName(crossing.groupBy("path", "record").agg(F.array_join(parts, "\n").alias("text")))
    return whole.withColumn("text", F.regexp_replace("text", "\r$|^﻿", ""))


def read_headed_records(
    spark: SparkSession, paths: list[str], what: str = "file", unfinished: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(headers, records)``, both ``path, record, text``: the first record of each
    CSV file, and all of them, numbered from 0 in each file. Headers are read from
    the blocks that hold them, not from whole files.

    Empty lines between records don't count. A file that ends within quotes fails
    the read, as one stray quote could swallow all of it; if ``unfinished`` is
    given, the paths of such files are put there instead, and they are left out.
    """
    ship_package(spark)
    try:
        lines = spark.read.option("lineSep", "\n").text(paths)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise ValidationError(f"no {what} matches {paths}") from err
        raise
    lines = lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")
    # One row per input split, as many as the scan itself plans.
    blocks = lines.mapInArrow(_blocks, "path string, block long, n0 long, end0 long, n1 long, end1 long").collect()
    begins: dict[tuple[str, int], tuple[int, bool]] = {}
    last: dict[str, tuple[int, bool]] = {}
    for row in sorted(blocks):
        number, quoted = begins[row.path, row.block] = last.get(row.path, (0, False))
        last[row.path] = (number + (row.n1 if quoted else row.n0), bool(row.end1 if quoted else row.end0))
    broken = sorted(path for path, (_, quoted) in last.items() if quoted)
    if broken and unfinished is None:
        raise ValidationError(f"quoted field without an end in: {', '.join(broken)}")
    if broken:
        unfinished += broken
        lines = lines.filter(~F.col("path").isin(broken))
    heads = {key: begin for key, begin in begins.items() if begin[0] == 0 or begin == (1, True)}
    first = lines.join(F.broadcast(spark.createDataFrame(list(heads), "path string, block long")), BLOCK)
    return _joined(first.select(*lines.columns), heads).filter("record = 0"), _joined(lines, begins)


def read_csv_records(spark: SparkSession, paths: list[str], what: str = "file", unfinished: list[str] | None = None) -> DataFrame:
    """All records of CSV files, as ``read_headed_records`` returns them."""
    return read_headed_records(spark, paths, what, unfinished)[1]
