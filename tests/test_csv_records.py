"""CSV files read in many parts. All rows are made up for the tests."""

import csv
import os
import random

import pytest

from estimark.operators.guards import ValidationError
from estimark.sources import csv_records
from estimark.sources.csv_records import ends_quoted, read_csv_records, read_headed_records
from estimark.sources.exports import read_export_csvs

CELLS = ['say "hi"', "a,b", "two\nlines", "\r\nwindows\r\n", '"', '",\n"', "", " edge ", "back\\slash", "é🙂", "plain", '5" pipe', "\n\n\n"]


@pytest.fixture()
def small_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {k: spark.conf.get(k, None) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_ends_quoted():
    for line, quoted, want in [
        ("a,b", False, False), ('a,"b', False, True), ('a"b,c', False, False), ('"a""', False, True), ('"a"""', False, False),
        ('""', False, False), ('"', False, True), ("x", True, True), ('x"', True, False), ('x","y', True, True), ('x""', True, True),
        ('x",y"z', True, False), ('"",', True, True), ('"a","b","c', False, True), ('5" pipe,"x"', False, False), ("", False, False),
    ]:
        assert ends_quoted(line, quoted) is want, line


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_a_file_in_many_parts_reads_as_a_whole(spark, tmp_path, small_blocks, ending):
    rnd = random.Random(1)
    rows = [[f"K-{k}", rnd.choice(CELLS) * rnd.choice([1, 1, 20]), rnd.choice(CELLS), k % 8, "test"] for k in range(900)]
    rows[400][2] = "long\n" * 1500  # spans several parts
    names = ["issuekey", "title", "description", "storypoint", "split_mark"]
    path = str(tmp_path / "Big.One.csv")
    with open(path, "w", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows([names, *rows])
    assert os.path.getsize(path) > 8 * 2000
    assert read_csv_records(spark, [path]).count() == 901
    files, lines = read_export_csvs(spark, [path])
    assert [(f.file_name, f.header) for f in files.collect()] == [("Big.One.csv", names)]
    got = lines.orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(1, 901))
    want = [(k, t or None, d or None, float(p), s) for k, t, d, p, s in rows]
    assert [(r.issuekey, r.title, r.description, r.storypoint, r.split_mark) for r in got] == want


def test_a_quote_without_end(spark, tmp_path):
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text('﻿title,storypoint\n\n5" pipe,1\n', encoding="utf-8")
    bad.write_text('title,storypoint\n"never closed,2\nx,3\n')
    with pytest.raises(ValidationError, match="bad.csv"):
        read_export_csvs(spark, [str(good), str(bad)])
    left_out = []
    files, lines = read_export_csvs(spark, [str(good), str(bad)], left_out)
    assert [os.path.basename(p) for p in left_out] == ["bad.csv"]
    assert [f.header for f in files.collect()] == [["title", "storypoint"]]
    assert [(r.title, r.storypoint) for r in lines.collect()] == [('5" pipe', 1.0)]


def test_headers_are_read_without_the_rest_of_the_file(spark, tmp_path, small_blocks, monkeypatch):
    headers = {"plain.csv": "title,id", "long.csv": '"' + "long\n" * 900 + '",id'}  # the second spans several parts
    for name, header in headers.items():
        (tmp_path / name).write_text("\n\n" + header + "\n" + "a,1\n" * 9_000)
    read, joined = [], csv_records._joined
    monkeypatch.setattr(csv_records, "_joined", lambda lines, begins: read.append(lines.count()) or joined(lines, begins))
    first, records = read_headed_records(spark, [str(tmp_path / name) for name in headers])
    assert {os.path.basename(r.path): r.text for r in first.collect()} == headers
    assert records.count() == 18_002
    assert 5 * read[0] < read[1]
