"""Issue export files: binding each line's cells by its own file's header.

An export is a set of headered CSV files, one per project, whose column sets
and orders differ. In table form it is two tables:

* ``issue_files(file_name, header ARRAY<STRING>, ...)`` - one row per file;
* ``tracker_issues(file_name, line_no, issuekey, issue_id, id, key, title,
  description, storypoint, split_mark)`` - one row per data line.

``read_export_csvs`` produces that pair from the raw CSV files themselves, so
every job downstream works the same whether the exports arrive as files or as
tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estimark.config import EXPORT_COLUMNS, ID_CANDIDATES, MISSING_VALUE_WORDS
from estimark.functions.text import project_from_filename
from estimark.operators.guards import ValidationError, fail_if_empty
from estimark.operators.joins import small_side_join
from estimark.session import checkpointed
from estimark.sources.csv_records import read_headed_records

# Cells per row that the raw CSV reader starts with; wider files double it.
EXPORT_COLUMNS_READ = 64


def scan_issue_files(issue_files: DataFrame, tracker_issues: DataFrame) -> DataFrame:
    """One row per data line of every file, cells bound by the file's header.

    A column absent from the file's header is null. Values are unchanged: no
    trimming and no missing-value mapping. Fails when there is no file.
    """
    fail_if_empty(issue_files.select("file_name"), "no issue export file found")
    headers = issue_files.select("file_name", "header")
    lines = small_side_join(tracker_issues, headers, on="file_name", how="inner")
    cells = [
        F.when(F.array_contains("header", c), F.col(c)).otherwise(F.lit(None)).cast(
            "double" if c == "storypoint" else "string"
        ).alias(c)
        for c in EXPORT_COLUMNS
    ]
    return lines.select("file_name", "line_no", *cells)


def file_projects(issue_files: DataFrame) -> DataFrame:
    """``file_name, project`` for every export file."""
    return issue_files.select("file_name", project_from_filename("file_name").alias("project"))


def id_column_of(header: str = "header"):
    """First of the id candidates, in candidate order, present in the header."""
    h = F.col(header)
    expr = F.lit(None).cast("string")
    for cand in reversed(ID_CANDIDATES):
        expr = F.when(F.array_contains(h, cand), F.lit(cand)).otherwise(expr)
    return expr


def read_headered_csvs(
    spark: SparkSession,
    paths: list[str] | str,
    options: dict | None = None,
    base_path: str | None = None,
    what: str = "file",
    partitions: tuple[str, ...] = (),
    width: int = EXPORT_COLUMNS_READ,
) -> tuple[DataFrame, DataFrame]:
    """Read headered CSV files whose columns differ per file.

    Returns ``(headers, rows)``: ``headers`` has ``file_name, header,
    modified_at`` per file; ``rows`` has ``file_name``, ``line_no`` (1 for the
    first data row), ``header``, the positional ``_cells`` and any partition
    columns of the folder layout. Quotes are doubled inside fields and fields
    may span lines, so each file is parsed whole (``multiLine``); files are
    read in parallel. Every row is read as positional cells and the first row
    of each file is its header, so files whose columns differ in set or order
    are never bound by position (see ``by_header``). A blank header cell stays in
    ``header`` as an empty name, so the names after it keep their places.
    ``partitions`` names the partition columns, which are read as text.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValidationError(f"no {what} given")
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    for name in partitions:
        schema = schema.add(name, T.StringType())
    reader = (
        spark.read.schema(schema)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        # A row has as many cells as its file's header; the rest read as null.
        .option("mode", "PERMISSIVE")
        .options(**(options or {}))
    )
    if base_path:
        reader = reader.option("basePath", base_path)
    try:
        parsed = reader.csv(paths)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise ValidationError(f"no {what} matches {paths}") from err
        raise
    cell_names = {f"_c{i}" for i in range(width)}
    extra = [c for c in parsed.columns if c not in cell_names]
    raw = parsed.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        *extra,
        # multiLine parses one file in one task, so this id grows in file
        # order within a file.
        F.monotonically_increasing_id().alias("_pos"),
        F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("_cells"),
        F.col(f"_c{width - 1}").isNotNull().alias("_full"),
    )
    fail_if_empty(raw.select("file_name"), f"no {what} matches {paths}")
    # Files are told apart by full path: names may repeat across folders.
    first = raw.groupBy("_path").agg(F.min("_pos").alias("_first"))
    rows = raw.join(first, "_path")
    named = F.transform("_cells", lambda c, i: F.when(F.trim(c) != "", i + 1).otherwise(0))
    headers = rows.filter(F.col("_pos") == F.col("_first")).select(
        "_path",
        "file_name",
        F.transform(F.slice("_cells", F.lit(1), F.array_max(named)), lambda c: F.coalesce(c, F.lit(""))).alias("header"),
        "modified_at",
    )
    if not raw.filter("_full").isEmpty():  # there may be more cells than were read
        return read_headered_csvs(spark, paths, options, base_path, what, partitions, 2 * width)
    data = (
        rows.filter(F.col("_pos") != F.col("_first"))
        .join(headers.select("_path", "header"), "_path")
        .select("file_name", *extra, (F.col("_pos") - F.col("_first")).alias("line_no"), "header", "_cells")
    )
    return headers.drop("_path"), data


def by_header(name: str):
    """The cell of column ``name`` of a row read by ``read_headered_csvs``;
    null when the row's file has no such column."""
    pos = F.array_position("header", name).cast("int")
    return F.when(pos > 0, F.element_at("_cells", pos))


def read_export_csvs(
    spark: SparkSession, paths: list[str] | str, unfinished: list[str] | None = None, width: int = EXPORT_COLUMNS_READ
) -> tuple[DataFrame, DataFrame]:
    """Read raw headered export CSVs into ``(issue_files, tracker_issues)``,
    each line's cells bound by its own file's header names.

    A large file is read by many tasks (see ``csv_records``). A file that ends
    within quotes fails the read, or is left out and listed in ``unfinished``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValidationError("no export file given")
    schema = ", ".join(f"_c{i} string" for i in range(width))
    cells = F.from_csv("text", schema, {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"})
    columns = ["path", "record", F.array(*[cells[f"_c{i}"] for i in range(width)]).alias("_cells")]
    first, rows = (records.select(*columns) for records in read_headed_records(spark, paths, "export file", unfinished))
    if not first.filter(F.col("_cells")[width - 1].isNotNull()).isEmpty():  # a header may be wider
        return read_export_csvs(spark, paths, None if unfinished is None else [], 2 * width)
    named = F.transform("_cells", lambda c, i: F.when(F.trim(c) != "", i + 1).otherwise(0))
    header = F.transform(F.slice("_cells", F.lit(1), F.array_max(named)), lambda c: F.coalesce(c, F.lit("")))
    found = spark.read.format("binaryFile").load(paths).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"), F.col("modificationTime").alias("modified_at"))
    headers = checkpointed(first.select("path", header.alias("header")).join(found, "path"))
    fail_if_empty(headers, f"no export file matches {paths}")
    lines = small_side_join(rows.filter("record > 0"), headers, "path").select(
        "file_name",
        F.col("record").alias("line_no"),
        *[by_header(c).alias(c) for c in EXPORT_COLUMNS if c != "storypoint"],
        F.when(~by_header("storypoint").isin(*MISSING_VALUE_WORDS), by_header("storypoint")).cast("double").alias("storypoint"),
    )
    return headers.select("file_name", "header", "modified_at"), lines.select("file_name", "line_no", *EXPORT_COLUMNS)
