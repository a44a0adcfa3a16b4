"""Plain files in a shared folder, written and read by Python tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from estimark.session import ship_package


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    url = urlparse(path)
    if url.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(url.path) if url.scheme else path
    return fs.FileSystem.from_uri(path)


def mapped(path: str, dtype: str) -> np.ndarray:
    """The numbers of a flat file: mapped into memory where it is local, else read."""
    files, at = file_system(path)
    if not files.get_file_info(at).size:
        return np.zeros(0, dtype)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(at, dtype, mode="r")
    with files.open_input_stream(at) as stream:
        return np.frombuffer(stream.read(), dtype)


def _kept_aside(folder: str):
    """Writes the lines of each file to a new file; one row per file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        name, stream = None, None
        for batch in batches:
            for file, line in zip(batch.column("file").to_pylist(), batch.column("line").to_pylist()):
                if file != name:
                    if stream:
                        stream.close()
                    name, aside = file, uuid.uuid4().hex
                    stream = files.open_output_stream(f"{root}/{aside}")
                    yield pa.record_batch({"file": [file], "aside": [aside]})
                stream.write(line.encode() + b"\n")
        if stream:
            stream.close()

    return run


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write ``lines`` (file, place, line) as plain text files straight into
    ``folder``, each file's lines by ``place``; files of these names are replaced.

    Tasks write to a new folder beside them, and the files are moved in place, in
    the order of their names, once all are complete. A failure before leaves
    ``folder`` as it was. Each file is written by one task, line by line, and the
    list of files must be small.
    """
    ship_package(lines.sparkSession)
    files, root = file_system(folder)
    aside = f"{folder.rstrip('/')}/.writing-{uuid.uuid4().hex}"
    at = file_system(aside)[1]
    files.create_dir(at)
    try:
        rows = lines.repartition("file").sortWithinPartitions("file", "place").select("file", "line")
        for row in sorted(rows.mapInArrow(_kept_aside(aside), "file string, aside string").collect()):
            files.move(f"{at}/{row.aside}", f"{root}/{row.file}")
    finally:
        files.delete_dir(at)
