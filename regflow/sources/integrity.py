"""Reading delivery files through before they are loaded.

A Parquet file may have a sound footer and damaged data pages, which a load only notices midway. Executors
therefore decode every page of a new file first. Spark reads the bytes, so an error of the storage fails the task and
is retried; only bytes that arrived and can't be decoded make a file unreadable.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

MAGIC = b"PAR1"  # the first and the last four bytes of every Parquet file
_INSPECTED = "path string, size_bytes long, reason string, layout string"


@dataclass(frozen=True)
class InspectedFile:
    """``reason`` tells why the file can't be read in full, else it is None and ``layout`` describes its columns."""

    path: str
    size_bytes: int
    reason: str | None
    layout: str | None


def fault_of(content: bytes) -> tuple[str | None, str | None]:
    """Why a file's bytes can't be read in full (or None), and the layout of a sound file."""
    if not content:
        return "empty", None
    if content[:4] != MAGIC:
        return "not_parquet", None
    if content[-4:] != MAGIC:
        return "truncated", None
    try:
        file = pq.ParquetFile(pa.BufferReader(content))
        for _ in file.iter_batches(use_threads=False):
            pass
        return None, file.schema_arrow.remove_metadata().to_string()
    except (pa.ArrowException, OSError, ValueError):
        return "damaged", None


def empty_files(spark: SparkSession, folder: str) -> list[InspectedFile]:
    """The files of a folder that have no bytes. Spark's readers and streams pass over them without a word."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, False)
    found = []
    while files.hasNext():
        file = files.next()
        if file.getLen() == 0 and not file.getPath().getName().startswith((".", "_")):
            found.append(InspectedFile(file.getPath().toString(), 0, "empty", None))
    return found


def inspect_files(spark: SparkSession, paths: Sequence[str]) -> list[InspectedFile]:
    """Read each file through, spread over the executors; one entry per file, in the order of paths.

    Each file is held in the memory of one task, and must be smaller than 2 GB.
    """
    def inspect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fault_of(c) for c in batch["content"]]
            yield pd.DataFrame({"path": batch["path"], "size_bytes": batch["length"], "reason": [f[0] for f in found], "layout": [f[1] for f in found]})

    files = spark.read.format("binaryFile").load(list(paths)).select("path", "length", "content")
    return [InspectedFile(*r) for r in sorted(files.mapInPandas(inspect, _INSPECTED).collect())]
