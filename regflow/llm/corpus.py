"""What the corpus operators share: their view of a document table, and files in the shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that one task hashes or counts together.
CHUNK_BYTES = 4_000_000


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, whatever else the table holds. Rows without an id can't be reported on and are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        F.col("doc_id").isNotNull())


def in_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Deal documents into chunks (``_chunk``) of about ``chunk_bytes`` of text, always the same ones for the same ids."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.withColumn("_chunk", F.pmod(F.xxhash64("doc_id"), F.lit(max(parts, -(-size // chunk_bytes)))))


def open_for_writing(folder: str, suffix: str):
    """A new file in a folder that all executors share, and its address.

    Its name is used once, so a repeated task leaves the files of the first attempt alone.
    Readers go by the table of files that the job commits, not by the folder's content.
    """
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return system.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"


def open_for_reading(address: str):
    """Open a file by address; files on a local or mounted disk are mapped, not copied."""
    import pyarrow as pa
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(address)
    return pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) and os.path.getsize(path) else system.open_input_file(path)
