"""Streaming ingestion of delivery files into the raw table.

The stream's source lists the landing folder with the ``binaryFile`` format and
selects only the path, so file contents are never shipped through the stream;
its checkpoint records which files were handed out, so a restart resumes with
the files not yet processed. Each micro-batch reads its files with the Parquet
reader (files of one schema together), fits them to the raw layout by name,
and replaces the raw table's partitions of those files (the table is
partitioned by file name). A retried batch therefore rewrites the same
partitions instead of adding rows twice. Rows that cannot be converted go to a
quarantine table and files that can't be read in full to a skipped-files table, both keyed by
file name in the same idempotent way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regflow.register import raw_table
from regflow.register.schemas import RAW_SCHEMA
from regflow.sources.ingest import load_files_skip_errors
from regflow.sources.integrity import InspectedFile, empty_files
from regflow.sources.tables import overwrite_partitions, table_exists

SKIPPED_SCHEMA = "path string, fichier string, size_bytes long, reason string, batch_id long"
# The binaryFile source's fixed schema; only ``path`` is selected, so contents are not read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
BATCH_BYTES = 1 << 30


def file_name_of(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def batch_limit(max_files: int | None) -> dict[str, str]:
    """Reader options that bound a micro-batch: by the size of its files, or by their number if one is given.

    Every batch has the fixed cost of several Spark jobs. Bounded by size, a stream that finds thousands of small
    files takes them together, and its batches grow in number with the data only.
    """
    return {"maxFilesPerTrigger": str(max_files)} if max_files else {"maxBytesPerTrigger": str(BATCH_BYTES)}


def landing_paths(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream of newly arrived file paths in the landing folder."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**batch_limit(max_files))
        .load(landing_dir)
        .select("path")
    )


def load_files(spark: SparkSession, paths: list[str], raw_path: str, quarantine_path: str,
               skipped_path: str, batch_id: int) -> None:
    """Load the given delivery files into the raw table by name (one micro-batch)."""
    loaded = load_files_skip_errors(spark, paths, RAW_SCHEMA)
    if loaded.accepted is not None:
        raw_table.replace_raw_files(loaded.accepted, raw_path, raw_table.buckets_for(loaded.mean_bytes))
        overwrite_partitions(loaded.rejected, quarantine_path, ["fichier"])
    record_skipped(spark, loaded.unreadable, skipped_path, batch_id)


def record_skipped(spark: SparkSession, files: Sequence[InspectedFile], skipped_path: str, batch_id: int) -> None:
    """List files that a batch left out, once each however often the batch runs. A batch's size bounds the list."""
    if files:
        rows = [(f.path, file_name_of(f.path), f.size_bytes, f.reason, batch_id) for f in files]
        overwrite_partitions(spark.createDataFrame(rows, SKIPPED_SCHEMA), skipped_path, ["fichier"])


def read_skipped(spark: SparkSession, skipped_path: str) -> DataFrame:
    """The files that a stream could not read: name, size and reason."""
    if not table_exists(spark, skipped_path):
        return spark.createDataFrame([], SKIPPED_SCHEMA).select("fichier", "size_bytes", "reason")
    return spark.read.schema(SKIPPED_SCHEMA).parquet(skipped_path).select("fichier", "size_bytes", "reason")


def ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    raw_path: str,
    quarantine_path: str,
    skipped_path: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the landing-folder stream; each file is loaded once, also across restarts.

    ``available_now`` processes what has arrived and stops; otherwise the stream
    polls at ``processing_time``. A batch takes files of 1 GB in all, or ``max_files_per_batch`` files.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        # Only paths are collected, those of one micro-batch.
        paths = sorted(r.path for r in df.collect())
        if paths:
            load_files(spark, paths, raw_path, quarantine_path, skipped_path, batch_id)
        known = {r.fichier for r in read_skipped(spark, skipped_path).where("reason = 'empty'").collect()}
        record_skipped(spark, [f for f in empty_files(spark, landing_dir) if file_name_of(f.path) not in known], skipped_path, batch_id)

    writer = landing_paths(spark, landing_dir, max_files_per_batch).writeStream.foreachBatch(batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish, surfacing any batch failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
