"""The stored raw register table.

Stored as Parquet partitioned by delivery file and by a hash bucket of the
company id (``siren_bucket``). The file partition makes each delivery's load
idempotent (a reload replaces its own partitions). The bucket bounds what an
erasure touches: a company's rows live in one bucket of each delivery, so an
erasure reads only the requested companies' buckets (partition pruning) and
rewrites those, about 1/``SUBJECT_BUCKETS`` of the table rather than all of it,
since a company has rows in every monthly delivery.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators.incremental import read_partitioned
from regflow.register.schemas import (
    FILE_COLUMN,
    RAW_PARTITIONS,
    RAW_STORED_SCHEMA,
    RAW_TABLE_SCHEMA,
    SUBJECT_BUCKET,
    SUBJECT_BUCKETS,
)
from regflow.sources.tables import append_partitions, finish_rewrites, overwrite_partitions, write_table


LAYOUT_FILE = "_layout.json"
#: A bucket of a delivery should hold about this many bytes; smaller ones cost more files than they save reading.
BUCKET_BYTES = 4 << 20


def subject_bucket(c: Column | str = "SIREN", buckets: int = SUBJECT_BUCKETS) -> Column:
    """The bucket of a company id; equal ids always share a bucket."""
    col = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """The bucket count a raw table was created with (stored beside its data), if any.

    The layout file's name starts with '_', so table readers skip it.
    """
    fs, root = _fs_path(spark, path)
    layout = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, LAYOUT_FILE)
    if not fs.exists(layout):
        return None
    stream = fs.open(layout)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(json.loads(text)["subject_buckets"])


def _record_layout(spark: SparkSession, path: str, buckets: int) -> None:
    fs, root = _fs_path(spark, path)
    out = fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, LAYOUT_FILE), True)
    try:
        out.write(bytearray(json.dumps({"subject_buckets": buckets}).encode()))
    finally:
        out.close()


def _stored(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.select(*RAW_TABLE_SCHEMA.fieldNames(), subject_bucket(buckets=buckets).alias(SUBJECT_BUCKET))


def write_raw(rows: DataFrame, path: str, buckets: int = SUBJECT_BUCKETS) -> None:
    """Replace the whole raw table with ``rows``.

    ``buckets`` is fixed for the table from here on: later loads and erasures read it back.
    """
    spark = rows.sparkSession
    write_table(_stored(rows, buckets), path, RAW_PARTITIONS)
    _record_layout(spark, path, buckets)


def buckets_for(delivery_bytes: float) -> int:
    """The bucket count that suits deliveries of this size: one for small files, so that each stays one file."""
    return max(1, min(SUBJECT_BUCKETS, round(delivery_bytes / BUCKET_BYTES)))


def _table_buckets(spark: SparkSession, path: str, new: int = SUBJECT_BUCKETS) -> int:
    """The table's bucket count; a table created by a load gets the count ``new`` and records it."""
    count = bucket_count(spark, path)
    if count is None:
        count = new
        fs, root = _fs_path(spark, path)
        fs.mkdirs(root)
        _record_layout(spark, path, count)
    return count


def replace_raw_files(rows: DataFrame, path: str, new_table_buckets: int = SUBJECT_BUCKETS) -> None:
    """Load delivery files: replace the partitions of the files present in ``rows``."""
    buckets = _table_buckets(rows.sparkSession, path, new_table_buckets)
    finish_rewrites(rows.sparkSession, path, RAW_PARTITIONS)
    overwrite_partitions(_stored(rows, buckets), path, RAW_PARTITIONS)


def append_raw(rows: DataFrame, path: str) -> None:
    buckets = _table_buckets(rows.sparkSession, path)
    append_partitions(_stored(rows, buckets), path, RAW_PARTITIONS)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw table with its 28 columns."""
    return read_partitioned(spark, path, RAW_STORED_SCHEMA).select(*RAW_TABLE_SCHEMA.fieldNames())


def read_raw_stored(spark: SparkSession, path: str) -> DataFrame:
    """The raw table with its bucket column, for partition-level rewrites."""
    return read_partitioned(spark, path, RAW_STORED_SCHEMA)


def buckets_of(subjects: DataFrame, column: str = "_subject", path: str | None = None) -> list[int]:
    """Buckets holding the given companies, for the table at ``path`` (its own bucket count).

    At most the table's bucket count of values, so collecting them is bounded.
    """
    count = (bucket_count(subjects.sparkSession, path) if path else None) or SUBJECT_BUCKETS
    expr = subject_bucket(column, count).alias("b")
    return sorted(r[0] for r in subjects.select(expr).distinct().collect())
