"""Incremental maintenance of a month-partitioned table.

Parquet has no row-level writes, so every change is expressed as "compute the
new content of some partitions, then replace exactly those partitions" with
dynamic partition overwrite. A retried write replaces the same partitions
again, so runs are idempotent. A rewrite that reads the partitions it replaces
stores their new content first, so that a run that breaks off loses no row.
"""

from __future__ import annotations

import urllib.parse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regflow.sources.tables import finish_rewrites, overwrite_partitions, rewrite_partitions, table_exists, write_table


class MergeConflict(RuntimeError):
    """A target row matches several source rows: the merge would be ambiguous."""


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema (no partition-type guessing;
    an existing folder without files reads as an empty table)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def partition_dirs(spark: SparkSession, path: str, col: str) -> dict[str, str]:
    """The top-level ``col=value`` folders of a table that hold data files, by value.

    A metadata-only listing, one entry per partition (a month here), so it stays small
    however many files the table has.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders, prefix = {}, f"{col}="
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        value = urllib.parse.unquote(name[len(prefix):])
        if not name.startswith(prefix) or value == "__HIVE_DEFAULT_PARTITION__":
            continue
        if any(f.getPath().getName().endswith(".parquet") for f in fs.listStatus(st.getPath())):
            folders[value] = st.getPath().toString()
    return folders


def max_partition(spark: SparkSession, path: str, col: str) -> str | None:
    """Greatest value of the partition column ``col`` that has rows, or None when the table is absent or empty.

    Taken from the folder names; only the greatest partition is opened, as it may have been emptied.
    """
    if not table_exists(spark, path):
        return None
    table = read_partitioned(spark, path, T.StructType([T.StructField(col, T.StringType())]))
    values = sorted(partition_dirs(spark, path, col), reverse=True)
    return next((v for v in values if not table.where(F.col(col) == v).isEmpty()), None)


def stored_schema(spark: SparkSession, path: str, partition_col: str) -> T.StructType:
    """The columns a table's files hold; the partition column is text, whatever its values look like."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if f.name == partition_col else f.dataType)
        for f in spark.read.parquet(path).schema.fields
    ])


def newer_than(src: DataFrame, col: str, threshold: str | None) -> DataFrame:
    """Rows whose ``col`` is strictly greater than ``threshold`` (text order).

    A NULL threshold selects nothing, as the SQL comparison does.
    """
    if threshold is None:
        return src.limit(0)
    return src.where(F.col(col) > F.lit(threshold))


def sync_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Conform ``df`` to ``schema``: keep its columns, add missing ones as NULL, cast types."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


@dataclass
class LoadResult:
    mode: str            # "full", "incremental" or "schema_change"
    threshold: str | None


def incremental_load(
    spark: SparkSession,
    src: DataFrame | Callable[[str | None], DataFrame],
    path: str,
    partition_col: str,
    full_refresh: bool = False,
    together: bool = False,
) -> LoadResult:
    """Load ``src`` into the month-partitioned table at ``path``.

    First run (absent or empty table) or ``full_refresh``: write everything.
    Otherwise only rows whose partition value is strictly greater than the
    table's greatest are written, as new partitions; nothing is replaced or
    removed, and a rerun with no newer rows writes nothing. When ``src``'s
    columns or their types differ from the stored ones, the existing rows are
    first carried over to the new columns.

    ``src`` may be a function of the threshold (None on a first run) that builds
    the source; it can then add filters on stored columns that the reader pushes
    down, so a run reads little more than the new months. With ``together``, ``src``
    has brought the rows of each partition together.
    """
    finish_rewrites(spark, path, [partition_col])
    threshold = None if full_refresh else max_partition(spark, path, partition_col)
    frame = src(threshold) if callable(src) else src
    if threshold is None:
        write_table(frame, path, [partition_col], together)
        return LoadResult("full", None)
    mode, stored = "incremental", stored_schema(spark, path, partition_col)
    if {f.name: f.dataType for f in stored} != {f.name: f.dataType for f in frame.schema}:
        old = read_partitioned(spark, path, stored)
        rewrite_partitions(sync_columns(old, frame.schema), path, [partition_col], together=True)
        mode = "schema_change"
    overwrite_partitions(newer_than(frame, partition_col, threshold), path, [partition_col], together)
    return LoadResult(mode, threshold)


def merge_upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    key: str,
    partition_col: str,
    schema: T.StructType,
) -> list[str]:
    """Upsert ``source`` into the table by ``key``; never deletes.

    A target row whose key occurs in the source is replaced by the source rows
    of that key; other source rows are inserted (a new key repeated in the
    source is inserted repeatedly). If a target row's key occurs two or more
    times in the source the merge fails before anything is written.
    The key must determine the partition, so only partitions the source touches
    are read and rewritten. Returns the rewritten partition values.
    """
    finish_rewrites(spark, path, [partition_col])
    # The set of months a batch touches is small and bounded by the calendar.
    touched = [r[0] for r in source.select(partition_col).distinct().collect()]
    target = read_partitioned(spark, path, schema).where(F.col(partition_col).isin(touched))
    repeated = source.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    conflicts = repeated.join(target.select(key), key, "left_semi")
    if not conflicts.isEmpty():
        raise MergeConflict("a target row matches several source rows; nothing was written")
    kept = target.join(source.select(key).distinct(), key, "left_anti")
    rewrite_partitions(kept.unionByName(source.select(*schema.fieldNames())), path, [partition_col])
    return sorted(t for t in touched if t is not None)


def reprocess_from(
    spark: SparkSession,
    src: DataFrame,
    path: str,
    partition_col: str,
    from_value: str,
) -> list[str]:
    """Rebuild the partitions from ``from_value`` on out of ``src``; earlier ones stay.

    A partition for which ``src`` has no rows any more is emptied.
    """
    finish_rewrites(spark, path, [partition_col])
    rebuilt = src.where(F.col(partition_col) >= F.lit(from_value))
    # Both sets hold one value per month partition, so they are small.
    have = {r[0] for r in rebuilt.select(partition_col).distinct().collect()}
    overwrite_partitions(rebuilt, path, [partition_col])
    nothing = spark.createDataFrame([], T.StructType([f for f in src.schema if f.name != partition_col]))
    for value, folder in partition_dirs(spark, path, partition_col).items():
        if value >= from_value and value not in have:
            nothing.write.mode("overwrite").parquet(folder)
    return sorted(have)
