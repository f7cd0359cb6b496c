"""Reading and writing the register's tables.

Tables are Parquet folders. Whole-table replacement goes through ``write_table``;
partial rewrites use dynamic partition overwrite so that only the partitions
present in the written DataFrame are replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Hashed keys and ids make up much of a table; zstd stores them in about a third less space than snappy, Spark's default.
COMPRESSION = "zstd"
# Where a table keeps the new rows of a rewrite, and the marks on them.
REWRITES, COMPLETE, APPLIED = "_rewrites", "complete", "applied"
#: Partitions are sorted while they are written. A task that reads this much of a copy, a million rows or less, sorts them in memory.
COPY_TASK_BYTES = 16 << 20
_TASK_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a stored table's files."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


def stored_file(df: DataFrame) -> Column | None:
    """The path of the file that each row of ``df`` is read from; None if its rows don't come straight from files.

    Spark leaves out files by a condition on it before it deals files over tasks.
    """
    path = F.col("_metadata.file_path")
    try:
        df.select(path).schema
    except AnalysisException:
        return None
    return path


def publish_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def gathered(df: DataFrame, partition_by: Iterable[str]) -> DataFrame:
    """Bring the rows of each output partition together before writing.

    Otherwise every task would write a file into every partition. Adaptive execution
    splits a partition that is larger than the advisory size, so a hot one is shared by many tasks.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = (), together: bool = False) -> None:
    """Replace a whole table with ``df``. ``df`` must not read from ``path``.

    With ``together``, the rows of each partition have been brought together before.
    """
    parts = list(partition_by)
    writer = (gathered(df, parts) if parts and not together else df).write.mode("overwrite").option("compression", COMPRESSION)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Iterable[str], together: bool = False) -> None:
    """Replace only the partitions present in ``df``; others stay. Empty ``df`` changes nothing.

    With ``together``, the rows of each partition have been brought together before.
    """
    partition_by = list(partition_by)
    (
        (df if together else gathered(df, partition_by)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _pending_rewrites(spark: SparkSession, path: str) -> list[str]:
    """Copies of rewrites that were complete when their run broke off, as folders."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path, REWRITES)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    copies = [st.getPath() for st in fs.listStatus(root)]
    marked = lambda copy, mark: fs.exists(jvm.org.apache.hadoop.fs.Path(copy, mark))
    return [c.toString() for c in copies if marked(c, COMPLETE) and not marked(c, APPLIED)]


def _mark(spark: SparkSession, folder: str, mark: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, mark)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(p)


def rewrite_partitions(df: DataFrame, path: str, partition_by: Iterable[str], together: bool = False) -> None:
    """Replace partitions of the table at ``path`` with ``df``, which may read that table.

    At its commit Spark deletes each old partition before the new one moves in, so a run that dies
    there would lose rows. The new rows are therefore stored inside the table's folder first
    (readers skip it) and marked complete; ``finish_rewrites`` applies them if this run does not.
    Rows that come from the stored partitions without a shuffle are still ``together``.
    """
    spark = df.sparkSession
    if _pending_rewrites(spark, path):
        raise RuntimeError(f"an earlier rewrite of {path} broke off; call finish_rewrites before reading the table")
    copy = f"{path}/{REWRITES}/{uuid.uuid4().hex}"
    # A row group is never shared by tasks, so it must not be larger than what one task should read.
    df.write.option("compression", COMPRESSION).option("parquet.block.size", COPY_TASK_BYTES).parquet(f"{copy}/rows")
    _mark(spark, copy, COMPLETE)
    rows = spark.read.parquet(f"{copy}/rows")
    if together:
        task_bytes = spark.conf.get(_TASK_BYTES_KEY)
        spark.conf.set(_TASK_BYTES_KEY, COPY_TASK_BYTES)
        try:
            overwrite_partitions(rows, path, partition_by, together=True)
        finally:
            spark.conf.set(_TASK_BYTES_KEY, task_bytes)
    else:
        overwrite_partitions(rows, path, partition_by)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(copy)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def finish_rewrites(spark: SparkSession, path: str, partition_by: Iterable[str]) -> list[str]:
    """Apply rewrites of the table at ``path`` that broke off; call it before reading a table to change it.

    Returns the copies applied. They stay in place, marked as applied, since another run made them.
    """
    copies = _pending_rewrites(spark, path)
    for copy in copies:
        overwrite_partitions(spark.read.parquet(f"{copy}/rows"), path, partition_by)
        _mark(spark, copy, APPLIED)
    return copies


def append_partitions(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    parts = list(partition_by)
    writer = (gathered(df, parts) if parts else df).write.mode("append").option("compression", COMPRESSION)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def append_rows(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    defaults: Mapping[str, Column] | None = None,
    partition_by: Iterable[str] = (),
) -> None:
    """Append rows to a log table, creating it if absent.

    Omitted columns take their default (or NULL), values are cast to the table's
    types, and a NULL in a non-nullable column fails the job before anything is written.
    """
    defaults = dict(defaults or {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
            if f.name in defaults:
                c = F.coalesce(c, defaults[f.name])
        elif f.name in defaults:
            c = defaults[f.name]
        else:
            c = F.lit(None)
        c = c.cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    append_partitions(df.select(*cols), path, partition_by)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, casting, NULL where absent."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
