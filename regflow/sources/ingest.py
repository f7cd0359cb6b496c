"""Loading delivery files into the raw table by column name.

A delivery may name its columns in another case or order, lack some, carry
extra ones, or store values with other physical types. Columns are matched to
the table by name ignoring case; a missing column becomes NULL, an extra one is
dropped and reported. Values are converted to the table's types with Spark
expressions; a row holding a non-NULL value that cannot be converted is set
aside in a quarantine with the offending column and value instead of failing
the load. Conversion and rejection are computed in the same projection, so
accepted and rejected rows come from one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regflow.sources.integrity import InspectedFile, inspect_files

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
MICROS_PER_DAY = 86_400_000_000

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("fichier", T.StringType()),
    T.StructField("siret", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("raw_value", T.StringType()),
])


@dataclass(frozen=True)
class ColumnMatch:
    """How one table column is fed from a file: the file's column name, or None."""

    table_column: str
    file_column: str | None


def match_columns(file_schema: T.StructType, table_schema: T.StructType) -> tuple[list[ColumnMatch], list[str]]:
    """Match table columns to file columns by name ignoring case; also return unmatched file columns."""
    by_upper = {f.name.upper(): f.name for f in file_schema.fields}
    matches = [ColumnMatch(f.name, by_upper.get(f.name.upper())) for f in table_schema.fields]
    used = {m.file_column for m in matches if m.file_column}
    extra = [f.name for f in file_schema.fields if f.name not in used]
    return matches, extra


def _convert(src: Column, src_type: T.DataType, target: T.DataType) -> tuple[Column, Column | None]:
    """Converted value and, when conversion can fail, the condition marking a failure."""
    if src_type == target:
        return src, None
    if isinstance(target, T.StringType):
        if isinstance(src_type, T.DateType):
            return F.date_format(src, "yyyy-MM-dd"), None
        if isinstance(src_type, (T.TimestampType, T.TimestampNTZType)):
            return F.date_format(src, "yyyy-MM-dd'T'HH:mm:ss"), None
        return src.cast("string"), None
    if isinstance(target, (T.LongType, T.IntegerType)):
        if isinstance(src_type, T.StringType):
            text = F.trim(src)
            value = F.when(text.rlike(INTEGER_TEXT), text.try_cast(target))
            return value, src.isNotNull() & value.isNull()
        if isinstance(src_type, T.TimestampType):
            return F.unix_micros(src).cast(target), None
        if isinstance(src_type, T.TimestampNTZType):
            return F.unix_micros(src.cast("timestamp")).cast(target), None
        if isinstance(src_type, T.DateType):
            return (F.unix_date(src).cast("long") * F.lit(MICROS_PER_DAY)).cast(target), None
        value = src.try_cast(target)
        return value, src.isNotNull() & value.isNull()
    value = src.try_cast(target)
    return value, src.isNotNull() & value.isNull()


@dataclass
class DeliveryLoad:
    accepted: DataFrame
    rejected: DataFrame
    unmatched_file_columns: list[str]
    missing_table_columns: list[str]


def load_by_name(
    df: DataFrame,
    table_schema: T.StructType,
    file_name: Column | str,
    file_column: str = "FICHIER",
    id_column: str = "SIRET",
) -> DeliveryLoad:
    """Fit a delivery to ``table_schema`` by name, converting types and setting bad rows aside.

    ``accepted`` has the table's columns plus ``file_column``; ``rejected`` has one
    row per input row and failing column (file name, the row's id as given, the
    file's column name, the value as given).
    """
    fname = F.lit(file_name) if isinstance(file_name, str) else file_name
    matches, extra = match_columns(df.schema, table_schema)
    values, failures = [], []
    for m, f in zip(matches, table_schema.fields):
        if m.file_column is None:
            values.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(m.file_column)
        conv, fail = _convert(src, df.schema[m.file_column].dataType, f.dataType)
        values.append(conv.alias(f.name))
        if fail is not None:
            failures.append(F.when(fail, F.struct(
                F.lit(m.file_column).alias("column_name"), src.cast("string").alias("raw_value")
            )))
    id_match = next((m.file_column for m in matches if m.table_column.upper() == id_column.upper()), None)
    id_value = F.col(id_match).cast("string") if id_match else F.lit(None).cast("string")
    bad = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<struct<column_name:string,raw_value:string>>")
    converted = df.select(*values, fname.alias(file_column), id_value.alias("_id"), bad.alias("_bad"))
    accepted = converted.where(F.size("_bad") == 0).drop("_id", "_bad")
    rejected = converted.where(F.size("_bad") > 0).select(
        F.col(file_column).alias("fichier"), F.col("_id").alias("siret"), F.explode("_bad").alias("b")
    ).select("fichier", "siret", "b.column_name", "b.raw_value")
    missing = [m.table_column for m in matches if m.file_column is None]
    return DeliveryLoad(accepted, rejected, extra, missing)


def schema_diff(spark: SparkSession, file_schema: T.StructType, table_schema: T.StructType) -> DataFrame:
    """Columns of a file against a table's, by upper-cased name: matched, missing or extra, with types.

    Built from the two schemas only (a list of columns), so no data is read.
    """
    table = {f.name.upper(): f.dataType.simpleString() for f in table_schema.fields}
    file = {f.name.upper(): f.dataType.simpleString() for f in file_schema.fields}
    rows = []
    for name in list(table) + [n for n in file if n not in table]:
        t, fl = table.get(name), file.get(name)
        status = "matched" if t and fl else ("missing" if t else "extra")
        rows.append((name, status, t, fl, bool(t and fl and t != fl)))
    return spark.createDataFrame(
        rows, "column_name string, status string, raw_type string, file_type string, type_differs boolean"
    )


@dataclass
class FilesLoad:
    accepted: DataFrame | None
    rejected: DataFrame | None
    unreadable: list[InspectedFile]
    mean_bytes: float


def load_files_skip_errors(
    spark: SparkSession, paths: Sequence[str], table_schema: T.StructType, file_column: str = "FICHIER"
) -> FilesLoad:
    """Load delivery files by name, keeping on past bad input.

    Every file is read through first (``inspect_files``). Files that can't be read in full are
    listed and give no row, not even from their intact parts. The others are grouped by
    layout, and each group is read in one pass; the file name of every row comes from the reader's
    ``_metadata`` column. Unconvertible rows are returned as rejects. The source files are left in place.
    """
    files = inspect_files(spark, paths)
    layouts: dict[str, list[str]] = {}
    for f in files:
        if f.reason is None:
            layouts.setdefault(f.layout, []).append(f.path)
    accepted = rejected = None
    for group in layouts.values():
        schema = spark.read.parquet(group[0]).schema
        loaded = load_by_name(spark.read.schema(schema).parquet(*group), table_schema, F.col("_metadata.file_name"), file_column)
        accepted = loaded.accepted if accepted is None else accepted.unionByName(loaded.accepted)
        rejected = loaded.rejected if rejected is None else rejected.unionByName(loaded.rejected)
    sizes = [f.size_bytes for f in files if f.reason is None]
    return FilesLoad(accepted, rejected, [f for f in files if f.reason], sum(sizes) / max(1, len(sizes)))
