"""Column profiles: NULL counts and rates, NULL cohorts, and causes of NULLs.

Each profile is one aggregation over the relation; the per-column counts are
then unpivoted, so the number of scans does not grow with the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_counts(cols: Sequence[str]) -> list[Column]:
    return [F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]


def null_profile(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """NULL count and rate per column, over the whole relation or per ``by`` group.

    Columns: ``*by``, column_name, null_rows, total_rows, null_rate (NULL when no rows).
    """
    cols = [c for c in (cols or df.columns) if c not in by]
    agg = (df.groupBy(*by) if by else df).agg(F.count(F.lit(1)).alias("_total"), *_null_counts(cols))
    long = agg.unpivot(
        ids=[*by, "_total"], values=list(cols), variableColumnName="column_name", valueColumnName="null_rows"
    )
    return long.select(
        *by,
        "column_name",
        F.col("null_rows").cast("long").alias("null_rows"),
        F.col("_total").cast("long").alias("total_rows"),
        F.when(F.col("_total") > 0, F.col("null_rows") / F.col("_total")).alias("null_rate"),
    )


def null_cohorts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per pattern of NULL columns, with the pattern's size and share of all rows.

    The aggregated result has at most 2**len(cols) rows, so the window that adds
    the total runs over a bounded input.
    """
    flags = [F.col(c).isNull().alias(f"null_{c}") for c in cols]
    grouped = df.groupBy(*flags).agg(F.count(F.lit(1)).alias("rows"))
    n_null = sum((F.col(f"null_{c}").cast("int") for c in cols), F.lit(0))
    total = F.sum("rows").over(Window.partitionBy())
    return grouped.select(
        *[f"null_{c}" for c in cols],
        n_null.cast("int").alias("null_columns"),
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def share_by_cause(df: DataFrame, cause: Column, name: str = "cause", share: str = "share") -> DataFrame:
    """Rows per exclusive cause (NULL cause = not counted) and their share of all rows.

    One aggregation over the relation; the grouped result holds one row per cause
    plus one for rows without a cause, so the total's window is bounded.
    """
    grouped = df.groupBy(cause.alias(name)).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return grouped.select(name, "rows", (F.col("rows") / total).alias(share)).where(F.col(name).isNotNull())
