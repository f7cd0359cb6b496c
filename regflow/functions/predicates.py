"""Row filters and three-valued flags.

Filters are written on the stored types so that Spark can push the plain
comparisons down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.functions.columns import ColumnOrName, col, date_lit


def id_length_is(c: ColumnOrName, n: int) -> Column:
    """True for ids of exactly ``n`` characters; NULL ids are dropped by a filter on it."""
    return F.length(col(c)) == n


def not_sentinel(c: ColumnOrName, value) -> Column:
    """Drops a sentinel value and, being a comparison, NULL as well."""
    return col(c) != F.lit(value)


def in_range(c: ColumnOrName, lo, hi) -> Column:
    return (col(c) >= F.lit(lo)) & (col(c) <= F.lit(hi))


def all_equal(values: Mapping[str, object]) -> Column:
    """Every column equals its value; NULL in any of them drops the row."""
    cond = None
    for name, value in values.items():
        term = F.col(name) == F.lit(value)
        cond = term if cond is None else cond & term
    return cond


def flag_equals(c: ColumnOrName, value) -> Column:
    """Three-valued flag: true, false, or NULL when the input is NULL. Case-sensitive."""
    return col(c) == F.lit(value)


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def on_or_after_days_before(c: ColumnOrName, as_of: dt.date, days: int) -> Column:
    """Dates on or after ``as_of - days``, with no upper bound."""
    return col(c) >= F.date_sub(date_lit(as_of), days)


def is_five_digit_code(c: ColumnOrName) -> Column:
    """Exactly five ASCII digits."""
    return col(c).rlike(r"^[0-9]{5}\z")
