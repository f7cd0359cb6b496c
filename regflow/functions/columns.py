"""Column expressions used across the register's models.

Each function returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text values that mean "not disclosed" in the publisher's files.
MISSING_SENTINELS = ("[ND]", "")
# Replacement written over personal data by erasure.
ERASED = "[EFFACE]"
# Placeholder the surrogate key uses for a NULL part.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"
# Label of a NULL company category in the municipality mart.
UNKNOWN_CATEGORY = "Non renseignée"

MICROS_PER_DAY = 86_400_000_000

# An ISO calendar date, optionally followed by 'T' or a space and a time of day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_sentinels(c: ColumnOrName, sentinels: Iterable[str] = MISSING_SENTINELS) -> Column:
    """Trim U+0020 spaces, then map the 'not disclosed' spellings to NULL (case-sensitive)."""
    trimmed = F.trim(col(c))
    return F.when(~trimmed.isin(*sentinels), trimmed)


def parse_date(c: ColumnOrName) -> Column:
    """Parse ISO date text (a trailing time is allowed); NULL unless it names a real day.

    The pattern fixes the shape; the cast of the first ten characters then rejects
    impossible days such as 2021-02-30 (a cast is much cheaper than a formatter parse).
    """
    text = col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def epoch_micros_to_date(c: ColumnOrName) -> Column:
    """UTC calendar date of epoch microseconds, independent of the session time zone."""
    days = F.floor(col(c) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """'YYYY-MM' label: the year as text and the month left-padded to two digits."""
    return F.concat(
        col(year).cast("string"), F.lit("-"), F.lpad(col(month).cast("string"), 2, "0")
    )


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the parts joined by '-', NULL parts replaced by a placeholder."""
    filled = [F.coalesce(col(p).cast("string"), F.lit(SURROGATE_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *filled))


def fill_default(c: ColumnOrName, value) -> Column:
    return F.coalesce(col(c), F.lit(value))


def year_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of calendar-year boundaries between two dates (31 Dec to 1 Jan is 1)."""
    return F.year(col(end)) - F.year(col(start))


def add_days(c: ColumnOrName, n: int) -> Column:
    return F.date_add(col(c), n)


def rounded_percent(num: ColumnOrName, den: ColumnOrName, digits: int = 2) -> Column:
    """100 * num / den rounded half away from zero, computed exactly in integers.

    NULL when the denominator is 0 or NULL. Works for non-negative counts.
    """
    scale = 10 ** digits
    n = col(num).cast("long")
    d = col(den).cast("long")
    # floor((200 * scale * n + d) / (2 * d)) in exact integer arithmetic: subtracting the
    # remainder first makes the division exact, so no intermediate rounding happens.
    a = n * F.lit(200 * scale) + d
    b = d * F.lit(2)
    scaled = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(d > 0, scaled.cast("double") / F.lit(float(scale)))


def bounded_id(c: ColumnOrName, max_length: int, strict: bool = False) -> Column:
    """An id as text; with ``strict``, a value longer than ``max_length`` fails the job.

    Ids stay text so that leading zeros survive; nothing is padded or trimmed.
    """
    text = col(c).cast("string")
    if not strict:
        return text
    return F.when(F.length(text) > max_length,
                  F.raise_error(F.concat(F.lit(f"id longer than {max_length}: "), text))).otherwise(text)


def stamp_run(df, now: dt.datetime | None = None, user: str | None = None,
              time_column: str = "loaded_at", user_column: str | None = None):
    """Add the run's time (and user) to every row: a fixed value when given, else the clock.

    A fixed value keeps results reproducible; the clock is evaluated once per query.
    """
    out = df.withColumn(time_column, timestamp_utc(now) if now is not None else F.current_timestamp())
    if user_column:
        out = out.withColumn(user_column, F.lit(user) if user is not None else F.current_user())
    return out


def timestamp_utc(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for a wall-clock time read in UTC."""
    return F.lit(value.replace(tzinfo=dt.timezone.utc))


def timestamp_ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (no time zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def outcome_status(changed: ColumnOrName) -> Column:
    """'SUCCES' when rows changed, else 'PARTIEL'."""
    return F.when(col(changed) > 0, F.lit("SUCCES")).otherwise(F.lit("PARTIEL"))


def outcome_comment(changed: ColumnOrName) -> Column:
    """Audit-log comment for an erasure that changed ``changed`` rows."""
    return F.when(
        col(changed) > 0,
        F.concat(F.lit("Anonymisation effectuee : "), col(changed).cast("string"),
                 F.lit(" etablissement(s)")),
    ).otherwise(F.lit("SIREN introuvable ou deja anonymise"))


def outcome_message(changed: ColumnOrName, subject: ColumnOrName) -> Column:
    """Message returned to the caller of an erasure; NULL when the subject is NULL."""
    s = col(subject)
    return F.when(
        col(changed) > 0,
        F.concat(F.lit("SIREN "), s, F.lit(" anonymise ("), col(changed).cast("string"),
                 F.lit(" ligne(s))")),
    ).otherwise(F.concat(F.lit("SIREN "), s, F.lit(" introuvable ou deja anonymise")))
