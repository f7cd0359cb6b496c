"""Property tests: column functions against plain-Python statements of the same rules,
and table rewrites that must leave untouched partitions as they are."""

import datetime as dt
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regflow.functions.columns import clean_sentinels, month_label, parse_date, surrogate_key
from regflow.operators.incremental import incremental_load, read_partitioned
from regflow.register.schemas import FACT_SCHEMA
from regflow.workspace import new_workspace

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Text made of the characters that matter to the rules: digits, separators, spaces
# (including a non-breaking one), brackets and letters.
TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789-T: .[]NDnd ab/", max_size=22),
    st.sampled_from(["[ND]", " [ND] ", "", "   ", "2021-02-30", "2020-02-29", "2021-01-05T10:20:30",
                     "0000-02-29", "1900-02-29", "2000-02-29"]),
)


def clean_rule(v):
    if v is None:
        return None
    t = v.strip(" ")
    return None if t in ("[ND]", "") else t


DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?")


def date_rule(v):
    """The date part if it names a day of the proleptic Gregorian calendar (year 0 included)."""
    if v is None or not DATE_RE.fullmatch(v):
        return None
    y, m, d = int(v[0:4]), int(v[5:7]), int(v[8:10])
    leap = y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)
    days = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    return v[:10] if 1 <= m <= 12 and 1 <= d <= days[m - 1] else None


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_clean_matches_rule_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_sentinels("v").alias("v"))
    twice = once.select(clean_sentinels("v").alias("v"))
    got = [r.v for r in once.collect()]
    assert got == [clean_rule(v) for v in values]
    assert [r.v for r in twice.collect()] == got


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_parse_date_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_date("v").cast("string")).collect()]
    assert got == [date_rule(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text("0123456789", min_size=1, max_size=9)),
                          st.one_of(st.none(), st.text("0123456789", min_size=1, max_size=5)),
                          st.integers(1901, 2100), st.integers(1, 12)), min_size=1, max_size=20))
def test_surrogate_key_matches_rule(spark, rows):
    import hashlib

    df = spark.createDataFrame(rows, "s string, n string, y int, m int")
    got = [r[0] for r in df.select(surrogate_key("s", "n", month_label("y", "m"))).collect()]
    null = "_dbt_utils_surrogate_key_null_"
    expected = [
        hashlib.md5("-".join([s if s is not None else null, n if n is not None else null,
                              f"{y}-{m:02d}"]).encode()).hexdigest()
        for s, n, y, m in rows
    ]
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(-50, 12000), st.integers(1, 12)), min_size=1, max_size=40),
       st.tuples(st.integers(900, 10100), st.integers(1, 12)))
def test_newer_prefilter_keeps_every_newer_row(spark, rows, threshold_month):
    from pyspark.sql import functions as F

    from regflow.plans.facts import may_be_newer

    threshold = f"{threshold_month[0]}-{threshold_month[1]:02d}"
    df = spark.createDataFrame(rows, "ANNEE long, MOIS long")
    label = F.concat(F.col("ANNEE").cast("string"), F.lit("-"), F.lpad(F.col("MOIS").cast("string"), 2, "0"))
    newer = {tuple(r) for r in df.where(label > threshold).collect()}
    kept = {tuple(r) for r in df.where(may_be_newer(threshold)).collect()}
    assert newer <= kept


def test_newer_prefilter_reaches_the_scan(spark, sf0001):
    from regflow.plans.facts import incremental_source
    from regflow.plans.staging import raw

    df = incremental_source(raw(spark, sf0001))("2026-03")
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "Or(GreaterThan(ANNEE,2026),And(EqualTo(ANNEE,2026),GreaterThan(MOIS,3)))" in pushed.replace(", ", ",")


def _files(path):
    out = {}
    for d in sorted(os.listdir(path)):
        full = os.path.join(path, d)
        if os.path.isdir(full):
            out[d] = sorted(f for f in os.listdir(full) if f.endswith(".parquet"))
    return out


def test_incremental_run_leaves_loaded_months_untouched(spark):
    from regflow.register import models
    from regflow.register.schemas import STAGING_SCHEMA

    def facts_for(months):
        """Staged rows made up for the test, one per month."""
        rows = [(f"{i:09d}", "00001", f"{i:09d}00001") + (None,) * 21 + (y, m) for i, (y, m) in enumerate(months)]
        return models.establishment_facts(spark.createDataFrame(rows, STAGING_SCHEMA), dt.datetime(2026, 9, 15, 6))

    path = new_workspace(spark, "test_untouched") + "/fct"
    incremental_load(spark, facts_for([(2025, 9), (2025, 10)]), path, "partition_annee_mois")
    before = _files(path)
    incremental_load(spark, facts_for([(2025, 9), (2025, 10), (2025, 11)]), path, "partition_annee_mois")
    after = _files(path)
    for part, files in before.items():
        assert after[part] == files
    assert set(after) - set(before) == {"partition_annee_mois=2025-11"}
    assert read_partitioned(spark, path, FACT_SCHEMA).count() == 3
