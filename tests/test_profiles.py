import re

import pytest
from sql_comparison import assert_matches_sql

from regflow.plans import profiles

CASES = [
    ("null_profile", "NULL_PROFILE_SQL"),
    ("null_profile_by_month", "NULL_PROFILE_BY_MONTH_SQL"),
    ("null_cohorts", "NULL_COHORTS_SQL"),
    ("null_causes_postcode", "NULL_CAUSES_POSTCODE_SQL"),
    ("staging_rejects_by_cause", "STAGING_REJECTS_BY_CAUSE_SQL"),
    ("monthly_status_counts", "MONTHLY_STATUS_COUNTS_SQL"),
    ("company_site_counts", "COMPANY_SITE_COUNTS_SQL"),
    ("head_office_anomalies", "HEAD_OFFICE_ANOMALIES_SQL"),
    ("site_state_transitions", "SITE_STATE_TRANSITIONS_SQL"),
    ("municipality_spellings", "MUNICIPALITY_SPELLINGS_SQL"),
    ("creation_date_coverage", "CREATION_DATE_COVERAGE_SQL"),
    ("delivery_file_summary", "DELIVERY_FILE_SUMMARY_SQL"),
    ("staging_duplicate_keys", "STAGING_DUPLICATE_KEYS_SQL"),
    ("missing_postcode_by_month", "MISSING_POSTCODE_BY_MONTH_SQL"),
    ("opted_out_exposure", "OPTED_OUT_EXPOSURE_SQL"),
    ("late_delivery_breakdown", "LATE_DELIVERY_BREAKDOWN_SQL"),
    ("resent_file_overlap", "RESENT_FILE_OVERLAP_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_profile_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(getattr(profiles, job)(spark, sf001), getattr(profiles, sql), sf001)


@pytest.mark.parametrize("job,sql", CASES)
def test_profile_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(getattr(profiles, job)(spark, odd_dir), getattr(profiles, sql), odd_dir)


def test_duplicate_keys_are_found_without_joining_all_rows(spark, odd_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = profiles.staging_duplicate_keys(spark, odd_dir)
        assert_matches_sql(found, profiles.STAGING_DUPLICATE_KEYS_SQL, odd_dir)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_sites_are_counted_by_more_tasks_in_larger_tables(spark, sf001, monkeypatch):
    monkeypatch.setattr(profiles, "SITE_TASK_BYTES", 10_000)
    counts = profiles.company_site_counts(spark, sf001)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(counts._jdf.queryExecution(), "simple")
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(siren.*?, ([0-9]+)\)", plan)]
    assert len(dealt) == 2 and min(dealt) > 50


def test_sites_of_a_large_table_are_counted_in_small_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(profiles, "stored_bytes", lambda *_: 400 << 20)  # some 20 million rows
    assert profiles.company_site_counts(spark, sf0001).rdd.getNumPartitions() >= 100
