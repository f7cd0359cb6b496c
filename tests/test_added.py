import pytest
from sql_comparison import assert_matches_sql

from regflow.plans import deliveries, governance, mart

CASES = [
    (mart, "mart_reconciliation", "MART_RECONCILIATION_SQL"),
    (deliveries, "quarantine_summary", "QUARANTINE_SUMMARY_SQL"),
    (governance, "fact_erasure_backlog", "FACT_ERASURE_BACKLOG_SQL"),
]


@pytest.mark.parametrize("mod,job,sql", CASES)
def test_added_matches_sql(spark, sf001, mod, job, sql):
    assert_matches_sql(getattr(mod, job)(spark, sf001), getattr(mod, sql), sf001)


@pytest.mark.parametrize("mod,job,sql", CASES)
def test_added_on_odd_rows(spark, odd_dir, mod, job, sql):
    assert_matches_sql(getattr(mod, job)(spark, odd_dir), getattr(mod, sql), odd_dir)
