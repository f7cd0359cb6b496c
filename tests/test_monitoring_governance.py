import pytest
from sql_comparison import assert_matches_sql

from regflow.plans import governance
GOVERNANCE = [
    ("erase_subjects", "ERASED_RAW_SQL"),
    ("audit_erasure", "AUDIT_ERASURE_SQL"),
    ("subject_access", "SUBJECT_ACCESS_SQL"),
    ("verify_erasure", "VERIFY_ERASURE_SQL"),
    ("erase_in_fact", "ERASE_IN_FACT_SQL"),
    ("erasure_propagation_check", "ERASURE_PROPAGATION_CHECK_SQL"),
    ("audit_trail", "AUDIT_TRAIL_SQL"),
    ("audit_monthly_summary", "AUDIT_MONTHLY_SUMMARY_SQL"),
    ("requests_already_handled", "REQUESTS_ALREADY_HANDLED_SQL"),
]


@pytest.mark.parametrize("job,sql", GOVERNANCE)
def test_governance_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(getattr(governance, job)(spark, sf001), getattr(governance, sql), sf001)


@pytest.mark.parametrize("job,sql", GOVERNANCE)
def test_governance_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(getattr(governance, job)(spark, odd_dir), getattr(governance, sql), odd_dir)


def test_audit_trail_order(spark, sf001):
    rows = governance.audit_trail(spark, sf001).collect()
    keys = [(r.effectue_le, r.log_id) for r in rows]
    assert keys == sorted(keys, reverse=True)
