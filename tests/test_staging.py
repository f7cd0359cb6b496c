from sql_comparison import assert_matches_sql

from regflow.plans import mart, staging
from regflow.register.schemas import ACTIVE_COLUMNS, MART_COLUMNS, STAGING_COLUMNS


def test_stage_matches_sql(spark, sf001):
    df = staging.stage_establishments(spark, sf001)
    assert df.columns == STAGING_COLUMNS
    assert_matches_sql(df, staging.STAGED_ROWS_SQL, sf001)


def test_active_matches_sql(spark, sf001):
    df = staging.active_establishments(spark, sf001)
    assert df.columns == ACTIVE_COLUMNS
    assert_matches_sql(df, staging.ACTIVE_ROWS_SQL, sf001)


def test_mask_matches_sql(spark, sf001):
    assert_matches_sql(staging.mask_opted_out(spark, sf001), staging.MASKED_ROWS_SQL, sf001)


def test_mart_matches_sql(spark, sf001):
    df = mart.establishments_by_commune(spark, sf001)
    assert df.columns == MART_COLUMNS
    assert_matches_sql(df, mart.COMMUNE_MART_SQL, sf001)
    counts = [r.nb_etablissements for r in df.collect()]
    assert counts == sorted(counts, reverse=True)


def test_active_by_industry_matches_sql(spark, sf001):
    assert_matches_sql(mart.active_by_industry(spark, sf001), mart.ACTIVE_BY_INDUSTRY_SQL, sf001)


def test_commune_monthly_change_matches_sql(spark, sf001):
    assert_matches_sql(mart.commune_monthly_change(spark, sf001), mart.COMMUNE_MONTHLY_CHANGE_SQL, sf001)


def test_epoch_age_mart_matches_sql(spark, sf001):
    df = mart.establishments_by_commune_epoch_age(spark, sf001)
    assert df.columns == MART_COLUMNS
    assert_matches_sql(df, mart.COMMUNE_MART_EPOCH_AGE_SQL, sf001)


def test_epoch_age_mart_on_odd_rows(spark, odd_dir):
    assert_matches_sql(mart.establishments_by_commune_epoch_age(spark, odd_dir), mart.COMMUNE_MART_EPOCH_AGE_SQL, odd_dir)


def test_approx_sites_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    from regflow.register import models

    exact = (
        models.active_establishments(staging.staged(spark, sf001))
        .groupBy("code_commune", "annee_snapshot", "mois_snapshot")
        .agg(F.count_distinct("siret").alias("exact"))
    )
    approx = mart.approx_distinct_sites_by_commune(spark, sf001)
    keys = ["code_commune", "annee_snapshot", "mois_snapshot"]
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys], "full").collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert abs(r.approx_sites - r.exact) <= 0.05 * r.exact


def test_odd_rows_stage(spark, odd_dir):
    assert_matches_sql(staging.stage_establishments(spark, odd_dir), staging.STAGED_ROWS_SQL, odd_dir)
