from sql_comparison import assert_matches_sql, duckdb_rows, normalize_rows

from regflow.plans import mart, upkeep
from regflow.plans.facts import file_month
from regflow.register.schemas import MART_COLUMNS
from regflow.workspace import new_workspace


def test_rows_handed_on_equal_a_rebuild_after_each_delivery(spark, odd_dir):
    assert_matches_sql(upkeep.commune_mart_upkeep(spark, odd_dir), upkeep.COMMUNE_MART_UPKEEP_SQL, odd_dir)


def test_repeated_and_broken_off_deliveries_count_once(spark, odd_dir):
    folder = new_workspace(spark, "test_upkeep")
    rows = upkeep.raw(spark, odd_dir).withColumn("_m", file_month())
    months = sorted(r[0] for r in rows.select("_m").distinct().collect())
    early, late = rows.where(rows._m < months[-1]).drop("_m"), rows.where(rows._m == months[-1]).drop("_m")
    assert upkeep.apply_delivery(spark, early, months[0], folder)
    # As if the run had ended right after it stored its sums.
    active = upkeep.models.active_establishments(upkeep.models.stage_establishments(late))
    upkeep.overwrite_partitions(upkeep.mart_parts(active).withColumn("file_month", upkeep.F.lit(months[-1])), f"{folder}/parts", ["file_month"])
    assert upkeep.apply_delivery(spark, late, months[-1], folder)
    assert not upkeep.apply_delivery(spark, late, months[-1], folder)
    stored = upkeep.read_partitioned(spark, f"{folder}/mart", upkeep.T.StructType(upkeep.CHANGES_SCHEMA.fields[1:]))
    whole = mart.build_commune_mart(spark, odd_dir).select(*MART_COLUMNS)
    assert normalize_rows(stored.collect()) == normalize_rows(whole.collect())


def test_sites_of_a_year_come_near_exact_counts(spark, sf001):
    _, exact = duckdb_rows(upkeep.DISTINCT_SITES_PAST_YEAR_SQL, sf001)
    exact = {r[:3]: r[3] for r in exact}
    got = {tuple(r)[:3]: r[3] for r in upkeep.distinct_sites_past_year(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
