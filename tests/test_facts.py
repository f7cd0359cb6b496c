import datetime as dt

import pytest
from sql_comparison import assert_matches_sql

from regflow.operators.incremental import MergeConflict, incremental_load, merge_upsert, read_partitioned
from regflow.plans import facts
from regflow.register.schemas import FACT_COLUMNS, FACT_SCHEMA
from regflow.workspace import new_workspace


def test_full_refresh_matches_sql(spark, sf001):
    df = facts.establishment_facts_full_refresh(spark, sf001)
    assert df.columns == FACT_COLUMNS
    assert_matches_sql(df, facts.FACT_ROWS_SQL, sf001)


def test_incremental_matches_sql(spark, sf0001):
    df = facts.establishment_facts_incremental(spark, sf0001)
    assert_matches_sql(df, facts.INCREMENTAL_FACT_SQL, sf0001)


def test_one_pass_outcome_equals_run_by_run_load(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        loop = facts.establishment_facts_incremental(spark, folder).collect()
        once = facts.incremental_outcome(facts.raw(spark, folder)).collect()
        assert sorted(map(tuple, loop), key=str) == sorted(map(tuple, once), key=str)
        assert len(once) > 0


def test_reprocess_matches_sql(spark, sf0001):
    assert_matches_sql(facts.reprocess_from_month(spark, sf0001), facts.REPROCESS_FROM_MONTH_SQL, sf0001)


def test_gap_report_matches_sql(spark, sf0001):
    assert_matches_sql(facts.incremental_gap_report(spark, sf0001), facts.INCREMENTAL_GAP_REPORT_SQL, sf0001)


def test_partition_counts_matches_sql(spark, sf001):
    assert_matches_sql(facts.fact_partition_counts(spark, sf001), facts.FACT_PARTITION_COUNTS_SQL, sf001)


def test_key_duplicates_matches_sql(spark, sf001):
    assert_matches_sql(facts.fact_key_duplicates(spark, sf001), facts.FACT_KEY_DUPLICATES_SQL, sf001)


def _fact_rows(spark, rows):
    """Small fact rows built by the test: (siren, nic, year, month, state)."""
    from regflow.register import models

    staged = spark.createDataFrame(
        [(s, n, s and n and (s + n), None, None, None, st, True, "O", None, None, None, None, None,
          None, None, None, None, None, None, None, None, None, None, y, m) for s, n, y, m, st in rows],
        schema=read_schema_staging(),
    )
    return models.establishment_facts(staged, dt.datetime(2026, 9, 15, 6))


def read_schema_staging():
    from regflow.register.schemas import STAGING_SCHEMA

    return STAGING_SCHEMA


def test_incremental_rules(spark):
    path = new_workspace(spark, "test_incr") + "/fct"
    first = _fact_rows(spark, [("000000001", "00001", 2025, 9, "Actif"), ("000000002", "00001", 2025, 10, "Actif")])
    r = incremental_load(spark, first, path, "partition_annee_mois")
    assert r.mode == "full"
    # Rerun: nothing newer, table unchanged.
    incremental_load(spark, first, path, "partition_annee_mois")
    assert read_partitioned(spark, path, FACT_SCHEMA).count() == 2
    # A late row for a loaded month is ignored; a new month is appended.
    late_and_new = first.unionByName(_fact_rows(spark, [
        ("000000003", "00001", 2025, 9, "Actif"), ("000000004", "00001", 2025, 12, "Fermé")]))
    incremental_load(spark, late_and_new, path, "partition_annee_mois")
    got = read_partitioned(spark, path, FACT_SCHEMA)
    assert sorted(r.siren for r in got.collect()) == ["000000001", "000000002", "000000004"]


def test_incremental_empty_target_is_first_run(spark):
    path = new_workspace(spark, "test_incr_empty") + "/fct"
    rows = _fact_rows(spark, [("000000001", "00001", 2025, 9, "Actif")])
    rows.limit(0).write.partitionBy("partition_annee_mois").parquet(path)
    assert incremental_load(spark, rows, path, "partition_annee_mois").mode == "full"
    assert read_partitioned(spark, path, FACT_SCHEMA).count() == 1


def test_merge_replaces_and_inserts(spark):
    path = new_workspace(spark, "test_merge") + "/fct"
    target = _fact_rows(spark, [("000000001", "00001", 2025, 9, "Actif"), ("000000002", "00001", 2025, 9, "Actif")])
    target.write.partitionBy("partition_annee_mois").parquet(path)
    source = _fact_rows(spark, [
        ("000000001", "00001", 2025, 9, "Fermé"),          # replaces a target row
        ("000000005", "00001", 2025, 10, "Actif"),          # new key, inserted twice
        ("000000005", "00001", 2025, 10, "Actif"),
    ])
    merge_upsert(spark, source, path, "etablissement_sk", "partition_annee_mois", FACT_SCHEMA)
    got = sorted((r.siren, r.etat_etablissement) for r in read_partitioned(spark, path, FACT_SCHEMA).collect())
    assert got == [("000000001", "Fermé"), ("000000002", "Actif"), ("000000005", "Actif"), ("000000005", "Actif")]


def test_merge_conflict_writes_nothing(spark):
    path = new_workspace(spark, "test_merge_conflict") + "/fct"
    target = _fact_rows(spark, [("000000001", "00001", 2025, 9, "Actif")])
    target.write.partitionBy("partition_annee_mois").parquet(path)
    source = _fact_rows(spark, [("000000001", "00001", 2025, 9, "Fermé"), ("000000001", "00001", 2025, 9, "Actif")])
    with pytest.raises(MergeConflict):
        merge_upsert(spark, source, path, "etablissement_sk", "partition_annee_mois", FACT_SCHEMA)
    got = read_partitioned(spark, path, FACT_SCHEMA).collect()
    assert [(r.siren, r.etat_etablissement) for r in got] == [("000000001", "Actif")]


def test_surrogate_key_nulls_differ(spark):
    from regflow.functions.columns import surrogate_key

    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1] and None not in keys


def test_known_key(spark):
    from regflow.functions.columns import month_label, surrogate_key

    df = spark.createDataFrame([("000000001", "01", 2021, 1)], "s string, n string, y int, m int")
    row = df.select(surrogate_key("s", "n", month_label("y", "m")).alias("k")).first()
    assert row.k == "04911edd4c14c1b1b24939e923d87f15"


def test_each_run_reads_only_the_files_that_came_since_the_last(spark, sf0001):
    from regflow.plans.facts import delivered_by_month, file_month
    from regflow.plans.staging import raw

    months = list(delivered_by_month(raw(spark, sf0001)))
    assert len(months) > 2
    month, so_far, arrived = months[1]
    assert [r[0] for r in arrived.select(file_month()).distinct().collect()] == [month]
    assert {r[0] for r in so_far.select(file_month()).distinct().collect()} == {months[0][0], month}
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(arrived._jdf.queryExecution(), "formatted")
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert f"(FICHIER,etab_{month}" in pushed.replace("[", "").replace(" ", "")


def test_rows_of_a_delivery_are_dealt_over_all_tasks(spark):
    from pyspark.sql import functions as F

    path = new_workspace(spark, "test_deliveries") + "/raw"
    for month, rows in (("202501", 4000), ("202502", 2000), ("202503", 1000)):  # four stored files each, the older the larger
        name = F.lit(f"etab_{month}_lot000.parquet").alias("FICHIER")
        spark.range(0, rows, 1, 4).select("id", name).write.mode("append").parquet(path)
    months = list(facts.delivered_by_month(spark.read.parquet(path)))
    assert [(month, so_far.count(), arrived.count()) for month, so_far, arrived in months] == [
        ("202501", 4000, 4000), ("202502", 6000, 2000), ("202503", 7000, 1000)]
    assert [arrived.select(F.spark_partition_id()).distinct().count() for _, _, arrived in months] == [4, 4, 4]


def test_deliveries_of_rows_that_are_not_stored(spark):
    rows = spark.createDataFrame([("etab_202501_a",), ("etab_202502_a",), ("etab_202502_b",)], "FICHIER string")
    assert [(month, arrived.count()) for month, _, arrived in facts.delivered_by_month(rows)] == [("202501", 1), ("202502", 2)]
