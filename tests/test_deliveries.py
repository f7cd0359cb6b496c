from sql_comparison import assert_matches_sql

from regflow.plans import deliveries
from regflow.register.schemas import RAW_SCHEMA
from regflow.sources.ingest import load_by_name


def test_load_by_name_matches_sql(spark, sf001):
    assert_matches_sql(deliveries.load_delivery_by_name(spark, sf001), deliveries.LOAD_DELIVERY_BY_NAME_SQL, sf001)


def test_quarantine_matches_sql(spark, sf001):
    assert_matches_sql(deliveries.quarantine_bad_rows(spark, sf001), deliveries.QUARANTINE_BAD_ROWS_SQL, sf001)


def test_quarantine_on_odd_rows(spark, odd_dir):
    assert_matches_sql(deliveries.quarantine_bad_rows(spark, odd_dir), deliveries.QUARANTINE_BAD_ROWS_SQL, odd_dir)


def test_schema_change_matches_sql(spark, sf001):
    df = deliveries.fact_schema_change_load(spark, sf001)
    assert df.columns == deliveries.NEW_FACT_COLUMNS
    assert_matches_sql(df, deliveries.FACT_SCHEMA_CHANGE_LOAD_SQL, sf001)


def test_schema_diff(spark, sf001):
    rows = {r.column_name: r for r in deliveries.delivery_schema_diff(spark, sf001).collect()}
    assert rows["CODE_REGION"].status == "missing" and rows["CODE_REGION"].file_type is None
    assert rows["INDICE_REPETITION"].status == "extra"
    assert rows["ANNEE"].raw_type == "bigint" and rows["ANNEE"].file_type == "string"
    assert rows["ANNEE"].type_differs is True
    assert rows["SIREN"].status == "matched" and rows["SIREN"].type_differs is False
    assert rows["DATE_CREATION_ETAB"].file_type == "timestamp"
    assert len([r for r in rows.values() if r.status != "extra"]) == 27


def test_by_name_edge_cases(spark):
    # Lower-case, reordered, missing and extra columns; a bad year and a padded month.
    df = spark.createDataFrame(
        [("2025", " 09", "A"), ("x", "1", "B"), (None, None, "C")],
        "annee string, mois string, extra_col string",
    )
    loaded = load_by_name(df, RAW_SCHEMA, "f.parquet")
    acc = sorted(loaded.accepted.select("ANNEE", "MOIS", "SIREN").collect(), key=str)
    assert [tuple(r) for r in acc] == [(2025, 9, None), (None, None, None)]
    rej = loaded.rejected.collect()
    assert [(r.column_name, r.raw_value) for r in rej] == [("annee", "x")]
    assert loaded.unmatched_file_columns == ["extra_col"]
    assert "CODE_REGION" in loaded.missing_table_columns
