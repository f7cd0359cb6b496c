import datetime as dt

import pytest
from pyspark.sql import functions as F

from regflow.functions.columns import timestamp_ntz
from regflow.operators.incremental import incremental_load
from regflow.plans.staging import raw
from regflow.register.schemas import AUDIT_LOG_SCHEMA
from regflow.sources import tables
from regflow.sources.tables import append_rows, table_exists
from regflow.workspace import new_workspace


def test_append_rows_fills_defaults_and_creates_table(spark):
    path = new_workspace(spark, "test_append") + "/log"
    assert not table_exists(spark, path)
    rows = spark.createDataFrame([(1, "ANONYMISATION", "000000001", None)],
                                 "log_id long, action string, siren_concerne string, statut string")
    defaults = {"nb_lignes_modifiees": F.lit(0), "statut": F.lit("SUCCES"), "effectue_par": F.lit("svc"),
                "effectue_le": timestamp_ntz(dt.datetime(2026, 9, 15, 10))}
    append_rows(rows, path, AUDIT_LOG_SCHEMA, defaults)
    append_rows(rows, path, AUDIT_LOG_SCHEMA, defaults)
    got = spark.read.schema(AUDIT_LOG_SCHEMA).parquet(path).collect()
    assert len(got) == 2
    assert all(r.nb_lignes_modifiees == 0 and r.statut == "SUCCES" and r.effectue_par == "svc" for r in got)
    assert got[0].commentaire is None


def test_append_rows_rejects_null_in_required_column(spark):
    path = new_workspace(spark, "test_append_required") + "/log"
    rows = spark.createDataFrame([(None, "ANONYMISATION")], "log_id long, action string")
    with pytest.raises(Exception, match="NULL in required column log_id"):
        append_rows(rows, path, AUDIT_LOG_SCHEMA)
    assert not table_exists(spark, path) or spark.read.schema(AUDIT_LOG_SCHEMA).parquet(path).count() == 0


def test_new_columns_do_not_shuffle_the_stored_rows(spark, monkeypatch):
    path, sizes, gather = new_workspace(spark, "test_columns") + "/t", [], tables.gathered
    months = lambda n, more: spark.range(n * 100).selectExpr("id", f"concat('2025-0', 1 + id % {n}) AS month", *more)
    incremental_load(spark, months(3, []), path, "month")
    monkeypatch.setattr(tables, "gathered", lambda df, by: sizes.append(df.count()) or gather(df, by))
    assert incremental_load(spark, months(4, ["'x' AS added"]), path, "month").mode == "schema_change"
    assert sizes == [100]
    assert {(r.month, r.added): r["count"] for r in spark.read.parquet(path).groupBy("month", "added").count().collect()} == {
        ("2025-01", None): 100, ("2025-02", None): 100, ("2025-03", None): 100, ("2025-04", "x"): 100}
