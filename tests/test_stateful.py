"""Stateful scenarios that really write and reread tables: restarts, reruns, repeated erasure."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regflow.operators import privacy
from regflow.operators.incremental import incremental_load, read_partitioned, reprocess_from
from regflow.plans import facts, governance
from regflow.register import raw_table
from regflow.register.schemas import FACT_SCHEMA, RAW_NAMES, RAW_TABLE_SCHEMA
from regflow.sources import tables
from regflow.streaming import erasure, landing
from regflow.workspace import new_workspace


def _raw_row(siren, nic, year, month, status="O", **extra):
    """A raw row made up for the test."""
    row = {n: None for n in RAW_NAMES}
    row.update(SIREN=siren, NIC=nic, SIRET=f"{siren}{nic}", ANNEE=year, MOIS=month, STATUT_DIFFUSION=status,
               CODE_POSTAL="44000", DENOMINATION_UNITE_LEGALE=f"NAME {siren}", ETAT_ADMIN_ETAB="Actif")
    row.update(extra)
    return row


def _frame(spark, rows):
    return spark.createDataFrame([tuple(r[n] for n in RAW_TABLE_SCHEMA.fieldNames()) for r in rows], RAW_TABLE_SCHEMA)


def _write_file(path, rows, schema=None):
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, path)


RAW_ARROW = pa.schema([(n, pa.int64() if n in ("ANNEE", "MOIS", "DATE_CREATION_ETAB") else pa.string())
                       for n in RAW_NAMES])


def test_landing_stream_loads_each_file_once(spark):
    ws = new_workspace(spark, "test_landing")
    folder = f"{ws}/landing"
    os.makedirs(folder)
    _write_file(f"{folder}/etab_202509_lot000.parquet",
                [_raw_row("000000001", "00001", 2025, 9), _raw_row("000000002", "00001", 2025, 9)], RAW_ARROW)
    # A newer layout: lower-case names, another order, an extra column, text years (one bad).
    _write_file(f"{folder}/etab_202510_lot000.parquet", [
        {"mois": "10", "annee": "2025", "siren": "000000003", "siret": "00000000300001", "extra": "z"},
        {"mois": " 10", "annee": "x", "siren": "000000004", "siret": "00000000400001", "extra": "z"},
        {"mois": "010", "annee": " 2025", "siren": "000000005", "siret": "00000000500001", "extra": None},
    ])
    with open(f"{folder}/etab_202510_lot001.parquet", "wb") as fh:
        fh.write(b"made-up corrupt content, not a Parquet file")
    raw_path, quarantine, skipped, ckpt = f"{ws}/raw", f"{ws}/quarantine", f"{ws}/skipped", f"{ws}/ckpt"

    def run():
        landing.run_until_idle(landing.ingest_new_files(spark, folder, raw_path, quarantine, skipped, ckpt))
        return raw_table.read_raw(spark, raw_path)

    got = run()
    assert sorted((r.SIREN, r.ANNEE, r.MOIS, r.FICHIER) for r in got.collect()) == [
        ("000000001", 2025, 9, "etab_202509_lot000.parquet"),
        ("000000002", 2025, 9, "etab_202509_lot000.parquet"),
        ("000000003", 2025, 10, "etab_202510_lot000.parquet"),
        ("000000005", 2025, 10, "etab_202510_lot000.parquet"),
    ]
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.siret, r.column_name, r.raw_value) for r in bad] == [("00000000400001", "annee", "x")]
    assert [r.fichier for r in spark.read.parquet(skipped).collect()] == ["etab_202510_lot001.parquet"]

    # Restart with no new file: nothing changes.
    assert run().count() == 4
    # One new file: only its rows are added.
    _write_file(f"{folder}/etab_202511_lot000.parquet", [_raw_row("000000006", "00001", 2025, 11)], RAW_ARROW)
    again = run()
    assert again.count() == 5
    assert again.where(F.col("FICHIER") == "etab_202511_lot000.parquet").count() == 1


def _requests(spark, rows):
    """Erasure requests made up for the test: (id, siren, received)."""
    return spark.createDataFrame(
        [(i, s, "reason", "someone@example.test", t) for i, s, t in rows],
        "demande_id long, siren string, motif string, demandeur string, recue_le timestamp_ntz",
    )


def test_erasure_is_idempotent_and_second_request_is_partial(spark):
    ws = new_workspace(spark, "test_erase_twice")
    path, audit = f"{ws}/raw", f"{ws}/audit"
    rows = [_raw_row("000000007", "00001", 2025, m, status=s, FICHIER=f"etab_2025{m:02d}_lot000.parquet")
            for m, s in ((9, "O"), (10, "O"), (11, "P"), (12, None))]
    rows.append(_raw_row("000000008", "00001", 2025, 9, FICHIER="etab_202509_lot000.parquet"))
    raw_table.write_raw(_frame(spark, rows), path)
    req = _requests(spark, [(1, "000000007", dt.datetime(2026, 1, 1))])
    log = spark.createDataFrame([], "log_id long")
    governance.erase_raw_table(spark, path, req, audit, log)
    first = sorted((tuple(r) for r in governance.read_raw_table(spark, path).collect()), key=str)
    governance.erase_raw_table(spark, path, req, audit, log)
    second = sorted((tuple(r) for r in governance.read_raw_table(spark, path).collect()), key=str)
    assert first == second
    logged = spark.read.parquet(audit).orderBy("log_id").collect()
    assert [(r.nb_lignes_modifiees, r.statut) for r in logged] == [(2, "SUCCES"), (0, "PARTIEL")]
    table = governance.read_raw_table(spark, path)
    untouched = table.where(F.col("STATUT_DIFFUSION").isNull()).first()
    assert untouched.CODE_POSTAL == "44000"
    other = table.where(F.col("SIREN") == "000000008").first()
    assert other.DENOMINATION_UNITE_LEGALE == "NAME 000000008"


def test_erasure_rewrites_only_the_requested_buckets(spark):
    ws = new_workspace(spark, "test_erase_buckets")
    path = f"{ws}/raw"
    sirens = [f"{i:09d}" for i in range(100, 140)]
    rows = [_raw_row(s, "00001", 2025, 9, FICHIER="etab_202509_lot000.parquet") for s in sirens]
    raw_table.write_raw(_frame(spark, rows), path)

    def listing():
        out = {}
        for dirpath, _, files in os.walk(path):
            parquet = sorted(f for f in files if f.endswith(".parquet"))
            if parquet:
                out[os.path.relpath(dirpath, path)] = parquet
        return out

    before = listing()
    target = sirens[0]
    governance.erase_raw_table(spark, path, _requests(spark, [(1, target, dt.datetime(2026, 1, 1))]))
    after = listing()
    bucket = raw_table.buckets_of(spark.createDataFrame([(target,)], "_subject string"), path=path)[0]
    changed = {d for d in before if before[d] != after.get(d)}
    assert changed == {f"FICHIER=etab_202509_lot000.parquet/siren_bucket={bucket}"}
    assert len(before) > 1
    erased = raw_table.read_raw(spark, path).where(F.col("STATUT_DIFFUSION") == "P").collect()
    assert [r.SIREN for r in erased] == [target]


def test_raw_table_keeps_its_own_bucket_count(spark):
    ws = new_workspace(spark, "test_bucket_count")
    path = f"{ws}/raw"
    sirens = [f"{i:09d}" for i in range(200, 230)]
    raw_table.write_raw(_frame(spark, [_raw_row(s, "00001", 2025, 9, FICHIER="f1") for s in sirens]), path, buckets=4)
    assert raw_table.bucket_count(spark, path) == 4
    # A later load and an erasure use the table's count, not the default.
    raw_table.replace_raw_files(_frame(spark, [_raw_row("000000231", "00001", 2025, 10, FICHIER="f2")]), path)
    stored = raw_table.read_raw_stored(spark, path)
    assert {r.siren_bucket for r in stored.select("siren_bucket").distinct().collect()} <= {0, 1, 2, 3}
    governance.erase_raw_table(spark, path, _requests(spark, [(1, sirens[3], dt.datetime(2026, 1, 1))]))
    erased = raw_table.read_raw(spark, path).where(F.col("STATUT_DIFFUSION") == "P").collect()
    assert [r.SIREN for r in erased] == [sirens[3]]
    assert raw_table.read_raw(spark, path).count() == 31


def test_erasure_options_null_status_and_wider_replacements(spark):
    rows = [_raw_row("000000009", "00001", 2025, 9, status=None, COMMUNE="TOWN", FICHIER="f"),
            _raw_row("000000009", "00002", 2025, 9, status="O", COMMUNE="TOWN", FICHIER="f")]
    df = spark.createDataFrame([tuple(r[n] for n in RAW_TABLE_SCHEMA.fieldNames()) for r in rows], RAW_TABLE_SCHEMA)
    subjects = privacy.requested_subjects(_requests(spark, [(1, "000000009", dt.datetime(2026, 1, 1))]))
    wide = {**privacy.RAW_REPLACEMENTS, "COMMUNE": "[EFFACE]"}
    out = privacy.erase_subjects(df, subjects, replacements=wide, include_null_status=True).collect()
    assert all(r._changed and r.COMMUNE == "[EFFACE]" and r.STATUT_DIFFUSION == "P" for r in out)
    default = privacy.erase_subjects(df, subjects).collect()
    assert sorted((r.NIC, r._changed) for r in default) == [("00001", False), ("00002", True)]


def test_erasure_stream_logs_each_request_once_across_restart(spark):
    ws = new_workspace(spark, "test_erasure_stream")
    raw_path, audit, folder, ckpt = f"{ws}/raw", f"{ws}/audit", f"{ws}/requests", f"{ws}/ckpt"
    rows = [_raw_row(s, "00001", 2025, 9, FICHIER="etab_202509_lot000.parquet") for s in ("000000010", "000000011")]
    raw_table.write_raw(_frame(spark, rows), raw_path)
    os.makedirs(folder)
    req_schema = pa.schema([("demande_id", pa.int64()), ("siren", pa.string()), ("motif", pa.string()),
                            ("demandeur", pa.string()), ("recue_le", pa.timestamp("us"))])
    _write_file(f"{folder}/r1.parquet", [
        {"demande_id": 1, "siren": "000000010", "motif": None, "demandeur": None, "recue_le": dt.datetime(2026, 1, 1)},
        {"demande_id": 2, "siren": None, "motif": None, "demandeur": None, "recue_le": dt.datetime(2026, 1, 2)},
    ], req_schema)
    prior = spark.createDataFrame([(41,)], "log_id long")

    def run():
        landing.run_until_idle(erasure.erase_request_stream(spark, folder, raw_path, audit, prior, ckpt))
        return erasure.read_stream_audit(spark, audit).orderBy("log_id").collect()

    first = run()
    assert [(r.demande_id, r.log_id, r.nb_lignes_modifiees, r.statut) for r in first] == [
        (1, 42, 1, "SUCCES"), (2, 43, 0, "PARTIEL")]
    assert first[1].message is None
    # Restart: nothing new is logged; then a new file continues the numbering.
    assert len(run()) == 2
    _write_file(f"{folder}/r2.parquet", [
        {"demande_id": 3, "siren": "000000010", "motif": None, "demandeur": None, "recue_le": dt.datetime(2026, 1, 3)},
        {"demande_id": 4, "siren": "000000011", "motif": None, "demandeur": None, "recue_le": dt.datetime(2026, 1, 4)},
    ], req_schema)
    final = run()
    assert [(r.demande_id, r.log_id, r.nb_lignes_modifiees) for r in final] == [
        (1, 42, 1), (2, 43, 0), (3, 44, 0), (4, 45, 1)]
    erased = raw_table.read_raw(spark, raw_path).collect()
    assert all(r.STATUT_DIFFUSION == "P" and r.CODE_POSTAL == "[EFFACE]" for r in erased)


def test_waiting_requests_are_erased_together(spark):
    ws = new_workspace(spark, "test_waiting_requests")
    rows = [_raw_row(f"00000000{i}", "00001", 2025, 9, FICHIER="etab_202509_lot000.parquet") for i in range(4)]
    raw_table.write_raw(_frame(spark, rows), f"{ws}/raw")
    os.makedirs(f"{ws}/requests")
    for i in (3, 2, 1, 0, 3):
        name = f"{ws}/requests/r{len(os.listdir(f'{ws}/requests'))}.parquet"
        request = {"demande_id": 10 + len(os.listdir(f"{ws}/requests")), "siren": f"00000000{i}", "recue_le": dt.datetime(2026, 1, 1 + i)}
        _write_file(name, [request], pa.schema([("demande_id", pa.int64()), ("siren", pa.string()), ("recue_le", pa.timestamp("us"))]))
    prior = spark.createDataFrame([(7,)], "log_id long")
    landing.run_until_idle(erasure.erase_request_stream(spark, f"{ws}/requests", f"{ws}/raw", f"{ws}/audit", prior, f"{ws}/ckpt"))
    log = erasure.read_stream_audit(spark, f"{ws}/audit").orderBy("log_id").collect()
    assert [(r.demande_id, r.log_id, r.nb_lignes_modifiees) for r in log] == [(13, 8, 1), (12, 9, 1), (11, 10, 1), (10, 11, 1), (14, 12, 0)]
    assert {r.batch_id for r in log} == {0}


def test_replay_equals_full_refresh_when_months_arrive_whole_and_in_order(spark):
    rows = []
    for i, (y, m) in enumerate(((2025, 9), (2025, 10), (2025, 12), (2026, 1))):
        for s in range(3):
            rows.append(_raw_row(f"00000010{s}", "00001", y, m, FICHIER=f"etab_{y}{m:02d}_lot000.parquet"))
    raw = spark.createDataFrame([tuple(r[n] for n in RAW_TABLE_SCHEMA.fieldNames()) for r in rows], RAW_TABLE_SCHEMA)
    ws = new_workspace(spark, "test_replay")
    facts.replay_deliveries(spark, raw, f"{ws}/incremental")
    facts.write_full_refresh(spark, raw, f"{ws}/full")
    # Each run stamps its own time; all else is equal.
    a, b = (read_partitioned(spark, f"{ws}/{name}", FACT_SCHEMA) for name in ("incremental", "full"))
    assert [r[0] for r in a.select("dbt_loaded_at").distinct().orderBy("dbt_loaded_at").collect()] == [
        dt.datetime(2025, 10, 1, 6), dt.datetime(2025, 11, 1, 6), dt.datetime(2026, 1, 1, 6), dt.datetime(2026, 2, 1, 6)]
    a, b = (sorted((tuple(r) for r in t.drop("dbt_loaded_at").collect()), key=str) for t in (a, b))
    assert a == b and len(a) == 12


def test_audit_numbering_is_dense_and_ordered(spark):
    req = _requests(spark, [(i, f"{i:09d}", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=(i * 7) % 50))
                            for i in range(1, 51)])
    table = spark.createDataFrame([], RAW_TABLE_SCHEMA)
    out = privacy.audit_erasure(table, req, 100, dt.datetime(2026, 9, 15, 10), "svc").collect()
    by_id = sorted(out, key=lambda r: r.log_id)
    assert [r.log_id for r in by_id] == list(range(101, 151))
    keys = [(r2.recue_le, r2.demande_id) for r2 in
            sorted(req.collect(), key=lambda x: (x.recue_le, x.demande_id))]
    assert [r.demande_id for r in by_id] == [k[1] for k in keys]


def _months(spark, path):
    return sorted((r.k, r.v, r.m) for r in spark.read.schema("k long, v string, m string").parquet(path).collect())


def test_broken_off_rewrite_is_finished(spark, monkeypatch):
    path = new_workspace(spark, "test_rewrite") + "/t"
    tables.write_table(spark.createDataFrame([(1, "a", "2025-01"), (2, "b", "2025-02")], "k long, v string, m string"), path, ["m"])
    changed = spark.read.schema("k long, v string, m string").parquet(path).withColumn("v", F.upper("v"))

    def dies(df, path, partition_by):
        shutil.rmtree(f"{path}/m=2025-01")  # the state between the removal of an old partition and the arrival of the new one
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "overwrite_partitions", dies)
        with pytest.raises(RuntimeError, match="lost"):
            tables.rewrite_partitions(changed, path, ["m"])
    assert _months(spark, path) == [(2, "b", "2025-02")]
    with pytest.raises(RuntimeError, match="finish_rewrites"):
        tables.rewrite_partitions(changed, path, ["m"])
    assert len(tables.finish_rewrites(spark, path, ["m"])) == 1
    assert _months(spark, path) == [(1, "A", "2025-01"), (2, "B", "2025-02")]
    assert tables.finish_rewrites(spark, path, ["m"]) == []


def test_large_rewrite_is_applied_in_small_tasks(spark, monkeypatch):
    path = new_workspace(spark, "test_rewrite_tasks") + "/t"
    ids = spark.range(0, 200_000, 1, 1).select("id", F.md5(F.col("id").cast("string")).alias("v"), F.lit("2025-01").alias("m"))
    tables.write_table(ids, path, ["m"])
    tasks, overwrite, before = [], tables.overwrite_partitions, spark.conf.get("spark.sql.files.maxPartitionBytes")

    def counted(df, *args, **kwargs):
        tasks.append(df.select(F.spark_partition_id()).distinct().count())
        overwrite(df, *args, **kwargs)

    monkeypatch.setattr(tables, "COPY_TASK_BYTES", 1 << 20)
    monkeypatch.setattr(tables, "overwrite_partitions", counted)
    stored = spark.read.schema("id long, v string, m string").parquet(path)
    tables.rewrite_partitions(stored.coalesce(1).withColumn("v", F.upper("v")), path, ["m"], together=True)
    assert tasks[0] >= 4
    assert spark.read.parquet(path).where("v = upper(md5(cast(id AS string)))").count() == 200_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_load_follows_changed_columns_and_types(spark):
    path = new_workspace(spark, "test_columns") + "/t"
    incremental_load(spark, spark.createDataFrame([(1, 9, "2025-01")], "k long, v int, m string"), path, "m")
    retyped = spark.createDataFrame([(2, "x", "2025-02")], "k long, v string, m string")
    assert incremental_load(spark, retyped, path, "m").mode == "schema_change"
    assert _months(spark, path) == [(1, "9", "2025-01"), (2, "x", "2025-02")]
    assert incremental_load(spark, retyped, path, "m").mode == "incremental"
    swapped = spark.createDataFrame([(3, True, "2025-03")], "k long, w boolean, m string")
    incremental_load(spark, swapped, path, "m")
    rows = spark.read.schema("k long, w boolean, m string").parquet(path).collect()
    assert sorted(tuple(r) for r in rows) == [(1, None, "2025-01"), (2, None, "2025-02"), (3, True, "2025-03")]


def test_reprocessing_can_empty_a_month(spark):
    path = new_workspace(spark, "test_empty_month") + "/t"
    schema = "k long, v string, m string"
    tables.write_table(spark.createDataFrame([(1, "a", "2025-01"), (2, "b", "2025-02"), (3, "c", "2025-03")], schema), path, ["m"])
    assert reprocess_from(spark, spark.createDataFrame([(4, "d", "2025-02")], schema), path, "m", "2025-02") == ["2025-02"]
    assert _months(spark, path) == [(1, "a", "2025-01"), (4, "d", "2025-02")]
    # The emptied month is not the newest one loaded.
    incremental_load(spark, spark.createDataFrame([(5, "e", "2025-03")], schema), path, "m")
    assert _months(spark, path)[-1] == (5, "e", "2025-03")


@pytest.mark.parametrize("few", [True, False])
def test_erasure_leaves_rows_where_they_are_stored(spark, monkeypatch, few):
    monkeypatch.setattr(privacy, "SENT_SUBJECTS", 10 if few else 0)
    monkeypatch.setattr(tables, "gathered", lambda df, by, gather=tables.gathered: moved.append(by) or gather(df, by))
    path, moved = new_workspace(spark, "test_erase_in_place") + "/raw", []
    rows = [_raw_row(f"{i:09d}", "00001", 2025, 9, FICHIER="etab_202509_lot000.parquet") for i in range(20)]
    raw_table.write_raw(_frame(spark, rows), path)
    moved.clear()
    governance.erase_raw_table(spark, path, _requests(spark, [(i, f"{i:09d}", dt.datetime(2026, 1, 1)) for i in range(3)]))
    assert bool(moved) is not few
    table = raw_table.read_raw(spark, path)
    assert table.count() == 20 and sorted(r.SIREN for r in table.where("STATUT_DIFFUSION = 'P'").collect()) == [f"{i:09d}" for i in range(3)]
