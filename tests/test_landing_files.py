"""Damaged delivery files, and streams that stop in the middle of a batch."""

import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regflow.register import raw_table
from regflow.sources.integrity import fault_of, inspect_files
from regflow.streaming import landing
from regflow.workspace import new_workspace


def delivery(siren: str, rows: int = 400, years: str | int = 2025) -> bytes:
    """A small delivery, made up for the test."""
    out = io.BytesIO()
    pq.write_table(pa.table({
        "siren": [siren] * rows, "siret": [f"{siren}{i:05d}" for i in range(rows)], "annee": [years] * rows, "mois": [9] * rows,
        "commune": [f"TOWN {i * 7919 % 1000}" for i in range(rows)]}), out, row_group_size=100)
    return out.getvalue()


def with_damaged_page(content: bytes) -> bytes:
    """The footer stays sound; a stretch in the middle of the data is lost."""
    middle = len(content) // 3
    return content[:middle] + bytes(300) + content[middle + 300 :]


def test_faults():
    sound = delivery("000000001")
    assert fault_of(sound)[0] is None
    assert fault_of(delivery("000000001", 0))[0] is None
    assert fault_of(b"")[0] == "empty"
    assert fault_of(b"PA")[0] == fault_of(b"plain text")[0] == "not_parquet"
    assert fault_of(sound[:-50])[0] == "truncated"
    damaged = with_damaged_page(sound)
    assert pq.ParquetFile(io.BytesIO(damaged)).metadata.num_rows == 400
    assert fault_of(damaged)[0] == fault_of(b"PAR1")[0] == "damaged"


@pytest.fixture
def folders(spark):
    ws = new_workspace(spark, "test_landing_files")
    os.makedirs(f"{ws}/landing")
    return [f"{ws}/{name}" for name in ("landing", "raw", "quarantine", "skipped", "checkpoint")]


def put(folders, files):
    for name, content in files.items():
        with open(f"{folders[0]}/{name}", "wb") as out:
            out.write(content)


def run(spark, folders):
    landing.run_until_idle(landing.ingest_new_files(spark, *folders, max_files_per_batch=2))


def raw_rows(spark, folders):
    return {r.FICHIER: r["count"] for r in spark.read.parquet(folders[1]).groupBy("FICHIER").count().collect()}


def test_loads_past_damaged_files(spark, folders):
    sound = delivery("000000001")
    put(folders, {"a.parquet": sound, "b.parquet": with_damaged_page(sound), "c.parquet": b"", "d.parquet": sound[:-9], "e.parquet": b"text", "f.parquet": delivery("2", 5)})
    run(spark, folders)
    run(spark, folders)
    assert raw_rows(spark, folders) == {"a.parquet": 400, "f.parquet": 5}
    skipped = [tuple(r) for r in landing.read_skipped(spark, folders[3]).orderBy("fichier").collect()]
    assert skipped == [("b.parquet", len(sound), "damaged"), ("c.parquet", 0, "empty"), ("d.parquet", len(sound) - 9, "truncated"), ("e.parquet", 4, "not_parquet")]
    assert sorted(os.listdir(folders[0])) == [f"{c}.parquet" for c in "abcdef"]


def test_missing_file_fails_instead_of_being_skipped(spark, folders):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        inspect_files(spark, [f"{folders[0]}/gone.parquet"])


@pytest.mark.parametrize("step", ["replace_raw_files", "overwrite_partitions", "record_skipped"])
def test_planned_batch_is_repeated_after_a_stop(spark, folders, monkeypatch, step):
    """The batch breaks off right after one of its writes, before the stream commits it."""
    put(folders, {"a.parquet": delivery("1", 3), "b.parquet": delivery("2", 4, "x"), "c.parquet": b"text"})
    owner = landing.raw_table if step == "replace_raw_files" else landing
    write = getattr(owner, step)

    def broken(*args):
        write(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(owner, step, broken)
        with pytest.raises(Exception, match="stopped by the test"):
            run(spark, folders)
    put(folders, {"d.parquet": delivery("3", 5)})
    run(spark, folders)
    assert raw_rows(spark, folders) == {"a.parquet": 3, "d.parquet": 5}
    assert spark.read.parquet(folders[2]).count() == 4
    assert landing.read_skipped(spark, folders[3]).count() == 1


def test_small_files_share_a_batch_and_stay_whole(spark, folders):
    put(folders, {f"{i:02d}.parquet": delivery(f"{i:09d}", 20) for i in range(20)})
    query = landing.ingest_new_files(spark, *folders)
    landing.run_until_idle(query)
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [20]
    assert raw_rows(spark, folders) == {f"{i:02d}.parquet": 20 for i in range(20)}


def test_buckets_follow_the_size_of_deliveries(spark, folders):
    assert [raw_table.buckets_for(n << 20) for n in (0, 1, 32, 5000)] == [1, 1, 8, 16]
    put(folders, {"a.parquet": delivery("000000001"), "b.parquet": delivery("000000002")})
    run(spark, folders)
    assert raw_table.bucket_count(spark, folders[1]) == 1
    assert os.listdir(f"{folders[1]}/FICHIER=a.parquet") == ["siren_bucket=0"]
