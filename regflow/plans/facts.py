"""Jobs that build and maintain the monthly establishment fact table.

The fact is stored as Parquet partitioned by its month label
(``partition_annee_mois``), so an incremental run only adds partitions and a
reprocess or merge only rewrites the months it touches.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.operators.incremental import LoadResult, incremental_load, read_partitioned, reprocess_from
from regflow.plans.staging import STAGED_ROWS_SQL, STAGING_FILTER_SQL, STAGING_SELECT_SQL, raw
from regflow.register import models
from regflow.register.schemas import FACT_COLUMNS, FACT_PARTITION, FACT_SCHEMA
from regflow.sources.tables import gathered, stored_file, write_table
from regflow.workspace import new_workspace

# Load time of the nightly build the fact jobs stand for (06:00 UTC).
LOADED_AT = dt.datetime(2026, 9, 15, 6, 0, 0)
REPROCESS_FROM = "2026-06"
MONTH = ["annee_snapshot", "mois_snapshot"]
JOBS = (
    "establishment_facts_full_refresh", "establishment_facts_incremental", "reprocess_from_month",
    "incremental_gap_report", "fact_partition_counts", "fact_key_duplicates",
)


def file_month(c: str = "FICHIER"):
    """Delivery month of a file name: the six characters after 'etab_' (YYYYMM)."""
    return F.regexp_extract(F.col(c), r"etab_(.{6})", 1)


def run_time(month: str) -> dt.datetime:
    """When the run after a delivery month (YYYYMM) takes place: 06:00 UTC on the first day of the next month.

    Files whose name holds no month are loaded by the latest run.
    """
    if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", month):
        return LOADED_AT
    year, number = int(month[:4]), int(month[4:])
    return dt.datetime(year + number // 12, number % 12 + 1, 1, 6)


def facts_of(raw_rows: DataFrame, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    return models.establishment_facts(models.stage_establishments(raw_rows), loaded_at)


def may_be_newer(threshold: str | None):
    """A condition on stored raw columns that every row labelled above ``threshold`` meets.

    For four-digit years, text order of 'YYYY-MM' labels is numeric order, so a row
    of an earlier month cannot be newer; years outside 1000-9999 are kept for the
    exact label comparison. Being plain comparisons, the terms reach the Parquet
    reader, which skips row groups of older snapshots.
    """
    label = re.fullmatch(r"([1-9][0-9]{3})-([0-9]{2})", threshold or "")
    if not label:
        return F.lit(True)
    year, month = F.col("ANNEE"), F.col("MOIS")
    y, m = int(label[1]), int(label[2])
    return (year > y) | ((year == y) & (month > m)) | (F.col("ANNEE") < 1000) | (F.col("ANNEE") > 9999)


def incremental_source(raw_rows: DataFrame, loaded_at: dt.datetime = LOADED_AT, together: bool = False):
    """The fact source for an incremental run, reading only raw rows that may be newer.

    With ``together``, the rows of each month are brought together before their keys are hashed, since hashes hardly compress.
    """
    def build(threshold: str | None) -> DataFrame:
        rows = models.stage_establishments(raw_rows if threshold is None else raw_rows.where(may_be_newer(threshold)))
        return models.establishment_facts(gathered(rows, MONTH) if together else rows, loaded_at)

    return build


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, FACT_SCHEMA)


def write_full_refresh(spark: SparkSession, raw_rows: DataFrame, path: str) -> None:
    """Replace the whole fact table with the facts of ``raw_rows``.

    Rows of a month are brought together before writing, and large months are split
    by size, so the number of files follows the data and not the number of tasks. Hashed keys
    hardly compress, so they are added after that.
    """
    rows = gathered(models.stage_establishments(raw_rows), MONTH)
    write_table(models.establishment_facts(rows, LOADED_AT), path, [FACT_PARTITION], together=True)


def establishment_facts_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact from all staged rows and write it partitioned by month."""
    path = f"{new_workspace(spark, 'fact_full')}/fct_etablissements"
    write_full_refresh(spark, raw(spark, data_dir), path)
    return read_fact(spark, path)


def delivered_by_month(raw_rows: DataFrame) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Each delivery month in increasing order, with the raw rows delivered up to it and those that came in it.

    The list of delivery files is read on the driver, with the stored files that hold their rows. Only those are
    opened for a month, so that Spark deals them over all tasks; among the files of the whole table, a month's
    would lie in the few tasks that have its part of the table.
    """
    path = stored_file(raw_rows)
    stored = F.lit(None).cast("string") if path is None else path
    deliveries: dict[str, list[tuple[str, str | None]]] = {}
    for month, name, file in raw_rows.select(file_month(), "FICHIER", stored).distinct().collect():
        deliveries.setdefault(month, []).append((name, file))

    def rows_of(came: list[tuple[str, str | None]]) -> DataFrame:
        rows = raw_rows.where(F.col("FICHIER").isin(sorted({name for name, _ in came})))
        return rows if path is None else rows.where(path.isin(sorted({file for _, file in came})))

    so_far: list[tuple[str, str | None]] = []
    for month in sorted(deliveries):
        so_far += deliveries[month]
        yield month, rows_of(so_far), rows_of(deliveries[month])


def load_deliveries(spark: SparkSession, arrived: DataFrame, path: str, now: dt.datetime) -> LoadResult:
    """Run the incremental load after a delivery. ``arrived`` must hold all raw rows that no earlier run has seen.

    Rows seen before need not be read again: no month of theirs is newer than the latest that their run left in the table.
    """
    return incremental_load(spark, incremental_source(arrived, now, together=True), path, FACT_PARTITION, together=True)


def replay_deliveries(spark: SparkSession, raw_rows: DataFrame, path: str) -> list:
    """Run the incremental load once per delivery month; each run stamps the rows it adds with its own time."""
    return [load_deliveries(spark, arrived, path, run_time(month)) for month, _, arrived in delivered_by_month(raw_rows)]


def incremental_outcome(raw_rows: DataFrame) -> DataFrame:
    """The fact rows a run-by-run incremental load over the deliveries ends up holding,
    computed in one pass instead of one job per delivery month.

    A run adds the rows of its own deliveries whose label is above the greatest label
    loaded so far, which is the greatest label staged from earlier delivery months
    (NULL before any row, when everything loads). So a row is kept exactly when its
    label exceeds that running maximum. The running maxima form one row per delivery
    month, a table bounded by the length of the history, and are broadcast back.
    """
    tagged = raw_rows.withColumn("_file_month", file_month())
    rows = models.add_fact_columns(models.stage_establishments(tagged, keep=["_file_month"]), LOADED_AT)
    per_month = rows.groupBy("raw__file_month").agg(F.max(FACT_PARTITION).alias("_month_max"))
    earlier = Window.orderBy("raw__file_month").rowsBetween(Window.unboundedPreceding, -1)
    running = per_month.select("raw__file_month", F.max("_month_max").over(earlier).alias("_loaded_max"))
    kept = rows.join(F.broadcast(running), "raw__file_month", "inner").where(
        F.col("_loaded_max").isNull() | (F.col(FACT_PARTITION) > F.col("_loaded_max"))
    )
    # A row enters with the run after its own delivery month, or never.
    next_month = F.add_months(F.try_to_date(F.concat("raw__file_month", F.lit("01")), "yyyyMMdd"), 1)
    added_at = F.coalesce(next_month.cast("timestamp") + F.expr("INTERVAL 6 HOURS"), F.col("dbt_loaded_at"))
    return kept.withColumn("dbt_loaded_at", added_at).select(*FACT_COLUMNS)


def establishment_facts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as maintained run by run while monthly deliveries arrive."""
    path = f"{new_workspace(spark, 'fact_incremental')}/fct_etablissements"
    replay_deliveries(spark, raw(spark, data_dir), path)
    # A further run without new deliveries leaves the table as it is.
    load_deliveries(spark, raw(spark, data_dir), path, LOADED_AT)
    return read_fact(spark, path)


def reprocess_from_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the incremental fact's partitions from 2026-06 on out of all raw rows."""
    path = f"{new_workspace(spark, 'fact_reprocess')}/fct_etablissements"
    replay_deliveries(spark, raw(spark, data_dir), path)
    year, month = REPROCESS_FROM.split("-")
    rows = raw(spark, data_dir).where(may_be_newer(f"{year}-{int(month) - 1:02d}"))
    reprocess_from(spark, facts_of(rows), path, FACT_PARTITION, REPROCESS_FROM)
    return read_fact(spark, path)


def incremental_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month partition, fact rows and keys the incremental load misses against a full refresh.

    The incremental side is what run-by-run loading keeps, computed in one pass
    (``incremental_outcome``); the full side is the full-refresh fact.
    """
    full = facts_of(raw(spark, data_dir))
    incr = incremental_outcome(raw(spark, data_dir))
    full_n = full.groupBy(FACT_PARTITION).agg(F.count(F.lit(1)).alias("full_rows"))
    incr_n = incr.groupBy(FACT_PARTITION).agg(F.count(F.lit(1)).alias("incremental_rows"))
    missing = (
        full.select(FACT_PARTITION, "etablissement_sk").distinct()
        .join(incr.select("etablissement_sk").distinct(), "etablissement_sk", "left_anti")
        .groupBy(FACT_PARTITION).agg(F.count(F.lit(1)).alias("missing_keys"))
    )
    out = full_n.join(incr_n, FACT_PARTITION, "full").join(missing, FACT_PARTITION, "left")
    f = F.coalesce(F.col("full_rows"), F.lit(0))
    i = F.coalesce(F.col("incremental_rows"), F.lit(0))
    return out.select(
        FACT_PARTITION,
        f.cast("long").alias("full_rows"),
        i.cast("long").alias("incremental_rows"),
        (f - i).cast("long").alias("missing_rows"),
        F.coalesce(F.col("missing_keys"), F.lit(0)).cast("long").alias("missing_keys"),
    )


def fact_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month partition: rows, distinct keys, open, closed and unknown-state rows."""
    fact = facts_of(raw(spark, data_dir))
    return fact.groupBy(FACT_PARTITION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("etablissement_sk").alias("distinct_keys"),
        F.count(F.when(F.col("est_actif"), 1)).alias("active_rows"),
        F.count(F.when(F.col("etat_etablissement") == models.CLOSED_STATE, 1)).alias("closed_rows"),
        F.count(F.when(F.col("etat_etablissement").isNull(), 1)).alias("unknown_state_rows"),
    )


def fact_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys carried by several fact rows, with copies and distinct versions."""
    fact = facts_of(raw(spark, data_dir))
    compare = [c for c in FACT_COLUMNS if c != "dbt_loaded_at"]
    dup_keys = (
        fact.groupBy("etablissement_sk").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    rows = fact.join(dup_keys, "etablissement_sk", "inner")
    return rows.groupBy("etablissement_sk").agg(
        F.min(FACT_PARTITION).alias(FACT_PARTITION),
        F.first("copies").alias("copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in compare])).alias("versions"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_LABEL_SQL = "CAST(annee_snapshot AS VARCHAR) || '-' || lpad(CAST(mois_snapshot AS VARCHAR), 2, '0')"
_SK_NULL = "'_dbt_utils_surrogate_key_null_'"

FACT_SELECT_SQL = f"""
  s.*,
  {_LABEL_SQL} AS partition_annee_mois,
  md5(coalesce(siren, {_SK_NULL}) || '-' || coalesce(nic, {_SK_NULL}) || '-' ||
      coalesce({_LABEL_SQL}, {_SK_NULL})) AS etablissement_sk,
  etat_etablissement = 'Actif' AS est_actif,
  TIMESTAMP '2026-09-15 06:00:00' AS dbt_loaded_at"""

FACT_ROWS_SQL = f"SELECT {FACT_SELECT_SQL}\nFROM ({STAGED_ROWS_SQL}) s"

INCREMENTAL_FACT_SQL = f"""
WITH s AS (
  SELECT {STAGING_SELECT_SQL}, regexp_extract(FICHIER, 'etab_(.{{6}})', 1) AS fm
  FROM etablissements_bruts WHERE {STAGING_FILTER_SQL}
),
months AS (SELECT DISTINCT regexp_extract(FICHIER, 'etab_(.{{6}})', 1) AS fm FROM etablissements_bruts),
month_max AS (SELECT fm, max({_LABEL_SQL}) AS mx FROM s GROUP BY fm),
prior AS (
  SELECT m.fm, (SELECT max(mx) FROM month_max b WHERE b.fm < m.fm) AS prev_max FROM months m
),
kept AS (
  SELECT s.* FROM s JOIN prior USING (fm)
  WHERE prior.prev_max IS NULL OR {_LABEL_SQL} > prior.prev_max
)
SELECT * EXCLUDE (fm) REPLACE (
  coalesce(try_strptime(fm || '01', '%Y%m%d') + INTERVAL 1 MONTH + INTERVAL 6 HOUR, dbt_loaded_at) AS dbt_loaded_at)
FROM (SELECT {FACT_SELECT_SQL} FROM kept s) f"""

REPROCESS_FROM_MONTH_SQL = f"""
SELECT * FROM ({INCREMENTAL_FACT_SQL}) i WHERE partition_annee_mois < '2026-06'
UNION ALL
SELECT * FROM ({FACT_ROWS_SQL}) f WHERE partition_annee_mois >= '2026-06'"""

INCREMENTAL_GAP_REPORT_SQL = f"""
WITH f AS ({FACT_ROWS_SQL}), i AS ({INCREMENTAL_FACT_SQL}),
fc AS (SELECT partition_annee_mois, count(*) AS n FROM f GROUP BY 1),
ic AS (SELECT partition_annee_mois, count(*) AS n FROM i GROUP BY 1),
mk AS (
  SELECT partition_annee_mois, count(*) AS n FROM (
    SELECT DISTINCT partition_annee_mois, etablissement_sk FROM f
    WHERE etablissement_sk NOT IN (SELECT etablissement_sk FROM i)
  ) GROUP BY 1
)
SELECT coalesce(fc.partition_annee_mois, ic.partition_annee_mois) AS partition_annee_mois,
       coalesce(fc.n, 0)::BIGINT AS full_rows, coalesce(ic.n, 0)::BIGINT AS incremental_rows,
       (coalesce(fc.n, 0) - coalesce(ic.n, 0))::BIGINT AS missing_rows,
       coalesce(mk.n, 0)::BIGINT AS missing_keys
FROM fc FULL JOIN ic ON fc.partition_annee_mois = ic.partition_annee_mois
LEFT JOIN mk ON mk.partition_annee_mois = coalesce(fc.partition_annee_mois, ic.partition_annee_mois)"""

FACT_PARTITION_COUNTS_SQL = f"""
SELECT partition_annee_mois, count(*) AS rows, count(DISTINCT etablissement_sk) AS distinct_keys,
       count(*) FILTER (WHERE est_actif) AS active_rows,
       count(*) FILTER (WHERE etat_etablissement = 'Fermé') AS closed_rows,
       count(*) FILTER (WHERE etat_etablissement IS NULL) AS unknown_state_rows
FROM ({FACT_ROWS_SQL}) f GROUP BY 1"""

FACT_KEY_DUPLICATES_SQL = f"""
WITH f AS ({FACT_ROWS_SQL})
SELECT etablissement_sk, min(partition_annee_mois) AS partition_annee_mois, count(*) AS copies,
       count(DISTINCT (siren, nic, siret, date_creation_etab, date_fermeture_etab, date_creation_ul,
         etat_etablissement, est_siege, statut_diffusion, code_naf_etab, code_naf_ul,
         tranche_effectif, categorie_entreprise, categorie_juridique, est_employeur, code_postal,
         commune, code_commune, code_departement, departement, code_region, region, denomination,
         etat_unite_legale, annee_snapshot, mois_snapshot, partition_annee_mois, etablissement_sk,
         est_actif)) AS versions
FROM f GROUP BY 1 HAVING count(*) > 1"""


def merge_fact_rows(spark: SparkSession, source_raw: DataFrame, path: str) -> list[str]:
    """Upsert the facts of a batch of raw rows (corrections and new rows) into the fact at ``path``."""
    from regflow.operators.incremental import merge_upsert

    return merge_upsert(spark, facts_of(source_raw), path, "etablissement_sk", FACT_PARTITION, FACT_SCHEMA)


def staged_rows_newer_than(target_raw: DataFrame, source_raw: DataFrame) -> DataFrame:
    """Staged source rows whose month label is strictly above the target's greatest label.

    The target's greatest label is one scalar; with no target row it is NULL and
    nothing qualifies.
    """
    from regflow.operators.incremental import newer_than

    def labelled(rows: DataFrame) -> DataFrame:
        return models.stage_establishments(rows).withColumn(
            FACT_PARTITION, models.month_label("annee_snapshot", "mois_snapshot")
        )

    threshold = labelled(target_raw).agg(F.max(FACT_PARTITION).alias("m")).first()["m"]
    return newer_than(labelled(source_raw), FACT_PARTITION, threshold).select("siren", "nic", "siret", FACT_PARTITION)
