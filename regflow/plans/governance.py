"""Erasure jobs: erase, audit, access, verification, and the audit log's reports.

The raw table is rewritten partition by partition (it is partitioned by
delivery file), and only partitions holding changed rows are replaced. Counts
for the audit log are written before the raw table is rewritten, so they are
never recomputed against already erased data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators import privacy
from regflow.plans.deliveries import DELIVERY_FILE, LOAD_DELIVERY_BY_NAME_SQL, delivery
from regflow.plans.facts import FACT_ROWS_SQL, facts_of, read_fact, write_full_refresh
from regflow.plans.staging import STAGING_SELECT_SQL, raw
from regflow.register import raw_table
from regflow.register.schemas import (
    AUDIT_LOG_COLUMNS,
    AUDIT_LOG_SCHEMA,
    FACT_PARTITION,
    FACT_SCHEMA,
    RAW_PARTITIONS,
    RAW_SCHEMA,
    RAW_STORED_SCHEMA,
    SUBJECT_BUCKET,
)
from regflow.sources.ingest import load_by_name
from regflow.sources.tables import append_partitions, append_rows, finish_rewrites, read_table
from regflow.workspace import new_workspace

ERASURE_NOW = dt.datetime(2026, 9, 15, 10, 0, 0)
ERASURE_USER = "svc_erasure"
JOBS = (
    "erase_subjects", "audit_erasure", "subject_access", "verify_erasure", "erase_in_fact",
    "erasure_propagation_check", "audit_trail", "audit_monthly_summary", "requests_already_handled",
    "fact_erasure_backlog", "load_with_standing_erasures",
)


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demandes_effacement")


def audit_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rgpd_audit_log")


def load_raw_table(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write raw rows as the register's raw table (by delivery file and company bucket)."""
    raw_table.write_raw(rows, path)


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    return raw_table.read_raw(spark, path)


def max_log_id(log: DataFrame) -> int:
    """Greatest log id of the audit log (0 when empty): a single scalar."""
    row = log.agg(F.max("log_id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def erase_raw_table(
    spark: SparkSession, path: str, requests: DataFrame, audit_path: str | None = None,
    log: DataFrame | None = None, now: dt.datetime = ERASURE_NOW, user: str = ERASURE_USER,
) -> None:
    """Erase requested subjects in the raw table at ``path``, rewriting only touched partitions.

    Only the buckets of the requested companies are read (a partition filter) and
    only the (file, bucket) partitions holding changed rows are rewritten. When
    ``audit_path`` is given, the per-request audit rows are computed and appended
    first, before the table changes.
    """
    finish_rewrites(spark, path, RAW_PARTITIONS)
    subjects = privacy.requested_subjects(requests)
    stored = raw_table.read_raw_stored(spark, path)
    scope = stored.where(F.col(SUBJECT_BUCKET).isin(raw_table.buckets_of(subjects, path=path)))
    if audit_path is not None:
        base = max_log_id(log) if log is not None else 0
        audit = privacy.audit_erasure(scope, requests, base, now, user)
        append_rows(audit.select(*AUDIT_LOG_COLUMNS, "demande_id", "message"), audit_path,
                    _audit_with_request_schema())
    listed, together = privacy.sent_if_few(subjects)
    erased = privacy.erase_subjects(scope, listed)
    privacy.rewrite_touched_partitions(erased, path, RAW_PARTITIONS, RAW_STORED_SCHEMA.fieldNames(), together)


def _audit_with_request_schema():
    from pyspark.sql import types as T

    return T.StructType(
        AUDIT_LOG_SCHEMA.fields
        + [T.StructField("demande_id", T.LongType(), True), T.StructField("message", T.StringType(), True)]
    )


def erase_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase requested companies across all months of the raw table; return the table after it.

    The touched-file list is one row per delivery file, a bounded set, broadcast to
    select the partitions to rewrite.
    """
    ws = new_workspace(spark, "erasure")
    path, audit_path = f"{ws}/etablissements_bruts", f"{ws}/rgpd_audit_log"
    load_raw_table(spark, raw(spark, data_dir), path)
    erase_raw_table(spark, path, requests_table(spark, data_dir), audit_path, audit_log_table(spark, data_dir))
    return read_raw_table(spark, path)


def audit_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per request, logged before the raw table is rewritten."""
    ws = new_workspace(spark, "erasure_audit")
    path, audit_path = f"{ws}/etablissements_bruts", f"{ws}/rgpd_audit_log"
    load_raw_table(spark, raw(spark, data_dir), path)
    erase_raw_table(spark, path, requests_table(spark, data_dir), audit_path, audit_log_table(spark, data_dir))
    return spark.read.schema(_audit_with_request_schema()).parquet(audit_path).select(
        "demande_id", *AUDIT_LOG_COLUMNS, "message"
    )


def load_with_standing_erasures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newer-layout delivery while companies erased before stay erased, in old files and in the new one.

    The delivery is erased before it is stored, so its rows never lie there in clear.
    """
    ws = new_workspace(spark, "standing_erasures")
    path = f"{ws}/etablissements_bruts"
    load_raw_table(spark, raw(spark, data_dir), path)
    done = audit_log_table(spark, data_dir).where("statut = 'SUCCES'").select(F.col("siren_concerne").alias("siren"))
    erase_raw_table(spark, path, done)
    loaded = load_by_name(delivery(spark, data_dir), RAW_SCHEMA, DELIVERY_FILE)
    append_partitions(loaded.rejected, f"{ws}/quarantine")
    raw_table.replace_raw_files(privacy.erase_subjects(loaded.accepted, privacy.requested_subjects(done)).drop("_changed"), path)
    return read_raw_table(spark, path)


def subject_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity and location rows of each requested company, across all months."""
    subjects = privacy.requested_subjects(requests_table(spark, data_dir))
    return privacy.subject_access(
        raw(spark, data_dir), subjects,
        cols=["SIREN", "SIRET", "STATUT_DIFFUSION", "DENOMINATION_UNITE_LEGALE", "CODE_POSTAL"],
    )


def verify_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested company after erasure: its raw rows, those erased, those still in clear."""
    erased = erase_subjects(spark, data_dir)
    subjects = privacy.requested_subjects(requests_table(spark, data_dir))
    return privacy.verify_erasure(erased, subjects)


def erase_in_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure rule to the fact, rewriting only the month partitions it changes."""
    path = f"{new_workspace(spark, 'fact_erasure')}/fct_etablissements"
    write_full_refresh(spark, raw(spark, data_dir), path)
    erase_fact_table(spark, path, requests_table(spark, data_dir))
    return read_fact(spark, path)


def erase_fact_table(spark: SparkSession, path: str, requests: DataFrame) -> None:
    finish_rewrites(spark, path, [FACT_PARTITION])
    fact = read_fact(spark, path)
    subjects, together = privacy.sent_if_few(privacy.requested_subjects(requests))
    erased = privacy.erase_subjects(
        fact, subjects, key="siren", status="statut_diffusion", replacements=privacy.FACT_REPLACEMENTS
    )
    privacy.rewrite_touched_partitions(erased, path, FACT_PARTITION, FACT_SCHEMA.fieldNames(), together)


def erasure_propagation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase raw, rebuild the fact from it, and show what the fact still has in clear per company."""
    ws = new_workspace(spark, "erasure_propagation")
    raw_path, fact_path = f"{ws}/etablissements_bruts", f"{ws}/fct_etablissements"
    requests = requests_table(spark, data_dir)
    load_raw_table(spark, raw(spark, data_dir), raw_path)
    erase_raw_table(spark, raw_path, requests)
    write_full_refresh(spark, read_raw_table(spark, raw_path), fact_path)
    fact = read_fact(spark, fact_path)
    subjects = privacy.requested_subjects(requests)
    counts = (
        fact.join(subjects, fact["siren"] == subjects["_subject"], "inner")
        .groupBy("_subject")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count(F.when(F.col("statut_diffusion").isNull() | (F.col("statut_diffusion") != "P"), 1))
            .alias("in_clear_rows"),
            F.count(F.when(F.col("denomination").isNotNull() & (F.col("denomination") != "[EFFACE]"), 1))
            .alias("named_rows"),
        )
    )
    out = subjects.join(counts, "_subject", "left")
    return out.select(
        F.col("_subject").alias("siren"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("fact_rows", "in_clear_rows", "named_rows")],
    )


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The erasure audit log, newest first."""
    return privacy.audit_trail(audit_log_table(spark, data_dir))


def audit_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of the audit log: requests, outcomes, rows changed, companies."""
    log = audit_log_table(spark, data_dir)
    return log.groupBy(F.date_format("effectue_le", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("statut") == "SUCCES", 1)).alias("succeeded"),
        F.count(F.when(F.col("statut") == "PARTIEL", 1)).alias("partial"),
        F.sum("nb_lignes_modifiees").cast("long").alias("rows_modified"),
        F.count_distinct("siren_concerne").alias("companies"),
    )


def requests_already_handled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: whether a successful erasure of that company was logged before it arrived.

    The log is first reduced to one row per company (earliest success, latest entry),
    then joined to the requests on the exact company id.
    """
    log = audit_log_table(spark, data_dir)
    per_subject = log.where(F.col("siren_concerne").isNotNull()).groupBy("siren_concerne").agg(
        F.min(F.when(F.col("statut") == "SUCCES", F.col("effectue_le"))).alias("_first_success"),
        F.max("effectue_le").alias("last_logged_at"),
    )
    req = requests_table(spark, data_dir)
    joined = req.join(per_subject, req["siren"] == per_subject["siren_concerne"], "left")
    return joined.select(
        "demande_id", "siren",
        F.coalesce(F.col("_first_success") < F.col("recue_le"), F.lit(False)).alias("prior_success"),
        "last_logged_at",
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_REQUESTED = "(SELECT DISTINCT siren FROM demandes_effacement WHERE siren IS NOT NULL)"

ERASED_RAW_SQL = f"""
SELECT SIREN, NIC, SIRET,
  CASE WHEN hit THEN 'P' ELSE STATUT_DIFFUSION END AS STATUT_DIFFUSION,
  DATE_CREATION_ETAB, TRANCHE_EFFECTIF, ACTIVITE_PRINCIPALE_ETAB, ETABLISSEMENT_SIEGE,
  CASE WHEN hit THEN '[EFFACE]' ELSE CODE_POSTAL END AS CODE_POSTAL,
  COMMUNE, CODE_COMMUNE, DEPARTEMENT, CODE_DEPARTEMENT, REGION, CODE_REGION, ETAT_ADMIN_ETAB,
  DATE_FERMETURE_ETAB,
  CASE WHEN hit THEN '[EFFACE]' ELSE DENOMINATION_UNITE_LEGALE END AS DENOMINATION_UNITE_LEGALE,
  CATEGORIE_ENTREPRISE, ETAT_ADMIN_UL, CARACTERE_EMPLOYEUR, ACTIVITE_PRINCIPALE_UL, CATEGORIE_JURIDIQUE,
  DATE_CREATION_UL, ANNEE, MOIS, DATE_CREATION_ETAB_PARSED, FICHIER
FROM (SELECT *, coalesce(SIREN IN {_REQUESTED} AND STATUT_DIFFUSION IS NOT NULL
                         AND STATUT_DIFFUSION <> 'P', false) AS hit FROM etablissements_bruts)"""

AUDIT_ERASURE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY recue_le, demande_id) AS rk,
         row_number() OVER (PARTITION BY siren ORDER BY recue_le, demande_id) AS nth
  FROM demandes_effacement),
c AS (
  SELECT SIREN, count(*) AS n FROM etablissements_bruts
  WHERE STATUT_DIFFUSION IS NOT NULL AND STATUT_DIFFUSION <> 'P' GROUP BY SIREN),
j AS (
  SELECT r.*, CASE WHEN r.siren IS NOT NULL AND nth = 1 THEN coalesce(c.n, 0) ELSE 0 END::BIGINT AS n
  FROM r LEFT JOIN c ON c.SIREN = r.siren)
SELECT demande_id, (SELECT coalesce(max(log_id), 0) FROM rgpd_audit_log) + rk AS log_id,
  'ANONYMISATION' AS action, siren AS siren_concerne, n AS nb_lignes_modifiees, motif, demandeur,
  'svc_erasure' AS effectue_par, TIMESTAMP '2026-09-15 10:00:00' AS effectue_le,
  CASE WHEN n > 0 THEN 'SUCCES' ELSE 'PARTIEL' END AS statut,
  CASE WHEN n > 0 THEN 'Anonymisation effectuee : ' || n || ' etablissement(s)'
       ELSE 'SIREN introuvable ou deja anonymise' END AS commentaire,
  CASE WHEN n > 0 THEN 'SIREN ' || siren || ' anonymise (' || n || ' ligne(s))'
       ELSE 'SIREN ' || siren || ' introuvable ou deja anonymise' END AS message
FROM j"""

SUBJECT_ACCESS_SQL = f"""
SELECT SIREN, SIRET, STATUT_DIFFUSION, DENOMINATION_UNITE_LEGALE, CODE_POSTAL
FROM etablissements_bruts WHERE SIREN IN {_REQUESTED}"""

VERIFY_ERASURE_SQL = f"""
WITH e AS ({ERASED_RAW_SQL})
SELECT q.siren, count(e.SIREN) AS rows,
  count(e.SIREN) FILTER (WHERE e.STATUT_DIFFUSION = 'P' AND e.CODE_POSTAL = '[EFFACE]'
                         AND e.DENOMINATION_UNITE_LEGALE = '[EFFACE]') AS erased_rows,
  count(e.SIREN) FILTER (WHERE e.STATUT_DIFFUSION IS NULL OR e.STATUT_DIFFUSION <> 'P') AS in_clear_rows
FROM {_REQUESTED} q LEFT JOIN e ON e.SIREN = q.siren GROUP BY q.siren"""

ERASE_IN_FACT_SQL = f"""
SELECT * EXCLUDE (hit) REPLACE (
  CASE WHEN hit THEN '[EFFACE]' ELSE code_postal END AS code_postal,
  CASE WHEN hit THEN '[EFFACE]' ELSE denomination END AS denomination,
  CASE WHEN hit THEN 'P' ELSE statut_diffusion END AS statut_diffusion)
FROM (SELECT *, coalesce(siren IN {_REQUESTED} AND statut_diffusion IS NOT NULL
                         AND statut_diffusion <> 'P', false) AS hit FROM ({FACT_ROWS_SQL}) f)"""

ERASURE_PROPAGATION_CHECK_SQL = f"""
WITH e AS ({ERASED_RAW_SQL}),
f AS (
  SELECT {STAGING_SELECT_SQL} FROM e
  WHERE length(SIRET) = 14 AND ANNEE IS NOT NULL AND ANNEE <> 1900 AND MOIS BETWEEN 1 AND 12)
SELECT q.siren, count(f.siren) AS fact_rows,
  count(f.siren) FILTER (WHERE f.statut_diffusion IS NULL OR f.statut_diffusion <> 'P') AS in_clear_rows,
  count(f.siren) FILTER (WHERE f.denomination IS NOT NULL AND f.denomination <> '[EFFACE]') AS named_rows
FROM {_REQUESTED} q LEFT JOIN f ON f.siren = q.siren GROUP BY q.siren"""

AUDIT_TRAIL_SQL = "SELECT * FROM rgpd_audit_log ORDER BY effectue_le DESC, log_id DESC"

AUDIT_MONTHLY_SUMMARY_SQL = """
SELECT strftime(effectue_le, '%Y-%m') AS month, count(*) AS requests,
  count(*) FILTER (WHERE statut = 'SUCCES') AS succeeded, count(*) FILTER (WHERE statut = 'PARTIEL') AS partial,
  sum(nb_lignes_modifiees)::BIGINT AS rows_modified, count(DISTINCT siren_concerne) AS companies
FROM rgpd_audit_log GROUP BY 1"""

REQUESTS_ALREADY_HANDLED_SQL = """
SELECT r.demande_id, r.siren,
  coalesce(EXISTS (SELECT 1 FROM rgpd_audit_log l WHERE l.statut = 'SUCCES' AND l.siren_concerne = r.siren
                   AND l.effectue_le < r.recue_le), false) AS prior_success,
  (SELECT max(effectue_le) FROM rgpd_audit_log l WHERE l.siren_concerne = r.siren) AS last_logged_at
FROM demandes_effacement r"""


def fact_erasure_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested company, fact rows an erasure of the fact would still change.

    Erasing raw does not reach rows already loaded into the fact; this lists, from
    a fact built before erasure, how many rows per company are still in clear.
    """
    fact = facts_of(raw(spark, data_dir))
    subjects = privacy.requested_subjects(requests_table(spark, data_dir))
    counts = privacy.changed_rows_per_subject(fact, subjects, key="siren", status="statut_diffusion")
    return subjects.join(counts, "_subject", "left").select(
        F.col("_subject").alias("siren"),
        F.coalesce(F.col("_changed"), F.lit(0)).cast("long").alias("rows_in_clear"),
    )


FACT_ERASURE_BACKLOG_SQL = f"""
SELECT q.siren, count(f.siren) FILTER (WHERE f.statut_diffusion IS NOT NULL AND f.statut_diffusion <> 'P')
       AS rows_in_clear
FROM {_REQUESTED} q LEFT JOIN ({FACT_ROWS_SQL}) f ON f.siren = q.siren GROUP BY q.siren"""

LOAD_WITH_STANDING_ERASURES_SQL = f"""
WITH loaded AS (SELECT * FROM etablissements_bruts UNION ALL BY NAME {LOAD_DELIVERY_BY_NAME_SQL}),
marked AS (
  SELECT *, coalesce(STATUT_DIFFUSION <> 'P' AND SIREN IN (
    SELECT siren_concerne FROM rgpd_audit_log WHERE statut = 'SUCCES' AND siren_concerne IS NOT NULL), false) AS hit
  FROM loaded
)
SELECT * EXCLUDE (hit) REPLACE (
  CASE WHEN hit THEN '[EFFACE]' ELSE CODE_POSTAL END AS CODE_POSTAL,
  CASE WHEN hit THEN '[EFFACE]' ELSE DENOMINATION_UNITE_LEGALE END AS DENOMINATION_UNITE_LEGALE,
  CASE WHEN hit THEN 'P' ELSE STATUT_DIFFUSION END AS STATUT_DIFFUSION)
FROM marked"""
