"""Profiling and analysis jobs over raw and staging.

Counts per company, site or month are computed in two aggregation stages: the
first groups on the finest key (a site), the second rolls up to the reported
key. Both stages combine map-side, so a company with thousands of sites or a
municipality holding a large share of the rows never lands whole in one task,
and distinct counts need no row expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.functions.columns import ERASED, epoch_micros_to_date, month_label, rounded_percent
from regflow.operators.membership import probably_listed
from regflow.operators.profiling import null_cohorts as cohorts
from regflow.operators.profiling import null_profile as profile
from regflow.operators.profiling import share_by_cause
from regflow.plans.facts import file_month
from regflow.plans.staging import RAW_TABLE, STAGED_ROWS_SQL, STAGING_FILTER_SQL, STAGING_SELECT_SQL, raw, staged
from regflow.register import models
from regflow.register.schemas import STAGING_COLUMNS
from regflow.sources.tables import stored_bytes, table_path

COHORT_COLUMNS = ["etat_etablissement", "commune", "code_postal", "est_siege", "statut_diffusion", "est_employeur"]
MONTH = ["annee_snapshot", "mois_snapshot"]
#: Stored bytes of the raw table for each task that counts sites; they hold some 200,000 rows.
SITE_TASK_BYTES = 4 << 20
SITE_SLOTS = 64
JOBS = (
    "null_profile", "null_profile_by_month", "null_cohorts", "null_causes_postcode", "staging_rejects_by_cause",
    "monthly_status_counts", "company_site_counts", "head_office_anomalies", "site_state_transitions",
    "municipality_spellings", "creation_date_coverage", "delivery_file_summary", "staging_duplicate_keys",
    "missing_postcode_by_month", "opted_out_exposure", "late_delivery_breakdown", "resent_file_overlap",
)


def _flag(cond) -> F.Column:
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and rate of every staging column."""
    return profile(staged(spark, data_dir), STAGING_COLUMNS)


def null_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and rate of every staging column per snapshot month."""
    return profile(staged(spark, data_dir), STAGING_COLUMNS, by=MONTH)


def null_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patterns of staging columns that are NULL together, with their row counts."""
    return cohorts(staged(spark, data_dir), COHORT_COLUMNS)


def null_causes_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing staged postcodes split among exclusive causes, as shares of all staged rows."""
    cause = (
        F.when(F.col("code_postal").isNotNull(), F.lit(None))
        .when(F.col("etat_etablissement").isNull(), F.lit("hollow"))
        .when(F.col("statut_diffusion") == "P", F.lit("opted_out"))
        .otherwise(F.lit("other"))
    )
    return share_by_cause(staged(spark, data_dir), cause, share="share_of_all")


def staging_rejects_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows staging drops, by the first failing rule, as shares of all raw rows."""
    cause = (
        F.when(F.col("SIRET").isNull() | (F.length("SIRET") != 14), F.lit("siret_length"))
        .when(F.col("ANNEE").isNull() | (F.col("ANNEE") == models.SENTINEL_YEAR), F.lit("year"))
        .when(F.col("MOIS").isNull() | (F.col("MOIS") < 1) | (F.col("MOIS") > 12), F.lit("month"))
    )
    return share_by_cause(raw(spark, data_dir), cause)


def monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot month of staging: rows by state, opted-out and head-office rows."""
    state = F.col("etat_etablissement")
    return staged(spark, data_dir).groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(state == models.ACTIVE_STATE, 1)).alias("actifs"),
        F.count(F.when(state == models.CLOSED_STATE, 1)).alias("fermes"),
        F.count(F.when(~state.isin(models.ACTIVE_STATE, models.CLOSED_STATE), 1)).alias("other_state"),
        F.count(F.when(state.isNull(), 1)).alias("unknown_state"),
        F.count(F.when(F.col("statut_diffusion") == models.OPTED_OUT, 1)).alias("opted_out"),
        F.count(F.when(F.col("est_siege"), 1)).alias("head_offices"),
    )


def company_months(spark: SparkSession, data_dir: str, per_site: dict[str, F.Column], per_company: dict[str, F.Column]) -> DataFrame:
    """Staged rows summed up per site and then, as sums of ``per_company``, per company and month.

    Nearly every row is a site-month of its own, so counting them takes memory in proportion to a task's rows. Both
    exchanges therefore deal their rows over more tasks the larger the table is. Sites are dealt in slots of a company,
    which are summed first, so that a company with very many sites is shared by several tasks.
    """
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), stored_bytes(spark, table_path(data_dir, RAW_TABLE)) // SITE_TASK_BYTES)
    company = ["siren", *MONTH]
    slot = F.pmod(F.xxhash64("siret"), F.lit(SITE_SLOTS)).alias("slot")
    rows = staged(spark, data_dir).select(*company, "siret", slot, "est_siege", "est_employeur", "etat_etablissement")
    sites = rows.repartition(tasks, *company, "slot").groupBy(*company, "slot", "siret").agg(*[c.alias(n) for n, c in per_site.items()])
    slots = sites.groupBy(*company, "slot").agg(*[F.sum(c).alias(n) for n, c in per_company.items()])
    return slots.repartition(tasks, *company).groupBy(*company).agg(*[F.sum(n).cast("long").alias(n) for n in per_company])


def company_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and month: rows, distinct sites, head offices, employer and open sites."""
    site = F.col("siret").isNotNull().cast("int")
    return company_months(spark, data_dir, {
        "n": F.count(F.lit(1)),
        "head": _flag(F.col("est_siege")),
        "emp": _flag(F.col("est_employeur") == models.EMPLOYER),
        "open": _flag(F.col("etat_etablissement") == models.ACTIVE_STATE),
    }, {
        "rows": F.col("n"), "sites": site, "head_offices": site * F.col("head"),
        "employer_sites": site * F.col("emp"), "open_sites": site * F.col("open"),
    })


def head_office_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-months with a head-office flag whose sites show no or several head offices."""
    site = F.col("siret").isNotNull().cast("int")
    per_company = company_months(
        spark, data_dir, {"flagged": _flag(F.col("est_siege").isNotNull()), "head": _flag(F.col("est_siege"))},
        {"flagged": F.col("flagged"), "head_offices": site * F.col("head"), "sites": site},
    )
    return per_company.where(F.col("siren").isNotNull() & (F.col("flagged") > 0) & (F.col("head_offices") != 1)).select(
        "siren", *MONTH, "head_offices", "sites"
    )


def site_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of a site's state between its successive stated snapshots, per month and pair.

    The window is partitioned by site, whose history is one row per month.
    """
    per_month = (
        staged(spark, data_dir)
        .where(F.col("siret").isNotNull() & F.col("etat_etablissement").isNotNull())
        .groupBy("siret", *MONTH)
        .agg(F.min("etat_etablissement").alias("lo"), F.max("etat_etablissement").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
    )
    w = Window.partitionBy("siret").orderBy(*MONTH)
    paired = per_month.select(
        *MONTH, F.lag("lo").over(w).alias("from_state"), F.col("lo").alias("to_state")
    )
    return (
        paired.where(F.col("from_state").isNotNull() & (F.col("from_state") != F.col("to_state")))
        .groupBy(*MONTH, "from_state", "to_state")
        .agg(F.count(F.lit(1)).alias("sites"))
    )


def municipality_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality codes with their name spellings, rows per spelling and its share.

    The window runs over the (code, spelling) aggregate, a handful of rows per code.
    """
    counts = (
        staged(spark, data_dir)
        .where(F.col("code_commune").isNotNull() & F.col("commune").isNotNull())
        .groupBy("code_commune", "commune")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("code_commune")
    return counts.select(
        "code_commune", "commune", "rows",
        F.count(F.lit(1)).over(w).alias("spellings"),
        (F.col("rows") / F.sum("rows").over(w)).alias("share"),
    )


def creation_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot month: presence and agreement of parsed and epoch creation dates."""
    rows = staged(spark, data_dir, keep=["DATE_CREATION_ETAB"])
    parsed = F.col("date_creation_etab")
    epoch = F.col("raw_DATE_CREATION_ETAB")
    both = parsed.isNotNull() & epoch.isNotNull()
    return rows.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(parsed).alias("parsed_dates"),
        F.count(epoch).alias("epoch_dates"),
        F.count(F.when(both, 1)).alias("both"),
        F.count(F.when(both & (parsed == epoch_micros_to_date(epoch)), 1)).alias("agreeing"),
    )


def delivery_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: rows, staged rows, late rows and the range of staged months."""
    r = raw(spark, data_dir)
    is_staged = F.coalesce(models.staging_filter(), F.lit(False))
    label = F.when(is_staged, month_label("ANNEE", "MOIS"))
    month = file_month()
    late = (
        F.col("ANNEE").isNotNull() & F.col("MOIS").isNotNull()
        & ((F.col("ANNEE") * 100 + F.col("MOIS")) < month.try_cast("long"))
    )
    return r.groupBy(F.col("FICHIER").alias("fichier")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_staged, 1)).alias("staged_rows"),
        F.first(month).alias("file_month"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.min(label).alias("min_label"),
        F.max(label).alias("max_label"),
    )


def staging_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment-months staged more than once, with distinct versions and files.

    Repeated keys are found by shuffling the keys alone. Only their rows, and the few that
    a bitmap of the keys can't tell from them, are then compared in full.
    """
    raw_keys = ["SIREN", "NIC", "ANNEE", "MOIS"]
    keys = ["k_" + k for k in raw_keys]
    rows = raw(spark, data_dir).where(models.staging_filter()).select(
        *[F.col(k).alias("k_" + k) for k in raw_keys], F.col("FICHIER").alias("k_file"),
        *models.staging_projection(),
    )
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    likely = probably_listed(rows, F.xxhash64(*keys), repeated.select(F.xxhash64(*keys)))
    return likely.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in STAGING_COLUMNS])).alias("versions"),
        F.count_distinct("k_file").alias("files"),
    ).where(F.col("copies") > 1).select(
        F.col("k_SIREN").alias("siren"), F.col("k_NIC").alias("nic"),
        F.col("k_ANNEE").cast("int").alias("annee_snapshot"),
        F.col("k_MOIS").cast("int").alias("mois_snapshot"),
        "copies", "versions", "files",
    )


def late_delivery_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file, its staged rows older than the file's month, split into corrections
    of a site-month an earlier file already delivered and first copies of a site-month.

    The incremental load skips both kinds; corrections change history, first copies add
    to it. The first delivery of each site-month comes from a window partitioned by the
    site-month key, whose rows are the few copies of one site in one month.
    """
    keys = ["SIREN", "NIC", "ANNEE", "MOIS"]
    month = file_month()
    staged_rows = raw(spark, data_dir).where(models.staging_filter()).select(
        *keys, "FICHIER",
        ((F.col("ANNEE") * 100 + F.col("MOIS")) < month.try_cast("long")).alias("_late"),
    )
    first = F.min("FICHIER").over(Window.partitionBy(*keys))
    flagged = staged_rows.withColumn("_first", first)
    late = F.coalesce(F.col("_late"), F.lit(False))
    return flagged.groupBy(F.col("FICHIER").alias("fichier")).agg(
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(late & (F.col("FICHIER") > F.col("_first")), 1)).alias("late_corrections"),
        F.count(F.when(late & (F.col("FICHIER") == F.col("_first")), 1)).alias("late_first_copies"),
    )


RESENT_MARK = "_renvoi"


def resent_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per re-sent delivery file (its name carries '_renvoi' before the extension): rows,
    rows identical in every raw column to some row of the original file (NULL equal to
    NULL), and the other rows, which are new or changed.

    The original is the same name without the mark. Re-sent rows are matched with a
    left-semi join on all 27 columns plus the original's name; only rows of the
    originals of re-sent files take part on the other side.
    """
    r = raw(spark, data_dir)
    cols = [c for c in r.columns if c != "FICHIER"]
    resent = r.where(F.col("FICHIER").contains(RESENT_MARK)).withColumn(
        "_original", F.regexp_replace("FICHIER", RESENT_MARK, "")
    )
    originals = resent.select("_original").distinct()
    base = r.join(originals, r["FICHIER"] == originals["_original"], "left_semi")
    base = base.select(*cols, F.col("FICHIER").alias("_original")).distinct()
    cond = [resent["_original"] == base["_original"]] + [resent[c].eqNullSafe(base[c]) for c in cols]
    repeated = resent.join(base, cond, "left_semi").groupBy("FICHIER").agg(F.count(F.lit(1)).alias("_rep"))
    totals = resent.groupBy("FICHIER", "_original").agg(F.count(F.lit(1)).alias("rows"))
    out = totals.join(repeated, "FICHIER", "left")
    rep = F.coalesce(F.col("_rep"), F.lit(0)).cast("long")
    return out.select(
        F.col("FICHIER").alias("fichier"), F.col("_original").alias("original"), "rows",
        rep.alias("repeated_rows"), (F.col("rows") - rep).alias("other_rows"),
    )


def missing_postcode_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw year and month, the share of rows whose postcode is NULL or exactly '[ND]'."""
    pc = F.col("CODE_POSTAL")
    agg = raw(spark, data_dir).groupBy("ANNEE", "MOIS").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(pc.isNull() | (pc == "[ND]"), 1)).alias("missing_rows"),
    )
    return agg.withColumn("pct_missing", rounded_percent("missing_rows", "total_rows"))


def opted_out_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw month, opted-out rows still showing a name or location in clear."""
    def shown(c: str):
        t = F.trim(F.col(c))
        return t.isNotNull() & ~t.isin("", "[ND]", ERASED)

    exposed = shown("CODE_POSTAL") | shown("COMMUNE") | shown("DENOMINATION_UNITE_LEGALE")
    return (
        raw(spark, data_dir).where(F.trim("STATUT_DIFFUSION") == "P")
        .groupBy("ANNEE", "MOIS")
        .agg(F.count(F.lit(1)).alias("opted_out_rows"), F.count(F.when(exposed, 1)).alias("exposed_rows"))
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_S = f"({STAGED_ROWS_SQL}) s"

NULL_PROFILE_SQL = "WITH s AS (" + STAGED_ROWS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(*) AS total_rows, "
    f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) END AS null_rate FROM s"
    for c in STAGING_COLUMNS
)

NULL_PROFILE_BY_MONTH_SQL = "WITH s AS (" + STAGED_ROWS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT annee_snapshot, mois_snapshot, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) AS total_rows, (count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) AS null_rate "
    f"FROM s GROUP BY 1, 2"
    for c in STAGING_COLUMNS if c not in MONTH
)

NULL_COHORTS_SQL = f"""
SELECT {', '.join(f'{c} IS NULL AS null_{c}' for c in COHORT_COLUMNS)},
       ({' + '.join(f'({c} IS NULL)::INT' for c in COHORT_COLUMNS)})::INT AS null_columns,
       count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM {_S} GROUP BY ALL"""

NULL_CAUSES_POSTCODE_SQL = f"""
WITH s AS ({STAGED_ROWS_SQL}), total AS (SELECT count(*) AS n FROM s)
SELECT cause, count(*) AS rows, count(*) / max(total.n) AS share_of_all FROM (
  SELECT CASE WHEN etat_etablissement IS NULL THEN 'hollow'
              WHEN statut_diffusion = 'P' THEN 'opted_out' ELSE 'other' END AS cause
  FROM s WHERE code_postal IS NULL) c, total
GROUP BY cause"""

STAGING_REJECTS_BY_CAUSE_SQL = f"""
WITH c AS (
  SELECT CASE WHEN SIRET IS NULL OR length(SIRET) <> 14 THEN 'siret_length'
              WHEN ANNEE IS NULL OR ANNEE = 1900 THEN 'year'
              WHEN MOIS IS NULL OR MOIS NOT BETWEEN 1 AND 12 THEN 'month' END AS cause
  FROM etablissements_bruts)
SELECT cause, count(*) AS rows, count(*) / (SELECT count(*) FROM c) AS share
FROM c WHERE cause IS NOT NULL GROUP BY cause"""

MONTHLY_STATUS_COUNTS_SQL = f"""
SELECT annee_snapshot, mois_snapshot, count(*) AS rows,
  count(*) FILTER (WHERE etat_etablissement = 'Actif') AS actifs,
  count(*) FILTER (WHERE etat_etablissement = 'Fermé') AS fermes,
  count(*) FILTER (WHERE etat_etablissement NOT IN ('Actif', 'Fermé')) AS other_state,
  count(*) FILTER (WHERE etat_etablissement IS NULL) AS unknown_state,
  count(*) FILTER (WHERE statut_diffusion = 'P') AS opted_out,
  count(*) FILTER (WHERE est_siege) AS head_offices
FROM {_S} GROUP BY 1, 2"""

COMPANY_SITE_COUNTS_SQL = f"""
SELECT siren, annee_snapshot, mois_snapshot, count(*) AS rows, count(DISTINCT siret) AS sites,
  count(DISTINCT siret) FILTER (WHERE est_siege) AS head_offices,
  count(DISTINCT siret) FILTER (WHERE est_employeur = 'Oui') AS employer_sites,
  count(DISTINCT siret) FILTER (WHERE etat_etablissement = 'Actif') AS open_sites
FROM {_S} GROUP BY 1, 2, 3"""

HEAD_OFFICE_ANOMALIES_SQL = f"""
SELECT siren, annee_snapshot, mois_snapshot,
  count(DISTINCT siret) FILTER (WHERE est_siege) AS head_offices, count(DISTINCT siret) AS sites
FROM {_S} WHERE siren IS NOT NULL GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE est_siege IS NOT NULL) > 0
   AND count(DISTINCT siret) FILTER (WHERE est_siege) <> 1"""

SITE_STATE_TRANSITIONS_SQL = f"""
WITH m AS (
  SELECT siret, annee_snapshot, mois_snapshot, min(etat_etablissement) AS st FROM {_S}
  WHERE siret IS NOT NULL AND etat_etablissement IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(DISTINCT etat_etablissement) = 1
), p AS (
  SELECT annee_snapshot, mois_snapshot, st AS to_state,
         lag(st) OVER (PARTITION BY siret ORDER BY annee_snapshot, mois_snapshot) AS from_state FROM m
)
SELECT annee_snapshot, mois_snapshot, from_state, to_state, count(*) AS sites FROM p
WHERE from_state IS NOT NULL AND from_state <> to_state GROUP BY 1, 2, 3, 4"""

MUNICIPALITY_SPELLINGS_SQL = f"""
WITH c AS (
  SELECT code_commune, commune, count(*) AS rows FROM {_S}
  WHERE code_commune IS NOT NULL AND commune IS NOT NULL GROUP BY 1, 2)
SELECT code_commune, commune, rows, count(*) OVER (PARTITION BY code_commune) AS spellings,
       rows / sum(rows) OVER (PARTITION BY code_commune) AS share FROM c"""

CREATION_DATE_COVERAGE_SQL = f"""
WITH s AS (SELECT {STAGING_SELECT_SQL}, DATE_CREATION_ETAB AS epoch FROM etablissements_bruts
           WHERE {STAGING_FILTER_SQL})
SELECT annee_snapshot, mois_snapshot, count(*) AS rows, count(date_creation_etab) AS parsed_dates,
  count(epoch) AS epoch_dates,
  count(*) FILTER (WHERE date_creation_etab IS NOT NULL AND epoch IS NOT NULL) AS both,
  count(*) FILTER (WHERE date_creation_etab IS NOT NULL AND epoch IS NOT NULL
                   AND date_creation_etab = CAST(make_timestamp(epoch) AS DATE)) AS agreeing
FROM s GROUP BY 1, 2"""

DELIVERY_FILE_SUMMARY_SQL = f"""
SELECT FICHIER AS fichier, count(*) AS rows,
  count(*) FILTER (WHERE coalesce({STAGING_FILTER_SQL}, false)) AS staged_rows,
  any_value(regexp_extract(FICHIER, 'etab_(.{{6}})', 1)) AS file_month,
  count(*) FILTER (WHERE ANNEE IS NOT NULL AND MOIS IS NOT NULL
                   AND ANNEE * 100 + MOIS < TRY_CAST(regexp_extract(FICHIER, 'etab_(.{{6}})', 1) AS BIGINT)) AS late_rows,
  min(CAST(ANNEE AS VARCHAR) || '-' || lpad(CAST(MOIS AS VARCHAR), 2, '0'))
    FILTER (WHERE coalesce({STAGING_FILTER_SQL}, false)) AS min_label,
  max(CAST(ANNEE AS VARCHAR) || '-' || lpad(CAST(MOIS AS VARCHAR), 2, '0'))
    FILTER (WHERE coalesce({STAGING_FILTER_SQL}, false)) AS max_label
FROM etablissements_bruts GROUP BY FICHIER"""

STAGING_DUPLICATE_KEYS_SQL = f"""
WITH s AS (SELECT {STAGING_SELECT_SQL}, SIREN AS k1, NIC AS k2, ANNEE AS k3, MOIS AS k4, FICHIER
           FROM etablissements_bruts WHERE {STAGING_FILTER_SQL})
SELECT k1 AS siren, k2 AS nic, CAST(k3 AS INTEGER) AS annee_snapshot, CAST(k4 AS INTEGER) AS mois_snapshot,
  count(*) AS copies,
  count(DISTINCT ({', '.join(STAGING_COLUMNS)})) AS versions,
  count(DISTINCT FICHIER) AS files
FROM s GROUP BY k1, k2, k3, k4 HAVING count(*) > 1"""

LATE_DELIVERY_BREAKDOWN_SQL = f"""
WITH s AS (
  SELECT SIREN, NIC, ANNEE, MOIS, FICHIER,
         coalesce(ANNEE * 100 + MOIS < TRY_CAST(regexp_extract(FICHIER, 'etab_(.{{6}})', 1) AS BIGINT), false) AS late,
         min(FICHIER) OVER (PARTITION BY SIREN, NIC, ANNEE, MOIS) AS first_file
  FROM etablissements_bruts WHERE {STAGING_FILTER_SQL})
SELECT FICHIER AS fichier, count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE late AND FICHIER > first_file) AS late_corrections,
       count(*) FILTER (WHERE late AND FICHIER = first_file) AS late_first_copies
FROM s GROUP BY FICHIER"""

_RAW_27 = [c for c in (
    "SIREN NIC SIRET STATUT_DIFFUSION DATE_CREATION_ETAB TRANCHE_EFFECTIF ACTIVITE_PRINCIPALE_ETAB "
    "ETABLISSEMENT_SIEGE CODE_POSTAL COMMUNE CODE_COMMUNE DEPARTEMENT CODE_DEPARTEMENT REGION CODE_REGION "
    "ETAT_ADMIN_ETAB DATE_FERMETURE_ETAB DENOMINATION_UNITE_LEGALE CATEGORIE_ENTREPRISE ETAT_ADMIN_UL "
    "CARACTERE_EMPLOYEUR ACTIVITE_PRINCIPALE_UL CATEGORIE_JURIDIQUE DATE_CREATION_UL ANNEE MOIS "
    "DATE_CREATION_ETAB_PARSED"
).split()]

RESENT_FILE_OVERLAP_SQL = f"""
WITH r AS (SELECT *, replace(FICHIER, '_renvoi', '') AS original FROM etablissements_bruts
           WHERE contains(FICHIER, '_renvoi'))
SELECT r.FICHIER AS fichier, any_value(r.original) AS original, count(*) AS rows,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM etablissements_bruts b WHERE b.FICHIER = r.original
    AND {' AND '.join(f'b.{c} IS NOT DISTINCT FROM r.{c}' for c in _RAW_27)})) AS repeated_rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM etablissements_bruts b WHERE b.FICHIER = r.original
    AND {' AND '.join(f'b.{c} IS NOT DISTINCT FROM r.{c}' for c in _RAW_27)})) AS other_rows
FROM r GROUP BY r.FICHIER"""

MISSING_POSTCODE_BY_MONTH_SQL = """
SELECT ANNEE, MOIS, count(*) AS total_rows,
  count(*) FILTER (WHERE CODE_POSTAL IS NULL OR CODE_POSTAL = '[ND]') AS missing_rows,
  (floor((20000 * count(*) FILTER (WHERE CODE_POSTAL IS NULL OR CODE_POSTAL = '[ND]') + count(*))
         // (2 * count(*))) / 100.0)::DOUBLE AS pct_missing
FROM etablissements_bruts GROUP BY 1, 2"""

OPTED_OUT_EXPOSURE_SQL = """
SELECT ANNEE, MOIS, count(*) AS opted_out_rows,
  count(*) FILTER (WHERE (trim(CODE_POSTAL, ' ') IS NOT NULL AND trim(CODE_POSTAL, ' ') NOT IN ('', '[ND]', '[EFFACE]'))
                      OR (trim(COMMUNE, ' ') IS NOT NULL AND trim(COMMUNE, ' ') NOT IN ('', '[ND]', '[EFFACE]'))
                      OR (trim(DENOMINATION_UNITE_LEGALE, ' ') IS NOT NULL
                          AND trim(DENOMINATION_UNITE_LEGALE, ' ') NOT IN ('', '[ND]', '[EFFACE]'))) AS exposed_rows
FROM etablissements_bruts WHERE trim(STATUT_DIFFUSION, ' ') = 'P' GROUP BY 1, 2"""
