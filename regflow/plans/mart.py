"""Jobs for the municipality mart and the analyses built on active establishments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.plans.staging import ACTIVE_ROWS_SQL, STAGING_FILTER_SQL, STAGING_SELECT_SQL, staged
from regflow.register import models
from regflow.register.schemas import MART_COLUMNS
from regflow.sources.tables import write_table
from regflow.workspace import new_workspace

MART_AS_OF = dt.date(2026, 9, 15)
JOBS = (
    "establishments_by_commune", "establishments_by_commune_epoch_age", "commune_monthly_change",
    "active_by_industry", "approx_distinct_sites_by_commune", "mart_reconciliation",
)


def build_commune_mart(spark: SparkSession, data_dir: str, as_of: dt.date = MART_AS_OF) -> DataFrame:
    """The mart as a lazy DataFrame (not written)."""
    return models.establishments_by_commune(
        models.active_establishments(staged(spark, data_dir)), as_of
    )


def establishments_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open public establishments per municipality, postcode, category and month.

    The mart is rebuilt and replaces its table on every run; the result is read
    back from the table, ordered by establishment count.
    """
    path = f"{new_workspace(spark, 'commune_mart')}/mart_etablissements_par_commune"
    write_table(build_commune_mart(spark, data_dir), path)
    return spark.read.parquet(path).select(*MART_COLUMNS).orderBy(F.col("nb_etablissements").desc())


def establishments_by_commune_epoch_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with mean age falling back to the raw epoch creation timestamp."""
    active = models.active_establishments(
        staged(spark, data_dir, keep=["DATE_CREATION_ETAB"]), keep=["raw_DATE_CREATION_ETAB"]
    )
    return models.establishments_by_commune(
        active, MART_AS_OF, creation_date=models.creation_date_with_epoch_fallback()
    ).orderBy(F.col("nb_etablissements").desc())


def commune_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of open public establishments per municipality code.

    Sums the mart per code and month, then looks up the previous calendar month of
    the same code with an equi-join on the shifted month (no window over a code's
    whole history, so a hot code does not land in one task).
    """
    per_month = (
        build_commune_mart(spark, data_dir)
        .groupBy("code_commune", "annee_snapshot", "mois_snapshot")
        .agg(F.sum("nb_etablissements").alias("establishments"))
    )
    prev = per_month.select(
        F.col("code_commune").alias("p_code"),
        F.when(F.col("mois_snapshot") == 12, F.col("annee_snapshot") + 1)
        .otherwise(F.col("annee_snapshot")).alias("p_year"),
        F.when(F.col("mois_snapshot") == 12, F.lit(1))
        .otherwise(F.col("mois_snapshot") + 1).alias("p_month"),
        F.col("establishments").alias("previous"),
    )
    joined = per_month.join(
        prev,
        (per_month.code_commune.eqNullSafe(prev.p_code))
        & (per_month.annee_snapshot == prev.p_year)
        & (per_month.mois_snapshot == prev.p_month),
        "left",
    )
    return joined.select(
        "code_commune", "annee_snapshot", "mois_snapshot", "establishments",
        F.col("previous").cast("long").alias("previous"),
        (F.col("establishments") - F.col("previous")).cast("long").alias("change"),
    )


def active_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open public establishments per industry code and month."""
    active = models.active_establishments(staged(spark, data_dir))
    return active.groupBy("code_naf_etab", "annee_snapshot", "mois_snapshot").agg(
        F.count(F.lit(1)).alias("establishments"),
        F.count(F.when(F.col("est_employeur") == "Oui", 1)).alias("employers"),
        F.count_distinct("commune").alias("communes"),
    )


def approx_distinct_sites_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct open public sites per municipality code and month, within 5% relative error.

    Spark's HyperLogLog++ has no sparse mode: in small groups two sites can share a
    register, so a group of 8 sites may be estimated as 7, which no sketch precision
    rules out. The count is therefore exact, in two aggregation stages (per group and
    site, then per group): it meets any error bound, a hot municipality is split over
    tasks by site in the first stage, and the shuffle carries distinct (group, site)
    pairs rather than one sketch per group per task.
    """
    keys = ["code_commune", "annee_snapshot", "mois_snapshot"]
    active = models.active_establishments(staged(spark, data_dir))
    sites = active.groupBy(*keys, "siret").agg(F.count(F.lit(1)).alias("_n"))
    return sites.groupBy(*keys).agg(F.count("siret").cast("double").alias("approx_sites"))


COMMUNE_MART_SQL = f"""
WITH a AS ({ACTIVE_ROWS_SQL}),
g AS (
  SELECT commune, code_postal, code_commune, code_departement, categorie_entreprise,
         annee_snapshot, mois_snapshot,
         count(*) AS nb_etablissements,
         count(*) FILTER (WHERE est_siege) AS nb_sieges,
         count(*) FILTER (WHERE est_employeur = 'Oui') AS nb_employeurs,
         avg(2026 - year(date_creation_etab)) AS anciennete_moy_annees
  FROM a WHERE commune IS NOT NULL
  GROUP BY ALL
),
naf_counts AS (
  SELECT commune, code_postal, code_commune, code_departement, categorie_entreprise,
         annee_snapshot, mois_snapshot, code_naf_etab, count(*) AS n
  FROM a WHERE commune IS NOT NULL AND code_naf_etab IS NOT NULL
  GROUP BY ALL
),
naf AS (
  SELECT *, row_number() OVER (PARTITION BY commune, code_postal, code_commune, code_departement,
                                            categorie_entreprise, annee_snapshot, mois_snapshot
                               ORDER BY n DESC, code_naf_etab) AS rk
  FROM naf_counts
)
SELECT g.commune, g.code_postal, g.code_commune, g.code_departement,
       coalesce(g.categorie_entreprise, 'Non renseignée') AS categorie_entreprise,
       g.nb_etablissements, g.nb_sieges, g.nb_employeurs, g.anciennete_moy_annees,
       naf.code_naf_etab AS naf_dominant, g.annee_snapshot, g.mois_snapshot
FROM g LEFT JOIN naf
  ON naf.rk = 1
 AND g.commune IS NOT DISTINCT FROM naf.commune
 AND g.code_postal IS NOT DISTINCT FROM naf.code_postal
 AND g.code_commune IS NOT DISTINCT FROM naf.code_commune
 AND g.code_departement IS NOT DISTINCT FROM naf.code_departement
 AND g.categorie_entreprise IS NOT DISTINCT FROM naf.categorie_entreprise
 AND g.annee_snapshot = naf.annee_snapshot AND g.mois_snapshot = naf.mois_snapshot
ORDER BY g.nb_etablissements DESC"""

_EPOCH_ACTIVE_SQL = f"""
SELECT * EXCLUDE (raw_epoch) REPLACE (
  coalesce(date_creation_etab, CAST(make_timestamp(raw_epoch) AS DATE)) AS date_creation_etab)
FROM (SELECT {STAGING_SELECT_SQL}, DATE_CREATION_ETAB AS raw_epoch
      FROM etablissements_bruts WHERE {STAGING_FILTER_SQL}) s
WHERE etat_etablissement = 'Actif' AND statut_diffusion = 'O'"""

COMMUNE_MART_EPOCH_AGE_SQL = COMMUNE_MART_SQL.replace(
    f"WITH a AS ({ACTIVE_ROWS_SQL})", f"WITH a AS ({_EPOCH_ACTIVE_SQL})"
)

ACTIVE_BY_INDUSTRY_SQL = f"""
SELECT code_naf_etab, annee_snapshot, mois_snapshot,
       count(*) AS establishments,
       count(*) FILTER (WHERE est_employeur = 'Oui') AS employers,
       count(DISTINCT commune) AS communes
FROM ({ACTIVE_ROWS_SQL}) a
GROUP BY ALL"""

COMMUNE_MONTHLY_CHANGE_SQL = f"""
WITH m AS (
  SELECT code_commune, annee_snapshot, mois_snapshot, sum(nb_etablissements)::BIGINT AS establishments
  FROM ({COMMUNE_MART_SQL}) x GROUP BY ALL
)
SELECT m.code_commune, m.annee_snapshot, m.mois_snapshot, m.establishments,
       p.establishments AS previous, m.establishments - p.establishments AS change
FROM m LEFT JOIN m p
  ON p.code_commune IS NOT DISTINCT FROM m.code_commune
 AND (CASE WHEN m.mois_snapshot = 1 THEN m.annee_snapshot - 1 ELSE m.annee_snapshot END) = p.annee_snapshot
 AND (CASE WHEN m.mois_snapshot = 1 THEN 12 ELSE m.mois_snapshot - 1 END) = p.mois_snapshot"""


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot month, the written mart's counts against the active rows with a municipality.

    The mart is rebuilt and read back from its table, so the comparison covers the
    write as well as the aggregation; ``difference`` is 0 when no row was lost or doubled.
    """
    path = f"{new_workspace(spark, 'commune_mart_check')}/mart_etablissements_par_commune"
    write_table(build_commune_mart(spark, data_dir), path)
    month = ["annee_snapshot", "mois_snapshot"]
    mart_rows = spark.read.parquet(path).groupBy(*month).agg(F.sum("nb_etablissements").alias("mart_rows"))
    active = (
        models.active_establishments(staged(spark, data_dir)).where(F.col("commune").isNotNull())
        .groupBy(*month).agg(F.count(F.lit(1)).alias("active_rows"))
    )
    both = active.join(mart_rows, month, "full")
    a = F.coalesce(F.col("active_rows"), F.lit(0)).cast("long")
    m = F.coalesce(F.col("mart_rows"), F.lit(0)).cast("long")
    return both.select(*month, a.alias("active_rows"), m.alias("mart_rows"), (m - a).alias("difference"))


MART_RECONCILIATION_SQL = f"""
SELECT annee_snapshot, mois_snapshot, count(*) AS active_rows, count(*) AS mart_rows, 0::BIGINT AS difference
FROM ({ACTIVE_ROWS_SQL}) a WHERE commune IS NOT NULL GROUP BY 1, 2"""
