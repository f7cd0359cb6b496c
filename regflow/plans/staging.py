"""Jobs over staging: the staged relation, the active view and staging profiles.

Each job takes the Spark session and the folder holding the register's tables
and returns a DataFrame. The SQL constants state the same results in DuckDB's
dialect over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regflow.register import models
from regflow.sources.tables import read_table

RAW_TABLE = "etablissements_bruts"
JOBS = ("stage_establishments", "active_establishments", "mask_opted_out")


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw register table."""
    return read_table(spark, data_dir, RAW_TABLE)


def staged(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return models.stage_establishments(raw(spark, data_dir), keep=keep)


def stage_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw register rows cleaned, typed and filtered into the 26 staging columns."""
    return staged(spark, data_dir)


def active_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, publicly listed staged rows with the columns the mart uses."""
    return models.active_establishments(staged(spark, data_dir))


def mask_opted_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with name and location blanked where the site opted out of publication."""
    from regflow.operators.privacy import mask_opted_out as mask

    return mask(staged(spark, data_dir))


# DuckDB: a clean text value (trim U+0020, '[ND]' and '' become NULL).
def _clean_sql(c: str) -> str:
    return f"CASE WHEN trim({c}, ' ') IN ('[ND]', '') THEN NULL ELSE trim({c}, ' ') END"


def _date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, "
        r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?')"
        f" THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


STAGING_FILTER_SQL = "length(SIRET) = 14 AND ANNEE IS NOT NULL AND ANNEE <> 1900 AND MOIS BETWEEN 1 AND 12"

STAGING_SELECT_SQL = f"""
  CAST(SIREN AS VARCHAR) AS siren,
  CAST(NIC AS VARCHAR) AS nic,
  CAST(SIRET AS VARCHAR) AS siret,
  {_date_sql('DATE_CREATION_ETAB_PARSED')} AS date_creation_etab,
  {_date_sql('DATE_FERMETURE_ETAB')} AS date_fermeture_etab,
  {_date_sql('DATE_CREATION_UL')} AS date_creation_ul,
  ETAT_ADMIN_ETAB AS etat_etablissement,
  ETABLISSEMENT_SIEGE = 'oui' AS est_siege,
  {_clean_sql('STATUT_DIFFUSION')} AS statut_diffusion,
  ACTIVITE_PRINCIPALE_ETAB AS code_naf_etab,
  ACTIVITE_PRINCIPALE_UL AS code_naf_ul,
  {_clean_sql('TRANCHE_EFFECTIF')} AS tranche_effectif,
  {_clean_sql('CATEGORIE_ENTREPRISE')} AS categorie_entreprise,
  CAST(CATEGORIE_JURIDIQUE AS VARCHAR) AS categorie_juridique,
  CARACTERE_EMPLOYEUR AS est_employeur,
  {_clean_sql('CODE_POSTAL')} AS code_postal,
  {_clean_sql('COMMUNE')} AS commune,
  CODE_COMMUNE AS code_commune,
  CODE_DEPARTEMENT AS code_departement,
  DEPARTEMENT AS departement,
  CODE_REGION AS code_region,
  REGION AS region,
  {_clean_sql('DENOMINATION_UNITE_LEGALE')} AS denomination,
  ETAT_ADMIN_UL AS etat_unite_legale,
  CAST(ANNEE AS INTEGER) AS annee_snapshot,
  CAST(MOIS AS INTEGER) AS mois_snapshot"""

STAGED_ROWS_SQL = f"SELECT {STAGING_SELECT_SQL}\nFROM etablissements_bruts\nWHERE {STAGING_FILTER_SQL}"

ACTIVE_ROWS_SQL = f"""
SELECT siren, nic, siret, date_creation_etab, date_fermeture_etab, date_creation_ul,
       etat_etablissement, est_siege, code_naf_etab, code_naf_ul, tranche_effectif,
       categorie_entreprise, categorie_juridique, est_employeur, code_postal, commune,
       code_commune, code_departement, denomination, etat_unite_legale,
       annee_snapshot, mois_snapshot
FROM ({STAGED_ROWS_SQL}) s
WHERE etat_etablissement = 'Actif' AND statut_diffusion = 'O'"""

MASKED_ROWS_SQL = f"""
SELECT siren, nic, siret, date_creation_etab, date_fermeture_etab, date_creation_ul,
       etat_etablissement, est_siege, statut_diffusion, code_naf_etab, code_naf_ul,
       tranche_effectif, categorie_entreprise, categorie_juridique, est_employeur,
       CASE WHEN statut_diffusion = 'P' THEN NULL ELSE code_postal END AS code_postal,
       CASE WHEN statut_diffusion = 'P' THEN NULL ELSE commune END AS commune,
       CASE WHEN statut_diffusion = 'P' THEN NULL ELSE code_commune END AS code_commune,
       code_departement, departement, code_region, region,
       CASE WHEN statut_diffusion = 'P' THEN NULL ELSE denomination END AS denomination,
       etat_unite_legale, annee_snapshot, mois_snapshot
FROM ({STAGED_ROWS_SQL}) s"""
