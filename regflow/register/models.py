"""The register's models as DataFrame transformations.

raw -> staging -> fact, staging -> active -> municipality mart, and the volume
snapshot over unfiltered raw. Staging, active and the fact are narrow
(one ``where`` and one ``select``): they never shuffle. The mart is one
aggregation with map-side partial aggregation, so a hot municipality collapses
to one partial row per task before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.functions.columns import (
    UNKNOWN_CATEGORY,
    bounded_id,
    clean_sentinels,
    date_lit,
    epoch_micros_to_date,
    fill_default,
    month_label,
    parse_date,
    rounded_percent,
    surrogate_key,
    timestamp_ntz,
    timestamp_utc,
)
from regflow.functions.predicates import all_equal, flag_equals, id_length_is, in_range, not_sentinel
from regflow.operators.metrics import avg_age_years, count_where, representative_value
from regflow.register.schemas import ACTIVE_COLUMNS, FACT_COLUMNS, PERSONAL_STAGING_COLUMNS, STAGING_COLUMNS

ACTIVE_STATE = "Actif"
CLOSED_STATE = "Fermé"  # composed Unicode
OPTED_OUT = "P"
PUBLIC = "O"
EMPLOYER = "Oui"
HEAD_OFFICE = "oui"
SENTINEL_YEAR = 1900


def staging_filter() -> Column:
    """Rows staging keeps: a 14-character SIRET, a year that is neither NULL nor 1900, month 1-12.

    The year and month bounds are plain comparisons on the stored columns, so they reach
    the Parquet reader as pushed filters.
    """
    return (
        F.col("ANNEE").isNotNull()
        & not_sentinel("ANNEE", SENTINEL_YEAR)
        & in_range("MOIS", 1, 12)
        & id_length_is("SIRET", 14)
    )


def staging_projection(strict_ids: bool = False) -> list[Column]:
    """The 26 staging columns computed from raw, in relation order.

    With ``strict_ids`` an id longer than its declared length (9, 5, 14) fails the job.
    """
    exprs = {
        "siren": bounded_id("SIREN", 9, strict_ids),
        "nic": bounded_id("NIC", 5, strict_ids),
        "siret": bounded_id("SIRET", 14, strict_ids),
        "date_creation_etab": parse_date("DATE_CREATION_ETAB_PARSED"),
        "date_fermeture_etab": parse_date("DATE_FERMETURE_ETAB"),
        "date_creation_ul": parse_date("DATE_CREATION_UL"),
        "etat_etablissement": F.col("ETAT_ADMIN_ETAB"),
        "est_siege": flag_equals("ETABLISSEMENT_SIEGE", HEAD_OFFICE),
        "statut_diffusion": clean_sentinels("STATUT_DIFFUSION"),
        "code_naf_etab": F.col("ACTIVITE_PRINCIPALE_ETAB"),
        "code_naf_ul": F.col("ACTIVITE_PRINCIPALE_UL"),
        "tranche_effectif": clean_sentinels("TRANCHE_EFFECTIF"),
        "categorie_entreprise": clean_sentinels("CATEGORIE_ENTREPRISE"),
        "categorie_juridique": F.col("CATEGORIE_JURIDIQUE").cast("string"),
        "est_employeur": F.col("CARACTERE_EMPLOYEUR"),
        "code_postal": clean_sentinels("CODE_POSTAL"),
        "commune": clean_sentinels("COMMUNE"),
        "code_commune": F.col("CODE_COMMUNE"),
        "code_departement": F.col("CODE_DEPARTEMENT"),
        "departement": F.col("DEPARTEMENT"),
        "code_region": F.col("CODE_REGION"),
        "region": F.col("REGION"),
        "denomination": clean_sentinels("DENOMINATION_UNITE_LEGALE"),
        "etat_unite_legale": F.col("ETAT_ADMIN_UL"),
        "annee_snapshot": F.col("ANNEE").cast("int"),
        "mois_snapshot": F.col("MOIS").cast("int"),
    }
    # Computed columns lose their metadata, so the privacy tags are set here, on output.
    return [
        exprs[c].alias(c, metadata={"pii": c in PERSONAL_STAGING_COLUMNS})
        for c in STAGING_COLUMNS
    ]


def personal_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` tagged as personal data (tags survive selects, renames and Parquet)."""
    return [f.name for f in df.schema.fields if f.metadata.get("pii") is True]


def stage_establishments(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean, type and filter raw rows into the 26-column staging relation.

    No deduplication. ``keep`` carries extra raw columns through unchanged, after
    the staging columns, named ``raw_<NAME>`` (Spark resolves names case-insensitively,
    so a raw name must not sit next to its lower-case staged namesake).
    """
    extra = [F.col(c).alias(f"raw_{c}") for c in (keep or [])]
    return raw.where(staging_filter()).select(*staging_projection(), *extra)


def active_establishments(staged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Open, public staged rows: state exactly 'Actif' and diffusion exactly 'O'."""
    cond = all_equal({"etat_etablissement": ACTIVE_STATE, "statut_diffusion": PUBLIC})
    return staged.where(cond).select(*ACTIVE_COLUMNS, *(keep or []))


def add_fact_columns(staged: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """Month label, surrogate key, open flag and load time on top of staged rows."""
    loaded = loaded_at if isinstance(loaded_at, Column) else timestamp_utc(loaded_at)
    label = month_label("annee_snapshot", "mois_snapshot")
    return staged.select(
        *[F.col(c) for c in staged.columns],
        label.alias("partition_annee_mois"),
        surrogate_key("siren", "nic", label).alias("etablissement_sk"),
        flag_equals("etat_etablissement", ACTIVE_STATE).alias("est_actif"),
        loaded.alias("dbt_loaded_at"),
    )


def establishment_facts(staged: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """Every staged row plus the fact columns, in fact column order."""
    return add_fact_columns(staged, loaded_at).select(*FACT_COLUMNS)


MART_KEYS = [
    "commune", "code_postal", "code_commune", "code_departement",
    "categorie_entreprise", "annee_snapshot", "mois_snapshot",
]


def establishments_by_commune(
    active: DataFrame, as_of: dt.date, creation_date: Column | None = None
) -> DataFrame:
    """Municipality mart over active rows that have a municipality.

    Groups on the raw category (NULL stays its own group) and only then labels a
    NULL category, so a literal label in the data is never merged with NULL.
    ``creation_date`` overrides the date the mean age is computed from.
    """
    created = creation_date if creation_date is not None else F.col("date_creation_etab")
    grouped = (
        active.where(F.col("commune").isNotNull())
        .groupBy(*MART_KEYS)
        .agg(
            F.count(F.lit(1)).alias("nb_etablissements"),
            count_where(F.col("est_siege")).alias("nb_sieges"),
            count_where(F.col("est_employeur") == EMPLOYER).alias("nb_employeurs"),
            avg_age_years(created, as_of).alias("anciennete_moy_annees"),
            representative_value("code_naf_etab").alias("naf_dominant"),
        )
    )
    return grouped.select(
        "commune", "code_postal", "code_commune", "code_departement",
        fill_default("categorie_entreprise", UNKNOWN_CATEGORY).alias("categorie_entreprise"),
        "nb_etablissements", "nb_sieges", "nb_employeurs", "anciennete_moy_annees",
        "naf_dominant", "annee_snapshot", "mois_snapshot",
    )


def creation_date_with_epoch_fallback() -> Column:
    """Parsed creation date, else the UTC date of the raw epoch timestamp."""
    return F.coalesce(F.col("date_creation_etab"), epoch_micros_to_date("raw_DATE_CREATION_ETAB"))


def volume_measures(raw: DataFrame) -> list[Column]:
    """The monitor's measures over unfiltered raw, untrimmed and case-sensitive.

    On an empty input the count is 0 and every other measure is NULL.
    """
    missing_postcode = F.col("CODE_POSTAL").isNull() | (F.col("CODE_POSTAL") == "[ND]")
    return [
        F.count(F.lit(1)).alias("total_rows"),
        count_where(F.col("ETAT_ADMIN_ETAB") == ACTIVE_STATE).alias("rows_actifs"),
        count_where(F.col("ETAT_ADMIN_ETAB") == CLOSED_STATE).alias("rows_fermes"),
        count_where(F.col("STATUT_DIFFUSION") == OPTED_OUT).alias("rows_statut_p"),
        count_where(missing_postcode).alias("_nd_code_postal"),
    ]


def volume_snapshot(
    raw: DataFrame, as_of: dt.date, now: dt.datetime, table_name: str = "etablissements_bruts"
) -> DataFrame:
    """One monitor row over the whole raw table, computed in a single aggregation."""
    return raw.agg(*volume_measures(raw)).select(
        date_lit(as_of).alias("check_date"),
        F.lit(table_name).alias("table_name"),
        "total_rows", "rows_actifs", "rows_fermes", "rows_statut_p",
        rounded_percent("_nd_code_postal", "total_rows").alias("pct_nd_code_postal"),
        timestamp_ntz(now).alias("checked_at"),
    )
