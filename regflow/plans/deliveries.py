"""Jobs for deliveries in another file layout: load by name, quarantine, schema diff,
and the fact load whose column set changes with the new layout."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regflow.functions.columns import clean_sentinels
from regflow.operators.incremental import incremental_load, read_partitioned
from regflow.plans.facts import LOADED_AT, facts_of, write_full_refresh
from regflow.plans.staging import raw
from regflow.register import models, raw_table
from regflow.register.schemas import FACT_COLUMNS, FACT_PARTITION, FACT_SCHEMA, RAW_SCHEMA
from regflow.sources.ingest import load_by_name, schema_diff
from regflow.sources.tables import append_partitions, read_table, table_path
from regflow.workspace import new_workspace

log = logging.getLogger(__name__)

DELIVERY_TABLE = "depot_etablissements_v2"
DELIVERY_FILE = "depot_etablissements_v2.parquet"
JOBS = (
    "load_delivery_by_name", "quarantine_bad_rows", "delivery_schema_diff", "fact_schema_change_load", "fact_type_change_load",
    "quarantine_summary",
)


def delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DELIVERY_TABLE)


def load_delivery(spark: SparkSession, df: DataFrame, file_name: str, raw_path: str, quarantine_path: str):
    """Append a delivery's accepted rows to the raw table and its rejects to the quarantine."""
    loaded = load_by_name(df, RAW_SCHEMA, file_name)
    if loaded.unmatched_file_columns:
        log.warning("%s: columns matching no raw column: %s", file_name, loaded.unmatched_file_columns)
    if loaded.missing_table_columns:
        log.info("%s: raw columns absent from the file (loaded as NULL): %s", file_name,
                 loaded.missing_table_columns)
    append_partitions(loaded.rejected, quarantine_path)
    raw_table.replace_raw_files(loaded.accepted, raw_path)
    return loaded


def load_delivery_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newer-layout delivery into the raw layout, matching columns by name."""
    ws = new_workspace(spark, "delivery_load")
    raw_path, quarantine_path = f"{ws}/etablissements_bruts", f"{ws}/quarantine"
    load_delivery(spark, delivery(spark, data_dir), DELIVERY_FILE, raw_path, quarantine_path)
    return raw_table.read_raw(spark, raw_path)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the delivery that cannot be converted, one per failing column."""
    return load_by_name(delivery(spark, data_dir), RAW_SCHEMA, DELIVERY_FILE).rejected


def delivery_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery's columns against the raw layout's 27, by name ignoring case."""
    file_schema = spark.read.parquet(table_path(data_dir, DELIVERY_TABLE)).schema
    raw_schema = raw(spark, data_dir).drop("FICHIER").schema
    return schema_diff(spark, file_schema, raw_schema)


# The fact's column set after the layout change: no region code, plus the address repeat index.
NEW_FACT_COLUMNS = [c for c in FACT_COLUMNS if c != "code_region"] + ["indice_repetition"]
NEW_FACT_SCHEMA = T.StructType(
    [f for f in FACT_SCHEMA.fields if f.name != "code_region"]
    + [T.StructField("indice_repetition", T.StringType(), True)]
)


def new_layout_facts(converted: DataFrame) -> DataFrame:
    """Fact rows under the new column set from converted delivery rows."""
    staged = models.stage_establishments(converted, keep=["INDICE_REPETITION"])
    facts = models.add_fact_columns(staged, LOADED_AT)
    return facts.withColumn("indice_repetition", clean_sentinels("raw_INDICE_REPETITION")).select(*NEW_FACT_COLUMNS)


def fact_schema_change_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new layout's month to the fact while its column set changes.

    Existing rows are carried over to the new column set (the dropped column
    disappears, the added one is NULL), then the newer month is appended.
    """
    path = f"{new_workspace(spark, 'fact_schema_change')}/fct_etablissements"
    write_full_refresh(spark, raw(spark, data_dir), path)
    table = T.StructType(RAW_SCHEMA.fields + [T.StructField("INDICE_REPETITION", T.StringType(), True)])
    converted = load_by_name(delivery(spark, data_dir), table, DELIVERY_FILE).accepted
    incremental_load(spark, new_layout_facts(converted), path, FACT_PARTITION)
    return read_partitioned(spark, path, NEW_FACT_SCHEMA)


def fact_type_change_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new layout's month to the fact after its year and month columns became text."""
    path = f"{new_workspace(spark, 'fact_type_change')}/fct_etablissements"
    write_full_refresh(spark, raw(spark, data_dir), path)
    converted = load_by_name(delivery(spark, data_dir), RAW_SCHEMA, DELIVERY_FILE).accepted
    as_text = facts_of(converted).withColumns({c: F.col(c).cast("string") for c in ("annee_snapshot", "mois_snapshot")})
    incremental_load(spark, as_text, path, FACT_PARTITION)
    return read_partitioned(spark, path, as_text.schema)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

def _int_ok(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+'))"


def _converted_delivery_sql(extra: str = "") -> str:
    return f"""
SELECT siren AS SIREN, nic AS NIC, siret AS SIRET, statut_diffusion AS STATUT_DIFFUSION,
  epoch_us(date_creation_etab) AS DATE_CREATION_ETAB, tranche_effectif AS TRANCHE_EFFECTIF,
  activite_principale_etab AS ACTIVITE_PRINCIPALE_ETAB, etablissement_siege AS ETABLISSEMENT_SIEGE,
  code_postal AS CODE_POSTAL, commune AS COMMUNE, code_commune AS CODE_COMMUNE, departement AS DEPARTEMENT,
  code_departement AS CODE_DEPARTEMENT, region AS REGION, CAST(NULL AS VARCHAR) AS CODE_REGION,
  etat_admin_etab AS ETAT_ADMIN_ETAB, strftime(date_fermeture_etab, '%Y-%m-%d') AS DATE_FERMETURE_ETAB,
  denomination_unite_legale AS DENOMINATION_UNITE_LEGALE, categorie_entreprise AS CATEGORIE_ENTREPRISE,
  etat_admin_ul AS ETAT_ADMIN_UL, caractere_employeur AS CARACTERE_EMPLOYEUR,
  activite_principale_ul AS ACTIVITE_PRINCIPALE_UL, categorie_juridique AS CATEGORIE_JURIDIQUE,
  strftime(date_creation_ul, '%Y-%m-%d') AS DATE_CREATION_UL,
  TRY_CAST(trim(annee, ' ') AS BIGINT) AS ANNEE, TRY_CAST(trim(mois, ' ') AS BIGINT) AS MOIS,
  strftime(date_creation_etab_parsed, '%Y-%m-%d') AS DATE_CREATION_ETAB_PARSED,
  'depot_etablissements_v2.parquet' AS FICHIER{extra}
FROM depot_etablissements_v2
WHERE {_int_ok('annee')} AND {_int_ok('mois')}"""


LOAD_DELIVERY_BY_NAME_SQL = _converted_delivery_sql()

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT 'depot_etablissements_v2.parquet' AS fichier, siret, 'annee' AS column_name, annee AS raw_value
FROM depot_etablissements_v2 WHERE NOT {_int_ok('annee')}
UNION ALL
SELECT 'depot_etablissements_v2.parquet', siret, 'mois', mois FROM depot_etablissements_v2 WHERE NOT {_int_ok('mois')}"""


def _fact_schema_change_sql() -> str:
    from regflow.plans.facts import FACT_ROWS_SQL, FACT_SELECT_SQL
    from regflow.plans.staging import STAGING_FILTER_SQL, STAGING_SELECT_SQL, _clean_sql

    cols = ", ".join(NEW_FACT_COLUMNS)
    old_cols = ", ".join(c if c != "indice_repetition" else "CAST(NULL AS VARCHAR) AS indice_repetition"
                         for c in NEW_FACT_COLUMNS)
    return f"""
WITH conv AS ({_converted_delivery_sql(', indice_repetition AS INDICE_REPETITION')}),
t AS ({FACT_ROWS_SQL}),
s AS (SELECT {STAGING_SELECT_SQL}, {_clean_sql('INDICE_REPETITION')} AS indice_repetition
      FROM conv WHERE {STAGING_FILTER_SQL}),
n AS (SELECT {FACT_SELECT_SQL} FROM s)
SELECT {old_cols} FROM t
UNION ALL
SELECT {cols} FROM n WHERE partition_annee_mois > (SELECT max(partition_annee_mois) FROM t)"""


def _fact_type_change_sql() -> str:
    from regflow.plans.facts import FACT_ROWS_SQL, FACT_SELECT_SQL
    from regflow.plans.staging import STAGING_FILTER_SQL, STAGING_SELECT_SQL

    return f"""
WITH conv AS ({_converted_delivery_sql()}),
t AS ({FACT_ROWS_SQL}),
n AS (SELECT {FACT_SELECT_SQL} FROM (SELECT {STAGING_SELECT_SQL} FROM conv WHERE {STAGING_FILTER_SQL}) s)
SELECT * REPLACE (CAST(annee_snapshot AS VARCHAR) AS annee_snapshot, CAST(mois_snapshot AS VARCHAR) AS mois_snapshot)
FROM (SELECT * FROM t UNION ALL SELECT * FROM n WHERE partition_annee_mois > (SELECT max(partition_annee_mois) FROM t)) a"""


FACT_TYPE_CHANGE_LOAD_SQL = _fact_type_change_sql()
FACT_SCHEMA_CHANGE_LOAD_SQL = _fact_schema_change_sql()


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file and column: rejected rows and distinct rejected values of the by-name load."""
    rejected = load_by_name(delivery(spark, data_dir), RAW_SCHEMA, DELIVERY_FILE).rejected
    return rejected.groupBy("fichier", "column_name").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.count_distinct("raw_value").alias("distinct_values"),
    )


QUARANTINE_SUMMARY_SQL = f"""
SELECT fichier, column_name, count(*) AS rejected_rows, count(DISTINCT raw_value) AS distinct_values
FROM ({QUARANTINE_BAD_ROWS_SQL}) q GROUP BY 1, 2"""
