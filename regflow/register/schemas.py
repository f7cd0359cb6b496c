"""Schemas of the register's relations.

The raw table keeps the publisher's upper-case names; every relation derived
from it uses the business names below. Column order is part of each schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

# Raw register columns in table order, with their types, plus the delivery file name.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("SIREN", S),
    ("NIC", S),
    ("SIRET", S),
    ("STATUT_DIFFUSION", S),
    ("DATE_CREATION_ETAB", L),
    ("TRANCHE_EFFECTIF", S),
    ("ACTIVITE_PRINCIPALE_ETAB", S),
    ("ETABLISSEMENT_SIEGE", S),
    ("CODE_POSTAL", S),
    ("COMMUNE", S),
    ("CODE_COMMUNE", S),
    ("DEPARTEMENT", S),
    ("CODE_DEPARTEMENT", S),
    ("REGION", S),
    ("CODE_REGION", S),
    ("ETAT_ADMIN_ETAB", S),
    ("DATE_FERMETURE_ETAB", S),
    ("DENOMINATION_UNITE_LEGALE", S),
    ("CATEGORIE_ENTREPRISE", S),
    ("ETAT_ADMIN_UL", S),
    ("CARACTERE_EMPLOYEUR", S),
    ("ACTIVITE_PRINCIPALE_UL", S),
    ("CATEGORIE_JURIDIQUE", S),
    ("DATE_CREATION_UL", S),
    ("ANNEE", L),
    ("MOIS", L),
    ("DATE_CREATION_ETAB_PARSED", S),
]
FILE_COLUMN = "FICHIER"

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_TABLE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(FILE_COLUMN, S, True)])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]

# The stored raw table is partitioned by delivery file and by a hash bucket of the
# company id, so that erasing a company reads and rewrites only its buckets.
SUBJECT_BUCKET = "siren_bucket"
SUBJECT_BUCKETS = 16
RAW_STORED_SCHEMA = T.StructType(RAW_TABLE_SCHEMA.fields + [T.StructField(SUBJECT_BUCKET, T.IntegerType(), True)])
RAW_PARTITIONS = [FILE_COLUMN, SUBJECT_BUCKET]

# Staging columns in relation order.
STAGING_COLUMNS = [
    "siren", "nic", "siret",
    "date_creation_etab", "date_fermeture_etab", "date_creation_ul",
    "etat_etablissement", "est_siege", "statut_diffusion",
    "code_naf_etab", "code_naf_ul", "tranche_effectif",
    "categorie_entreprise", "categorie_juridique", "est_employeur",
    "code_postal", "commune", "code_commune", "code_departement", "departement",
    "code_region", "region", "denomination", "etat_unite_legale",
    "annee_snapshot", "mois_snapshot",
]

# Staging columns dropped by the active-establishment view.
ACTIVE_DROPPED = ["statut_diffusion", "departement", "code_region", "region"]
ACTIVE_COLUMNS = [c for c in STAGING_COLUMNS if c not in ACTIVE_DROPPED]

FACT_EXTRA_COLUMNS = ["partition_annee_mois", "etablissement_sk", "est_actif", "dbt_loaded_at"]
FACT_COLUMNS = STAGING_COLUMNS + FACT_EXTRA_COLUMNS
FACT_PARTITION = "partition_annee_mois"

MART_COLUMNS = [
    "commune", "code_postal", "code_commune", "code_departement", "categorie_entreprise",
    "nb_etablissements", "nb_sieges", "nb_employeurs", "anciennete_moy_annees",
    "naf_dominant", "annee_snapshot", "mois_snapshot",
]

# Staging columns that tell of persons, directly or as owners of a company. Carried as column metadata.
PERSONAL_STAGING_COLUMNS = [
    "siret", "siren", "date_creation_etab", "date_creation_ul", "code_postal", "commune", "code_commune", "denomination",
]

MONITOR_SCHEMA = T.StructType([
    T.StructField("check_date", T.DateType(), False),
    T.StructField("table_name", S, False),
    T.StructField("total_rows", L, True),
    T.StructField("rows_actifs", L, True),
    T.StructField("rows_fermes", L, True),
    T.StructField("rows_statut_p", L, True),
    T.StructField("pct_nd_code_postal", T.DoubleType(), True),
    T.StructField("checked_at", T.TimestampNTZType(), True),
])

AUDIT_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", L, False),
    T.StructField("action", S, False),
    T.StructField("siren_concerne", S, True),
    T.StructField("nb_lignes_modifiees", L, True),
    T.StructField("motif", S, True),
    T.StructField("demandeur", S, True),
    T.StructField("effectue_par", S, True),
    T.StructField("effectue_le", T.TimestampNTZType(), True),
    T.StructField("statut", S, True),
    T.StructField("commentaire", S, True),
])
AUDIT_LOG_COLUMNS = [f.name for f in AUDIT_LOG_SCHEMA.fields]

REQUEST_SCHEMA = T.StructType([
    T.StructField("demande_id", L, False),
    T.StructField("siren", S, True),
    T.StructField("motif", S, True),
    T.StructField("demandeur", S, True),
    T.StructField("recue_le", T.TimestampNTZType(), False),
])

CHECK_RESULT_COLUMNS = [
    "relation", "check_name", "column_name", "severity", "failures", "failing_rows", "status",
]

D = T.DateType()
B = T.BooleanType()
I = T.IntegerType()
_STAGING_TYPES = {
    "date_creation_etab": D, "date_fermeture_etab": D, "date_creation_ul": D,
    "est_siege": B, "annee_snapshot": I, "mois_snapshot": I,
}
STAGING_SCHEMA = T.StructType([T.StructField(c, _STAGING_TYPES.get(c, S), True) for c in STAGING_COLUMNS])
FACT_SCHEMA = T.StructType(STAGING_SCHEMA.fields + [
    T.StructField("partition_annee_mois", S, True),
    T.StructField("etablissement_sk", S, True),
    T.StructField("est_actif", B, True),
    T.StructField("dbt_loaded_at", T.TimestampType(), True),
])
