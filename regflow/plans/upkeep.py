"""Results that are kept current from stored summaries, so that a delivery costs no more than its own months.

The municipality mart is kept from partial aggregates per delivery, and distinct sites from mergeable sketches per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regflow.functions.columns import UNKNOWN_CATEGORY, date_lit, fill_default, year_diff
from regflow.operators.incremental import read_partitioned
from regflow.operators.metrics import count_where
from regflow.plans.facts import delivered_by_month, file_month
from regflow.plans.mart import MART_AS_OF
from regflow.plans.staging import ACTIVE_ROWS_SQL, STAGING_FILTER_SQL, STAGING_SELECT_SQL, raw, staged
from regflow.register import models
from regflow.register.schemas import MART_COLUMNS
from regflow.sources.tables import finish_rewrites, overwrite_partitions, rewrite_partitions, table_exists, write_table
from regflow.workspace import new_workspace

JOBS = ("commune_mart_upkeep", "distinct_sites_past_year")
MONTH = ["annee_snapshot", "mois_snapshot"]
PARTS_SCHEMA = T.StructType([T.StructField(c, T.IntegerType() if c in MONTH else T.StringType()) for c in [*models.MART_KEYS, "code_naf_etab"]] + [
    T.StructField(c, T.LongType()) for c in ("rows", "head_offices", "employers", "dated", "years")] + [T.StructField("file_month", T.StringType())])

#: Sketches of 2**14 registers estimate within 0.8% (one standard deviation).
SKETCH_BITS = 14
SITES_SCHEMA = T.StructType([
    T.StructField("code_commune", T.StringType()), T.StructField("sites", T.BinaryType()),
    T.StructField("annee_snapshot", T.IntegerType()), T.StructField("mois_snapshot", T.IntegerType())])


def mart_parts(active: DataFrame) -> DataFrame:
    """Sums from which mart rows can be put together: one row per mart group and industry code."""
    age = year_diff(F.col("date_creation_etab"), date_lit(MART_AS_OF))
    return active.where("commune is not null").groupBy(*models.MART_KEYS, "code_naf_etab").agg(
        F.count(F.lit(1)).alias("rows"), count_where(F.col("est_siege")).alias("head_offices"),
        count_where(F.col("est_employeur") == models.EMPLOYER).alias("employers"), F.count(age).alias("dated"), F.sum(age.cast("long")).alias("years"))


def mart_from_parts(parts: DataFrame, month: str) -> DataFrame:
    """The mart rows of ``parts``, and whether the deliveries of ``month`` brought rows for them (``touched``)."""
    by_code = parts.groupBy(*models.MART_KEYS, "code_naf_etab").agg(
        *[F.sum(c).alias(c) for c in ("rows", "head_offices", "employers", "dated", "years")], F.max(F.col("file_month") == month).alias("touched"))
    coded = F.when(F.col("code_naf_etab").isNotNull(), F.struct(-F.col("rows"), "code_naf_etab"))
    return by_code.groupBy(*models.MART_KEYS).agg(
        F.sum("rows").alias("nb_etablissements"), F.sum("head_offices").alias("nb_sieges"), F.sum("employers").alias("nb_employeurs"),
        F.try_divide(F.sum("years").cast("double"), F.sum("dated")).alias("anciennete_moy_annees"),
        F.min(coded)["code_naf_etab"].alias("naf_dominant"), F.max("touched").alias("touched"),
    ).withColumn("categorie_entreprise", fill_default("categorie_entreprise", UNKNOWN_CATEGORY))


def read_by_file_month(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table partitioned by file month. Files whose name holds no month have the empty text, which folders store as NULL."""
    return read_partitioned(spark, path, schema).withColumn("file_month", F.coalesce("file_month", F.lit("")))


def apply_delivery(spark: SparkSession, raw_rows: DataFrame, month: str, folder: str) -> bool:
    """Bring the mart in ``folder`` up to date with the raw rows of one file month; False if that was done before.

    Three tables are kept: ``parts`` by file month, ``mart`` by snapshot month, and ``changes``, the mart rows handed on
    for each file month. Each step replaces whole partitions by what the step before stored, and ``changes`` is written last. So a
    run that broke off is simply repeated, and counts nothing twice.
    """
    parts, mart, changes = f"{folder}/parts", f"{folder}/mart", f"{folder}/changes"
    of_month = F.col("file_month") == month
    if table_exists(spark, changes) and not read_by_file_month(spark, changes, CHANGES_SCHEMA).where(of_month).isEmpty():
        return False
    active = models.active_establishments(models.stage_establishments(raw_rows))
    overwrite_partitions(mart_parts(active).withColumn("file_month", F.lit(month)), parts, ["file_month"])
    if not table_exists(spark, parts):
        return True
    stored = read_by_file_month(spark, parts, PARTS_SCHEMA)
    touched = [(r[0], r[1]) for r in stored.where(of_month).select(*MONTH).distinct().collect()]  # calendar months
    if not touched:
        return True
    in_months = F.lit(False)
    for year, number in touched:  # plain comparisons, which the reader uses to skip other months
        in_months = in_months | ((F.col("annee_snapshot") == year) & (F.col("mois_snapshot") == number))
    rows = mart_from_parts(stored.where(in_months), month)
    overwrite_partitions(rows.select(*MART_COLUMNS), mart, MONTH)
    overwrite_partitions(rows.where("touched").select(F.lit(month).alias("file_month"), *MART_COLUMNS), changes, ["file_month"])
    return True


_MART_TYPES = {"nb_etablissements": T.LongType(), "nb_sieges": T.LongType(), "nb_employeurs": T.LongType(), "anciennete_moy_annees": T.DoubleType(),
               "annee_snapshot": T.IntegerType(), "mois_snapshot": T.IntegerType()}
CHANGES_SCHEMA = T.StructType([T.StructField(c, _MART_TYPES.get(c, T.StringType())) for c in ["file_month", *MART_COLUMNS]])


def commune_mart_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the municipality mart current file month by file month; returns the rows handed on to its readers."""
    folder = new_workspace(spark, "mart_upkeep")
    for month, _, arrived in delivered_by_month(raw(spark, data_dir)):
        apply_delivery(spark, arrived, month, folder)
    return read_by_file_month(spark, f"{folder}/changes", CHANGES_SCHEMA)


def add_sites(spark: SparkSession, active: DataFrame, path: str) -> None:
    """Merge the sites of new active rows into the stored sketches of their months. Other months stay as they are.

    A site that a sketch has seen before does not change it, so rows may come again.
    """
    keys = ["code_commune", *MONTH]
    new = active.groupBy(*keys).agg(F.hll_sketch_agg("siret", F.lit(SKETCH_BITS)).alias("sites"))
    if not table_exists(spark, path):
        write_table(new, path, MONTH)
        return
    finish_rewrites(spark, path, MONTH)
    months = active.select(*MONTH).distinct()  # calendar months, a short list
    old = read_partitioned(spark, path, SITES_SCHEMA).join(F.broadcast(months), MONTH, "left_semi")
    rewrite_partitions(old.unionByName(new).groupBy(*keys).agg(F.hll_union_agg("sites").alias("sites")), path, MONTH)


def distinct_sites(summaries: DataFrame, months: int) -> DataFrame:
    """Distinct sites per municipality over the ``months`` calendar months that end with each stored one.

    A municipality has one row a month, so its window stays short whatever its size.
    """
    number = F.col("annee_snapshot") * 12 + F.col("mois_snapshot")
    span = Window.partitionBy("code_commune").orderBy(number).rangeBetween(1 - months, 0)
    return summaries.select("code_commune", *MONTH, F.hll_sketch_estimate(F.hll_union_agg("sites").over(span)).cast("double").alias("approx_sites"))


def distinct_sites_past_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct open public sites per municipality over the past twelve months, from stored monthly sketches.

    The history is summarised at once, and the latest file month is then merged as a nightly run would.
    """
    path = f"{new_workspace(spark, 'monthly_sites')}/sites"
    active = models.active_establishments(staged(spark, data_dir, keep=["FICHIER"]), keep=["raw_FICHIER"]).withColumn("_month", file_month("raw_FICHIER"))
    latest = active.agg(F.max("_month")).first()[0]
    add_sites(spark, active.where(F.col("_month") < F.lit(latest)), path)
    add_sites(spark, active.where(F.col("_month") == F.lit(latest)), path)
    return distinct_sites(read_partitioned(spark, path, SITES_SCHEMA), 12)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_DELIVERED_SQL = f"""
SELECT t.file_month, a.* EXCLUDE (file_month) FROM (
  SELECT DISTINCT file_month, {", ".join(models.MART_KEYS)} FROM delivered) t
JOIN delivered a ON a.file_month <= t.file_month AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM t.{c}" for c in models.MART_KEYS)}"""

COMMUNE_MART_UPKEEP_SQL = f"""
WITH delivered AS (
  SELECT * FROM (SELECT {STAGING_SELECT_SQL}, regexp_extract(FICHIER, 'etab_(.{{6}})', 1) AS file_month
                 FROM etablissements_bruts WHERE {STAGING_FILTER_SQL}) s
  WHERE etat_etablissement = 'Actif' AND statut_diffusion = 'O' AND commune IS NOT NULL),
seen AS ({_DELIVERED_SQL}),
codes AS (SELECT file_month, {", ".join(models.MART_KEYS)}, code_naf_etab, count(*) AS n FROM seen GROUP BY ALL),
g AS (
  SELECT file_month, {", ".join(models.MART_KEYS)}, count(*) AS nb_etablissements, count(*) FILTER (WHERE est_siege) AS nb_sieges,
         count(*) FILTER (WHERE est_employeur = 'Oui') AS nb_employeurs, avg(2026 - year(date_creation_etab)) AS anciennete_moy_annees
  FROM seen GROUP BY ALL),
top AS (
  SELECT file_month, {", ".join(models.MART_KEYS)}, arg_min(code_naf_etab, (-n, code_naf_etab)) FILTER (WHERE code_naf_etab IS NOT NULL) AS naf_dominant
  FROM codes GROUP BY ALL)
SELECT g.file_month, g.commune, g.code_postal, g.code_commune, g.code_departement, coalesce(g.categorie_entreprise, 'Non renseignée') AS categorie_entreprise,
       nb_etablissements, nb_sieges, nb_employeurs, anciennete_moy_annees, naf_dominant, g.annee_snapshot, g.mois_snapshot
FROM g JOIN top ON g.file_month = top.file_month AND {" AND ".join(f"g.{c} IS NOT DISTINCT FROM top.{c}" for c in models.MART_KEYS)}"""

#: Exact counts, which the estimates must come near.
DISTINCT_SITES_PAST_YEAR_SQL = f"""
WITH a AS (SELECT DISTINCT code_commune, annee_snapshot, mois_snapshot, siret FROM ({ACTIVE_ROWS_SQL}) x),
m AS (SELECT DISTINCT code_commune, annee_snapshot, mois_snapshot FROM a)
SELECT m.code_commune, m.annee_snapshot, m.mois_snapshot, count(DISTINCT a.siret)::DOUBLE AS approx_sites
FROM m JOIN a ON a.code_commune IS NOT DISTINCT FROM m.code_commune
 AND (m.annee_snapshot * 12 + m.mois_snapshot) - (a.annee_snapshot * 12 + a.mois_snapshot) BETWEEN 0 AND 11
GROUP BY ALL"""
