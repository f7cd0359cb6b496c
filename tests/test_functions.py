import datetime as dt

from regflow.functions.columns import (
    clean_sentinels,
    epoch_micros_to_date,
    month_label,
    parse_date,
    rounded_percent,
    year_diff,
)
from regflow.functions.predicates import flag_equals, on_or_after_days_before
from regflow.register import models
from regflow.register.schemas import RAW_SCHEMA


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_clean_sentinels(spark):
    vals = ["[ND]", " [ND] ", "", "  ", None, " O ", "[nd]", "[EFFACE]", " x "]
    got = [r[0] for r in _one_col(spark, vals).select(clean_sentinels("v")).collect()]
    # Only U+0020 is trimmed, so a non-breaking space stays.
    assert got == [None, None, None, None, None, "O", "[nd]", "[EFFACE]", " x "]


def test_parse_date(spark):
    vals = ["2021-02-30", "[ND]", "2021", "2021-01-05", "2021-01-05T10:20:30", "2021-01-05 10:20",
            "2021-1-05", "2021-01-05T", "05/01/2021", "2020-02-29", " 2021-01-05", None]
    got = [r[0] for r in _one_col(spark, vals).select(parse_date("v").cast("string")).collect()]
    assert got == [None, None, None, "2021-01-05", "2021-01-05", "2021-01-05", None, None, None,
                   "2020-02-29", None, None]


def test_epoch_micros_to_date(spark):
    df = _one_col(spark, [1609459200000000, -1, None], "long")
    got = [r[0] for r in df.select(epoch_micros_to_date("v")).collect()]
    assert got == [dt.date(2021, 1, 1), dt.date(1969, 12, 31), None]


def test_month_label_sorts_as_text(spark):
    df = spark.createDataFrame([(2025, 10), (2025, 9), (None, 1)], "y int, m int")
    got = [r[0] for r in df.select(month_label("y", "m").alias("l")).orderBy("l").collect()]
    assert got == [None, "2025-09", "2025-10"]


def test_year_diff_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2020, 12, 31), dt.date(2021, 1, 1))], "a date, b date")
    assert df.select(year_diff("a", "b")).first()[0] == 1


def test_flag_is_three_valued(spark):
    got = [r[0] for r in _one_col(spark, ["oui", "OUI", None]).select(flag_equals("v", "oui")).collect()]
    assert got == [True, False, None]


def test_trailing_days_window(spark):
    as_of = dt.date(2026, 9, 1)
    days = [as_of - dt.timedelta(days=8), as_of - dt.timedelta(days=7), as_of + dt.timedelta(days=1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.where(on_or_after_days_before("d", as_of, 7)).collect()]
    assert got == days[1:]


def test_rounded_percent_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (201, 20000), (2, 4), (0, 0), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(rounded_percent("n", "d")).collect()]
    assert got == [12.5, 1.01, 50.0, None, 33.33]


def _raw_rows(spark, rows):
    """Raw rows made up for the test: dicts of the columns that matter, the rest NULL."""
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)


def test_staging_filter_edges(spark):
    ok = {"SIRET": "12345678900001", "ANNEE": 2025, "MOIS": 9}
    rows = [
        ok,
        {**ok, "SIRET": "1234567890001"},      # 13 characters
        {**ok, "SIRET": "123456789000012"},    # 15 characters
        {**ok, "SIRET": None},
        {**ok, "SIRET": "ABCDEFGHIJKLMN"},     # 14 letters: kept
        {**ok, "ANNEE": 1900}, {**ok, "ANNEE": None}, {**ok, "ANNEE": 1899},
        {**ok, "MOIS": 0}, {**ok, "MOIS": 13}, {**ok, "MOIS": 99}, {**ok, "MOIS": None},
    ]
    kept = models.stage_establishments(_raw_rows(spark, rows)).select("siret", "annee_snapshot").collect()
    assert sorted((r.siret, r.annee_snapshot) for r in kept) == [
        ("12345678900001", 1899), ("12345678900001", 2025), ("ABCDEFGHIJKLMN", 2025)]


def test_volume_snapshot_empty_and_postcodes(spark):
    empty = models.volume_snapshot(_raw_rows(spark, []), dt.date(2026, 9, 15), dt.datetime(2026, 9, 15, 3)).first()
    assert empty.total_rows == 0 and empty.rows_actifs is None and empty.pct_nd_code_postal is None
    rows = [{"CODE_POSTAL": v} for v in (None, "[ND]", "", "[EFFACE]")]
    snap = models.volume_snapshot(_raw_rows(spark, rows), dt.date(2026, 9, 15), dt.datetime(2026, 9, 15, 3)).first()
    assert snap.pct_nd_code_postal == 50.0 and snap.total_rows == 4


def test_mart_edges(spark):
    base = {"SIRET": "12345678900001", "ANNEE": 2025, "MOIS": 9, "ETAT_ADMIN_ETAB": "Actif",
            "STATUT_DIFFUSION": "O", "COMMUNE": "X", "CODE_POSTAL": "44000"}
    rows = [{**base, "ACTIVITE_PRINCIPALE_ETAB": c} for c in ("b", "a", "b", "a")]
    rows += [{**base, "CODE_POSTAL": None}, {**base, "COMMUNE": None},
             {**base, "ETAT_ADMIN_ETAB": "Fermé"}, {**base, "STATUT_DIFFUSION": "P"}]
    active = models.active_establishments(models.stage_establishments(_raw_rows(spark, rows)))
    out = models.establishments_by_commune(active, dt.date(2026, 9, 15)).collect()
    by_pc = {r.code_postal: r for r in out}
    assert by_pc["44000"].nb_etablissements == 4 and by_pc["44000"].naf_dominant == "a"
    assert by_pc["44000"].anciennete_moy_annees is None
    assert by_pc["44000"].categorie_entreprise == "Non renseignée"
    assert by_pc[None].nb_etablissements == 1
    assert sum(r.nb_etablissements for r in out) == 5


def test_privacy_tags_survive_staging_fact_and_parquet(spark, sf0001):
    from regflow.plans import facts, staging
    from regflow.register.schemas import PERSONAL_STAGING_COLUMNS
    from regflow.workspace import new_workspace

    staged = staging.stage_establishments(spark, sf0001)
    assert models.personal_columns(staged) == [c for c in staged.columns if c in PERSONAL_STAGING_COLUMNS]
    assert len(models.personal_columns(staged)) == 8
    assert staged.schema["nic"].metadata == {"pii": False}
    fact = facts.facts_of(staging.raw(spark, sf0001))
    assert models.personal_columns(fact) == models.personal_columns(staged)
    path = new_workspace(spark, "test_tags") + "/t"
    fact.write.parquet(path)
    assert models.personal_columns(spark.read.parquet(path)) == models.personal_columns(staged)


def formatted_plan(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_staging_plan_has_no_exchange_or_python(spark, sf001):
    from regflow.plans import facts, staging

    for df in (staging.stage_establishments(spark, sf001), facts.facts_of(staging.raw(spark, sf001))):
        plan = formatted_plan(spark, df)
        assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
        pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
        for f in ("IsNotNull(SIRET)", "Not(EqualTo(ANNEE,1900))", "GreaterThanOrEqual(MOIS,1)"):
            assert f in pushed


def test_raw_filter_reaches_the_scan(spark, sf001):
    from regflow.plans import staging

    plan = formatted_plan(spark, staging.stage_establishments(spark, sf001))
    assert "LessThanOrEqual(MOIS,12)" in plan and "IsNotNull(SIRET)" in plan
