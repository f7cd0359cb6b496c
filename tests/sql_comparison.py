"""Comparison of a DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLES = [
    "etablissements_bruts", "depot_etablissements_v2", "demandes_effacement",
    "rgpd_audit_log", "monitoring_volume", "resultats_controles",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, sql: str, folder: str) -> None:
    """The DataFrame equals the SQL result as a multiset of rows, with the same column names."""
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    got = normalize_rows(df.collect())
    exp = normalize_rows(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
