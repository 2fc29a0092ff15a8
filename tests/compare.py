"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["position_reports", "report_lines", "text_lines"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, bool):
        return v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    pdf = sdf.toPandas()
    return list(pdf.columns), rows(pdf, list(pdf.columns))


def multiset_diff(a: list[tuple], b: list[tuple]) -> tuple[list, list]:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements()), list((cb - ca).elements())
