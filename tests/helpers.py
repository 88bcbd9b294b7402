"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["retail_lines", "csv_drops", "model_user_factors", "model_item_factors"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duck(folder)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return round(v, 6)
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    cols = list(spark_df.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    got = spark_df.toPandas()
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got[cols].itertuples(index=False, name=None)]
        e = [tuple(_norm(x) for x in r) for r in expected[cols].itertuples(index=False, name=None)]
        assert g == e
        return
    g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), (len(g), len(e))
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, diffs[:5]
