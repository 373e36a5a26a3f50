"""Helpers to compare a Spark result with expected-result SQL run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

VIEW_TABLES = ("metro_areas", "price_index", "wage_file_rows", "permit_report_files",
               "permit_sheet_rows", "annual_wage_store", "annual_permit_store", "cache_files")


def duck_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in VIEW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0null",)
        if math.isinf(v):
            return ("inf", v > 0)
        if v.is_integer() and abs(v) < 2**53:
            return ("num", v)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return ("list", tuple(_norm(x) for x in seq))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, pd.Timestamp):
        return ("ts", v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat())
    if hasattr(v, "isoformat"):
        return ("ts", pd.Timestamp(v).isoformat())
    try:
        if pd.isna(v):
            return ("0null",)
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("str", str(v))


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    return sorted(tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None))


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got, list(got.columns)), rows(expected, list(expected.columns))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
