"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and getattr(v, "ndim", 0) >= 1:
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(type(x).__name__), str(x) if not isinstance(x, (int, float)) else f"{x:+030.12f}") for x in row)


def rows_of(pdf: pd.DataFrame):
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def same_value(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, con, sql: str, rel=1e-6):
    """Return None when equal, else a short description of the first difference."""
    got_pdf = spark_df.toPandas()
    want_pdf = con.execute(sql).df()
    if list(got_pdf.columns) != list(want_pdf.columns):
        return f"columns differ: {list(got_pdf.columns)} vs {list(want_pdf.columns)}"
    got, want = rows_of(got_pdf), rows_of(want_pdf)
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_same(x, y, rel) for x, y in zip(g, w)):
            return f"row differs: {g} vs {w}"
    return None


def _same(a, b, rel):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return same_value(a, b, rel)
