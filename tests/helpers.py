"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("birth_records", "birth_extract", "registry_lines")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the registry tables of ``base`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        # DuckDB hands dates to pandas as midnight timestamps.
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    pdf = pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
    cols = columns or list(df.columns)
    return cols, rows(pdf, cols)


def assert_same(spark_df, duck_pdf: pd.DataFrame, drop: tuple[str, ...] = ()) -> None:
    cols = [c for c in duck_pdf.columns if c not in drop]
    missing = [c for c in cols if c not in spark_df.columns]
    assert not missing, f"columns missing from Spark result: {missing}"
    _, got = spark_rows(spark_df, cols)
    want = rows(duck_pdf, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark     {g}\n reference {w}\n columns {cols}"
