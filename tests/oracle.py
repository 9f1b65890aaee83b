"""Helpers that compare a Spark result with a DuckDB reference statement over the same feeds."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

FEEDS = (
    "roster_snapshot", "slot_schedule", "status_interval", "status_change", "queue_job", "offqueue_job",
    "evaluation", "nps_response", "commendation", "csat_response", "case_assignment", "adjustment_rule", "sla_target",
)


def duckdb_frame(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, base: str, sql: str, columns: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    want = duckdb_frame(base, sql)
    cols = columns or list(got.columns)
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs reference {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
