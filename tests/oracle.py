"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("positions", "scenarios", "teams", "team_aliases", "players", "match_history",
          "player_docs", "fixtures", "fixture_pages", "stat_pages", "saved_squads",
          "player_snapshots", "dimension_docs", "history_responses")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if pd.isna(v) if not isinstance(v, (list, tuple, dict, str, bytes)) else False:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9,
                abs_tol: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"columns missing from the SQL result: {missing}"
    a, b = rows(spark_df, cols), rows(duck_df, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
