"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["purposes", "environments", "servers", "links", "link_options", "database_snapshots",
          "backups", "xevents", "perf_counters", "repl_commands", "repl_columns",
          "incidents", "server_load", "repl_tracers"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NaT:
        return None
    try:
        if not isinstance(v, (str, bytes)) and pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return int(f) if f.is_integer() and abs(f) < 2 ** 53 else f
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _key(x):
    if x is None:
        return (0, "")
    if isinstance(x, bool):
        return (1, str(x))
    if isinstance(x, (int, float)):
        return (2, "%025.6f" % (float(x) + 1e15))
    if isinstance(x, tuple):
        return (4, str(x))
    return (3, str(x))


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_key(x) for x in r))


def close(a, b, rel=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_df, duck_df: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB result ([] when equal)."""
    columns = list(spark_df.columns)
    s = spark_df.toPandas()
    missing = [c for c in columns if c not in duck_df.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a, b = rows(s, columns), rows(duck_df, columns)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} reference {len(b)}")
    for x, y in zip(a, b):
        if not all(close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x} != reference {y}")
            if len(problems) >= limit:
                break
    return problems
