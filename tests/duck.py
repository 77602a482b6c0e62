"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Both sides are read through Arrow, which keeps NULL apart from NaN; dates,
zoned timestamps and NumPy scalars are normalised, rows are sorted, and
floats are compared with a relative tolerance.
"""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["objects", "position_reports", "position_log", "speed_summaries", "speed_serving", "last_position_serving"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(table, cols):
    data = [table.column(c).to_pylist() for c in cols]
    return [tuple(_norm(x) for x in rec) for rec in zip(*data)]


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, str):
            out.append((1, x))
        elif isinstance(x, float):
            out.append((2, round(x, 6)))
        else:
            out.append((2, x))
    return tuple(out)


def diff(spark_df, con, sql: str, tol: float = 1e-9) -> list[str]:
    """Problems found between the Spark result and the SQL result; empty when they agree."""
    got = spark_df.toArrow()
    exp = con.sql(sql).to_arrow_table()
    problems = []
    cols = list(got.column_names)
    if cols != list(exp.column_names):
        problems.append(f"columns {cols} != {list(exp.column_names)}")
        cols = [c for c in cols if c in exp.column_names]
    if got.num_rows != exp.num_rows:
        problems.append(f"rows {got.num_rows} != {exp.num_rows}")
    g = sorted(rows_of(got, cols), key=_sort_key)
    e = sorted(rows_of(exp, cols), key=_sort_key)
    bad = 0
    for a, b in zip(g, e):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if x == y or abs(x - y) <= tol * max(1.0, abs(x), abs(y)):
                    continue
            elif x == y:
                continue
            bad += 1
            if bad <= 5:
                problems.append(f"{c}: {x!r} != {y!r} in {a} vs {b}")
    if bad:
        problems.append(f"{bad} differing values")
    return problems
