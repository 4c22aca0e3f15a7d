"""Compare a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from marketlens.plans.reference_sql import reference_sql


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(source_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 3) if isinstance(x, float) else
                  (x if x is not None else 0)) for x in row)


def _same(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, source_dir: str, name: str, sql: str | None = None) -> None:
    """Spark result equals the reference SQL as a multiset of rows, same column names."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(source_dir, sql or reference_sql(name))
    assert s_cols == d_cols, (s_cols, d_cols)
    left = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    if len(left) != len(right) or not all(_same(a, b) for a, b in zip(left, right)):
        only_left = [r for r in left if r not in right][:5]
        only_right = [r for r in right if r not in left][:5]
        raise AssertionError(f"{name}: {len(left)} vs {len(right)} rows; "
                             f"spark only {only_left}; reference only {only_right}")
