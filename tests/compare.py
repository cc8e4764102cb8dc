"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def duckdb_with_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("intakes", "outcomes", "export_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = spark_rows(spark_df)
    cur = con.execute(sql)
    want = cur.fetchall()
    names = [d[0] for d in cur.description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    a, b = normalized(got), normalized(want)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in spark: {sorted(sa - sb, key=_key)[:5]}; "
            f"only in sql: {sorted(sb - sa, key=_key)[:5]}"
        )
