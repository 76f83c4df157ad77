"""Helpers to compare a Spark result with the same query written in SQL for DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb

import telesight

TABLES = ("viewing_log", "search_log", "keyword_labels", "model_replies", "contract_accounts")
SQL_ROOT = Path(telesight.__file__).parent


def sql_queries() -> dict[str, str]:
    """Every ``<query>.sql`` statement of the package, keyed by query name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_ROOT.rglob("*.sql"))}


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [str(d[1]) for d in cur.description], cur.fetchall()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cols, _, rows = duckdb_result(folder, sql)
    return cols, rows


SPARK_TO_DUCKDB = {
    "string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE",
    "date": "DATE", "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN",
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: _key(r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_types, d_rows = duckdb_result(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_types = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in spark_df.schema]
    assert s_types == d_types, list(zip(s_cols, s_types, d_types))
    a, b = normalized(s_rows), normalized(d_rows)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
