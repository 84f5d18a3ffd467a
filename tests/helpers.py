"""Comparison helpers: Spark results against equivalent DuckDB SQL or Python."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["messages", "bronze_rows", "questions", "question_vectors", "index_entries", "index_updates", "events", "embeddings"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df, columns: list[str]):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_df, expected_rows, columns: list[str], digits: int = 9):
    got = as_multiset(spark_rows(spark_df, columns), digits)
    exp = as_multiset(expected_rows, digits)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def assert_matches_sql(spark_df, tables_dir: str, sql: str, digits: int = 9):
    cols, rows = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    assert_same_rows(spark_df, rows, spark_df.columns, digits)
