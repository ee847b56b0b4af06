"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

PROJECT_TABLES = (
    "ledger_entries", "balance_extract", "supplement_entries", "insurers", "insurer_changes",
    "account_map", "report_concepts", "concept_changes", "sub_lines", "cpi_monthly",
)


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, places) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql: str, places: int = 6) -> None:
    got = rows_of_spark(spark_df, places)
    want = rows_of_sql(con, sql, places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
