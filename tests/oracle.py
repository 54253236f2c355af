"""Comparison helpers: run reference SQL on DuckDB over the same Parquet tables.

Rows are compared as multisets after normalising values (floats rounded,
arrays as tuples, maps as sorted items), since neither engine promises an
order unless the query sorts.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["papers", "paperrefs", "paper_author_affiliation", "author_papers", "paperfields",
          "affiliations", "field_catalog", "extract_rows", "paper_titles", "unresolved_affiliations"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, top: bool = False):
    """A comparable form: structs as sorted (field, value) pairs, maps as sorted items."""
    if v is None:
        return None
    if hasattr(v, "asDict") and not top:
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
