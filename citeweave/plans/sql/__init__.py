"""Reference SQL for the jobs, one file per query, run by the tests on DuckDB.

Each file states what its job returns in plain SQL over the tables registered
as views under their names (``papers``, ``paperrefs``, ...). The tests run the
job on Spark and the SQL on DuckDB over the same Parquet files and compare the
rows. "First row in file order" is ``row_number() OVER ()`` over the table,
which follows file order for a plain Parquet scan.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
