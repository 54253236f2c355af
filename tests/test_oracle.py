"""Every job with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from citeweave.plans import ( corpus_jobs,
                              sql)
from tests.oracle import diff, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("large_team", [3, 20])
def test_coauthor_counts_are_exact_for_any_large_team_threshold(spark, data_root, large_team):
    data_dir = f"{data_root}/odd"
    got = rows_of_spark(corpus_jobs.author_productivity(spark, data_dir, large_team=large_team))
    want = rows_of_sql(duck(data_dir), sql.load("author_productivity"))
    assert got == want, diff(got, want)
