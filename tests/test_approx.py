"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from citeweave.operators.cohort import first_paper_rows
from citeweave.plans import corpus_jobs
from citeweave.sources.tables import Tables


def test_authors_per_year_within_five_percent(spark, odd_dir):
    t = Tables(spark, odd_dir)
    years = first_paper_rows(t.papers(ordered=True)).where(F.col("year").isNotNull())
    exact = {r[0]: r[1] for r in t.author_papers().where(F.col("authorid").isNotNull())
             .join(years.select("paperid", "year"), "paperid").groupBy("year")
             .agg(F.count_distinct("authorid")).collect()}
    got = {r["year"]: r["authors"] for r in corpus_jobs.approx_authors_per_year(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert (got[y] == n) if n < 100 else abs(got[y] - n) <= 0.05 * n


def test_citation_quantiles_rank_error(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rows = first_paper_rows(t.papers(ordered=True)).where(
        F.col("year").isNotNull() & F.col("citation_count").isNotNull())
    values = {}
    for r in rows.select("year", "citation_count").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in corpus_jobs.approx_citation_quantiles(spark, odd_dir).collect():
        v = sorted(values[r["year"]])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_cited_bounds(spark, odd_dir):
    refs = Tables(spark, odd_dir).paperrefs()
    total = refs.count()
    counts = {r[0]: r[1] for r in refs.groupBy("cited_paperid").count().collect()}
    got = {r["cited_paperid"]: r["estimate"] for r in corpus_jobs.approx_heavy_cited(spark, odd_dir).collect()}
    for p, c in counts.items():
        if c >= 0.001 * total:
            assert p in got
        if c < 0.0009 * total:
            assert p not in got
    assert all(abs(got[p] - counts[p]) <= 0.0001 * total for p in got)
