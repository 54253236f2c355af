"""Cohort selection and the year-organised extract."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citeweave.operators import cohort as C
from citeweave.plans import cohort_jobs
from citeweave.sources.tables import Tables


def test_institution_lookup_requires_exactly_one(spark, small_dir):
    aff = Tables(spark, small_dir).affiliations()
    assert C.lookup_institution_id(aff, "Lakemoor State University", "0L4KM7QZZ") > 0
    with pytest.raises(ValueError, match="several"):
        C.lookup_institution_id(aff, None, "0l4km7qzz")
    with pytest.raises(ValueError, match="none"):
        C.lookup_institution_id(aff, "No Such University")


def test_ror_match_ignores_case_and_nulls(spark):
    # Made up for the test: three institutions, one without a ROR.
    aff = spark.createDataFrame([(1, "A", "https://ror.org/0abcXYZ"), (2, "B", None), (3, "C", "0ABCxyz")],
                                "institution_id bigint, display_name string, ror string")
    assert sorted(r[0] for r in C.resolve_institution(aff, "0abcxyz").collect()) == [1, 3]
    assert C.resolve_institution(aff, "null|none").count() == 0


def test_cohort_needs_both_affiliation_and_field(spark):
    paa = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 8), (4, None)],
                                "paperid bigint, institutionid bigint")
    pf = spark.createDataFrame([(1, 5), (1, 5), (2, 6), (3, 5), (4, 5)], "paperid bigint, fieldid bigint")
    assert [r[0] for r in C.field_cohort(paa, pf, 7, 5).collect()] == [1]


def test_year_folders_prune_and_overwrite_only_present_years(spark, out_dir):
    rows = spark.createDataFrame([(1, 2019), (2, 2019), (3, 2020), (4, 2021)], "paperid bigint, year int")
    path = cohort_jobs.write_by_year(rows, f"{out_dir}/by_year")
    one = cohort_jobs.read_year(spark, path, 2020)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2020)" in plan
    assert [r[0] for r in one.collect()] == [3]
    cohort_jobs.write_by_year(spark.createDataFrame([(9, 2020)], "paperid bigint, year int"), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("paperid", "year").collect())
    assert got == [(1, 2019), (2, 2019), (4, 2021), (9, 2020)]


def test_cohort_extract_keeps_repeats_and_drops_unknown_retraction(spark):
    papers = spark.createDataFrame(
        [(1, 2015, False), (1, 2015, False), (2, 2016, None), (3, 2013, False), (4, 2020, True)],
        "paperid bigint, year int, is_retracted boolean")
    papers = papers.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("date", "string"), ("cited_by_count", "bigint"), ("reference_count", "bigint"),
        ("citation_count", "bigint"), ("patent_count", "bigint")]])
    cohort = spark.createDataFrame([(1,), (2,), (3,), (4,)], "paperid bigint")
    assert sorted(r[0] for r in C.cohort_papers(papers, cohort, 2014).collect()) == [1, 1]
