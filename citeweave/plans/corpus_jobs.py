"""Whole-corpus summaries used to choose cohorts and to see the shape of the data.

These jobs read every row of the large tables. Each reduces rows to distinct
(paper, x) memberships first, so repeated rows and several authors of one
institution count a paper once, then aggregates with map-side partial
aggregation, which keeps a hot key (an institution holding a tenth of all
authorships) from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import collaboration as K
from citeweave.operators.cohort import first_paper_rows
from citeweave.sources.tables import Tables


def _first_papers(t: Tables) -> DataFrame:
    return first_paper_rows(t.papers(ordered=True))


def _institution_papers(t: Tables) -> DataFrame:
    return (t.paa().where(F.col("institutionid").isNotNull())
            .select("paperid", F.col("institutionid").alias("institution_id")).distinct())


def institution_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct papers per institution and year (a paper's year from its first papers row)."""
    t = Tables(spark, data_dir)
    years = _first_papers(t).where(F.col("year").isNotNull()).select("paperid", "year")
    return (_institution_papers(t).join(years, "paperid").groupBy("institution_id", "year")
            .agg(F.count(F.lit(1)).alias("paper_count")))


def field_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct papers per field and year over the whole corpus."""
    t = Tables(spark, data_dir)
    years = _first_papers(t).where(F.col("year").isNotNull()).select("paperid", "year")
    fields = t.paperfields().select("paperid", "fieldid").distinct()
    return (fields.join(years, "paperid").groupBy("fieldid", "year")
            .agg(F.count(F.lit(1)).alias("paper_count")))


def institution_field_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size of every (institution, field) pair that has papers."""
    t = Tables(spark, data_dir)
    fields = t.paperfields().select("paperid", "fieldid").distinct()
    return (_institution_papers(t).join(fields, "paperid").groupBy("institution_id", "fieldid")
            .agg(F.count(F.lit(1)).alias("paper_count")))


def institution_patent_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers per (institution, patent count); null patent counts read as 0."""
    t = Tables(spark, data_dir)
    pats = _first_papers(t).select("paperid", F.coalesce("patent_count", F.lit(0))
                                   .cast("bigint").alias("patent_count"))
    return (_institution_papers(t).join(pats, "paperid").groupBy("institution_id", "patent_count")
            .agg(F.count(F.lit(1)).alias("paper_count")))


def multi_institution_papers(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Papers with more than ``threshold`` distinct institutions, with their author counts."""
    t = Tables(spark, data_dir)
    paa = t.paa()
    inst = (paa.where(F.col("institutionid").isNotNull()).select("paperid", "institutionid")
            .distinct().groupBy("paperid").agg(F.count(F.lit(1)).alias("institution_count"))
            .where(F.col("institution_count") > threshold))
    authors = (paa.join(inst.select("paperid"), "paperid", "left_semi")
               .select("paperid", "authorid").distinct()
               .groupBy("paperid").agg(F.count(F.lit(1)).alias("author_count")))
    return inst.join(authors, "paperid", "left").select(
        "paperid", "institution_count",
        F.coalesce("author_count", F.lit(0)).cast("bigint").alias("author_count"))


def institution_collaboration_links(spark: SparkSession, data_dir: str,
                                    max_institutions: int = 20) -> DataFrame:
    """Institution pairs weighted by shared papers with 2 to ``max_institutions`` institutions."""
    t = Tables(spark, data_dir)
    members = K.memberships(t.paa(), member="institutionid")
    elig = K.eligible_members(members, 2, max_institutions, member="institutionid")
    pairs = K.member_pairs(elig, member="institutionid")
    return pairs.groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def team_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers per number of distinct authors over the whole authorship table."""
    sizes = K.group_sizes(K.memberships(Tables(spark, data_dir).author_papers()))
    return sizes.groupBy("team_size").agg(F.count(F.lit(1)).alias("paper_count"))


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors recorded under two or more exact display names, with the sorted names."""
    ap = Tables(spark, data_dir).author_papers()
    names = (ap.where(F.col("authorid").isNotNull() & F.col("display_name").isNotNull())
             .select("authorid", "display_name").distinct())
    return (names.groupBy("authorid")
            .agg(F.count(F.lit(1)).alias("name_count"),
                 F.array_sort(F.collect_list("display_name")).alias("names"))
            .where(F.col("name_count") >= 2))


def author_productivity(spark: SparkSession, data_dir: str, large_team: int = 100) -> DataFrame:
    """Distinct papers and distinct co-authors of every author, with no team cap.

    The co-author count is exact; teams above ``large_team`` authors are never
    expanded into pairs (see :func:`citeweave.operators.collaboration.coauthor_counts`).
    """
    members = K.memberships(Tables(spark, data_dir).author_papers())
    papers = members.groupBy("authorid").agg(F.count(F.lit(1)).alias("paper_count"))
    co = K.coauthor_counts(members, large_team)
    return papers.join(co, "authorid", "left").select(
        "authorid", "paper_count", F.coalesce("coauthor_count", F.lit(0)).cast("bigint")
        .alias("coauthor_count"))


def approx_authors_per_year(spark: SparkSession, data_dir: str, log_entries: int = 16) -> DataFrame:
    """Estimated distinct authors per publication year, from one theta sketch for each year.

    A sketch keeps up to ``2 ** log_entries`` hashes: exact up to that many
    authors, within about half a percent beyond.
    """
    t = Tables(spark, data_dir)
    years = _first_papers(t).where(F.col("year").isNotNull()).select("paperid", "year")
    rows = (t.author_papers().where(F.col("authorid").isNotNull()).select("paperid", "authorid")
            .join(years, "paperid"))
    return rows.groupBy("year").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("authorid", log_entries)).cast("bigint").alias("authors"))


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: exact paper count and approximate median, 90th and 99th citation percentiles."""
    t = Tables(spark, data_dir)
    rows = _first_papers(t).where(F.col("year").isNotNull() & F.col("citation_count").isNotNull())
    q = F.percentile_approx("citation_count", [0.5, 0.9, 0.99], 10000)
    return (rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("year", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def approx_heavy_cited(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Papers cited by at least ``share`` of all reference rows, with their row counts.

    Counts are summed with map-side partial aggregation, so each task sends at
    most one row per cited paper it saw; the threshold is a scalar subquery over the
    same table, with no driver round trip.
    """
    refs = Tables(spark, data_dir).paperrefs()
    counts = refs.groupBy("cited_paperid").agg(F.count(F.lit(1)).alias("estimate"))
    total = refs.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("estimate") >= total * share).select("cited_paperid", "estimate")


def field_rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers per top-level field and year, with sub-field tags rolled up to their parent.

    A paper tagged with a field and with some of its sub-fields counts once for
    that top-level field.
    """
    t = Tables(spark, data_dir)
    catalog = t.field_catalog()
    parents = catalog.select("fieldid", F.coalesce("parent_fieldid", "fieldid").alias("top"))
    tops = (t.paperfields().join(parents, "fieldid")
            .select("paperid", F.col("top").alias("fieldid")).distinct())
    years = _first_papers(t).where(F.col("year").isNotNull()).select("paperid", "year")
    counts = tops.join(years, "paperid").groupBy("fieldid", "year").agg(
        F.count(F.lit(1)).alias("paper_count"))
    names = catalog.select("fieldid", F.col("display_name").alias("field_name"))
    return counts.join(names, "fieldid", "left").select(
        "fieldid", "field_name", "year", "paper_count")
