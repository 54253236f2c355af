"""The directed citation graph inside a cohort, and checks of the reference table.

Nodes are cohort papers whose first papers row falls in a year range. Links are
reference rows whose two ends are nodes and whose own (citing) year is in the
range. Links are not deduplicated and self-citations stay, so degrees count
rows. The reference table is scanned once with the year filter pushed down and
two semi-joins; node ids are never broadcast blindly, since a cohort can hold
a large share of all papers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.operators.cohort import first_paper_rows, restrict, year_between
from citeweave.session import in_bounded_parts

NODE_ATTRS = ["year", "citation_count", "reference_count", "patent_count", "doctype",
              "is_retracted", "team_size", "institution_count"]
LINK_COLS = ["source", "target", "year", "ref_year", "year_diff", "type"]
DEGREE_COLS = ["in_degree", "out_degree", "total_degree"]


@dataclass
class Graph:
    """A graph as two DataFrames: ``nodes`` keyed by ``id`` and ``links`` by ends."""
    nodes: DataFrame
    links: DataFrame


def cohort_nodes(papers_ordered: DataFrame, cohort: DataFrame, start_year: int | None,
                 end_year: int | None) -> DataFrame:
    """Cohort papers whose first papers row (file order) has a year in range.

    Returns ``id`` plus the node attributes of that first row (nulls kept).
    """
    first = first_paper_rows(papers_ordered, cohort)
    return (first.where(year_between("year", start_year, end_year))
            .select(F.col("paperid").alias("id"), *NODE_ATTRS))


def citation_links(paperrefs: DataFrame, node_ids: DataFrame, start_year: int | None,
                   end_year: int | None) -> DataFrame:
    """Reference rows with both ends among ``node_ids`` and citing year in range.

    Repeated rows each give a link; self-citations stay.
    """
    ids = node_ids.select("id")
    refs = paperrefs.where(year_between("year", start_year, end_year))
    refs = restrict(refs, ids, "citing_paperid", "id")
    refs = restrict(refs, ids, "cited_paperid", "id")
    return refs.select(F.col("citing_paperid").alias("source"),
                       F.col("cited_paperid").alias("target"),
                       "year", "ref_year", "year_diff", F.lit("citation").alias("type"))


def link_degrees(links: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree`` over link rows (a self-loop counts on both sides)."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("target").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("source").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                  F.sum("o").cast("bigint").alias("out_degree"))


def with_degrees(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add zero-filled in, out and total degree to ``nodes``."""
    deg = link_degrees(links)
    out = nodes.join(deg, "id", "left")
    return (out.withColumn("in_degree", F.coalesce("in_degree", F.lit(0)).cast("bigint"))
            .withColumn("out_degree", F.coalesce("out_degree", F.lit(0)).cast("bigint"))
            .withColumn("total_degree", F.col("in_degree") + F.col("out_degree")))


def citation_graph(papers_ordered: DataFrame, paperrefs: DataFrame, cohort: DataFrame,
                   start_year: int, end_year: int, keep_isolated: bool = True,
                   with_retraction: bool = False) -> Graph:
    """The cohort citation graph with degree columns on the nodes.

    ``keep_isolated=False`` keeps only papers that are an end of some link.
    ``with_retraction`` keeps the ``is_retracted`` attribute.
    """
    nodes = cohort_nodes(papers_ordered, cohort, start_year, end_year)
    links = citation_links(paperrefs, nodes, start_year, end_year)
    return connected_graph(nodes, links, keep_isolated, with_retraction)


def connected_graph(nodes: DataFrame, links: DataFrame, keep_isolated: bool = True,
                    with_retraction: bool = False) -> Graph:
    """The graph of ``cohort_nodes`` and the ``citation_links`` among them; see ``citation_graph``."""
    nodes = with_degrees(nodes, links)
    if not keep_isolated:
        nodes = nodes.where(F.col("total_degree") > 0)
    attrs = [a for a in NODE_ATTRS if with_retraction or a != "is_retracted"]
    return Graph(nodes.select("id", *attrs, *DEGREE_COLS), links.select(*LINK_COLS))


def split_isolated(graph: Graph) -> DataFrame:
    """``id, isolated``: true when a node is neither source nor target of a link."""
    return graph.nodes.select("id", (F.col("total_degree") == 0).alias("isolated"))


def citation_lag_histogram(links: DataFrame) -> DataFrame:
    """Link rows per non-null ``year_diff`` (negative values kept)."""
    return (links.where(F.col("year_diff").isNotNull()).groupBy("year_diff")
            .agg(F.count(F.lit(1)).alias("link_count")))


def degree_distribution(nodes: DataFrame) -> DataFrame:
    """Nodes per total degree, zero included."""
    return nodes.groupBy("total_degree").agg(F.count(F.lit(1)).alias("node_count"))


def global_citation_degrees(paperrefs: DataFrame) -> DataFrame:
    """In/out degree and distinct citers of every id in the whole reference table.

    Degrees are summed with map-side partial aggregation. Distinct citers come
    from distinct (cited, citing) pairs, which spreads a heavily cited paper's
    rows over many tasks before the final count.
    """
    deg = link_degrees(paperrefs.select(F.col("citing_paperid").alias("source"),
                                        F.col("cited_paperid").alias("target")))
    citers = (paperrefs.select(F.col("cited_paperid").alias("id"), "citing_paperid").distinct()
              .groupBy("id").agg(F.count(F.lit(1)).alias("distinct_citers")))
    return (deg.join(citers, "id", "left")
            .select("id", "in_degree", "out_degree",
                    F.coalesce("distinct_citers", F.lit(0)).cast("bigint").alias("distinct_citers")))


LINK_ISSUES = ["repeated", "self", "forward", "dangling_cited", "dangling_citing",
               "null_year", "bad_diff"]


def reference_issues(paperrefs: DataFrame, papers: DataFrame) -> DataFrame:
    """Every reference row flagged with the data-quality issues it has.

    One output row per (reference row, issue). ``repeated`` marks every copy of
    a (citing, cited) pair beyond the first; which copy counts as first is
    arbitrary but the count is exact.
    """
    rows = paperrefs.count()
    ids = papers.select(F.col("paperid").alias("pid")).distinct()
    cited_known = ids.select(F.col("pid").alias("cited_paperid"), F.lit(True).alias("_cited_ok"))
    citing_known = ids.select(F.col("pid").alias("citing_paperid"), F.lit(True).alias("_citing_ok"))
    refs = in_bounded_parts(paperrefs, rows, "cited_paperid").join(cited_known, "cited_paperid", "left")
    refs = in_bounded_parts(refs, rows, "citing_paperid").join(citing_known, "citing_paperid", "left")
    copy_no = F.row_number().over(Window.partitionBy("citing_paperid", "cited_paperid")
                                  .orderBy("year", "ref_year", "year_diff"))
    refs = refs.withColumn("_copy", copy_no)
    flags = {
        "repeated": F.col("_copy") > 1,
        "self": F.col("citing_paperid") == F.col("cited_paperid"),
        "forward": F.col("ref_year") > F.col("year"),
        "dangling_cited": F.col("_cited_ok").isNull(),
        "dangling_citing": F.col("_citing_ok").isNull(),
        "null_year": F.col("year").isNull() | F.col("ref_year").isNull(),
        "bad_diff": (F.col("year").isNotNull() & F.col("ref_year").isNotNull()
                     & F.col("year_diff").isNotNull()
                     & (F.col("year_diff") != F.col("year") - F.col("ref_year"))),
    }
    issues = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in flags.items()]), lambda x: x.isNotNull())
    flagged = refs.select(*[c for c in paperrefs.columns], issues.alias("_issues"))
    return (flagged.where(F.size("_issues") > 0)
            .select(*paperrefs.columns, F.explode("_issues").alias("issue")))


def issue_counts(issues: DataFrame) -> DataFrame:
    """Rows per issue, every issue listed (zero when none)."""
    spark = issues.sparkSession
    names = spark.createDataFrame([(n,) for n in LINK_ISSUES], "issue string")
    counts = issues.groupBy("issue").agg(F.count(F.lit(1)).alias("row_count"))
    return (names.join(F.broadcast(counts), "issue", "left")
            .select("issue", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
