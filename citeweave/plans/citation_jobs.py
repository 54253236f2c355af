"""Citation-graph jobs: the cohort graph, its exports, overviews and summaries.

The graph for 2019-2024 keeps isolated papers; the one for 2016-2025 keeps only
linked papers and the retraction flag. Jobs that feed several outputs cache
the graph's nodes and links once and release them at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import bundle as B
from citeweave.operators import citation as G
from citeweave.operators.citation import Graph
from citeweave.operators.cohort import restrict
from citeweave.plans.common import PROJECT_COHORT, CohortSpec, cohort_ids, out_folder
from citeweave.sources import files as io
from citeweave.session import materialize
from citeweave.sources.tables import Tables


def cohort_graph(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                 start_year: int = 2019, end_year: int = 2024, keep_isolated: bool = True,
                 with_retraction: bool = False) -> Graph:
    t = Tables(spark, data_dir)
    return G.citation_graph(t.papers(ordered=True), t.paperrefs(), cohort_ids(t, spec),
                            start_year, end_year, keep_isolated, with_retraction)


def materialized(graph: Graph) -> Graph:
    """The graph with both tables stored, when several outputs are derived from it."""
    return Graph(materialize(graph.nodes), materialize(graph.links))


def stored_graph(spark: SparkSession, data_dir: str, spec: CohortSpec, start_year: int = 2019, end_year: int = 2024,
                 keep_isolated: bool = True, with_retraction: bool = False) -> Graph:
    """``cohort_graph`` with both tables stored; papers and references are read once.

    Nodes are stored before the links among them, and links before the degrees that they give.
    """
    t = Tables(spark, data_dir)
    nodes = materialize(G.cohort_nodes(t.papers(ordered=True), cohort_ids(t, spec), start_year, end_year))
    links = materialize(G.citation_links(t.paperrefs(), nodes, start_year, end_year))
    graph = G.connected_graph(nodes, links, keep_isolated, with_retraction)
    return Graph(materialize(graph.nodes), graph.links)


def citation_links(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                   start_year: int = 2019, end_year: int = 2024) -> DataFrame:
    """Citation links inside the cohort for the year range (repeats and self-citations kept)."""
    return cohort_graph(spark, data_dir, spec, start_year, end_year).links


def citation_degrees(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                     start_year: int = 2019, end_year: int = 2024) -> DataFrame:
    """Zero-filled in, out and total degree of every cohort node."""
    g = cohort_graph(spark, data_dir, spec, start_year, end_year)
    return g.nodes.select("id", *G.DEGREE_COLS)


def citation_graph_full(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                        out_dir: str | None = None) -> DataFrame:
    """Cohort graph 2019-2024 with isolated papers; nodes and links written as two tables."""
    root = out_folder(spark, "citation_graph_full", out_dir)
    t = Tables(spark, data_dir)
    nodes = materialize(G.cohort_nodes(t.papers(ordered=True), cohort_ids(t, spec), 2019, 2024))
    links = G.citation_links(t.paperrefs(), nodes, 2019, 2024).select(*G.LINK_COLS)
    links.write.mode("overwrite").parquet(f"{root}/links")
    links = spark.read.schema(links.schema).parquet(f"{root}/links")
    attributes = [a for a in G.NODE_ATTRS if a != "is_retracted"]
    (G.with_degrees(nodes, links).select("id", *attributes, *G.DEGREE_COLS)
     .write.mode("overwrite").parquet(f"{root}/nodes"))
    return spark.read.parquet(f"{root}/nodes")


def citation_graph_connected(spark: SparkSession, data_dir: str,
                             spec: CohortSpec = PROJECT_COHORT,
                             out_dir: str | None = None) -> DataFrame:
    """Cohort graph 2016-2025 of linked papers only, with the retraction flag.

    Writes node and link CSVs and one node-link JSON document.
    """
    root = out_folder(spark, "citation_graph_connected", out_dir)
    g = stored_graph(spark, data_dir, spec, 2016, 2025, keep_isolated=False,
                     with_retraction=True)
    io.write_csv(g.nodes, f"{root}/nodes_csv")
    io.write_csv(g.links, f"{root}/links_csv")
    B.write_node_link(g.nodes, g.links, f"{root}/network_json")
    schema = g.nodes.schema
    return io.read_csv(spark, f"{root}/nodes_csv", schema)


def citation_network_export(spark: SparkSession, data_dir: str,
                            spec: CohortSpec = PROJECT_COHORT,
                            out_dir: str | None = None) -> DataFrame:
    """Write the 2019-2024 graph as node and link CSVs and a node-link document.

    Returns record counts read back from the two CSV outputs.
    """
    root = out_folder(spark, "citation_network_export", out_dir)
    g = stored_graph(spark, data_dir, spec)
    io.write_csv(g.nodes, f"{root}/nodes")
    io.write_csv(g.links, f"{root}/links")
    B.write_node_link(g.nodes, g.links, f"{root}/network_json")
    node_schema, link_schema = g.nodes.schema, g.links.schema
    nodes = io.read_csv(spark, f"{root}/nodes", node_schema)
    links = io.read_csv(spark, f"{root}/links", link_schema)
    return (nodes.agg(F.lit("nodes").alias("file_kind"), F.count(F.lit(1)).alias("row_count"))
            .unionByName(links.agg(F.lit("links").alias("file_kind"),
                                   F.count(F.lit(1)).alias("row_count"))))


def citation_rank() -> list:
    """Most cited first, nulls last, ties by id."""
    return [F.desc_nulls_last("citation_count"), F.asc("id")]


def citation_overview(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                      k: int = 500, out_dir: str | None = None) -> DataFrame:
    """The ``k`` most cited cohort papers and the links among them.

    Written as one node-link document (bounded by ``k``); returns each overview
    node with its rank and in-degree inside the overview.
    """
    root = out_folder(spark, "citation_overview", out_dir)
    g = stored_graph(spark, data_dir, spec)
    ov = B.graph_overview(g, k, citation_rank())
    ov = materialized(ov)
    B.write_node_link(ov.nodes.drop("rank"), ov.links, f"{root}/overview", partitions=1)
    indeg = ov.links.groupBy(F.col("target").alias("id")).agg(
        F.count(F.lit(1)).alias("overview_in_degree"))
    out = (ov.nodes.join(indeg, "id", "left")
           .select("id", "rank", "citation_count",
                   F.coalesce("overview_in_degree", F.lit(0)).cast("bigint")
                   .alias("overview_in_degree")))
    out.write.mode("overwrite").parquet(f"{root}/overview_nodes")
    return spark.read.parquet(f"{root}/overview_nodes")


def split_isolated(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                   out_dir: str | None = None) -> DataFrame:
    """Mark each node of the 2019-2024 graph isolated or not; write isolated nodes apart."""
    root = out_folder(spark, "split_isolated", out_dir)
    g = stored_graph(spark, data_dir, spec)
    g.nodes.where(F.col("total_degree") == 0).write.mode("overwrite") \
        .parquet(f"{root}/isolated_nodes")
    flags = G.split_isolated(g)
    flags.write.mode("overwrite").parquet(f"{root}/node_flags")
    return spark.read.parquet(f"{root}/node_flags")


def seed_ids(nodes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most cited nodes (nulls last, ties by id): a bounded seed list."""
    return nodes.orderBy(*citation_rank()).limit(n).select("id")


def expand_neighbors(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                     n_seeds: int = 10) -> DataFrame:
    """Link rows touching the most cited seed papers, with flags for which end is a seed."""
    g = cohort_graph(spark, data_dir, spec, 2019, 2024)
    seeds = F.broadcast(seed_ids(g.nodes, n_seeds).withColumn("_seed", F.lit(True)))
    links = (g.links.join(seeds.withColumnRenamed("id", "source")
                          .withColumnRenamed("_seed", "source_is_seed"), "source", "left")
             .join(seeds.withColumnRenamed("id", "target")
                   .withColumnRenamed("_seed", "target_is_seed"), "target", "left"))
    return (links.where(F.col("source_is_seed").isNotNull() | F.col("target_is_seed").isNotNull())
            .select("source", "target", "year",
                    F.coalesce("source_is_seed", F.lit(False)).alias("source_is_seed"),
                    F.coalesce("target_is_seed", F.lit(False)).alias("target_is_seed")))


def citation_lag_histogram(spark: SparkSession, data_dir: str,
                           spec: CohortSpec = PROJECT_COHORT) -> DataFrame:
    """Citation links per citation age (citing year minus cited year)."""
    return G.citation_lag_histogram(cohort_graph(spark, data_dir, spec, 2019, 2024).links)


def degree_distribution(spark: SparkSession, data_dir: str,
                        spec: CohortSpec = PROJECT_COHORT) -> DataFrame:
    """Cohort papers per total citation degree."""
    return G.degree_distribution(cohort_graph(spark, data_dir, spec, 2019, 2024).nodes)


def global_citation_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times cited, references made and distinct citers of every id in the reference table."""
    return G.global_citation_degrees(Tables(spark, data_dir).paperrefs())


def citation_link_quality(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Count reference-table problems; offending rows go to a quarantine folder with their issue."""
    t = Tables(spark, data_dir)
    root = out_folder(spark, "citation_link_quality", out_dir)
    issues = G.reference_issues(t.paperrefs(), t.papers())
    issues.write.mode("overwrite").partitionBy("issue").parquet(f"{root}/quarantine")
    return G.issue_counts(spark.read.schema(issues.schema).parquet(f"{root}/quarantine"))


NODE_DOC_COLS = ["id", "year", "citation_count", "reference_count", "patent_count", "doctype",
                 "team_size", "institution_count", "in_degree", "out_degree", "total_degree"]
LINK_DOC_COLS = ["source", "target", "year", "ref_year", "year_diff", "type"]


def citation_graph_bundle(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                          k: int = 500, budget_bytes: int = 24 * B.MIB,
                          out_dir: str | None = None) -> DataFrame:
    """Write the 2019-2024 graph as a browser bundle and return its file list.

    The bundle holds an overview of the ``k`` most cited papers, link parts
    under ``budget_bytes`` each, the isolated nodes (cut to the same budget)
    and a manifest document with totals and per-file counts.
    """
    root = out_folder(spark, "citation_graph_bundle", out_dir)
    g = stored_graph(spark, data_dir, spec)
    buckets = spark.sparkContext.defaultParallelism
    ov = B.graph_overview(g, k, citation_rank())
    B.write_documents(B.graph_document(ov, NODE_DOC_COLS, LINK_DOC_COLS), f"{root}/overview")
    linked = Graph(g.nodes.where(F.col("total_degree") > 0), g.links)
    costed = materialize(B.link_costs(linked, NODE_DOC_COLS, LINK_DOC_COLS))
    placed = B.assign_parts(costed, "_cost", ["source", "target", "_lj"],
                            budget_bytes, buckets)
    B.write_documents(B.part_documents(placed), f"{root}/parts")
    isolated = g.nodes.where(F.col("total_degree") == 0)
    B.write_documents(B.node_part_documents(isolated, NODE_DOC_COLS, budget_bytes, buckets),
                      f"{root}/isolated")
    totals = graph_totals(g)
    files = _bundle_files(spark, root)
    write_manifest(files, totals, root, "paper_citation_network_2019_2024", budget_bytes)
    return spark.read.parquet(f"{root}/manifest_files")


def _bundle_files(spark: SparkSession, root: str) -> DataFrame:
    roles = []
    for sub, role in (("overview", "overview"), ("parts", "part"), ("isolated", "isolated")):
        roles.append(B.written_files(spark, f"{root}/{sub}", root)
                     .withColumn("role", F.lit(role)))
    out = roles[0]
    for r in roles[1:]:
        out = out.unionByName(r)
    return out.select("file", "role", "nodes", "links", "bytes")


def graph_totals(g: Graph) -> DataFrame:
    """One row: ``nodeCount`` and ``linkCount`` of a graph."""
    return g.nodes.sparkSession.range(1).select(
        g.nodes.agg(F.count(F.lit(1))).scalar().alias("nodeCount"),
        g.links.agg(F.count(F.lit(1))).scalar().alias("linkCount"))


def write_manifest(files: DataFrame, totals: DataFrame, root: str, source: str,
                   budget_bytes: int) -> None:
    """Write the per-file table and the manifest document of a bundle under ``root``."""
    files.write.mode("overwrite").parquet(f"{root}/manifest_files")
    spark = files.sparkSession
    f = spark.read.parquet(f"{root}/manifest_files")
    rec = F.struct("file", "nodes", "links", "bytes")
    summary = f.agg(
        F.first(F.when(F.col("role") == "overview", F.col("file")), ignorenulls=True).alias("overview"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "part", F.col("file")))).alias("parts"),
        F.first(F.when(F.col("role") == "isolated", F.col("file")), ignorenulls=True).alias("isolated"),
        F.sum(F.when(F.col("role") == "overview", F.col("nodes"))).cast("bigint").alias("overviewNodeCount"),
        F.sum(F.when(F.col("role") == "overview", F.col("links"))).cast("bigint").alias("overviewLinkCount"),
        F.array_sort(F.collect_list(rec)).alias("files"))
    doc = summary.select(
        F.lit(source).alias("source"), "overview", "parts", "isolated",
        totals.select("nodeCount").scalar().alias("nodeCount"),
        totals.select("linkCount").scalar().alias("linkCount"),
        "overviewNodeCount", "overviewLinkCount",
        F.lit(round(budget_bytes / B.MIB, 6)).alias("maxPartMB"), "files")
    io.write_json_document(doc, f"{root}/manifest", pretty=False)


def cohort_citation_flows(spark: SparkSession, data_dir: str,
                          spec: CohortSpec = PROJECT_COHORT) -> DataFrame:
    """Citations between the cohort and every institution, both ways.

    ``cited_by_institution`` counts reference rows whose cited paper is in the
    cohort and whose citing paper has an author at the institution;
    ``citing_institution`` counts rows whose citing paper is in the cohort and
    whose cited paper has an author there. Repeated reference rows count; a
    paper with several authors at one institution counts once per row. Each
    side is summed with map-side partial aggregation, so the largest
    institutions never sit whole on one task.
    """
    t = Tables(spark, data_dir)
    cohort = cohort_ids(t, spec)
    inst = (t.paa().where(F.col("institutionid").isNotNull())
            .select("paperid", F.col("institutionid").alias("institution_id")).distinct())
    refs = t.paperrefs().select("citing_paperid", "cited_paperid")
    inbound = (restrict(refs, cohort, "cited_paperid", "paperid")
               .join(inst, F.col("citing_paperid") == inst["paperid"])
               .groupBy("institution_id").agg(F.count(F.lit(1)).alias("cited_by_institution")))
    outbound = (restrict(refs, cohort, "citing_paperid", "paperid")
                .join(inst, F.col("cited_paperid") == inst["paperid"])
                .groupBy("institution_id").agg(F.count(F.lit(1)).alias("citing_institution")))
    return (inbound.join(outbound, "institution_id", "full")
            .select("institution_id",
                    F.coalesce("cited_by_institution", F.lit(0)).cast("bigint").alias("cited_by_institution"),
                    F.coalesce("citing_institution", F.lit(0)).cast("bigint").alias("citing_institution")))
