"""Co-authorship jobs: recent cohort authorships to a weighted author graph and its exports.

The recent cohort is the cohort extract from 2019 (non-retracted rows). Its
authorships include co-authors from any institution. The graph keeps papers
with 2 to ``max_authors`` authors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import bundle as B
from citeweave.operators import collaboration as K
from citeweave.operators.citation import Graph
from citeweave.operators.cohort import first_paper_rows
from citeweave.plans.citation_jobs import graph_totals, materialized, write_manifest
from citeweave.plans.common import PROJECT_COHORT, CohortSpec, out_folder, recent_cohort_ids
from citeweave.sources import files as io
from citeweave.session import materialize
from citeweave.sources.tables import Tables

AUTHOR_NODE_COLS = ["id", "name", "paper_count", "collaborator_count", "type"]
AUTHOR_LINK_COLS = ["source", "target", "weight", "shared_paper_count", "shared_papers", "type"]


def author_rank() -> list:
    """Most papers first, then most collaborators, ties by id."""
    return [F.desc("paper_count"), F.desc("collaborator_count"), F.asc("id")]


# A part of this size loads in a browser without a noticeable wait.
PART_BYTES = 65536


@dataclass(frozen=True)
class GraphParams:
    max_authors: int = 60
    min_shared_papers: int = 1
    min_author_papers: int = 1


DEFAULT_PARAMS = GraphParams()


def authorships(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                start_year: int = 2019) -> DataFrame:
    t = Tables(spark, data_dir)
    return K.cohort_authorships(t.author_papers(), materialize(recent_cohort_ids(t, spec, start_year)))


def author_graph(rows: DataFrame, params: GraphParams = DEFAULT_PARAMS,
                 ordered: bool = False) -> Graph:
    """Authors and their links; links to authors below ``min_author_papers`` are left out.

    The links are stored before the nodes are derived from them, so author
    pairs are generated once.
    """
    links = materialize(K.collaboration_links(rows, params.max_authors, params.min_shared_papers))
    nodes = K.collaboration_nodes(rows, links, params.max_authors, params.min_author_papers,
                                  ordered=ordered)
    if params.min_author_papers <= 1:
        return Graph(nodes, links)
    nodes = materialize(nodes)
    links = materialize(K.prune_dangling(links, nodes))
    nodes = K.count_collaborators(nodes, links)
    return Graph(nodes.orderBy(*author_rank()) if ordered else nodes, links)


def cohort_authorships(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                       out_dir: str | None = None) -> DataFrame:
    """Distinct named authorships of the recent cohort papers, written as CSV."""
    path = out_folder(spark, "cohort_authorships", out_dir) + "/authorships"
    rows = authorships(spark, data_dir, spec)
    io.write_csv(rows, path)
    return io.read_csv(spark, path, rows.schema)


def team_sizes(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT) -> DataFrame:
    """Distinct named authors of each recent cohort paper."""
    return K.team_sizes(authorships(spark, data_dir, spec))


def collaboration_links(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                        params: GraphParams = DEFAULT_PARAMS) -> DataFrame:
    """Weighted co-authorship links over papers with 2 to ``max_authors`` authors."""
    return K.collaboration_links(authorships(spark, data_dir, spec), params.max_authors,
                                 params.min_shared_papers)


def collaboration_nodes(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                        params: GraphParams = DEFAULT_PARAMS) -> DataFrame:
    """Linked authors with name, paper count and collaborator count."""
    return author_graph(materialize(authorships(spark, data_dir, spec)), params, ordered=True).nodes


def prune_dangling_links(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                         params: GraphParams = GraphParams(min_author_papers=2),
                         out_dir: str | None = None) -> DataFrame:
    """Links among authors with at least two papers; the authors are written beside them."""
    root = out_folder(spark, "prune_dangling_links", out_dir)
    g = author_graph(materialize(authorships(spark, data_dir, spec)), params)
    g.nodes.write.mode("overwrite").parquet(f"{root}/nodes")
    return g.links.select(*AUTHOR_LINK_COLS)


def collaboration_summary(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                          params: GraphParams = DEFAULT_PARAMS) -> DataFrame:
    """Build metadata: paper totals around the team cap, node and link totals, thresholds."""
    rows = materialize(authorships(spark, data_dir, spec))
    g = author_graph(rows, params)
    return K.collaboration_summary(rows, g.nodes, g.links, params.max_authors,
                                   params.min_shared_papers, params.min_author_papers)


GRAPH_TITLE = "co-authorship graph"
GRAPH_DESCRIPTION = ("Who published with whom in the recent cohort. A link's weight is the number of "
                     "shared papers; papers above the team-size limit make no links.")


def collaboration_network_export(spark: SparkSession, data_dir: str,
                                 spec: CohortSpec = PROJECT_COHORT,
                                 params: GraphParams = DEFAULT_PARAMS,
                                 out_dir: str | None = None) -> DataFrame:
    """Write authorships CSV and the ``{metadata, nodes, links}`` document; count records read back."""
    root = out_folder(spark, "collaboration_network_export", out_dir)
    rows = authorships(spark, data_dir, spec)
    io.write_csv(rows, f"{root}/authorships")
    rows = materialize(io.read_csv(spark, f"{root}/authorships", rows.schema))
    g = author_graph(rows, params)
    g = materialized(g)
    summary = K.collaboration_summary(rows, g.nodes, g.links, params.max_authors,
                                      params.min_shared_papers, params.min_author_papers)
    meta = summary.select(F.lit(spec.institution + " " + GRAPH_TITLE).alias("title"),
                          F.lit(GRAPH_DESCRIPTION).alias("description"),
                          F.lit(f"{root}/authorships").alias("source_file"), "*")
    B.write_node_link(g.nodes.select(*AUTHOR_NODE_COLS), g.links.select(*AUTHOR_LINK_COLS),
                      f"{root}/network_json", metadata=meta)
    recs = B.read_node_link_records(spark, f"{root}/network_json")
    return (recs.groupBy(F.when(F.col("kind") == "node", "nodes").otherwise("links").alias("part"))
            .agg(F.count(F.lit(1)).alias("record_count")))


def collaboration_overview(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                           k: int = 1000, params: GraphParams = DEFAULT_PARAMS) -> DataFrame:
    """The ``k`` leading authors and, per author, links to other overview authors."""
    ov = B.graph_overview(author_graph(materialize(authorships(spark, data_dir, spec)), params), k, author_rank())
    deg = K.link_ends(ov.links).groupBy("authorid").agg(F.count(F.lit(1)).alias("overview_degree"))
    return (ov.nodes.join(deg, ov.nodes["id"] == deg["authorid"], "left")
            .select("id", "rank", "paper_count",
                    F.coalesce("overview_degree", F.lit(0)).cast("bigint").alias("overview_degree")))


def sharded_links(g: Graph, budget: int, buckets: int) -> DataFrame:
    costed = B.link_costs(g, AUTHOR_NODE_COLS, AUTHOR_LINK_COLS)
    return B.assign_parts(costed, "_cost", ["source", "target"], budget, buckets)


def shard_graph(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                params: GraphParams = DEFAULT_PARAMS, budget_bytes: int = PART_BYTES,
                out_dir: str | None = None) -> DataFrame:
    """Assign every link to a part whose node-link document fits the budget; write the parts."""
    root = out_folder(spark, "shard_graph", out_dir)
    rows = materialize(authorships(spark, data_dir, spec))
    g = author_graph(rows, params)
    g = materialized(g)
    placed = materialize(sharded_links(g, budget_bytes, spark.sparkContext.defaultParallelism))
    B.write_documents(B.part_documents(placed), f"{root}/parts")
    placed.select("source", "target", "part").write.mode("overwrite").parquet(f"{root}/assignment")
    return spark.read.parquet(f"{root}/assignment")


def collaboration_bundle(spark: SparkSession, data_dir: str, root: str,
                         spec: CohortSpec = PROJECT_COHORT, params: GraphParams = DEFAULT_PARAMS,
                         k: int = 1000, budget_bytes: int = PART_BYTES) -> DataFrame:
    """Write overview, parts and manifest of the co-authorship graph under ``root``."""
    rows = materialize(authorships(spark, data_dir, spec))
    g = author_graph(rows, params)
    g = materialized(g)
    ov = B.graph_overview(g, k, author_rank())
    B.write_documents(B.graph_document(Graph(ov.nodes.drop("rank"), ov.links),
                                       AUTHOR_NODE_COLS, AUTHOR_LINK_COLS), f"{root}/overview")
    placed = materialize(sharded_links(g, budget_bytes, spark.sparkContext.defaultParallelism))
    B.write_documents(B.part_documents(placed), f"{root}/parts")
    totals = graph_totals(g)
    files = B.written_files(spark, f"{root}/overview", root).withColumn("role", F.lit("overview")) \
        .unionByName(B.written_files(spark, f"{root}/parts", root).withColumn("role", F.lit("part")))
    write_manifest(files.select("file", "role", "nodes", "links", "bytes"), totals, root,
                   "author_collaboration_network", budget_bytes)
    return spark.read.parquet(f"{root}/manifest_files")


def collaboration_graph_bundle(spark: SparkSession, data_dir: str,
                               spec: CohortSpec = PROJECT_COHORT,
                               params: GraphParams = DEFAULT_PARAMS, k: int = 1000,
                               budget_bytes: int = PART_BYTES,
                               out_dir: str | None = None) -> DataFrame:
    """Write the co-authorship bundle; one row per part with its link count."""
    root = out_folder(spark, "collaboration_graph_bundle", out_dir)
    files = collaboration_bundle(spark, data_dir, root, spec, params, k, budget_bytes)
    parts = files.where(F.col("role") == "part")
    return parts.select(F.regexp_extract("file", r"part=(\d+)", 1).cast("int").alias("part"),
                        "links")


def graph_manifest(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                   params: GraphParams = DEFAULT_PARAMS, k: int = 1000,
                   budget_bytes: int = PART_BYTES, out_dir: str | None = None) -> DataFrame:
    """Per-file counts of a written co-authorship bundle (overview and parts)."""
    root = out_folder(spark, "graph_manifest", out_dir)
    return collaboration_bundle(spark, data_dir, root, spec, params, k, budget_bytes)


def top_collaborators_per_author(spark: SparkSession, data_dir: str,
                                 spec: CohortSpec = PROJECT_COHORT, k: int = 5,
                                 params: GraphParams = DEFAULT_PARAMS) -> DataFrame:
    """Each author's ``k`` heaviest collaborators with their rank."""
    links = K.collaboration_links(authorships(spark, data_dir, spec), params.max_authors,
                                  params.min_shared_papers, with_papers=False)
    return K.top_collaborators(links, k)


def author_yearly_activity(spark: SparkSession, data_dir: str,
                           spec: CohortSpec = PROJECT_COHORT) -> DataFrame:
    """Papers per author and publication year over the recent cohort's authorships.

    A paper's year is that of its first papers row; name variants of one
    author count a paper once. Shown when a user clicks an author node.
    """
    t = Tables(spark, data_dir)
    recent = materialize(recent_cohort_ids(t, spec))
    members = K.memberships(K.cohort_authorships(t.author_papers(), recent))
    years = (first_paper_rows(t.papers(ordered=True), recent)
             .where(F.col("year").isNotNull()).select("paperid", "year"))
    return (members.join(years, "paperid").groupBy("authorid", "year")
            .agg(F.count(F.lit(1)).alias("paper_count")))
