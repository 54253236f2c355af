"""Graph-analysis jobs on the cohort citation graph and the co-authorship graph.

Alternative overview rankings (PageRank), groupings (connected components),
progressive expansion (k-hop neighbourhoods of the most cited papers), the
dense centre of the co-authorship graph (core numbers) and its clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import collaboration as K
from citeweave.operators import graph_algorithms as A
from citeweave.operators import reach
from citeweave.operators.clusters import modularity_clusters
from citeweave.plans.citation_jobs import cohort_graph, seed_ids
from citeweave.plans.collaboration_jobs import DEFAULT_PARAMS, GraphParams, authorships, collaboration_links
from citeweave.plans.common import PROJECT_COHORT, CohortSpec, out_folder
from citeweave.sources.tables import Tables


def citation_pagerank(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                      damping: float = 0.85) -> DataFrame:
    """PageRank of every node of the 2019-2024 cohort citation graph (repeats weigh more)."""
    g = cohort_graph(spark, data_dir, spec, 2019, 2024)
    return A.pagerank(g.nodes, g.links, damping)


def citation_components(spark: SparkSession, data_dir: str,
                        spec: CohortSpec = PROJECT_COHORT) -> DataFrame:
    """Weakly connected groups of the 2019-2024 cohort graph, isolated papers alone."""
    g = cohort_graph(spark, data_dir, spec, 2019, 2024)
    return A.connected_components(g.nodes, A.undirected_edges(g.links))


def citation_khop_neighborhood(spark: SparkSession, data_dir: str,
                               spec: CohortSpec = PROJECT_COHORT, k: int = 3,
                               n_seeds: int = 10) -> DataFrame:
    """Papers within ``k`` undirected hops of the most cited cohort papers."""
    g = cohort_graph(spark, data_dir, spec, 2019, 2024)
    return A.bfs_hops(seed_ids(g.nodes, n_seeds), A.undirected_edges(g.links), k)


def _collaboration_edges(spark: SparkSession, data_dir: str, spec: CohortSpec,
                         params: GraphParams) -> DataFrame:
    links = K.collaboration_links(authorships(spark, data_dir, spec), params.max_authors,
                                  params.min_shared_papers, with_papers=False)
    return A.undirected_edges(links)


def collaboration_components(spark: SparkSession, data_dir: str,
                             spec: CohortSpec = PROJECT_COHORT,
                             params: GraphParams = DEFAULT_PARAMS) -> DataFrame:
    """Connected groups of co-authors; each node labelled with the smallest author id."""
    edges = _collaboration_edges(spark, data_dir, spec, params)
    nodes = edges.selectExpr("explode(array(u, v)) as id").distinct()
    return A.connected_components(nodes, edges)


def collaboration_core_numbers(spark: SparkSession, data_dir: str,
                               spec: CohortSpec = PROJECT_COHORT,
                               params: GraphParams = DEFAULT_PARAMS) -> DataFrame:
    """Core number of every author in the co-authorship graph."""
    return A.core_numbers(_collaboration_edges(spark, data_dir, spec, params))


def collaboration_clusters(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                           params: GraphParams = DEFAULT_PARAMS, out_dir: str | None = None) -> DataFrame:
    """The cluster of every author in the co-authorship graph.

    Written with the network of clusters, which a viewer shows first and opens by zooming in.
    """
    root = out_folder(spark, "collaboration_clusters", out_dir)
    nodes, network = modularity_clusters(collaboration_links(spark, data_dir, spec, params))
    nodes.write.mode("overwrite").parquet(f"{root}/authors")
    authors = spark.read.schema(nodes.schema).parquet(f"{root}/authors")
    authors.select("cluster", "cluster_size").distinct().write.mode("overwrite").parquet(f"{root}/clusters")
    network.write.mode("overwrite").parquet(f"{root}/cluster_links")
    return authors


def paper_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many papers a click on each paper would load, for one, two and three citation steps."""
    return reach.paper_reach(Tables(spark, data_dir).paperrefs())
