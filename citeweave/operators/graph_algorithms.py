"""Iterative graph algorithms as DataFrame loops.

Each round is a few joins and aggregates over the edge table; no adjacency
list is collected for a node. Every round's result is checkpointed to the
session's checkpoint folder (reliable storage), which cuts the lineage so that
a lost executor recomputes one round, not the whole loop. Convergence tests
are scalar aggregates.

* ``connected_components`` – alternating large-star / small-star rounds
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
  which converge in O(log^2 n) rounds whatever the graph's diameter.
* ``pagerank`` – power iteration; the mass of nodes without out-links is restored at the end.
* ``bfs_hops`` – frontier expansion for k hops.
* ``core_numbers`` – h-index updates of neighbour estimates (Montresor et
  al., "Distributed k-Core Decomposition", 2013); the h-index is taken from a
  per-node histogram of neighbour estimates, so a hub's neighbours are never
  gathered into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected_edges(links: DataFrame, src: str = "source", dst: str = "target") -> DataFrame:
    """Distinct unordered pairs ``(u, v)`` with ``u < v``; self-loops dropped."""
    return (links.where(F.col(src) != F.col(dst))
            .select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _edge_state(edges: DataFrame) -> tuple:
    """Count and checksums of distinct edges; two rounds with equal ones have the same edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                           F.bit_xor(F.xxhash64("v", F.lit(1), "u"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component, component_size``; ``component`` is the smallest id in it.

    ``nodes`` has an ``id`` column (isolated nodes form their own component);
    ``edges`` are undirected pairs ``(u, v)``.
    """
    e = _checkpoint(edges.select("u", "v"))
    state = _edge_state(e)
    while True:
        # Large star: connect every larger neighbour of u to u's smallest neighbour.
        both = _both_ways(e)
        m = both.groupBy("u").agg(F.min("v").alias("_m"))
        m = m.select("u", F.least("u", "_m").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(m, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        e = undirected_edges(large, "u", "v")
        # Small star: connect u and its smaller neighbours to the smallest of them.
        both = _both_ways(e)
        smaller = both.where(F.col("v") < F.col("u"))
        m = smaller.groupBy("u").agg(F.min("v").alias("m"))
        small = (smaller.join(m, "u").select(F.col("v").alias("u"), "m")
                 .unionByName(m.select("u", "m")))
        e = _checkpoint(undirected_edges(small.select("u", F.col("m").alias("v")), "u", "v"))
        before, state = state, _edge_state(e)
        if state == before:
            break
    labels = _both_ways(e).groupBy("u").agg(F.min("v").alias("_m"))
    labels = labels.select(F.col("u").alias("id"), F.least("u", "_m").alias("component"))
    out = (nodes.select("id").distinct().join(labels, "id", "left")
           .select("id", F.coalesce("component", "id").alias("component")))
    sizes = out.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return out.join(sizes, "component").select("id", "component", "component_size")


def pagerank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 500, src: str = "source", dst: str = "target",
             checkpoint_every: int = 10) -> DataFrame:
    """``id, rank`` solving the PageRank equations with weighted links.

    Self-loops are dropped; a link repeated m times has weight m. Rank of
    nodes without out-links is spread evenly over all nodes, which only scales
    the solution: the loop leaves that mass out, and ranks are scaled to sum
    to 1 at the end. Iterates until the ranks change by less than ``tol`` in
    sum; if that takes more than ``max_iter`` rounds, it raises an error.

    Ranks are joined by sorting: a broadcast in each of many rounds would send
    them through the driver every time.
    """
    w = (links.where(F.col(src) != F.col(dst)).groupBy(F.col(src).alias("s"), F.col(dst).alias("d"))
         .agg(F.count(F.lit(1)).cast("double").alias("w")))
    out_w = w.groupBy("s").agg(F.sum("w").alias("_total"))
    edges = _checkpoint(w.join(out_w, "s").select("s", "d", (F.col("w") / F.col("_total")).alias("f")))
    ids = _checkpoint(nodes.select("id").distinct())
    n = ids.count()
    if n == 0:
        return ids.select("id", F.lit(0.0).alias("rank"))
    start = (1 - damping) / n
    ranks = ids.withColumn("rank", F.lit(start))
    for i in range(1, max_iter + 1):
        contrib = (edges.join(ranks.select(F.col("id").alias("s"), "rank").hint("merge"), "s")
                   .groupBy(F.col("d").alias("id")).agg(F.sum(F.col("f") * F.col("rank")).alias("_c")))
        # A round's plan refers to the ranks before it once, so plans grow
        # linearly between checkpoints.
        new = ids.join(contrib.hint("merge"), "id", "left").select(
            "id", (F.lit(start) + damping * F.coalesce("_c", F.lit(0.0))).alias("rank"))
        new = _checkpoint(new) if i % checkpoint_every == 0 else new.cache()
        total, change = (new.join(ranks.select("id", F.col("rank").alias("_old")).hint("merge"), "id")
                         .agg(F.sum("rank"), F.sum(F.abs(F.col("rank") - F.col("_old")))).first())
        ranks.unpersist()
        ranks = new
        if change < tol * total:
            return ranks.select("id", (F.col("rank") / total).alias("rank"))
    raise RuntimeError(f"PageRank did not converge in {max_iter} rounds")


def bfs_hops(seeds: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """``id, hops``: least undirected distance (at most ``k``) from any seed."""
    both = _checkpoint(_both_ways(edges))
    dist = seeds.select("id").distinct().withColumn("hops", F.lit(0))
    frontier = dist.select("id")
    for h in range(1, k + 1):
        reached = (frontier.join(both, frontier["id"] == both["u"]).select(F.col("v").alias("id"))
                   .distinct())
        new = _checkpoint(reached.join(dist, "id", "left_anti"))
        dist = _checkpoint(dist.unionByName(new.withColumn("hops", F.lit(h))))
        frontier = new
    return dist.select("id", F.col("hops").cast("int"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """``id, core`` for every end of an undirected simple graph ``(u, v)``."""
    both = _checkpoint(_both_ways(edges))
    est = _checkpoint(both.groupBy(F.col("u").alias("id")).agg(F.count(F.lit(1)).alias("est")))
    while True:
        nbr = both.join(est.select(F.col("id").alias("v"), F.col("est").alias("e")), "v")
        hist = nbr.groupBy("u", "e").agg(F.count(F.lit(1)).alias("c"))
        w = Window.partitionBy("u").orderBy(F.desc("e")).rowsBetween(Window.unboundedPreceding, 0)
        h = (hist.withColumn("cum", F.sum("c").over(w))
             .groupBy(F.col("u").alias("id")).agg(F.max(F.least("e", "cum")).alias("h")))
        new = _checkpoint(est.join(h, "id", "left")
                          .select("id", F.least("est", F.coalesce("h", "est")).alias("est")))
        changed = new.join(est.withColumnRenamed("est", "_old"), "id") \
            .where(F.col("est") != F.col("_old")).limit(1).count()
        est = new
        if changed == 0:
            break
    return est.select("id", F.col("est").cast("int").alias("core"))
