"""Clusters of a weighted network by modularity, merged in parallel on an ever coarser graph.

Every node starts as a cluster. In each round, a cluster picks the neighbour
with which merging raises modularity most. Two clusters that pick each other
merge. Others join their pick if a coin toss makes them join and lets the pick
wait, so that many small clusters can join a large one at once; each must gain
even if all who picked the same cluster join. Modularity therefore rises in
every round. What is left after many rounds are hubs with very many neighbours,
which would take in one partner a round; from then on, others may join a hub
together with its partner. The links are then summed up between the merged
clusters, so rounds get cheaper, and the last links are the network of clusters.

A cluster's picks are aggregated, never collected, so an author with very many
co-authors is no hot group. Rounds are written to the shared output folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.session import output_dir

# Most networks are done before.
PAIRING_ROUNDS = 30


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written and read again; unlike a checkpoint, the copy tells Spark its size."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _waits(cluster: str, step: int) -> Column:
    return F.pmod(F.xxhash64(cluster, F.lit(step)), 2) == 0


def _moved(rows: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    """``rows`` with the ids in ``column`` replaced by what ``moves`` (``id, into``) merges them into."""
    return (rows.join(moves.withColumnRenamed("id", column), column, "left")
            .withColumn(column, F.coalesce("into", column)).drop("into"))


def _picks(links: DataFrame, total: float) -> DataFrame:
    """``id, pick, weight, own, other``: each cluster's best partner, and both total weights."""
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), "weight")
    strength = ends.groupBy("id").agg(F.sum("weight").alias("strength"))
    rows = (links.where("a != b").join(strength.withColumnsRenamed({"id": "a", "strength": "a_total"}), "a")
            .join(strength.withColumnsRenamed({"id": "b", "strength": "b_total"}), "b")
            .withColumn("gain", F.col("weight") - F.col("a_total") * F.col("b_total") / (2 * total))
            .where(F.col("gain") > 1e-9 * F.col("weight")))
    tie = F.xxhash64("a", "b")

    def seen_from(end: str, other: str) -> Column:
        return F.struct(F.col(end).alias("id"), F.struct("gain", tie.alias("tie"), F.col(other).alias("pick"), "weight",
                                                         F.col(f"{end}_total").alias("own"), F.col(f"{other}_total").alias("other")).alias("best"))
    both = rows.select(F.explode(F.array(seen_from("a", "b"), seen_from("b", "a"))).alias("x")).select("x.*")
    return both.groupBy("id").agg(F.max("best").alias("best")).select("id", "best.pick", "best.weight", "best.own", "best.other")


def _merges(picks: DataFrame, total: float, step: int) -> DataFrame:
    """``id, into``: the clusters that join another one in this round."""
    answers = picks.select(F.col("id").alias("pick"), F.col("pick").alias("answer"))
    crowded = step >= PAIRING_ROUNDS
    # Of two clusters that pick each other, one leaves and one stays. A hub stays, as others are to follow it.
    lighter = (F.col("own") < F.col("other")) | ((F.col("own") == F.col("other")) & (F.col("id") > F.col("pick")))
    leaves = F.col("mutual") & (lighter if crowded else F.col("id") > F.col("pick"))
    paired = (picks.join(answers, "pick").withColumn("mutual", F.col("answer") == F.col("id"))
              .withColumn("leaves", leaves))
    settled = paired.where("mutual").select(F.col("id").alias("pick"), (~F.col("leaves") & F.lit(crowded)).alias("open"))
    follows = ~F.col("mutual") & ~_waits("id", step) & F.coalesce("open", _waits("pick", step))
    joining = paired.join(settled, "pick", "left").where(F.col("leaves") | follows)
    crowd = joining.groupBy("pick").agg(F.sum("own").alias("crowd"))
    least_gain = F.col("weight") - F.col("own") * (F.col("other") + F.col("crowd") - F.col("own")) / (2 * total)
    return joining.join(crowd, "pick").where(F.col("leaves") | (least_gain > 0)).select("id", F.col("pick").alias("into"))


def _last_targets(moves: DataFrame, root: str) -> DataFrame:
    """Follow ``moves`` to the clusters that stay; each join doubles the steps taken."""
    step = 0
    while True:
        onward = moves.select(F.col("id").alias("into"), F.col("into").alias("next"))
        ahead = moves.join(onward, "into", "left")
        if ahead.where("next is not null").isEmpty():
            return moves
        moves = _stored(ahead.select("id", F.coalesce("next", "into").alias("into")), f"{root}/targets{step}")
        step += 1


def modularity_clusters(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clusters of the ends of ``links`` (``source, target, weight``), and the network of clusters.

    The first table has ``id, cluster, cluster_size``, where ``cluster`` is the
    smallest id in it; the second has ``source, target, weight`` with the links
    inside a cluster as one link from it to itself. No cluster joins nodes that
    no path of links connects.
    """
    root = output_dir(links.sparkSession, "clusters")
    current = _stored(links.groupBy(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b"))
                      .agg(F.sum("weight").cast("double").alias("weight")), f"{root}/links")
    nodes = current.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    total = current.agg(F.sum("weight")).first()[0]
    moves, step = [nodes.select("id", F.col("id").alias("into")).limit(0)], 0
    while True:
        picks = _stored(_picks(current, total or 1.0), f"{root}/best{step}")
        if picks.isEmpty():
            break
        moves.append(_stored(_merges(picks, total, step), f"{root}/moves{step}"))
        joined = _moved(_moved(current, moves[-1], "a"), moves[-1], "b")
        current = _stored(joined.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                          .agg(F.sum("weight").alias("weight")), f"{root}/links{step}")
        step += 1
    into = _last_targets(_stored(reduce(DataFrame.unionByName, moves), f"{root}/moves"), root)
    placed = _moved(nodes.select("id", F.col("id").alias("part")), into, "part")
    names = placed.groupBy("part").agg(F.min("id").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    named = names.select(F.col("part").alias("id"), F.col("cluster").alias("into"))
    network = _moved(_moved(current, named, "a"), named, "b").select(
        F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target"), "weight")
    return placed.join(names, "part").select("id", "cluster", "cluster_size"), network
