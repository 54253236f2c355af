"""Groups of similar sets: from pairs that may be similar to documents that links join.

A search for similar sets ends with pairs that may be linked. Three steps make
exact groups of them:

1. ``components`` joins the pairs to candidate groups.
2. ``link_within`` finds the links inside each candidate group. A group that
   fits a task is one task's work. A larger one is cut into pieces, and a few
   pivots go to each piece. Near copies mostly hang together through the
   pivots; only sets that did not come to the largest part of their group meet
   all other pieces. No link is missed, and no set is copied to every piece
   because its group is large.
3. ``name_documents`` brings the groups back to the documents.

Sets are known by a ``digest``, a 64-bit hash. Equal sets are one set.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.session import materialize

PIECE_BYTES = 48 << 20
PIVOTS = 64


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every end of ``edges`` (``u, v``); a component is named by one of its ids.

    Each round merges every node with its least neighbour and keeps the edges
    between merged nodes. As ids are hashes, a constant share of the nodes
    disappears in a round, and near copies that share a neighbour need one.
    """
    merged = []
    left = materialize(edges.where("u != v").select("u", "v").distinct())
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = materialize(both.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("v"))
                            .select("id", F.least("id", "v").alias("component")))
        merged.append(least)
        moved = left
        for end in ("u", "v"):
            moved = (moved.join(least.withColumnsRenamed({"id": end, "component": "new"}), end)
                     .drop(end).withColumnRenamed("new", end))
        left = materialize(moved.where("u != v").select("u", "v").distinct())
    if not merged:
        return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).limit(0)
    found = merged.pop()
    while merged:
        later = found.select(F.col("id").alias("component"), F.col("component").alias("last"))
        found = (merged.pop().join(later, "component", "left")
                 .select("id", F.coalesce("last", "component").alias("component")))
    return found


def _each(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def link_within(groups: DataFrame, with_sets: Callable[[DataFrame], DataFrame],
                link: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """``digest, component`` of every set in the candidate ``groups`` (``digest, group, bytes``).

    ``with_sets`` joins what ``link`` needs by ``digest``. ``link`` takes some
    sets of one group and returns ``digest, least``, where sets that links join
    have the same least digest.
    """
    def linked(places: DataFrame) -> DataFrame:
        return with_sets(places).groupBy("group", "piece", "part").applyInArrow(link, "digest long, least long")

    sizes = groups.groupBy("group").agg(F.sum("bytes").alias("total"), F.count(F.lit(1)).alias("n"))
    placed = materialize(groups.join(sizes, "group").select(
        "digest", "group", "bytes", "n", F.least("n", F.ceil(F.col("total") / PIECE_BYTES)).alias("pieces"))
        .withColumn("piece", F.pmod(F.xxhash64("digest"), "pieces")))
    own = placed.select("digest", "group", "piece", F.lit(0).cast("long").alias("part"))
    large = placed.where("pieces > 1")
    if large.isEmpty():
        return linked(own).withColumnRenamed("least", "component")

    pivots = (large.where(F.pmod("digest", F.greatest(F.lit(1), F.floor(F.col("n") / PIVOTS))) == 0)
              .select("digest", "group", _each(F.col("pieces")).alias("piece"), F.lit(0).cast("long").alias("part")))
    links = materialize(linked(own.unionByName(pivots).distinct()))
    parts = components(links.select(F.col("digest").alias("u"), F.col("least").alias("v")))
    known = materialize(large.join(parts.withColumnRenamed("id", "digest"), "digest", "left")
                        .withColumn("component", F.coalesce("component", "digest")))
    largest = (known.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("largest")))
    rest = known.join(largest, "group").where(F.col("component") != F.col("largest"))
    shares = rest.groupBy("group").agg(F.least(F.count(F.lit(1)), F.ceil(F.sum("bytes") / PIECE_BYTES)).alias("parts"))
    rest = rest.join(shares, "group").withColumn("part", F.pmod(F.xxhash64("digest", F.lit(1)), "parts"))
    meeting = (rest.select("digest", "group", _each(F.col("pieces")).alias("piece"), "part")
               .unionByName(known.join(shares, "group").select("digest", "group", "piece", _each(F.col("parts")).alias("part"))))
    links = links.unionByName(linked(meeting.distinct()))
    found = components(links.select(F.col("digest").alias("u"), F.col("least").alias("v")))
    return (groups.select("digest").join(found.withColumnRenamed("id", "digest"), "digest", "left")
            .select("digest", F.coalesce("component", "digest").alias("component")))


def name_documents(rows: DataFrame, linked: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of ``rows`` (``doc_id, size, digest``), named by the least doc_id.

    Sets that are not in ``linked`` (``digest, component``) have no partner;
    documents without a digest have no set and stand alone.
    """
    least = (rows.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("least_id"))
             .join(linked, "digest", "left").withColumn("component", F.coalesce("component", "digest")))
    named = least.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_digest = least.join(named, "component").select("digest", "component_id")
    return rows.select("doc_id", "size", "digest").join(by_digest, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
