"""The prefix tree of conversations: which openings they share, and what storing each opening once would save.

A node stands for the first turns of some conversations, from none (the root)
to all. The tree is found in blocks of ``BLOCK`` turns:

1. Every turn gets a digest of the conversation up to it. The digests at the
   ends of blocks group the conversations, many turns at a time.
2. Where only one block follows an opening, all conversations that go on share
   its turns, and each turn in it is a node at once. Only blocks with siblings
   are compared turn by turn, to find where they part.

Sums over a node's subtree need no walk through the tree. A conversation is
the first of all nodes on its path from some depth on; above that depth it
repeats a smaller conversation. Adding up what its members repeat gives what a
subtree saves, and counting members that are first of a childless node gives
its leaves.

Conversations are ordered by turn, null first; turns of equal number by role
and text digest. Null roles and texts count as empty. A repeated row is a turn
of its own. Extra columns are ignored. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.session import materialize

BLOCK = 8
ID_RANGE = 1 << 16


def _pair(left: Column, right: Column) -> Column:
    return F.struct(left.alias("a"), right.alias("b"))


def _root() -> Column:
    return _pair(F.lit(0).cast("long"), F.lit(0).cast("long"))


def _blocks(turns: DataFrame) -> DataFrame:
    """``conv_id, above, chain, steps``: each block's digests before and after it, and its turns.

    A prefix's digest is the exclusive-or of two 64-bit hashes of each turn and its depth.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "a", "b")
    rows = (turns.select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
                         F.xxhash64(text, F.lit(1), role).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
            .withColumn("depth", F.row_number().over(order).cast("long"))
            .withColumns({"own_a": F.xxhash64("depth", "a", "b"), "own_b": F.xxhash64("b", "a", "depth")})
            .withColumns({"all_a": F.bit_xor("own_a").over(order.rowsBetween(Window.unboundedPreceding, 0)),
                          "all_b": F.bit_xor("own_b").over(order.rowsBetween(Window.unboundedPreceding, 0))}))
    step = F.struct("depth", _pair(F.col("all_a"), F.col("all_b")).alias("at"),
                    _pair(F.col("all_a").bitwiseXOR(F.col("own_a")), F.col("all_b").bitwiseXOR(F.col("own_b"))).alias("parent"),
                    "bytes")
    blocks = (rows.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(step)).alias("steps")))
    return blocks.select("conv_id", "block", F.col("steps")[0]["parent"].alias("above"),
                         F.element_at("steps", -1)["at"].alias("chain"), "steps")


def _by_turn(blocks: DataFrame, alone: DataFrame, value: Column, *sums: Column) -> DataFrame:
    """Rows for each turn of the distinct ``blocks``; turns of blocks with siblings are grouped by digest."""
    rows = (blocks.join(alone, "chain", "left").select("alone", F.explode(value).alias("node"))
            .select("alone", "node.*"))
    columns = [c for c in rows.columns if c != "alone"]
    apart = rows.where("alone").select(columns)
    return apart.unionByName(rows.where("alone is null").groupBy("at").agg(*sums).select(columns))


def _nodes(blocks: DataFrame, alone: DataFrame) -> DataFrame:
    """``at, parent, depth, bytes, conv_id, n_convs`` of every node but the root."""
    distinct = blocks.groupBy("chain").agg(F.any_value("steps").alias("steps"), F.min("conv_id").alias("conv_id"),
                                           F.count(F.lit(1)).alias("n_convs"))
    value = F.transform("steps", lambda s: F.struct(s["at"].alias("at"), s["parent"].alias("parent"), s["depth"].alias("depth"),
                                                    "conv_id", "n_convs"))
    return _by_turn(distinct, alone, value, F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"),
                    F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))


def _subtree_sums(blocks: DataFrame, alone: DataFrame, first_of: DataFrame) -> DataFrame:
    """``at, n_leaves, saved_tokens``; ``first_of`` tells from which depth on a conversation is its nodes' first."""
    rows = (blocks.join(first_of, "conv_id", "left")
            .withColumn("own_from", F.coalesce("own_from", F.lit((1 << 63) - 1)))
            .withColumn("leaf", F.coalesce("leaf", F.lit(0))))
    repeated = F.aggregate("steps", F.lit(0).cast("long"), lambda total, s: total + F.when(
        s["depth"] < F.col("own_from"), s["bytes"]).otherwise(0))
    later = Window.partitionBy("conv_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    rows = (rows.withColumn("repeated", repeated)
            .withColumn("later", F.coalesce(F.sum("repeated").over(later), F.lit(0))))
    distinct = rows.groupBy("chain").agg(
        F.any_value("steps").alias("steps"), F.count(F.lit(1)).alias("n"), F.min("own_from").alias("own_from"),
        F.sum("later").alias("later"), F.sum("leaf").alias("n_leaves"))

    def saved_from(step: Column) -> Column:
        # At most one member is first of a node, so all others repeat its turn.
        return F.aggregate("steps", F.col("later"), lambda total, s: total + F.when(
            s["depth"] >= step["depth"],
            s["bytes"] * (F.col("n") - (F.col("own_from") <= s["depth"]).cast("long"))).otherwise(0))

    value = F.transform("steps", lambda s: F.struct(s["at"].alias("at"), "n_leaves", saved_from(s).alias("saved_tokens")))
    return _by_turn(distinct, alone, value, F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _ends_digests(ends: DataFrame) -> DataFrame:
    """``at, ends_sha256`` of the conversations (``at, conv_id``) that end at a node.

    Ids are joined to text for each range of ids; the ranges of a node are
    then hashed in order as they stream by, so no node's ids are held at once.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = (ends.groupBy("at", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(ids.alias("ids"))
              .select("at.a", "at.b", "range", "ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, state.hexdigest())])

    hashed = ranges.repartition("a", "b").sortWithinPartitions("a", "b", "range").mapInArrow(
        digest, "a long, b long, ends_sha256 string")
    return hashed.select(_pair(F.col("a"), F.col("b")).alias("at"), "ends_sha256")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), r, strict=True)) for r in rows],
                                      pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` lists all ids (``conv_id``) if some have no turns.
    Columns: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_tokens``
    (over the subtree; bytes that would not be stored again), ``ends_sha256``
    (of the ids that end here).
    """
    blocks = materialize(_blocks(turns))
    alone = (blocks.groupBy("above").agg(F.min("chain").alias("chain"), F.max("chain").alias("last"))
             .where(F.col("chain") == F.col("last")).select("chain", F.lit(True).alias("alone")))
    nodes = _nodes(blocks, alone)
    children = nodes.groupBy(F.col("parent").alias("at")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "at", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    first_of = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"),
                                            F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    sums = _subtree_sums(blocks, alone, first_of)

    ends = blocks.groupBy("conv_id").agg(F.max_by("chain", "block").alias("at"))
    if conversations is not None:
        ends = conversations.select("conv_id").distinct().join(ends, "conv_id", "left")
    ends = materialize(ends.select("conv_id", F.coalesce("at", _root()).alias("at")))

    below = materialize(nodes.join(sums, "at"))
    least = ends.agg(F.min("conv_id")).scalar()
    parents = nodes.select(F.col("at").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = (below.where("depth > 1").join(parents, "parent")
              .unionByName(below.where("depth = 1").withColumn("parent_conv_id", least)))
    top = (below.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                        F.sum("saved_tokens").alias("saved_tokens"))
           .select(_root().alias("at"), F.lit(None).cast("long").alias("parent_conv_id"), F.lit(0).cast("long").alias("depth"),
                   least.alias("conv_id"), ends.agg(F.count(F.lit(1))).scalar().alias("n_convs"), "n_children",
                   F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))
           .where("n_convs > 0"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return (linked.select("at", *columns).unionByName(top.select("at", *columns)).join(_ends_digests(ends), "at", "left")
            .select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
