"""Graph export for the browser: node-link documents, overviews, byte-limited parts.

*Node-link document.* A whole graph can be larger than one task should hold,
so it is written as an ordered folder of part files whose byte concatenation
is one JSON document ``{[metadata,] nodes: [...], links: [...]}``. Each record
is one line; range partitioning on (section, key) keeps the sections in order
across part files, so every task writes its own slice and nothing is gathered.

*Parts.* ``assign_parts`` cuts a graph into parts whose compact document stays
under a byte budget. A link's cost is the UTF-8 size of its record plus the
records of both its ends plus separators. With a global order of links and
the exclusive running sum ``S`` of costs, link ``i`` goes to part
``floor(S_i / C) + 1`` where ``C = budget - envelope - max_cost``. A part then
holds costs summing to less than ``C + max_cost``, so it never overflows. When
no single cost exceeds ``C`` no part number is skipped; otherwise (budgets
under about twice the largest record) the parts are renumbered densely. The running
sum is computed in two levels (per hash bucket, then bucket offsets from a
table with one row per bucket), never in one global window.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.operators.citation import Graph
from citeweave.session import materialize

ENVELOPE = '{"nodes":[],"links":[]}'
# The text writer ends each document with one line break.
ENVELOPE_BYTES = len(ENVELOPE.encode("utf-8")) + 1
MIB = 1024 * 1024


def record_json(df: DataFrame, cols: list[str] | None = None) -> Column:
    """Compact JSON text of a row's columns, nulls written as null."""
    cols = cols or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def write_node_link(nodes: DataFrame, links: DataFrame, path: str,
                    metadata: DataFrame | None = None, partitions: int | None = None) -> str:
    """Write ``{[metadata,] nodes, links}`` as ordered part files under ``path``.

    ``metadata`` is an optional one-row DataFrame embedded as the first field.
    Concatenating the part files in name order gives the JSON document. Records
    are sorted by their own text; identical records (repeated links) are
    grouped with a count, so exactly one line per section lacks the leading
    comma whatever the order of computation.
    """
    spark = nodes.sparkSession
    body = (nodes.select(F.lit(1).alias("_s"), record_json(nodes).alias("_rec"))
            .unionByName(links.select(F.lit(3).alias("_s"), record_json(links).alias("_rec"))))
    groups = body.groupBy("_s", "_rec").agg(F.count(F.lit(1)).alias("_n"))
    firsts = groups.groupBy("_s").agg(F.min("_rec").alias("_first"))
    lines = (groups.join(F.broadcast(firsts), "_s")
             .select("_s", "_rec", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i"),
                     (F.col("_rec") == F.col("_first")).alias("_is_first")))
    lines = lines.select("_s", "_rec", "_i", F.when(F.col("_is_first") & (F.col("_i") == 1),
                                                   F.col("_rec"))
                         .otherwise(F.concat(F.lit(","), F.col("_rec"))).alias("line"))
    if metadata is not None:
        head = metadata.select(F.concat(F.lit('{"metadata":'), record_json(metadata),
                                        F.lit(',"nodes":[')).alias("line"))
    else:
        head = spark.range(1).select(F.lit('{"nodes":[').alias("line"))
    frame = [head.select(F.lit(0).alias("_s"), F.lit("").alias("_rec"), F.lit(1).alias("_i"), "line")]
    for sec, text in ((2, '],"links":['), (4, "]}")):
        frame.append(spark.range(1).select(F.lit(sec).alias("_s"), F.lit("").alias("_rec"),
                                           F.lit(1).alias("_i"), F.lit(text).alias("line")))
    allx = lines
    for f in frame:
        allx = allx.unionByName(f)
    parts = partitions or spark.sparkContext.defaultParallelism
    (allx.repartitionByRange(parts, "_s", "_rec", "_i").sortWithinPartitions("_s", "_rec", "_i")
     .select("line").write.mode("overwrite").text(path))
    return path


def read_node_link_records(spark: SparkSession, path: str) -> DataFrame:
    """Record lines of a node-link document folder: ``kind`` ('node'/'link'), ``json``."""
    lines = spark.read.text(path)
    rec = F.regexp_replace(F.col("value"), r"^,", "")
    is_link = F.get_json_object(rec, "$.source").isNotNull() & \
        F.get_json_object(rec, "$.target").isNotNull()
    return (lines.where(F.col("value").rlike(r"^,?\{") & ~F.col("value").startswith('{"nodes":[')
                        & ~F.col("value").startswith('{"metadata":'))
            .select(F.when(is_link, "link").otherwise("node").alias("kind"), rec.alias("json")))


def graph_overview(graph: Graph, k: int, rank_by: list[Column]) -> Graph:
    """The first ``k`` nodes under ``rank_by`` (with a ``rank`` column) and the links among them.

    ``k`` is a report size, so the top nodes are a bounded table and the link
    filter broadcasts it.
    """
    w = Window.orderBy(*rank_by)
    top = graph.nodes.orderBy(*rank_by).limit(k)
    top = top.withColumn("rank", F.row_number().over(w).cast("int"))
    ids = F.broadcast(top.select("id"))
    links = (graph.links.join(ids.withColumnRenamed("id", "source"), "source", "left_semi")
             .join(ids.withColumnRenamed("id", "target"), "target", "left_semi"))
    return Graph(top, links.select(*graph.links.columns))


def link_costs(graph: Graph, node_cols: list[str], link_cols: list[str]) -> DataFrame:
    """Links with their record text, both end records and their byte cost."""
    nodes = graph.nodes.select(F.col("id"), record_json(graph.nodes, node_cols).alias("_nj"))
    links = graph.links.select("source", "target", record_json(graph.links, link_cols).alias("_lj"))
    src = nodes.select(F.col("id").alias("source"), F.col("_nj").alias("_sj"))
    dst = nodes.select(F.col("id").alias("target"), F.col("_nj").alias("_tj"))
    out = links.join(src, "source", "left").join(dst, "target", "left")
    cost = (F.octet_length("_lj") + F.octet_length("_sj") + F.octet_length("_tj") + F.lit(3))
    return out.withColumn("_cost", cost.cast("bigint"))


def assign_parts(items: DataFrame, cost_col: str, key: list[str], budget: int,
                 buckets: int) -> DataFrame:
    """Add ``part`` (1..P, no gaps) so that each part's costs stay under the budget."""
    stats = items.agg(F.max(cost_col).alias("m"), F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col(cost_col).isNull()).alias("unknown")).first()
    if stats["unknown"]:
        raise ValueError(f"{stats['unknown']} records have no size; does every link end have a node?")
    max_cost = int(stats["m"] or 0)
    if stats["n"] == 0:
        return items.withColumn("part", F.lit(1).cast("int"))
    if ENVELOPE_BYTES + max_cost > budget:
        raise ValueError(f"A single record of {max_cost} bytes cannot fit a {budget}-byte part")
    capacity = max(budget - ENVELOPE_BYTES - max_cost, 1)
    # Records of one leading key stay together, so an author's links fill few parts.
    b = F.pmod(F.xxhash64(key[0]), F.lit(buckets)).cast("int")
    bucketed = items.withColumn("_b", b)
    w = Window.partitionBy("_b").orderBy(*key).rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.withColumn("_incl", F.sum(cost_col).over(w))
    totals = bucketed.groupBy("_b").agg(F.sum(cost_col).alias("_tot"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_tot").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    placed = local.join(F.broadcast(offsets.select("_b", "_off")), "_b")
    start = F.col("_off") + F.col("_incl") - F.col(cost_col)
    placed = (placed.withColumn("part", (F.floor(start / F.lit(capacity)) + 1).cast("bigint"))
              .drop("_b", "_incl", "_off"))
    if capacity >= max_cost:
        return placed.withColumn("part", F.col("part").cast("int"))
    # A record larger than the capacity can skip part numbers: renumber densely.
    dense = dense_index(placed, "part")
    return placed.join(dense, "part").drop("part").withColumnRenamed("_dense", "part")


def dense_index(df: DataFrame, col: str) -> DataFrame:
    """``col, _dense``: each distinct value of ``col`` with its 1-based rank.

    Two levels instead of one global window: values are range-partitioned,
    ranked inside each partition, and shifted by the counts of the partitions
    before them (a table with one row per partition).
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    local = materialize(df.select(col).distinct().repartitionByRange(n, col)
                        .withColumn("_pid", F.spark_partition_id()))
    ranked = local.withColumn("_r", F.row_number().over(Window.partitionBy("_pid").orderBy(col)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return ranked.join(F.broadcast(offsets.select("_pid", "_off")), "_pid").select(
        col, (F.col("_off") + F.col("_r")).cast("int").alias("_dense"))


def part_documents(costed: DataFrame) -> DataFrame:
    """One row per part: ``part``, ``doc`` (compact JSON text), ``nodes``, ``links``."""
    ends = costed.select("part", F.explode(F.array("_sj", "_tj")).alias("_nj"))
    node_sets = ends.groupBy("part").agg(F.array_sort(F.collect_set("_nj")).alias("_ns"))
    link_lists = costed.groupBy("part").agg(F.array_sort(F.collect_list("_lj")).alias("_ls"))
    docs = node_sets.join(link_lists, "part")
    return docs.select(
        "part",
        F.concat(F.lit('{"nodes":['), F.array_join("_ns", ","), F.lit('],"links":['),
                 F.array_join("_ls", ","), F.lit("]}")).alias("doc"),
        F.size("_ns").cast("bigint").alias("nodes"), F.size("_ls").cast("bigint").alias("links"))


def node_part_documents(nodes: DataFrame, node_cols: list[str], budget: int,
                        buckets: int) -> DataFrame:
    """Nodes without links cut into parts of ``{"nodes": [...], "links": []}``."""
    costed = nodes.select("id", record_json(nodes, node_cols).alias("_nj"))
    costed = costed.withColumn("_cost", (F.octet_length("_nj") + 1).cast("bigint"))
    placed = assign_parts(costed, "_cost", ["id"], budget, buckets)
    docs = placed.groupBy("part").agg(F.array_sort(F.collect_list("_nj")).alias("_ns"))
    return docs.select("part", F.concat(F.lit('{"nodes":['), F.array_join("_ns", ","),
                                        F.lit('],"links":[]}')).alias("doc"),
                       F.size("_ns").cast("bigint").alias("nodes"), F.lit(0).cast("bigint").alias("links"))


def graph_document(graph: Graph, node_cols: list[str], link_cols: list[str],
                   part: int = 1) -> DataFrame:
    """A bounded graph (an overview) as one compact document row, like a part."""
    ns = graph.nodes.agg(F.array_sort(F.collect_list(record_json(graph.nodes, node_cols))).alias("_ns"))
    ls = graph.links.agg(F.array_sort(F.collect_list(record_json(graph.links, link_cols))).alias("_ls"))
    return ns.withColumn("_ls", ls.scalar()).select(
        F.lit(part).cast("int").alias("part"),
        F.concat(F.lit('{"nodes":['), F.array_join("_ns", ","), F.lit('],"links":['),
                 F.array_join("_ls", ","), F.lit("]}")).alias("doc"),
        F.size("_ns").cast("bigint").alias("nodes"), F.size("_ls").cast("bigint").alias("links"))


def write_documents(docs: DataFrame, path: str) -> str:
    """Write one text file per part under ``path/part=<n>/``."""
    docs.select("part", "doc").repartition("part").write.mode("overwrite") \
        .partitionBy("part").text(path)
    return path


def written_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """``file`` (path relative to ``root``), ``bytes``, ``nodes``, ``links`` of written documents."""
    text = spark.read.text(path)
    info = text.select(
        F.col("_metadata.file_path").alias("_p"), F.col("_metadata.file_size").alias("bytes"),
        F.json_array_length(F.get_json_object("value", "$.nodes")).alias("_n"),
        F.json_array_length(F.get_json_object("value", "$.links")).alias("_l"))
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("_p"), r"^.*?" + _regex_tail(prefix), "")
    return (info.groupBy("_p").agg(F.first("bytes").alias("bytes"),
                                   F.sum("_n").cast("bigint").alias("nodes"),
                                   F.sum("_l").cast("bigint").alias("links"))
            .select(rel.alias("file"), "nodes", "links", "bytes"))


def _regex_tail(prefix: str) -> str:
    """Regex matching the bundle-root tail of a path, for making paths relative."""
    tail = prefix.split(":", 1)[-1].lstrip("/")
    return re.escape(tail)
