"""Dealing a corpus into shards that all have its mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked. A rank
divided by the source's size says how far through its source a row is; sorting
all rows by that fraction interleaves the sources in proportion, and cutting
the sequence into equal runs gives shards whose row counts differ by one at
most and whose mixture matches the corpus.

No text is shuffled, only ids, sizes and checksums. A rank over a large source
or over all rows is not computed in one task: rows are counted by range of the
sort key, the ranges' offsets are added up, and rows are numbered within their
range. How many ranges there are changes no result.

Null texts have size 8 and checksum 0. Rows without a source form a source of
their own. Repeated rows are dealt like any others. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.llm import corpus
from citeweave.session import materialize


def _numbered(rows: DataFrame, group: list[str], fraction: Column, order: list[str],
              ranges: int, out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... within ``group`` by ``fraction`` (in [0, 1)), then ``order``."""
    ranged = rows.withColumn("_range", F.floor(fraction * ranges))
    before = (ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(
                  Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
              .select(*[F.col(g).alias(f"_{g}") for g in group], F.col("_range").alias("_r"),
                      F.coalesce("_before", F.lit(0)).alias("_before")))
    on = ranged["_range"] == before["_r"]
    for g in group:
        on = on & ranged[g].eqNullSafe(before[f"_{g}"])
    place = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    return (ranged.withColumn("_place", place).join(before, on)
            .withColumn(out, F.col("_before") + F.col("_place"))
            .drop("_range", "_r", "_before", "_place", *[f"_{g}" for g in group]))


def deal(docs: DataFrame, shards: int, seed: int = 17, source: str = "source",
         rows_per_range: int = 20_000) -> DataFrame:
    """``doc_id, size, text_crc32, source, shard, slot``; ``slot`` numbers a shard's rows from 0."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    rows = materialize(docs.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.col(source).alias("source")).withColumn(
            "shuffle", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size")))
    total = rows.count()
    if not total:
        return rows.select("doc_id", "size", "text_crc32", "source", F.lit(0).alias("shard"),
                           F.lit(0).cast("long").alias("slot"))
    ranges = -(-total // rows_per_range)
    unit = (F.shiftrightunsigned("shuffle", 11) / float(1 << 53))
    ranked = _numbered(rows, ["source"], unit, ["shuffle", "doc_id", "text_crc32", "size"], ranges, "rank")
    sizes = rows.groupBy(F.col("source").alias("_s")).agg(F.count(F.lit(1)).alias("in_source"))
    # Each source starts at a phase of its own; else all one-row sources would meet at one fraction.
    phase = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / float(1 << 53)
    spread = (ranked.join(sizes, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
              .withColumn("through", (F.col("rank") - 1 + phase) / F.col("in_source")))
    placed = _numbered(spread, [], F.col("through"), ["through", "source", "rank"], ranges, "position")
    at = F.col("position") - 1
    shard = F.expr(f"(position - 1) * {shards} div {total}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", at - first)
            .select("doc_id", "size", "text_crc32", "source", F.col("shard").cast("int").alias("shard"), "slot"))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24 and its slot there; shards' row counts differ by one at most."""
    dealt = deal(corpus.documents(spark, data_dir), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")
