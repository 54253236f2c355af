"""How many papers lie within a few citation steps of every paper.

Exact neighbourhoods of two and more steps grow towards the whole corpus for
every paper. A bitmap of a neighbourhood has a fixed size instead: each paper
sets one bit by its hash, half of all papers in the first level, a quarter in
the second, and so on. The bitmap of one more step is the union of the
neighbours' bitmaps, and the number of set bits tells how many papers set them.

Bitmaps travel along every link, so they are the costly part. Papers are
divided into groups by their hash, and each group is followed along the links
on its own, so that only a small part of every bitmap is on the way at a time.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.session import output_dir, without_old_shuffles

GROUPS = 10
COLUMNS = 32  # for each group; 320 in all give a standard error of 3.9 %
LEVELS = 20   # enough for 300 million papers
WORDS = [f"word{i}" for i in range(LEVELS * COLUMNS // 64)]


def _place(paper: str) -> Column:
    """The number of a paper's bit in the bitmap of its group."""
    draw = F.shiftrightunsigned(F.xxhash64(paper), 16)
    level = sum((F.when(draw.bitwiseAND(F.lit((2 << i) - 1)) == 0, 1).otherwise(0) for i in range(LEVELS - 1)), F.lit(0))
    return (level * COLUMNS + F.pmod(F.shiftrightunsigned(F.xxhash64(paper), 40), F.lit(COLUMNS))).cast("int")


def papers_by_bits() -> list[int]:
    """How many papers set so many bits on average, for each number of bits."""
    columns = GROUPS * COLUMNS
    chances = [2.0 ** -min(level + 1, LEVELS - 1) / columns for level in range(LEVELS)]
    papers, out = 0.0, []
    for bits in range(columns * LEVELS + 1):
        for _ in range(5):  # Newton's method, which nears the number from below
            free = [exp(-papers * p) for p in chances]
            expected = columns * (LEVELS - sum(free))
            papers += (bits - expected) / (columns * sum(p * f for p, f in zip(chances, free)))
        out.append(round(papers))
    return out


def _first_step(links: DataFrame, group: int) -> DataFrame:
    """The bitmap of each paper's neighbours that belong to the group."""
    places = (links.where(F.pmod(F.xxhash64("near"), F.lit(GROUPS)) == group)
              .select("paperid", _place("near").alias("place")).repartition("paperid"))
    return places.groupBy("paperid").agg(*[
        F.expr(f"bit_or(if(shiftright(place, 6) = {i}, shiftleft(1L, place & 63), 0L))").alias(word) for i, word in enumerate(WORDS)])


def _next_step(links: DataFrame, reached: DataFrame, hops: int) -> DataFrame:
    """The union of the neighbours' bitmaps, with its number of set bits beside those of earlier steps."""
    counts = [f"bits{h}" for h in range(2, hops)]
    own = [F.when(F.col("paperid") == F.col("near"), F.col(c)).alias(c) for c in counts]
    near = reached.withColumnRenamed("paperid", "near").hint("shuffle_hash")
    # Dealt out before the union: until then, hardly two rows of a task are of one paper.
    rows = links.join(near, "near").select("paperid", *WORDS, *own).repartition("paperid")
    union = rows.groupBy("paperid").agg(*[F.bit_or(w).alias(w) for w in WORDS], *[F.max(c).alias(c) for c in counts])
    return union.withColumn(f"bits{hops}", sum((F.bit_count(w) for w in WORDS), F.lit(0)))


def paper_reach(paperrefs: DataFrame, steps: int = 3) -> DataFrame:
    """``paperid, hops, reach``: other papers at most ``hops`` links away, for 1 to ``steps``.

    Links count in both directions. The first step is exact, later ones are
    estimates. Repeated rows change nothing, and a paper that only cites
    itself reaches none.
    """
    spark = paperrefs.sparkSession
    root = output_dir(spark, "paper_reach")
    a, b = F.least("citing_paperid", "cited_paperid"), F.greatest("citing_paperid", "cited_paperid")
    # Every paper is linked with itself, so that a step keeps what the one before reached.
    ends = F.array(*[F.struct(x.alias("a"), y.alias("b")) for x, y in ((a, b), (a, a), (b, b))])
    pairs = paperrefs.select(F.inline(ends)).distinct()
    counts = [f"bits{hops}" for hops in range(2, steps + 1)]
    with without_old_shuffles(spark):
        pairs.write.parquet(f"{root}/pairs")
        pairs = spark.read.schema(pairs.schema).parquet(f"{root}/pairs")
        links = pairs.toDF("paperid", "near").unionByName(pairs.where("a != b").toDF("near", "paperid"))
        found = links.groupBy("paperid").agg((F.count(F.lit(1)) - 1).alias("reach")).select("paperid", F.lit(1).alias("hops"), "reach")
        if not counts:
            return found
        for group in range(GROUPS):
            reached = _first_step(links, group)
            for hops in range(2, steps + 1):
                reached = _next_step(links, reached, hops)
            reached = reached.select("paperid", *counts)
            reached.write.mode("append").parquet(f"{root}/bits")
    bits = spark.read.schema(reached.schema).parquet(f"{root}/bits").groupBy("paperid").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("int").alias(c) for c in counts])
    papers = F.expr(f"array({', '.join(f'{n}L' for n in papers_by_bits())})")
    later = F.array(*[F.struct(F.lit(h).alias("hops"), (papers[F.col(f"bits{h}")] - 1).alias("reach")) for h in range(2, steps + 1)])
    return found.unionByName(bits.select("paperid", F.inline(later)))
