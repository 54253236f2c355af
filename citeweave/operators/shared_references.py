"""What papers have in common with others through their references.

A few classics are cited by a large share of all papers, so neither operator
joins the papers that cite a common reference with each other. References that
few papers cite are joined as they are; ``few`` is the limit. The others are
handled by a short list of papers (``related_papers``) or as bitmaps
(``disruption``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.session import materialize


def _candidate_pairs(references: DataFrame, k: int, few: int) -> DataFrame:
    """``paper, other``: pairs that hold every paper's ``k`` best partners.

    Partners through a set of references that at most ``few`` papers share are
    all taken. Of a set that more papers share, the ``k + 1`` smallest papers
    are enough for partners that share nothing else, as these would come first
    in a tie. Partners that share more are found through the larger sets, which
    are formed from frequent ones until none is frequent.
    """
    sets = materialize(references.select("paper", F.array("ref").alias("refs")))
    frequent_refs, pairs = None, []
    while True:
        sizes = sets.groupBy("refs").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rare = sets.join(sizes.where(F.col("n") <= few), "refs").select("refs", "paper")
        pairs.append(rare.join(rare.withColumnRenamed("paper", "other"), "refs").select("paper", "other"))
        frequent = materialize(sets.join(sizes.where(F.col("n") > few), "refs").select("refs", "paper"))
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, pairs).where("paper != other").distinct()
        place = F.row_number().over(Window.partitionBy("refs").orderBy("paper"))
        first = (frequent.withColumn("place", place).where(F.col("place") <= k + 1)
                 .groupBy("refs").agg(F.collect_list("paper").alias("others")))
        pairs.append(frequent.join(first, "refs").select("paper", F.explode("others").alias("other")))
        if frequent_refs is None:
            frequent_refs = frequent.select("paper", F.col("refs")[0].alias("ref"))
        sets = materialize(frequent.join(frequent_refs, "paper").where(F.col("ref") > F.element_at("refs", -1))
                           .select("paper", F.array_append("refs", F.col("ref")).alias("refs")))


def related_papers(papers: DataFrame, references: DataFrame, k: int = 10, few: int = 100) -> DataFrame:
    """``paperid, rank, related_paperid, shared_references``: who shares most references with each paper.

    ``papers`` has ``id``; ``references`` has ``citing_paperid`` and
    ``cited_paperid``, where repeated rows and self-citations are ignored. Ties
    go to the smaller id.
    """
    own = materialize(
        references.where("citing_paperid != cited_paperid")
        .join(papers.select(F.col("id").alias("citing_paperid")).distinct(), "citing_paperid", "left_semi")
        .select(F.col("citing_paperid").alias("paper"), F.col("cited_paperid").alias("ref")).distinct())
    lists = own.groupBy("paper").agg(F.collect_list("ref").alias("refs"))
    shared = (_candidate_pairs(own, k, few).join(lists, "paper")
              .join(lists.withColumnsRenamed({"paper": "other", "refs": "other_refs"}), "other")
              .select("paper", "other", F.size(F.array_intersect("refs", "other_refs")).cast("long").alias("shared")))
    rank = F.row_number().over(Window.partitionBy("paper").orderBy(F.desc("shared"), "other"))
    return (shared.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("paper").alias("paperid"), "rank", F.col("other").alias("related_paperid"),
                    F.col("shared").alias("shared_references")))


def _citers_of_any(wanted: DataFrame, citers: DataFrame) -> DataFrame:
    """``classics, year, n``: how many papers from ``year`` on cite at least one of the ``classics``.

    ``wanted`` has ``classics, year``; ``citers`` has ``q, q_year, classics``.
    Citers are numbered in the order of their years, so that each classic's
    citers of a year are a few dense bitmaps; a union of classics joins bitmaps.
    """
    numbered = materialize(citers.orderBy("q_year", "q").select("q_year", "classics", F.monotonically_increasing_id().alias("at")))
    bits = (numbered.select("q_year", "at", F.explode("classics").alias("classic"))
            .groupBy("classic", "q_year", F.bitmap_bucket_number("at").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")))
    return (wanted.distinct().withColumn("classic", F.explode("classics")).join(bits, "classic").where("q_year >= year")
            .groupBy("classics", "year", "q_year", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
            .groupBy("classics", "year").agg(F.sum("n").alias("n")))


def disruption(papers: DataFrame, references: DataFrame, years: DataFrame, few: int = 1000) -> DataFrame:
    """``id, only_focal, focal_and_refs, only_refs, disruption`` of each of the ``papers`` (``id, year``).

    Later papers count once: citing only the paper, the paper and one of its
    references, or only its references. ``years`` (``paperid, year``) tells
    which papers are later; those without a year are left out. Repeated
    references and self-citations are ignored.
    """
    cited = references.where("citing_paperid != cited_paperid").select(
        F.col("citing_paperid").alias("q"), F.col("cited_paperid").alias("ref")).distinct()
    dated = materialize(cited.join(years.where("year is not null").select(
        F.col("paperid").alias("q"), F.col("year").alias("q_year")), "q"))
    focal = materialize(papers.select("id", "year"))
    own = materialize(cited.join(focal, cited["q"] == focal["id"]).select("id", "year", "ref"))

    through = dated.join(own.select("ref").distinct(), "ref", "left_semi")
    classics = materialize(through.groupBy("ref").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > few).select("ref"))
    citers = materialize(through.join(classics, "ref", "left_semi").groupBy("q", "q_year")
                         .agg(F.array_sort(F.collect_list("ref")).alias("classics")))

    later = (F.col("q_year") >= F.col("year")) & (F.col("q") != F.col("id"))
    direct = focal.join(dated, focal["id"] == dated["ref"]).where(later).select("id", "q", F.lit(1).alias("cites"), F.lit(0).alias("shares"))
    rare = (own.join(classics, "ref", "left_anti").join(through, "ref").where(later)
            .select("id", "q", F.lit(0).alias("cites"), F.lit(1).alias("shares")))
    seen = direct.unionByName(rare).groupBy("id", "q").agg(F.max("cites").alias("cites"), F.max("shares").alias("shares"))
    own_classics = materialize(focal.join(citers.select(F.col("q").alias("id"), F.col("classics").alias("own")), "id"))
    seen = (seen.join(citers.select("q", "classics"), "q", "left").join(own_classics.select("id", "own"), "id", "left")
            .select("id", F.col("cites") == 1, F.col("shares") == 1,
                    F.coalesce(F.arrays_overlap("classics", "own"), F.lit(False))).toDF("id", "cites", "shares", "classic"))
    cites, shares, classic = (F.col(c) for c in ("cites", "shares", "classic"))
    counts = seen.groupBy("id").agg(
        F.count_if(cites & ~shares & ~classic).alias("only_focal"),
        F.count_if(cites & (shares | classic)).alias("focal_and_refs"),
        F.count_if(~cites & shares & ~classic).alias("rare_only"), F.count_if(cites & classic).alias("classic_too"))

    wanted = own_classics.select("id", F.col("own").alias("classics"), "year")
    # The paper itself is among those who cite its classics.
    reached = (wanted.join(_citers_of_any(wanted.select("classics", "year"), citers), ["classics", "year"])
               .select("id", (F.col("n") - 1).alias("reached")))

    def filled(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long")
    out = focal.select("id").join(counts, "id", "left").join(reached, "id", "left").select(
        "id", filled("only_focal").alias("only_focal"), filled("focal_and_refs").alias("focal_and_refs"),
        (filled("reached") - filled("classic_too") + filled("rare_only")).alias("only_refs"))
    total = F.col("only_focal") + F.col("focal_and_refs") + F.col("only_refs")
    return out.withColumn("disruption", F.when(total > 0, (F.col("only_focal") - F.col("focal_and_refs")) / total))
