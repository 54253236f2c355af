"""The weighted co-authorship graph of a cohort.

Authorships are reduced to distinct (paper, author) memberships, team sizes are
counted with an aggregate (no group is ever collected), and only papers with
two to ``max_authors`` authors are paired. The team cap bounds the pairs one
paper can emit (at most max_authors * (max_authors - 1) / 2), so it is part of
the meaning of the graph and also what keeps the pair step linear in the data.
Pairs are produced by a self-join on the paper id that reuses the partitioning
of the membership table, then grouped by author pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.operators.cohort import restrict
from citeweave.session import in_bounded_parts, materialize


def cohort_authorships(author_papers: DataFrame, paper_ids: DataFrame) -> DataFrame:
    """Distinct named (authorid, display_name, paperid) rows of the given papers.

    Co-authors from any institution stay; names are compared exactly.
    """
    rows = author_papers.where(F.col("authorid").isNotNull() & F.col("display_name").isNotNull()
                               & F.col("paperid").isNotNull())
    return restrict(rows, paper_ids).select("authorid", "display_name", "paperid").distinct()


def memberships(rows: DataFrame, member: str = "authorid", group: str = "paperid") -> DataFrame:
    """Distinct (group, member) pairs with a non-null member."""
    return rows.where(F.col(member).isNotNull()).select(group, member).distinct()


def group_sizes(members: DataFrame, member: str = "authorid", group: str = "paperid",
                name: str = "team_size") -> DataFrame:
    """Distinct members per group, from distinct memberships."""
    return members.groupBy(group).agg(F.count(F.lit(1)).alias(name))


def team_sizes(authorships: DataFrame) -> DataFrame:
    """``paperid, team_size``: distinct named authors of each paper."""
    return group_sizes(memberships(authorships))


def eligible_members(members: DataFrame, lo: int, hi: int, member: str = "authorid",
                     group: str = "paperid") -> DataFrame:
    """Memberships of groups whose size lies in [lo, hi]."""
    sizes = group_sizes(members, member, group, "_size")
    ok = sizes.where(F.col("_size").between(lo, hi)).select(group)
    return members.join(ok, group, "left_semi")


def member_pairs(members: DataFrame, member: str = "authorid",
                 group: str = "paperid") -> DataFrame:
    """``group, source, target`` for each unordered member pair inside a group.

    Only call this on size-capped groups (see :func:`eligible_members`).
    """
    a = members.select(F.col(group), F.col(member).alias("source"))
    b = members.select(F.col(group).alias("_g"), F.col(member).alias("target"))
    return (a.join(b, (F.col(group) == F.col("_g")) & (F.col("source") < F.col("target")))
            .select(group, "source", "target"))


def collaboration_links(authorships: DataFrame, max_authors: int = 60,
                        min_shared_papers: int = 1, with_papers: bool = True) -> DataFrame:
    """One row per author pair sharing at least ``min_shared_papers`` eligible papers.

    Eligible papers have 2 to ``max_authors`` distinct authors. ``source`` is
    the smaller id; ``weight`` = ``shared_paper_count`` = distinct shared
    papers, listed ascending in ``shared_papers`` unless ``with_papers`` is
    false (the list is the costly part for prolific pairs).
    """
    # Stored once: joining by paper four times in one stage would sort all authorships four times at once in each task.
    elig = materialize(eligible_members(materialize(memberships(authorships)), 2, max_authors))
    pairs = member_pairs(elig)
    aggs = [F.count(F.lit(1)).alias("weight")]
    if with_papers:
        aggs.append(F.array_sort(F.collect_list("paperid")).alias("shared_papers"))
    links = pairs.groupBy("source", "target").agg(*aggs).where(F.col("weight") >= min_shared_papers)
    cols = ["source", "target", "weight", F.col("weight").alias("shared_paper_count")]
    if with_papers:
        cols.append("shared_papers")
    return links.select(*cols, F.lit("collaboration").alias("type"))


def link_ends(links: DataFrame) -> DataFrame:
    """Each link twice, as ``authorid, collaborator, weight``."""
    return links.select(F.explode(F.array(
        F.struct(F.col("source").alias("authorid"), F.col("target").alias("collaborator"),
                 F.col("weight")),
        F.struct(F.col("target").alias("authorid"), F.col("source").alias("collaborator"),
                 F.col("weight")))).alias("e")).select("e.*")


def collaboration_nodes(authorships: DataFrame, links: DataFrame, max_authors: int = 60,
                        min_author_papers: int = 1, ordered: bool = True) -> DataFrame:
    """Linked authors with ``name``, ``paper_count`` and ``collaborator_count``.

    ``name`` is the smallest display name on the author's eligible papers,
    ``paper_count`` their distinct eligible papers, ``collaborator_count`` the
    authors they share a link with. With ``ordered`` the rows are sorted by
    the two counts, descending, ties by id; leave it off when the nodes feed
    further steps, since a global sort costs an extra pass.
    """
    elig_papers = eligible_members(memberships(authorships), 2, max_authors).select("paperid").distinct()
    rows = restrict(authorships, elig_papers)
    linked = links.select(F.explode(F.array("source", "target")).alias("authorid")).distinct()
    per_author = (rows.join(linked, "authorid", "left_semi").groupBy("authorid")
                  .agg(F.min("display_name").alias("name"),
                       F.count_distinct("paperid").alias("paper_count"))
                  .where(F.col("paper_count") >= min_author_papers))
    collab = link_ends(links).groupBy("authorid").agg(F.count(F.lit(1)).alias("collaborator_count"))
    nodes = (per_author.join(collab, "authorid", "left")
             .select(F.col("authorid").alias("id"), "name", "paper_count",
                     F.coalesce("collaborator_count", F.lit(0)).cast("bigint").alias("collaborator_count"),
                     F.lit("author").alias("type")))
    if ordered:
        nodes = nodes.orderBy(F.desc("paper_count"), F.desc("collaborator_count"), "id")
    return nodes


def prune_dangling(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links whose two ends are both among ``nodes``."""
    ids = nodes.select("id")
    return (links.join(ids, links["source"] == ids["id"], "left_semi")
            .join(ids, links["target"] == ids["id"], "left_semi"))


def count_collaborators(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with ``collaborator_count`` taken anew from ``links``."""
    counts = (link_ends(links).groupBy(F.col("authorid").alias("id"))
              .agg(F.count(F.lit(1)).alias("_n")))
    return (nodes.join(counts, "id", "left")
            .withColumn("collaborator_count", F.coalesce("_n", F.lit(0)).cast("bigint"))
            .select(*nodes.columns))


def collaboration_summary(authorships: DataFrame, nodes: DataFrame, links: DataFrame,
                          max_authors: int = 60, min_shared_papers: int = 1,
                          min_author_papers: int = 1) -> DataFrame:
    """One row of build metadata: paper totals around the team cap, graph totals, thresholds.

    Solo papers count as kept although they make no links.
    """
    sizes = team_sizes(authorships)
    papers = sizes.agg(F.count(F.lit(1)).alias("total_papers_before_filter"),
                       F.count_if(F.col("team_size") > max_authors).alias("excluded_huge_author_papers"))
    n_nodes = nodes.agg(F.count(F.lit(1))).scalar()
    n_links = links.agg(F.count(F.lit(1))).scalar()
    return (papers.withColumn("total_nodes", n_nodes).withColumn("total_links", n_links)
            .select("total_papers_before_filter",
                    (F.col("total_papers_before_filter") - F.col("excluded_huge_author_papers"))
                    .alias("kept_papers"),
                    "excluded_huge_author_papers",
                    F.lit(max_authors).cast("int").alias("max_authors_per_paper"),
                    "total_nodes", "total_links",
                    F.lit(min_shared_papers).cast("int").alias("min_shared_papers"),
                    F.lit(min_author_papers).cast("int").alias("min_author_papers")))


def top_collaborators(links: DataFrame, k: int = 5) -> DataFrame:
    """Each author's ``k`` heaviest partners (ties by partner id) with their rank."""
    w = Window.partitionBy("authorid").orderBy(F.desc("weight"), "collaborator")
    return (link_ends(links).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("authorid", "collaborator", "weight", F.col("rank").cast("int")))


def coauthor_counts(members: DataFrame, large_team: int = 100) -> DataFrame:
    """``authorid, coauthor_count``: distinct other authors sharing a paper, exactly.

    Teams of up to ``large_team`` authors are paired directly. Larger teams are
    never paired: an author's set of large papers is their signature, and the
    number of distinct members of each distinct signature's teams is counted
    once for all authors sharing that signature. A partner met on a small paper
    counts extra only when it shares none of the author's large papers. So a
    paper holding a large share of all authorships costs in proportion to its
    team, not to its square, as long as its authors mostly share the same set
    of large papers.

    A signature is a fingerprint aggregated without collecting the set: the
    count, the sum and the exclusive-or of 64-bit hashes of its paper ids (two
    different sets agree on all three with probability about 2**-128). The
    smallest author id with a signature stands for it in the joins, which is
    much shorter and leads to the papers.
    """
    sizes = group_sizes(members, name="_n")
    sized = members.join(sizes, "paperid")
    small = sized.where(F.col("_n") <= large_team).select("paperid", "authorid")
    large = sized.where(F.col("_n") > large_team).select("paperid", "authorid")
    h = F.xxhash64("paperid")
    signature = large.groupBy("authorid").agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s"),
        F.bit_xor(h).alias("x")).alias("sig"))
    models = signature.groupBy("sig").agg(F.min("authorid").alias("model"))
    alike = materialize(signature.join(models, "sig").select("authorid", "model"))
    model_papers = large.join(alike.where("authorid = model").select("authorid"), "authorid", "left_semi") \
        .select(F.col("authorid").alias("model"), "paperid")
    union_size = (model_papers.join(large, "paperid").select("model", "authorid").distinct()
                  .groupBy("model").agg(F.count(F.lit(1)).alias("_u")))
    from_large = alike.join(union_size, "model").select("authorid", (F.col("_u") - 1).alias("_large"))

    n_pairs = sizes.where(F.col("_n") <= large_team).agg(F.sum(F.expr("_n * (_n - 1) div 2"))).first()[0] or 0
    pairs = in_bounded_parts(member_pairs(small).select("source", "target"), n_pairs, "source", "target").distinct()
    # Only two authors with large papers can share one.
    both_large = member_pairs(small.join(alike, "authorid", "left_semi")).select("source", "target").distinct()
    shared = (both_large.join(large.select(F.col("authorid").alias("source"), "paperid"), "source")
              .join(large.select(F.col("authorid").alias("target"), "paperid"), ["target", "paperid"])
              .select("source", "target").distinct())
    extra = (pairs.join(shared, ["source", "target"], "left_anti")
             .select(F.explode(F.array("source", "target")).alias("authorid"))
             .groupBy("authorid").agg(F.count(F.lit(1)).alias("_small")))
    authors = members.select("authorid").distinct()
    return (authors.join(from_large, "authorid", "left").join(extra, "authorid", "left")
            .select("authorid", (F.coalesce("_large", F.lit(0)) + F.coalesce("_small", F.lit(0)))
                    .cast("bigint").alias("coauthor_count")))
