"""Works that are recorded as several papers, such as a preprint and its journal version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.operators.graph_algorithms import connected_components, undirected_edges
from citeweave.session import materialize


def plain_title(title: str) -> Column:
    """Letters and digits of any script only, in lower case; null if there are none."""
    return F.nullif(F.regexp_replace(F.lower(title), r"[^\p{L}\p{Nd}]+", ""), F.lit(""))


def merge_versions(titles: DataFrame, authorships: DataFrame) -> DataFrame:
    """``paperid, work_id, version_count`` of every paper with a title.

    Papers of one title and a common author are versions of one work, also
    through other papers. Each paper is linked only to the smallest paper of
    its title and author, so links grow with authorships, and a title such as
    'Editorial' joins nothing by itself.
    """
    titled = titles.where("title is not null").select("paperid", plain_title("title").alias("plain"))
    authors = authorships.select("paperid", "authorid").distinct()
    shared = materialize(titled.where("plain is not null").distinct().join(authors, "paperid")
                         .select("plain", "authorid", "paperid"))
    least = shared.groupBy("plain", "authorid").agg(F.min("paperid").alias("least"), F.max("paperid").alias("last"))
    links = shared.join(least.where("least < last"), ["plain", "authorid"])
    return connected_components(titled.select(F.col("paperid").alias("id")), undirected_edges(links, "paperid", "least")).select(
        F.col("id").alias("paperid"), F.col("component").alias("work_id"), F.col("component_size").alias("version_count"))
