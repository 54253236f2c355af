"""Hand-made cases for the row-order, citation and co-authorship rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citeweave.operators import citation as G
from citeweave.operators import collaboration as K

EXTRACT = ("source_file string, row_index bigint, PaperID string, Year string, "
           "Date string, Patent_Count string")


@pytest.fixture()
def dirty_extract(spark):
    # Made up for the test: one paper in three rows with junk and fractions.
    rows = [("a.csv", 0, "1", "n/a", None, "1"),
            ("a.csv", 1, " 1", "2020", "2020-01-01", "2.7"),
            ("a.csv", 2, "1", "2021", None, "5"),
            ("a.csv", 3, "2", "2019", None, "x"),
            ("a.csv", 4, "3", None, None, "3"),
            ("a.csv", 5, "  ", "2018", None, "1"),
            ("a.csv", 6, None, "2018", None, "1")]
    return spark.createDataFrame(rows, EXTRACT)


PAPERS = ("paperid bigint, year int, citation_count bigint, reference_count bigint, "
          "patent_count bigint, doctype string, is_retracted boolean, team_size bigint, "
          "institution_count bigint, _file string, _row bigint")
REFS = "citing_paperid bigint, cited_paperid bigint, year int, ref_year int, year_diff int"


@pytest.fixture()
def small_graph(spark):
    papers = spark.createDataFrame([
        (1, 2020, 5, 1, 0, "Journal", False, 2, 1, "f", 0),
        (2, 2021, 3, 2, 0, "Journal", True, 2, 1, "f", 1),
        (3, 2022, None, 1, 0, "Thesis", False, 1, 1, "f", 2),
        (4, 2018, 1, 0, 0, "Journal", False, 1, 1, "f", 3),
        (3, 2015, 9, 9, 9, "Book", False, 9, 9, "f", 4),
        (9, 2020, 0, 0, 0, "Journal", False, 1, 1, "f", 5)], PAPERS)
    refs = spark.createDataFrame([(2, 1, 2021, 2020, 1), (2, 1, 2021, 2020, 1), (1, 1, 2020, 2020, 0),
                                  (2, 4, 2021, 2018, 3), (3, 9, 2022, 2020, 2)], REFS)
    cohort = spark.createDataFrame([(1,), (2,), (3,), (4,)], "paperid bigint")
    return G.citation_graph(papers, refs, cohort, 2019, 2024)


def test_citation_links_keep_repeats_and_loops(small_graph):
    got = sorted((r["source"], r["target"]) for r in small_graph.links.collect())
    assert got == [(1, 1), (2, 1), (2, 1)]


def test_citation_degrees_and_first_row(small_graph):
    got = {r["id"]: (r["in_degree"], r["out_degree"], r["total_degree"], r["year"])
           for r in small_graph.nodes.collect()}
    assert got == {1: (3, 1, 4, 2020), 2: (0, 2, 2, 2021), 3: (0, 0, 0, 2022)}
    iso = {r["id"]: r["isolated"] for r in G.split_isolated(small_graph).collect()}
    assert iso == {1: False, 2: False, 3: True}


def test_degree_laws(small_graph):
    n_links = small_graph.links.count()
    s = small_graph.nodes.agg(F.sum("in_degree"), F.sum("out_degree"), F.sum("total_degree")).first()
    assert (s[0], s[1], s[2]) == (n_links, n_links, 2 * n_links)


AUTHORS = "authorid bigint, display_name string, paperid bigint"


@pytest.fixture()
def small_team(spark):
    # Made up for the test: two spellings of one author, one unnamed author.
    rows = [(9, "Zoë", 1), (9, "Zoe", 1), (10, "Ten", 1),
            (9, "Zoe", 2), (10, "Ten", 2), (2, "Two", 2),
            (9, "Zoe", 3),
            (9, "Zoe", 4), (10, "Ten", 4), (2, "Two", 4), (3, "Three", 4),
            (2, "Two", 5), (3, None, 5)]
    raw = spark.createDataFrame(rows, AUTHORS)
    return K.cohort_authorships(raw, raw.select("paperid").distinct())


def test_collaboration_links_with_cap(small_team):
    got = sorted((r["source"], r["target"], r["weight"], r["shared_papers"])
                 for r in K.collaboration_links(small_team, 3).collect())
    assert got == [(2, 9, 1, [2]), (2, 10, 1, [2]), (9, 10, 2, [1, 2])]


def test_collaboration_nodes_and_summary(small_team):
    links = K.collaboration_links(small_team, 3)
    nodes = {r["id"]: (r["name"], r["paper_count"], r["collaborator_count"])
             for r in K.collaboration_nodes(small_team, links, 3).collect()}
    assert nodes == {9: ("Zoe", 2, 2), 10: ("Ten", 2, 2), 2: ("Two", 1, 2)}
    s = K.collaboration_summary(small_team, K.collaboration_nodes(small_team, links, 3), links, 3).first()
    assert (s["total_papers_before_filter"], s["kept_papers"], s["excluded_huge_author_papers"],
            s["total_nodes"], s["total_links"]) == (5, 4, 1, 3, 3)


def test_min_author_papers_keeps_links(small_team):
    links = K.collaboration_links(small_team, 3)
    nodes = {r["id"] for r in K.collaboration_nodes(small_team, links, 3, min_author_papers=2).collect()}
    assert nodes == {9, 10} and links.count() == 3


def test_min_shared_papers(small_team):
    links = K.collaboration_links(small_team, 3, min_shared_papers=2)
    nodes = {r["id"]: (r["paper_count"], r["collaborator_count"])
             for r in K.collaboration_nodes(small_team, links, 3).collect()}
    assert links.count() == 1 and nodes == {9: (2, 1), 10: (2, 1)}


def test_weights_sum_to_pairs_of_eligible_papers(spark, odd_dir):
    from citeweave.sources.tables import Tables
    rows = K.cohort_authorships(Tables(spark, odd_dir).author_papers(),
                                Tables(spark, odd_dir).papers().select("paperid").distinct())
    sizes = K.team_sizes(rows).where(F.col("team_size").between(2, 60))
    expected = sizes.agg(F.sum(F.col("team_size") * (F.col("team_size") - 1) / 2)).first()[0]
    got = K.collaboration_links(rows, 60, with_papers=False).agg(F.sum("weight")).first()[0]
    assert got == expected
