"""Large tables are dealt out so that a task's share stays the same, with the same results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from citeweave import session
from citeweave.operators.citation import reference_issues
from citeweave.operators.collaboration import coauthor_counts

REFS = "citing_paperid long, cited_paperid long, year int, ref_year int, year_diff int"


def test_reference_checks_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    refs = [(i, i + 1, 2020, 2019, 1) for i in range(200)] + [(1, 2, 2020, 2019, 1), (None, 3, 2020, 2021, 5)]
    papers = spark.range(150).withColumnRenamed("id", "paperid")
    issues = reference_issues(spark.createDataFrame(refs, REFS), papers)
    assert issues.rdd.getNumPartitions() == 20
    assert Counter(r.issue for r in issues.collect()) == {
        "repeated": 1, "forward": 1, "bad_diff": 1, "dangling_citing": 51, "dangling_cited": 51}


def test_coauthors_are_exact_when_pairs_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    rng = random.Random(5)
    teams = {p: rng.sample(range(60), rng.choice((1, 2, 3, 5, 12, 20))) for p in range(40)}
    met = defaultdict(set)
    for team in teams.values():
        for a in team:
            met[a].update(team)
    members = spark.createDataFrame([(p, a) for p, team in teams.items() for a in team], "paperid long, authorid long")
    found = {r.authorid: r.coauthor_count for r in coauthor_counts(members, large_team=4).collect()}
    assert found == {a: len(others) - 1 for a, others in met.items()}
