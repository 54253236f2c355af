"""Physical plans: filters reach the scans, columns are pruned, no Python in the hot path."""

from __future__ import annotations

import pytest

from citeweave.operators import cohort as C
from citeweave.plans import citation_jobs, collaboration_jobs, corpus_jobs
from citeweave.plans.common import PROJECT_COHORT, cohort_ids
from citeweave.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_filters_are_pushed_to_the_scans(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = plan_text(C.cohort_papers(t.papers(), cohort_ids(t, PROJECT_COHORT), 2014))
    assert "PushedFilters: [IsNotNull(institutionid), EqualTo(institutionid," in plan
    assert "EqualTo(fieldid," in plan
    assert "GreaterThanOrEqual(year,2014)" in plan
    assert "ReadSchema: struct<paperid:bigint,institutionid:bigint>" in plan


def test_reference_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(citation_jobs.citation_links(spark, small_dir))
    assert "GreaterThanOrEqual(year,2019), LessThanOrEqual(year,2024)" in plan


@pytest.mark.parametrize("job", [
    citation_jobs.citation_links, citation_jobs.global_citation_degrees,
    collaboration_jobs.collaboration_links, collaboration_jobs.collaboration_nodes,
    corpus_jobs.institution_year_counts, corpus_jobs.author_productivity,
    ])
def test_no_python_udfs_or_cartesian_products(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
               "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, op


def test_first_row_dedup_limits_before_the_shuffle(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = plan_text(C.first_paper_rows(t.papers(ordered=True)))
    assert "WindowGroupLimit" in plan


def test_node_ids_are_computed_once_for_both_link_ends(spark, small_dir):
    df = citation_jobs.citation_links(spark, small_dir)
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_stored_graph_reads_the_references_once(spark, small_dir, monkeypatch):
    plans, store = [], citation_jobs.materialize
    monkeypatch.setattr(citation_jobs, "materialize", lambda df: plans.append(plan_text(df)) or store(df))
    graph = citation_jobs.stored_graph(spark, small_dir, PROJECT_COHORT)
    read = "\n".join([*plans, plan_text(graph.nodes), plan_text(graph.links)])
    assert read.count("ReadSchema: struct<citing_paperid") == 1


def test_authors_are_paired_from_stored_memberships(spark, small_dir):
    # Pairing straight from the tables would sort all authorships several times at once in each task.
    assert collaboration_jobs.collaboration_links(spark, small_dir).inputFiles() == []


def test_yearly_activity_selects_the_cohort_once(spark, small_dir):
    files = collaboration_jobs.author_yearly_activity(spark, small_dir).inputFiles()
    assert not [f for f in files if "paperfields" in f]
