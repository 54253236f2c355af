"""Jobs at settings and inputs that their reference SQL does not reach."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from citeweave.operators import graph_algorithms as A
from citeweave.plans import citation_jobs, cohort_jobs, collaboration_jobs
from citeweave.plans.common import CohortSpec
from citeweave.sources import files as io


@pytest.mark.parametrize("papers", [1, 2])
def test_every_link_has_a_part(spark, small_dir, papers):
    params = collaboration_jobs.GraphParams(min_author_papers=papers)
    placed = collaboration_jobs.shard_graph(spark, small_dir, params=params)
    assert placed.count() > 0 and placed.where("part is null").count() == 0
    pruned = collaboration_jobs.prune_dangling_links(spark, small_dir, params=params)
    assert pruned.count() == placed.count()


def test_bundle_and_manifest_agree_and_fit(spark, small_dir):
    files = collaboration_jobs.graph_manifest(spark, small_dir).where("role = 'part'").collect()
    parts = collaboration_jobs.collaboration_graph_bundle(spark, small_dir).collect()
    assert sorted(f.links for f in files) == sorted(p.links for p in parts)
    assert max(f.bytes for f in files) <= collaboration_jobs.PART_BYTES


def test_nothing_to_report(spark, small_dir, out_dir):
    """A clean reference table has no issues, and a cohort without late papers no years."""
    data = f"{out_dir}/clean"
    os.makedirs(data)
    for table in os.listdir(small_dir):
        if table != "paperrefs.parquet":
            shutil.copyfile(f"{small_dir}/{table}", f"{data}/{table}")
    spark.read.parquet(f"{small_dir}/paperrefs.parquet").limit(0).write.parquet(f"{data}/paperrefs.parquet")
    counts = citation_jobs.citation_link_quality(spark, data).collect()
    assert len(counts) == 7 and not any(v for row in counts for v in row if isinstance(v, int))
    assert cohort_jobs.partition_by_year(spark, small_dir, CohortSpec(), start_year=3000).collect() == []


def test_json_destination(spark, out_dir):
    table = spark.range(5).select("id", F.concat(F.lit("n"), "id").alias("name"))
    table.write.parquet(f"{out_dir}/t.parquet")
    io.convert_format(spark, f"{out_dir}/t.parquet", f"{out_dir}/t.json")
    assert sorted(io.load_table(spark, f"{out_dir}/t.json", table.schema).collect()) == sorted(table.collect())


def test_unfinished_pagerank_is_an_error(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)], "source long, target long")
    with pytest.raises(RuntimeError, match="converge"):
        A.pagerank(spark.range(21), links, max_iter=3)
