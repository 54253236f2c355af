"""Graph bundles: node-link documents, byte-limited parts and manifests."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from citeweave.operators import bundle as B
from citeweave.operators.citation import Graph
from citeweave.plans import citation_jobs, collaboration_jobs


def local(path: str) -> str:
    return path[5:] if path.startswith("file:") else path


def concatenated(folder: str) -> str:
    parts = sorted(glob.glob(os.path.join(local(folder), "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


@pytest.fixture()
def toy_graph(spark):
    # Made up for the test: a non-ASCII name, quotes, a null attribute, repeated links.
    nodes = spark.createDataFrame(
        [(1, 'Zoë "Z"', None), (2, "Ивa", 3.5), (3, "plain", 1.0), (4, "alone", 2.0)],
        "id bigint, name string, score double")
    links = spark.createDataFrame([(1, 2, 1), (1, 2, 1), (2, 3, 2), (3, 3, 1)],
                                  "source bigint, target bigint, weight bigint")
    return Graph(nodes, links)


def test_node_link_document_is_valid_json(spark, toy_graph, out_dir):
    meta = spark.createDataFrame([("t", 4)], "title string, total_nodes bigint")
    path = B.write_node_link(toy_graph.nodes, toy_graph.links, f"{out_dir}/doc", metadata=meta,
                             partitions=3)
    doc = json.loads(concatenated(path))
    assert doc["metadata"] == {"title": "t", "total_nodes": 4}
    assert len(doc["nodes"]) == 4 and len(doc["links"]) == 4
    by_id = {n["id"]: n for n in doc["nodes"]}
    assert by_id[1] == {"id": 1, "name": 'Zoë "Z"', "score": None}
    assert by_id[2]["name"] == "Ивa"
    kinds = B.read_node_link_records(spark, path).groupBy("kind").count().collect()
    assert {r["kind"]: r["count"] for r in kinds} == {"node": 4, "link": 4}


def test_parts_fit_budget_and_cover_links_once(spark, odd_dir, out_dir):
    rows = collaboration_jobs.authorships(spark, odd_dir)
    g = collaboration_jobs.author_graph(rows)
    budget = 16384
    placed = collaboration_jobs.sharded_links(g, budget, 4).cache()
    parts = sorted(r[0] for r in placed.select("part").distinct().collect())
    assert parts == list(range(1, len(parts) + 1)) and len(parts) > 1
    assert placed.count() == g.links.count()
    assert placed.select("source", "target").distinct().count() == g.links.count()
    path = B.write_documents(B.part_documents(placed), f"{out_dir}/parts")
    files = glob.glob(os.path.join(local(path), "part=*", "*.txt"))
    assert len(files) == len(parts)
    total_links = 0
    for f in files:
        assert os.path.getsize(f) <= budget
        doc = json.loads(open(f, encoding="utf-8").read())
        ends = {x for link in doc["links"] for x in (link["source"], link["target"])}
        assert ends == {n["id"] for n in doc["nodes"]}
        total_links += len(doc["links"])
    assert total_links == g.links.count()


def test_single_link_too_large_fails(spark, toy_graph):
    costed = B.link_costs(toy_graph, ["id", "name", "score"], ["source", "target", "weight"])
    with pytest.raises(ValueError, match="cannot fit"):
        B.assign_parts(costed, "_cost", ["source", "target"], 64, 2)


def test_citation_bundle_laws(spark, odd_dir, out_dir):
    files = citation_jobs.citation_graph_bundle(spark, odd_dir, budget_bytes=8192, out_dir=out_dir)
    rows = files.collect()
    g = citation_jobs.cohort_graph(spark, odd_dir)
    n_nodes, n_links = g.nodes.count(), g.links.count()
    parts = [r for r in rows if r["role"] == "part"]
    isolated = [r for r in rows if r["role"] == "isolated"]
    assert sum(r["links"] for r in parts) == n_links
    assert all(r["bytes"] <= 8192 for r in parts + isolated)
    assert all(r["links"] == 0 for r in isolated)
    n_isolated = g.nodes.where(F.col("total_degree") == 0).count()
    assert sum(r["nodes"] for r in isolated) == n_isolated
    linked = g.nodes.where(F.col("total_degree") > 0).count()
    assert linked + n_isolated == n_nodes
    manifest = json.loads(concatenated(f"{out_dir}/manifest"))
    assert manifest["nodeCount"] == n_nodes and manifest["linkCount"] == n_links
    assert manifest["overview"] not in manifest["parts"]
    assert {f["file"] for f in manifest["files"]} == {r["file"] for r in rows}


def test_budget_just_above_the_largest_link_still_packs(spark, odd_dir, out_dir):
    rows = collaboration_jobs.authorships(spark, odd_dir)
    g = collaboration_jobs.author_graph(rows)
    costed = B.link_costs(g, collaboration_jobs.AUTHOR_NODE_COLS, collaboration_jobs.AUTHOR_LINK_COLS)
    largest = costed.agg(F.max("_cost")).first()[0]
    budget = B.ENVELOPE_BYTES + largest + largest // 2
    placed = B.assign_parts(costed, "_cost", ["source", "target"], budget, 4).cache()
    parts = sorted(r[0] for r in placed.select("part").distinct().collect())
    assert parts == list(range(1, len(parts) + 1))
    assert placed.count() == g.links.count()
    path = B.write_documents(B.part_documents(placed), f"{out_dir}/tight")
    for f in glob.glob(os.path.join(local(path), "part=*", "*.txt")):
        assert os.path.getsize(f) <= budget


def test_dense_index_closes_gaps(spark):
    values = spark.createDataFrame([(v,) for v in [10, 3, 7, 7, 42, 3]], "part bigint")
    got = {r["part"]: r["_dense"] for r in B.dense_index(values, "part").collect()}
    assert got == {3: 1, 7: 2, 10: 3, 42: 4}
