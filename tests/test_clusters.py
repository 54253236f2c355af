"""Clusters by modularity against the sequential method, one node at a time."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from citeweave.operators import clusters
from citeweave.operators.clusters import modularity_clusters
from citeweave.plans import collaboration_jobs, graph_jobs


def modularity(links: list[tuple], cluster: dict) -> float:
    total = sum(w for *_, w in links)
    strength = Counter()
    for a, b, w in links:
        strength[cluster[a]] += w
        strength[cluster[b]] += w
    inside = sum(w for a, b, w in links if cluster[a] == cluster[b])
    return inside / total - sum((s / (2 * total)) ** 2 for s in strength.values())


def sequential(links: list[tuple]) -> dict:
    """Nodes move in ascending order to the neighbouring cluster of most gain; then clusters become nodes."""
    total = sum(w for *_, w in links)
    cluster = {x: x for a, b, _ in links for x in (a, b)}
    while True:
        near, own = defaultdict(Counter), Counter()
        for a, b, w in links:
            own[a] += w
            own[b] += w
            if a != b:
                near[a][b] += w
                near[b][a] += w
        at, strength, changed = {x: x for x in own}, Counter(own), False
        moving = True
        while moving:
            moving = False
            for x in sorted(own):
                strength[at[x]] -= own[x]
                weights = Counter({at[x]: 0})
                for y, w in near[x].items():
                    weights[at[y]] += w
                gain = {c: w - own[x] * strength[c] / (2 * total) for c, w in weights.items()}
                best = max(sorted(gain), key=gain.get)
                if gain[best] > gain[at[x]] + 1e-9:
                    at[x], moving, changed = best, True, True
                strength[at[x]] += own[x]
        if not changed:
            return cluster
        cluster = {x: at[c] for x, c in cluster.items()}
        sums = Counter()
        for a, b, w in links:
            sums[tuple(sorted((at[a], at[b])))] += w
        links = [(*ends, w) for ends, w in sums.items()]


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_modularity_is_close_to_the_sequential_method(spark, data_root, out_dir, folder):
    rows = collaboration_jobs.collaboration_links(spark, f"{data_root}/{folder}").select("source", "target", "weight").collect()
    links = [tuple(r) for r in rows]
    found = graph_jobs.collaboration_clusters(spark, f"{data_root}/{folder}", out_dir=out_dir).collect()
    cluster = {r.id: r.cluster for r in found}
    assert len(cluster) == len(found) and set(cluster) == {x for a, b, _ in links for x in (a, b)}
    sizes, least = Counter(cluster.values()), {}
    for x, c in cluster.items():
        least[c] = min(x, least.get(c, x))
    assert all(r.cluster_size == sizes[r.cluster] and least[r.cluster] == r.cluster for r in found)
    assert modularity(links, cluster) >= 0.95 * modularity(links, sequential(links))
    between = Counter()
    for a, b, w in links:
        between[tuple(sorted((cluster[a], cluster[b])))] += w
    written = spark.read.parquet(f"{out_dir}/cluster_links").collect()
    assert {(r.source, r.target): r.weight for r in written} == dict(between)


def test_parts_without_links_stay_apart(spark):
    # Two triangles, a star and a pair; none is linked with another.
    links = [(1, 2, 1), (2, 3, 1), (1, 3, 1), (11, 12, 5), (12, 13, 5), (11, 13, 5), (30, 31, 1), *((20, 40 + i, 1) for i in range(12))]
    nodes, _ = modularity_clusters(spark.createDataFrame(links, "source long, target long, weight long"))
    assert {(r.cluster, r.cluster_size) for r in nodes.collect()} == {(1, 3), (11, 3), (30, 2), (20, 13)}
    nodes, network = modularity_clusters(spark.createDataFrame([], "source long, target long, weight long"))
    assert nodes.count() == network.count() == 0


def test_a_hub_takes_in_many_neighbours_at_once(spark, monkeypatch):
    rounds, merges = [], clusters._merges
    monkeypatch.setattr(clusters, "PAIRING_ROUNDS", 3)
    monkeypatch.setattr(clusters, "_merges", lambda *args: rounds.append(args[2]) or merges(*args))
    links = [(1, 2 + i, 1) for i in range(40)]
    nodes, _ = clusters.modularity_clusters(spark.createDataFrame(links, "source long, target long, weight long"))
    assert {(r.cluster, r.cluster_size) for r in nodes.collect()} == {(1, 41)}
    assert len(rounds) <= 15
