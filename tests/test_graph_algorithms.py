"""Graph algorithms against brute-force versions on small random graphs."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from citeweave.operators import graph_algorithms as A


def random_links(seed: int, n: int = 40, m: int = 60):
    rnd = random.Random(seed)
    links = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    links += links[:5]          # repeated links
    links += [(3, 3), (7, 7)]   # self-loops
    nodes = list(range(n + 5))  # the last five are isolated
    return nodes, links


def frames(spark, nodes, links):
    n = spark.createDataFrame([(i,) for i in nodes], "id bigint")
    lk = spark.createDataFrame(links, "source bigint, target bigint")
    return n, lk


def brute_components(nodes, links):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components(spark, seed):
    nodes, links = random_links(seed)
    n, lk = frames(spark, nodes, links)
    got = {r["id"]: (r["component"], r["component_size"])
           for r in A.connected_components(n, A.undirected_edges(lk)).collect()}
    assert got == brute_components(nodes, links)


def test_components_of_a_long_path(spark):
    nodes = list(range(30))
    links = [(i, i + 1) for i in range(29)]
    n, lk = frames(spark, nodes, links[::-1])
    got = {r["id"]: r["component"] for r in A.connected_components(n, A.undirected_edges(lk)).collect()}
    assert set(got.values()) == {0}


def brute_pagerank(nodes, links, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in links:
        if a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = (1 - d) / n + d * (share @ w + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {v: r[idx[v]] for v in nodes}


def test_pagerank(spark):
    nodes, links = random_links(3, n=25, m=50)
    n, lk = frames(spark, nodes, links)
    got = {r["id"]: r["rank"] for r in A.pagerank(n, lk).collect()}
    want = brute_pagerank(nodes, links)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - want[v]) for v in nodes) < 1e-9


def brute_cores(links):
    adj = defaultdict(set)
    for a, b in links:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    deg = {v: len(s) for v, s in adj.items()}
    core, alive, k = {}, set(adj), 0
    while alive:
        v = min(alive, key=lambda x: deg[x])
        k = max(k, deg[v])
        core[v] = k
        alive.remove(v)
        for u in adj[v]:
            if u in alive:
                deg[u] -= 1
    return core


@pytest.mark.parametrize("seed", [4, 5])
def test_core_numbers(spark, seed):
    _, links = random_links(seed, n=30, m=90)
    _, lk = frames(spark, [], links)
    got = {r["id"]: r["core"] for r in A.core_numbers(A.undirected_edges(lk)).collect()}
    assert got == brute_cores(links)


def test_bfs_hops(spark):
    nodes, links = random_links(6, n=40, m=45)
    n, lk = frames(spark, nodes, links)
    seeds = [0, 5]
    adj = defaultdict(set)
    for a, b in links:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    dist = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        v = q.popleft()
        if dist[v] == 3:
            continue
        for u in adj[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                q.append(u)
    seed_df = spark.createDataFrame([(s,) for s in seeds], "id bigint")
    got = {r["id"]: r["hops"] for r in A.bfs_hops(seed_df, A.undirected_edges(lk), 3).collect()}
    assert got == dist


def test_ranks_are_not_broadcast_in_every_round(spark, capsys):
    links = spark.createDataFrame([(1, 2), (2, 3), (4, 3)], "source long, target long")
    A.pagerank(spark.range(1, 6), links).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
