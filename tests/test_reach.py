"""Estimated reach of each paper against exact counts, on links made up for the test."""

from __future__ import annotations

import random
import time
from collections import defaultdict
from pathlib import Path

from citeweave.operators.reach import paper_reach

LINKS = "citing_paperid long, cited_paperid long"


def exact_reach(links: list[tuple[int, int]], steps: int) -> dict[tuple[int, int], int]:
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for paper in near:
        reached = {paper}
        for hops in range(1, steps + 1):
            reached = reached.union(*(near[p] for p in reached))
            out[paper, hops] = len(reached) - 1
    return out


def test_reach_is_close_to_exact_counts(spark):
    rng = random.Random(2)
    links = [(rng.randrange(3000), int(3000 * rng.random() ** 3)) for _ in range(5000)]
    links += [(i, 9999) for i in range(0, 3000, 3)]     # a classic cited by a third of all papers
    links += links[:50] + [(5000, 5000), (5001, 5001), (5001, 5002)]
    want = exact_reach(links, 3)
    rows = paper_reach(spark.createDataFrame(links, LINKS)).collect()
    found = {(r.paperid, r.hops): r.reach for r in rows}
    assert len(rows) == len(found) and found.keys() == want.keys()
    assert all(found[k] == n for k, n in want.items() if k[1] == 1)
    for hops in (2, 3):
        errors = [max(0, abs(found[k] - n) - 2) / max(n, 1) for k, n in want.items() if k[1] == hops]
        assert max(errors) < 0.3 and sum(e <= 0.1 for e in errors) >= 0.95 * len(errors)
    assert [found[5000, h] for h in (1, 2, 3)] == [0, 0, 0]


def test_no_links_reach_nothing(spark):
    assert paper_reach(spark.createDataFrame([], LINKS)).count() == 0


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {str(f) for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_passes_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    links = [(i, i * 7 % 500) for i in range(2000)]
    reach = paper_reach(spark.createDataFrame(links, LINKS))
    waited = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < waited:
        time.sleep(0.2)
    assert not left
    assert reach.where("hops = 3").count() == 2000
