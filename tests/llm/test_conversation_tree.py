"""The prefix tree of conversations against a plain tree in memory. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from citeweave.llm import conversation_tree
from citeweave.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth long, at string, alone string"


def plain_tree(paths: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in ids if len(paths[c]) == len(node))
        out.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_paths() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(3)
    opening = [("user", f"hello {i}") for i in range(30)]
    paths = {i: opening[:rng.randrange(31)] + [("assistant", rng.choice("abé"))] * rng.randrange(4) for i in range(10, 50)}
    return paths | {9: [], 60: opening, 61: opening, 62: opening[:8], 63: [("", "")], 64: [("user", "x" * 100_000)]}


@pytest.mark.parametrize(("block", "id_range"), [(8, 1 << 16), (1, 4), (3, 7)])
def test_tree_matches_plain_version(spark, monkeypatch, block, id_range):
    monkeypatch.setattr(conversation_tree, "BLOCK", block)
    monkeypatch.setattr(conversation_tree, "ID_RANGE", id_range)
    paths = made_up_paths()
    rows = [(c, None if i == 0 else i, r or None, t or None, 7, "x", "y")
            for c, path in paths.items() for i, (r, t) in enumerate(path)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_tree(paths)


def test_equal_turn_numbers_repeated_rows_and_no_rows(spark):
    rows = [(1, 5, "b", "two"), (1, 5, "a", "one"), (1, 5, "a", "one"), (2, 1, "a", "one"), (2, 2, "a", "one")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    paths = {1: [("a", "one"), ("a", "one"), ("b", "two")], 2: [("a", "one")] * 2}
    assert {tuple(r) for r in prefix_tree(table).collect()} == plain_tree(paths)
    assert prefix_tree(table.limit(0)).count() == 0
    assert {tuple(r) for r in prefix_tree(table.limit(0), table).collect()} == plain_tree({1: [], 2: []})
