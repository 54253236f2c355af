"""Groups of near copies against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from citeweave.llm import linked_groups, set_sketch
from citeweave.llm.linked_groups import components
from citeweave.llm.near_copies import group_near_copies

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None) -> frozenset:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))) if words else frozenset()


def all_pairs(table: list[tuple]) -> set[tuple]:
    sets = {i: shingle_set(t) for i, t in table}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets.items()}


def edited_copies(sizes: tuple, copies: int) -> list[str]:
    rng = random.Random(4)
    texts = []
    for size in sizes:
        base = [f"w{rng.randrange(size)}" for _ in range(size)]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(2 + size // 12)):
                copy[rng.randrange(size)] = f"edit{rng.randrange(99)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("piece_bytes", "pivots"), [(48 << 20, 64), (9000, 4)])
def test_groups_match_all_pairs(spark, monkeypatch, piece_bytes, pivots):
    monkeypatch.setattr(linked_groups, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(linked_groups, "PIVOTS", pivots)
    texts = edited_copies((1, 2, 7, 30, 60, 200), 25)
    table = [*enumerate([*texts, None, "", " \n", "Word", "word", " ".join(map(str, range(40_000)))]), (900, texts[0])]
    docs = spark.createDataFrame([(i, t, "d", 1) for i, t in table], "doc_id long, text string, digest string, size int")
    got = group_near_copies(docs.repartition(3)).collect()
    assert len(got) == len(table) and {tuple(r) for r in got} == all_pairs(table)


def test_repeated_ids_null_ids_and_no_rows(spark):
    rows = [(5, "a b c"), (5, "a b c"), (5, "x y z"), (None, "a b c"), (7, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r)[1:] for r in group_near_copies(docs).collect()) == [(2, 5)] * 5
    assert group_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    rng = random.Random(6)
    path, star = [rng.getrandbits(60) for _ in range(200)], [rng.getrandbits(60) for _ in range(50)]
    edges = [*zip(path[:-1], path[1:], strict=True), *((s, star[0]) for s in star)]
    got = components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert len(got) == 250
    assert {r.component for r in got if r.id in set(path)}.isdisjoint(r.component for r in got if r.id in set(star))
    assert len({r.component for r in got}) == 2


def test_registers_merge_and_tell_the_similarity():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    # 80 % and 30 % similar to the first 1,800 values.
    base, near, far = values[:1800], values[200:2000], values[969:2769]
    rows = set_sketch.registers([base, near, far, np.union1d(base, far), values[:1]])
    assert (np.maximum(rows[0], rows[2]) == rows[3]).all()
    assert abs((rows[0] == rows[1]).mean() - 0.8) < 0.1 and abs((rows[0] == rows[2]).mean() - 0.3) < 0.1
    sizes = np.array([1800, 1800, 1800, 2769, 1])
    assert set_sketch.may_reach(0.8, rows[0], 1800, rows, sizes).tolist() == [True, True, False, False, False]
