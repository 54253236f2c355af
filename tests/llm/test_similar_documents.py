"""The search for linked sets inside one candidate group."""

from __future__ import annotations

import time
from itertools import combinations

import numpy as np

from citeweave.llm.similar_documents import PrefixTree, _linked


def _groups(sets: list[np.ndarray]) -> list[int]:
    """The least place that links reach from each set, found by comparing all pairs."""
    least = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if least[a] != least[b] and _linked(len(np.intersect1d(sets[a], sets[b])), len(sets[a]), len(sets[b])):
            low, high = sorted((least[a], least[b]))
            least = [low if x == high else x for x in least]
    return least


def _named(groups: np.ndarray) -> list[int]:
    first: dict[int, int] = {}
    return [first.setdefault(g, i) for i, g in enumerate(groups.tolist())]


def test_groups_equal_those_of_all_pairs():
    rng = np.random.default_rng(3)
    for spread in (8, 14, 40):
        # Every few sets start from one base, so that some are linked, some only in chains, and some begin others.
        bases = [np.arange(rng.integers(0, 5), rng.integers(6, spread)) for _ in range(6)]
        made = {tuple(np.unique(np.concatenate([b[rng.random(len(b)) > 0.1], rng.integers(0, 50, rng.integers(0, 3))])))
                for b in bases for _ in range(12)}
        sets = [np.array(s, np.uint64) for s in sorted(made) if s]
        tree = PrefixTree(sets, [s.view(np.int64) for s in sets])
        assert _named(tree.groups()) == _groups(sets)


def test_many_different_sets_with_a_common_passage_are_quick():
    rng = np.random.default_rng(4)
    passage = np.arange(40, dtype=np.uint64)
    own = [np.unique(rng.integers(100, 1 << 40, rng.integers(60, 200))).astype(np.uint64) for _ in range(3000)]
    sets = [np.concatenate([passage, s]) for s in own]
    sets += [s[:-2] for s in sets[:5]]
    start = time.process_time()
    groups = PrefixTree(sets, [passage[:3].view(np.int64)] * len(sets)).groups()
    assert _named(groups) == [*range(3000), *range(5)]
    # Visiting the sets one by one takes over a minute.
    assert time.process_time() - start < 30
