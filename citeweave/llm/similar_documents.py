"""Exact groups of similar documents by a prefix-tree join of their shingle sets.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of 0.8 or more; a group is what links reach. No link is missed:

1. A set may lack at most a fifth of its shingles in a linked partner. With all
   sets sorted by hash, linked sets therefore share several of their first
   shingles. Those are counted over the corpus; a document in which too few of
   them occur elsewhere has no partner. Most documents end here.
2. The others are brought together by the rarest of their shared shingles,
   again as many as a link needs, and chained into candidate groups.
3. In a candidate group the sets are stored in a prefix tree, most frequent
   shingle first. A query walks the tree, counts an overlap once for all sets
   below a node, and leaves a subtree when what remains can't reach the bound.
   It only heads for sets with one of its rarest shingles that are in no group
   yet, so a thousand near copies take about one walk, not a thousand times a
   thousand comparisons.

Equal sets are one from the start. A candidate group that is too large for one
task is cut into pieces.

Null texts, empty texts and texts of white space have no shingles and are
linked with nothing. Fewer than five words are one shingle. Rows that share an
id are separate documents of the same number. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import corpus
from citeweave.llm.corpus_counts import BlockedTexts
from citeweave.llm.hashing import distinct, mix, shingles, word_hashes
from citeweave.llm.linked_groups import components, link_within, name_documents
from citeweave.session import output_dir

SHINGLE = 5


def _linked(shared: int, size: int, other: int) -> bool:
    return 100 * shared >= 80 * (size + other - shared)


def _extra(size: int) -> int:
    """How many of their first shingles two linked sets share at least, if this is the smaller set's size."""
    return 1 + size // 10


def _first(values: np.ndarray) -> np.ndarray:
    """The least shingles of a sorted set that linked sets are sure to share ``_extra`` of."""
    return values[:len(values) // 5 + _extra(len(values))]


def _needed(size: int) -> int:
    return _extra(-(-4 * size // 5))


def _sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
    out = []
    for words in word_hashes(texts, lower=True):
        hashes, ends = shingles(words, SHINGLE)
        out += [distinct(hashes[a:b]) for a, b in pairwise(ends)]
    return out


def _digest(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def _block_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    different = {_digest(s): _first(s) for s in _sets(rows["text"]) if len(s)}
    # A set's first shingles are all small numbers; mixed, they spread over all ranges of keys.
    return np.unique(mix(np.concatenate([np.empty(0, np.uint64), *different.values()])), return_counts=True)


def _describe(rows: pa.Table, totals: np.ndarray) -> pa.Table:
    """Each row's set size and digest; for the first of equal sets that may have partners, marks and the set."""
    sets = _sets(rows["text"])
    keys = distinct(mix(np.concatenate([np.empty(0, np.uint64), *map(_first, sets)])))
    digests, marks, kept, seen = [], [], [], set()
    for values in sets:
        digest = _digest(values) if len(values) else None
        mark = None
        if digest is not None and digest not in seen:
            seen.add(digest)
            first = _first(values)
            counts = totals[np.searchsorted(keys, mix(first))]
            repeated = first[counts > 1]
            spare = len(repeated) - _needed(len(values))
            if spare >= 0:
                rarest = np.lexsort((repeated, counts[counts > 1]))[:spare + 1]
                mark = repeated[rarest].view(np.int64)
        digests.append(digest)
        marks.append(mark)
        kept.append(None if mark is None else values.tobytes())
    return pa.table({"doc_id": rows["doc_id"], "size": pa.array([len(s) for s in sets], pa.int64()),
                     "digest": pa.array(digests, pa.int64()), "marks": pa.array(marks, pa.list_(pa.int64())),
                     "shingles": pa.array(kept, pa.binary())})


class PrefixTree:
    """Sets of numbers, each sorted by one global order, stored by their common beginnings."""

    def __init__(self, sets: list[np.ndarray], marks: list[np.ndarray]):
        _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        ranked = np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])
        ranked = [np.sort(r) for r in ranked]
        self.member = np.zeros(len(counts), bool)
        self.order = sorted(range(len(sets)), key=lambda i: ranked[i].astype(">u4").tobytes())
        self.flat = np.concatenate([ranked[i] for i in self.order])
        self.starts = np.cumsum([0, *(len(ranked[i]) for i in self.order)])
        self.sets = np.split(self.flat, self.starts[1:-1])
        self.sizes = np.array([len(s) for s in self.sets])
        self.alive = np.ones(len(sets), bool)
        # Leaves by mark: those of mark m are holders[begins[m]:begins[m + 1]].
        _, place, counts = np.unique(np.concatenate([marks[i] for i in self.order]), return_inverse=True, return_counts=True)
        lengths = [len(marks[i]) for i in self.order]
        self.marks = np.split(place, np.cumsum(lengths)[:-1])
        self.holders = np.repeat(np.arange(len(sets)), lengths)[np.argsort(place, kind="stable")]
        self.begins = np.concatenate([[0], np.cumsum(counts)])
        common = np.array([0, *(self._common(a, b) for a, b in pairwise(self.sets))])
        # The nodes of each level, in order: their first leaves, and their parts [begin, end) of the leaves' sets.
        self.levels: list[np.ndarray] = []
        level = [(0, len(sets), 0)]
        while level:
            nodes, below = [], []
            for low, high, begin in level:
                inner = common[low + 1:high]
                end = int(inner.min()) if len(inner) else len(self.sets[low])
                nodes.append((low, begin, end))
                if len(inner):
                    cuts = [low, *(np.flatnonzero(inner == end) + low + 1), high]
                    below += [(int(a), int(b), end) for a, b in pairwise(cuts)]
            self.levels.append(np.array(nodes).T)
            level = below

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        different = np.flatnonzero(a[:n] != b[:n])
        return int(different[0]) if len(different) else n

    def take_linked(self, leaf: int) -> list[int]:
        """Leaves linked with ``leaf`` that were not taken before."""
        wanted = np.zeros(len(self.sets), bool)
        for mark in self.marks[leaf]:
            wanted[self.holders[self.begins[mark]:self.begins[mark + 1]]] = True
        goals = np.flatnonzero(wanted & self.alive)
        if not len(goals):
            return []
        query = self.sets[leaf]
        self.member[query] = True
        # Linked sets share at least 4/9 of their summed sizes.
        least = -(-4 * (len(query) + self.sizes[goals]) // 9)
        shared, found = np.zeros(len(goals), np.int64), []
        for lows, begins, ends in self.levels:
            node, place = np.unique(np.searchsorted(lows, goals, "right") - 1, return_inverse=True)
            hits, left = self._overlaps(query, self.starts[lows[node]] + begins[node], ends[node] - begins[node])
            shared += hits[place]
            unread = self.sizes[goals] - ends[node][place]
            able = shared + np.minimum(left[place], unread) >= least
            found += goals[able & (unread == 0)].tolist()
            onward = able & (unread > 0)
            goals, shared, least = goals[onward], shared[onward], least[onward]
            if not len(goals):
                break
        self.member[query] = False
        self.alive[found] = False
        return found

    def _overlaps(self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For parts of the stored sets: how much of each is in ``query``, and how much of ``query`` comes after it."""
        stops = np.cumsum(lengths)
        places = np.arange(stops[-1]) + np.repeat(starts - stops + lengths, lengths)
        hits = np.diff(np.concatenate([[0], np.cumsum(self.member[self.flat[places]])])[np.concatenate([[0], stops])])
        last = np.where(lengths > 0, self.flat[starts + lengths - 1], -1)
        return hits, len(query) - np.searchsorted(query, last, "right")

    def groups(self) -> np.ndarray:
        """For each set, the number of its group."""
        group = np.empty(len(self.sets), np.int64)
        for start in range(len(self.sets)):
            if self.alive[start]:
                self.alive[start] = False
                todo = [start]
                while todo:
                    leaf = todo.pop()
                    group[self.order[leaf]] = start
                    todo += self.take_linked(leaf)
        return group


def _join_group(table: pa.Table) -> pa.Table:
    """``digest, least``: each set of a candidate group with the least digest that links reach."""
    digests = table["digest"].to_numpy()
    group = PrefixTree([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()],
                       [m.values.to_numpy() for m in table["marks"]]).groups()
    _, place = np.unique(group, return_inverse=True)
    least = np.full(place.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, place, digests)
    return pa.table({"digest": digests, "least": least[place]})


def group_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``; the component is the smallest doc_id in the document's group."""
    texts = BlockedTexts(docs.select("doc_id", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = texts.apply(texts.totals(_block_keys), _describe,
                            f"doc_id {kind}, size long, digest long, marks array<long>, shingles binary")
    path = output_dir(docs.sparkSession, "shingle-sets")
    described.write.parquet(path)
    rows = docs.sparkSession.read.schema(described.schema).parquet(path)

    sets = (rows.where("marks is not null").groupBy("digest")
            .agg(F.first("shingles").alias("shingles"), F.first("marks").alias("marks"), F.first("size").alias("size")))
    marks = rows.where("marks is not null").select("digest", F.explode("marks").alias("mark"))
    ends = marks.groupBy("mark").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    near = marks.join(ends.where("low < high"), "mark").select(F.col("digest").alias("u"), F.col("low").alias("v"))
    groups = components(near).withColumnsRenamed({"id": "digest", "component": "group"}).join(
        sets.select("digest", (F.col("size") * 8).alias("bytes")), "digest")
    linked = link_within(groups, lambda places: places.join(sets.select("digest", "shingles", "marks"), "digest"), _join_group)
    return name_documents(rows, linked)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of the smallest id of each group of similar ones.

    Rows that repeat an id stay or go together, but of rows with equal id and
    text one stays. Documents without words are no copies and stay.
    """
    groups = group_similar(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    on = docs["doc_id"].eqNullSafe(first["doc_id"])
    return docs.join(first, on, "left_semi").dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of distinct shingles and the group of similar documents it is in."""
    return group_similar(corpus.documents(spark, data_dir))
