"""Near copies by SetSketch: documents whose sets of two-word shingles have a Jaccard similarity of 0.8 or more.

1. Each set gets a SetSketch. Documents that agree in a whole band of
   registers may be linked. With 48 bands of 6, a pair right at the bound is
   overlooked with a chance below one in a million, more similar ones with less.
2. What such pairs join is a candidate group. Inside it, the likelihood of the
   registers rules out most pairs that are not similar enough, and the full
   sets decide on the others. A set is compared only with sets that no link
   has reached yet, so a thousand near copies take few rounds.

A band's key is shuffled once for each batch of rows that holds it, so a text
with very many near copies makes no hot key. Equal sets are one from the start.

Null texts, empty texts and texts of white space have no shingles and are
linked with nothing. One word is one shingle. Rows that share an id are
separate documents of the same number. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import corpus, set_sketch
from citeweave.llm.hashing import shingles, word_hashes
from citeweave.llm.linked_groups import components, link_within, name_documents
from citeweave.session import materialize

SHINGLE = 2
SIMILARITY = 0.8


def _sets(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[np.ndarray]]:
    """The sorted shingle sets of all rows, in runs of rows."""
    for words in word_hashes(texts, lower=True):
        hashes, ends = shingles(words, SHINGLE)
        yield [np.unique(hashes[a:b]) for a, b in pairwise(ends)]


def _digest(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for sets in _sets(batch["text"]):
            filled = [i for i, s in enumerate(sets) if len(s)]
            bands = set_sketch.band_keys(set_sketch.registers([sets[i] for i in filled])).view(np.int64)
            keys, digests = [None] * len(sets), [None] * len(sets)
            for i, band in zip(filled, bands, strict=True):
                keys[i], digests[i] = band, _digest(sets[i])
            ids = batch.slice(row, len(sets))
            row += len(sets)
            yield pa.RecordBatch.from_arrays(
                [ids["key_id"], ids["key_text"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["key_id", "key_text", "size", "digest", "bands"])


def _stars(keys: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts rows by key, and for each sorted row the place of the first row of its key."""
    order = np.lexsort((digests, keys))
    new = np.ones(len(keys), bool)
    new[1:] = np.diff(keys[order]) != 0
    return order, np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def _rows(keys: np.ndarray, u: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (keys, u, v)], names=["key", "u", "v"])


def _within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key of a batch (``u = v``), and edges from its other sets to that row's."""
    for batch in batches:
        bands = batch["bands"].flatten().to_numpy()
        digests = np.repeat(batch["digest"].to_numpy(), set_sketch.BANDS)
        order, first = _stars(bands, digests)
        sorted_digests = digests[order]
        leaders = first == np.arange(len(first))
        u, v = sorted_digests, sorted_digests[first]
        edges = np.unique(np.stack([u[u != v], v[u != v]]), axis=1)
        yield _rows(np.concatenate([bands[order][leaders], edges[0]]), np.concatenate([u[leaders], edges[0]]),
                    np.concatenate([v[leaders], edges[1]]))


def _across_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between the rows of one key, which follow one another; edges that are there already stay."""
    key = leader = None
    for batch in batches:
        keys, u, v = (batch[c].to_numpy() for c in ("key", "u", "v"))
        known = u != v
        yield _rows(keys[known], u[known], v[known])
        keys, u = keys[~known], u[~known]
        if len(keys):
            order, first = _stars(keys, u)
            keys, u = keys[order], u[order]
            v = u[first]
            if keys[0] == key:
                v[keys == key] = leader
            key, leader = keys[-1], v[-1]
            yield _rows(keys[u != v], u[u != v], v[u != v])


def _link(table: pa.Table) -> pa.Table:
    """``digest, least``: each set of a candidate group with the least digest that links reach."""
    digests, places = np.unique(table["digest"].to_numpy(), return_index=True)
    sets = [s for run in _sets(table["text"].take(pa.array(places))) for s in run]
    sizes = np.array([len(s) for s in sets])
    rows = set_sketch.registers(sets)
    shingle, values = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    member = np.zeros(len(shingle), bool)
    least, alone = digests.copy(), np.arange(len(sets))
    while len(alone):
        start, alone = alone[0], alone[1:]
        todo = [start]
        while todo and len(alone):
            one = todo.pop()
            near = alone[10 * np.minimum(sizes[alone], sizes[one]) >= 8 * np.maximum(sizes[alone], sizes[one])]
            near = near[set_sketch.may_reach(SIMILARITY, rows[one], sizes[one], rows[near], sizes[near])]
            mine = values[ends[one]:ends[one + 1]]
            member[mine] = True
            shared = np.array([np.count_nonzero(member[values[ends[i]:ends[i + 1]]]) for i in near], np.int64)
            member[mine] = False
            linked = near[100 * shared >= 80 * (sizes[near] + sizes[one] - shared)]
            least[linked] = digests[start]
            todo += linked.tolist()
            alone = np.setdiff1d(alone, linked, assume_unique=True)
    return pa.table({"digest": digests, "least": least})


def group_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``; the component is the smallest doc_id in the document's group."""
    texts = docs.select(*corpus.row_key(), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = materialize(texts.mapInArrow(
        _sketched, f"key_id {kind}, key_text long, size long, digest long, bands array<long>"))

    keys = rows.where("digest is not null").select("digest", "bands").mapInArrow(_within_batches, "key long, u long, v long")
    edges = (keys.repartition("key").sortWithinPartitions("key").mapInArrow(_across_batches, "key long, u long, v long")
             .select("u", "v"))
    first = rows.groupBy("digest").agg(F.min(F.struct("key_id", "key_text", "size")).alias("row"))
    groups = materialize(components(edges).withColumnsRenamed({"id": "digest", "component": "group"}).join(first, "digest")
                         .select("digest", "group", (F.col("row.size") * 8).alias("bytes"), "row.key_id", "row.key_text"))

    def with_texts(places: DataFrame) -> DataFrame:
        return corpus.join_by_key(places.join(groups.select("digest", "key_id", "key_text"), "digest"), texts, "inner").select(
            "digest", "group", "piece", "part", "text")

    linked = link_within(groups.select("digest", "group", "bytes"), with_texts, _link)
    return name_documents(rows.withColumnRenamed("key_id", "doc_id"), linked)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of distinct shingles, its group of near copies, and whether it is the one to keep."""
    return group_near_copies(corpus.documents(spark, data_dir)).select(
        "*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
