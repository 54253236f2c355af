"""Finding short benchmark items inside long documents by MinHash containment.

A long document and a short item have almost no Jaccard similarity even when
the item is quoted in full, so a document is searched as windows about as long
as the item. Items are partitioned by their number of shingles; each partition
has its own window length, no longer than its shortest item. An item's MinHash
in a slot is found in a document if it is the minimum of some window there,
which it is wherever the item stands whole. One slot in common makes a
candidate, and the exact share of the item's shingles in the document decides.

Documents are read once for each block of items and never shuffled. A block
has a fixed size in bytes, so what is sent to the executors doesn't grow with
the benchmark; a larger benchmark takes more blocks.

Shingles are five words, ignoring the case of A-Z. A text of fewer words is
one shingle as a whole, so a very short item is found only in a document that
equals it. Null and empty texts contain nothing and are found nowhere.
Repeated rows are reported or dropped alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import corpus
from citeweave.llm.hashing import mix, shingles, word_hashes

SHINGLE = 5
SLOTS = 12
BLOCK_BYTES = 4 << 20
_SEEDS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64))


class ItemIndex:
    """The MinHash slots and the shingle sets of one block of items, ready to search documents."""

    def __init__(self, ids: list, texts: pa.ChunkedArray):
        self.ids, self.sets = [], []
        for words in word_hashes(texts, lower=True):
            hashes, ends = shingles(words, SHINGLE)
            for row in range(words.rows):
                if ends[row] < ends[row + 1]:
                    self.ids.append(ids[words.first + row])
                    self.sets.append(np.unique(hashes[ends[row]:ends[row + 1]]))
        sizes = np.array([len(s) for s in self.sets], np.int64)
        self.window = 1 << np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        self.slots = []
        for seed in _SEEDS:
            least = np.array([mix(s ^ seed).min() for s in self.sets], np.uint64)
            order = np.argsort(least)
            near = np.zeros(1 << 16, bool)
            near[least & np.uint64(0xFFFF)] = True
            self.slots.append((least[order], order, near))

    def candidates(self, hashes: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) pairs that agree in a slot."""
        found = set()
        for seed, (least, items, near) in zip(_SEEDS, self.slots, strict=True):
            values = mix(hashes ^ seed)
            at = np.flatnonzero(near[values & np.uint64(0xFFFF)])
            left, right = np.searchsorted(least, values[at]), np.searchsorted(least, values[at], "right")
            for place, lo, hi in zip(at[left < right], left[left < right], right[left < right], strict=True):
                row = int(np.searchsorted(ends, place, "right")) - 1
                begin, end = ends[row], ends[row + 1]
                for item in items[lo:hi]:
                    if (row, int(item)) not in found and _leads(values, place, begin, end, self.window[item]):
                        found.add((row, int(item)))
        return found

    def matches(self, texts: pa.Array, least_share: float) -> Iterator[tuple[int, int, int]]:
        """``row, item, shared shingles`` where at least ``least_share`` of an item is in a row's text."""
        for words in word_hashes(texts, lower=True):
            hashes, ends = shingles(words, SHINGLE)
            sets: dict[int, np.ndarray] = {}
            for row, item in sorted(self.candidates(hashes, ends)):
                if row not in sets:
                    sets = {row: np.unique(hashes[ends[row]:ends[row + 1]])}
                shared = len(np.intersect1d(self.sets[item], sets[row], assume_unique=True))
                if shared >= least_share * len(self.sets[item]):
                    yield words.first + row, item, shared


def _leads(values: np.ndarray, place: int, begin: int, end: int, window: int) -> bool:
    """Whether the value at ``place`` is the minimum of a window of ``window`` places (or of the whole row)."""
    window = min(window, end - begin)
    lower = np.flatnonzero(values[max(begin, place - window + 1):place] < values[place])
    left = max(begin, place - window + 1) + (lower[-1] + 1 if len(lower) else 0)
    lower = np.flatnonzero(values[place:min(end, place + window)] < values[place])
    right = place + lower[0] if len(lower) else min(end, place + window)
    return right - left >= window


def _item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        table = part.select("item_id", "text").toArrow()
        yield ItemIndex(table["item_id"].to_pylist(), table["text"])


def find(docs: DataFrame, items: DataFrame, least_share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_found``: the items that documents contain."""
    spark = docs.sparkSession
    kinds = {"doc_id": docs.schema["doc_id"].dataType, "item_id": items.schema["item_id"].dataType}
    schema = ", ".join(f"{k} {v.simpleString()}" for k, v in kinds.items()) + ", n_shingles long, n_found long"
    out = spark.createDataFrame([], schema)
    for index in _item_blocks(items):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(shared.value.matches(batch["text"], least_share))
                rows = pa.array([r for r, _, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(rows), pa.array([shared.value.ids[i] for _, i, _ in found]),
                    pa.array([len(shared.value.sets[i]) for _, i, _ in found], pa.int64()),
                    pa.array([n for _, _, n in found], pa.int64())],
                    names=["doc_id", "item_id", "n_shingles", "n_found"]) if found else _none(batch)

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return out


def _none(batch: pa.RecordBatch) -> pa.RecordBatch:
    empty = pa.array([], pa.int64())
    return pa.RecordBatch.from_arrays([batch["doc_id"].slice(0, 0), empty, empty, empty],
                                      names=["doc_id", "item_id", "n_shingles", "n_found"])


def remove(docs: DataFrame, items: DataFrame, least_share: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain an item."""
    for index in _item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for row, _, _ in shared.value.matches(batch["text"], least_share):
                    clean[row] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains at least 80 % of a benchmark item's shingles, with the item."""
    return find(corpus.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
