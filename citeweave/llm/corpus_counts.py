"""Corpus-wide counts of hashed keys, brought back to the documents that ask for them.

Scoring or filtering a text needs the corpus's count of each of its words,
n-grams or shingles. A row for each of them would be most of the work, so
documents are taken in blocks of a few megabytes: a block sends each distinct
key once, packed into one sorted array per range of keys; each range adds up
its blocks' arrays and answers every block with totals in the order that the
block asked in. Only then do texts move, once, to meet their block's totals.

Blocks of a large corpus are added up in steps. In each, up to ``MOST_PARTS``
blocks that share a range of keys become one block for each finer range, until
one is left for a range; the totals go back the same way. A block thus sends at
most ``MOST_PARTS`` arrays in a step and a task adds up about as many, so both
the rows sent and a common key's work stay in proportion to the corpus.

Blocks are runs of rows in a scan's partition. A job that reads the same files
twice in one session gets the same blocks, also after a retry or with other
executors, as the number of splits is kept. Tables whose row order can change
between two reads must be written first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.session import keep_file_splits, output_dir

BLOCK_BYTES = 8 << 20
MOST_PARTS = 256
_ROW_BYTES = 64  # what a row takes beside its text, so that a block of short texts ends too
_SENT = "sender long, team long, part long, keys binary, counts binary"
_TOTALS = "sender long, part long, totals binary, n_keys long, n_counted long"

#: Distinct keys of a block's rows in ascending order, and how often each counts. Keys should be spread evenly.
BlockKeys = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


class BlockedTexts:
    """``docs`` (with a ``text`` column) cut into blocks, and the means to count their keys."""

    def __init__(self, docs: DataFrame):
        keep_file_splits(docs.sparkSession)
        total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)).first()[0] or 0
        self.block_bytes = block_bytes = BLOCK_BYTES
        self.blocks = total // block_bytes + 1
        self.numbered = docs.withColumn("block", F.monotonically_increasing_id())

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, rows in _blocks(batches, block_bytes):
                at = rows.schema.get_field_index("block")
                yield from rows.set_column(at, "block", pa.array(np.full(len(rows), block))).to_batches()

        self.rows = self.numbered.mapInArrow(mark, self.numbered.schema)

    def totals(self, keys: BlockKeys) -> DataFrame:
        """``sender, part, totals, n_keys, n_counted``: the answers to each block, stored.

        ``n_keys`` and ``n_counted`` (distinct keys with a count, and their
        sum) are over even keys; their sums over all rows are the corpus's.
        """
        blocks, block_bytes, fan = self.blocks, self.block_bytes, _fan(self.blocks)

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, rows in _blocks(batches, block_bytes):
                yield from _parted(block, _team(block, blocks) // fan, 0, 1, fan, *keys(rows)).to_batches()

        totals = _add_up(self.numbered.mapInArrow(ask, _SENT), -(-blocks // fan), fan, fan)
        return _stored(totals, "corpus-counts")

    def apply(self, totals: DataFrame, use: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
        """``use(rows, totals of the block's keys in order)`` for each block."""
        def meet(rows: pa.Table, answers: pa.Table) -> pa.Table:
            return use(rows, _in_order(answers))

        answers = totals.select("sender", "part", "totals")
        return (self.rows.groupBy("block").cogroup(answers.groupBy("sender"))
                .applyInArrow(meet, schema))


def _fan(blocks: int) -> int:
    """The least number of parts that, in as few steps as possible, makes a range for every block."""
    steps = 1
    while MOST_PARTS ** steps < blocks:
        steps += 1
    fan = max(2, int(blocks ** (1 / steps)))
    while fan ** steps < blocks:
        fan += 1
    return fan


def _team(block: int, blocks: int) -> int:
    """An even place among all blocks for one that is known by its first row."""
    return (block * 0x9E3779B97F4A7C15 % (1 << 64)) * blocks >> 64


def _add_up(sent: DataFrame, teams: int, parts: int, fan: int) -> DataFrame:
    """Answers to all senders, whose keys are cut into ``parts`` ranges and added up by ``teams`` for each."""
    if teams == 1:
        return sent.groupBy("part").applyInArrow(_answer, _TOTALS)

    def merge(table: pa.Table) -> pa.Table:
        team, part = table["team"][0].as_py(), table["part"][0].as_py()
        distinct, _, sums, _ = _merged(table)
        return _parted(team * parts + part, team // fan, part, parts, fan, distinct, sums)

    def pass_on(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, place, _, lengths = _merged(table)
        return _answers(table, _in_order(answers)[place], lengths,
                        pc.sum(answers["n_keys"]).as_py(), pc.sum(answers["n_counted"]).as_py())

    sent = _stored(sent, "corpus-keys")
    above = _add_up(sent.groupBy("team", "part").applyInArrow(merge, _SENT), -(-teams // fan), parts * fan, fan)
    asked = sent.withColumn("id", F.col("team") * parts + F.col("part"))
    return asked.groupBy("id").cogroup(above.groupBy("sender")).applyInArrow(pass_on, _TOTALS)


def _parted(sender: int, team: int, part: int, parts: int, fan: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Sorted keys of range ``part`` of ``parts``, cut into ``fan`` finer ranges; empty ones are left out."""
    first = part * fan
    edges = np.array([(i << 64) // (parts * fan) for i in range(first + 1, first + fan)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
    full = np.flatnonzero(np.diff(cuts))
    counts = counts.astype(np.uint64)
    return pa.table({
        "sender": pa.array(np.full(len(full), sender, np.int64)), "team": pa.array(np.full(len(full), team, np.int64)),
        "part": pa.array(full + first, pa.int64()),
        "keys": pa.array([_packed(np.diff(keys[cuts[p]:cuts[p + 1]], prepend=np.uint64(0))) for p in full], pa.binary()),
        "counts": pa.array([_packed(counts[cuts[p]:cuts[p + 1]]) for p in full], pa.binary())})


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Distinct keys of all rows, each asked key's place among them, their sums, and how many each row asks for."""
    asked = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in table["keys"].to_pylist()]
    distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([_unpacked(c) for c in table["counts"].to_pylist()])
    return distinct, place, np.bincount(place, weights=counts).astype(np.uint64), [len(a) for a in asked]


def _answer(table: pa.Table) -> pa.Table:
    distinct, place, sums, lengths = _merged(table)
    counted = sums[(distinct & np.uint64(1)) == 0]
    return _answers(table, sums[place], lengths, int(np.count_nonzero(counted)), int(counted.sum()))


def _answers(table: pa.Table, totals: np.ndarray, lengths: list[int], n_keys: int, n_counted: int) -> pa.Table:
    once = np.zeros(len(lengths), np.int64)
    once[0] = 1
    return pa.table({"sender": table["sender"], "part": table["part"],
                     "totals": pa.array([_packed(a) for a in np.split(totals, np.cumsum(lengths)[:-1])], pa.binary()),
                     "n_keys": pa.array(once * n_keys), "n_counted": pa.array(once * n_counted)})


def _in_order(answers: pa.Table) -> np.ndarray:
    packed = answers["totals"].to_pylist()
    order = np.argsort(answers["part"].to_numpy())
    return np.concatenate([np.empty(0, np.uint64), *(_unpacked(packed[i]) for i in order)])


def _packed(values: np.ndarray) -> bytes:
    """All numbers' first bytes, then all second ones and so on: high bytes are mostly 0 and compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[tuple[int, pa.Table]]:
    """Runs of a partition's rows, each known by its first row; the row that fills a block is its last.

    Blocks don't depend on how rows are batched.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                         + _ROW_BYTES)
        start, before = 0, 0
        while start < len(batch):
            stop = int(np.searchsorted(ends, before + block_bytes - size)) + 1
            held.append(batch.slice(start, stop - start))
            if stop > len(batch):
                size += int(ends[-1]) - before
                break
            yield held[0]["block"][0].as_py(), pa.Table.from_batches(held)
            held, size, start, before = [], 0, stop, int(ends[stop - 1])
    if held:
        yield held[0]["block"][0].as_py(), pa.Table.from_batches(held)
