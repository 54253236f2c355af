"""Removing passages that stand earlier in the corpus, with FM-indexes over shards of it.

A passage repeats if 20 words in a row also start earlier: in a document of a
smaller id, or earlier in the same one. An index of the whole corpus would fit
nowhere, and searching every document in every shard's index would grow with
the square of the corpus. So shards are cut by content. Among the five-word
groups of a window, the one of the smallest hash is its anchor; equal windows
have equal anchors and meet in one shard.

1. Anchors are counted over the corpus. A window whose anchor occurs once is
   unique and goes no further.
2. Runs of windows with one repeated anchor are segments. Equal segments are
   merged, keeping the first place, so a passage that a third of all documents
   hold is indexed once.
3. Each shard's segments are indexed and every window is searched backwards:
   its matches form one interval of suffixes, whose first place in the corpus
   says where the passage starts earliest.
4. Windows that start earlier elsewhere are joined back to their documents,
   and the words they cover are removed.

Words are compared as they are. A null or empty text has no words. Rows that
share an id count as one document with several texts: of two windows at the
same place in them neither is earlier. A null id comes after all others. Extra
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import corpus
from citeweave.llm.corpus_counts import BlockedTexts
from citeweave.llm.fm_index import FmIndex
from citeweave.llm.hashing import Words, distinct, mix, windows, word_hashes
from citeweave.session import output_dir

WINDOW = 20
GROUP = 5
_STEPS = WINDOW // GROUP           # groups that make up a window, end to end
_SPAN = WINDOW - GROUP + 1         # groups that start in a window
_LAST_ID = np.iinfo(np.int64).max


def _anchored(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the rows: its place, its anchor's place, and the group hashes by place."""
    places, hashes = windows(words, GROUP)
    groups = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    groups[places] = hashes
    least = np.arange(len(groups))
    reach = 1
    while reach < _SPAN:
        ahead = least[reach:]
        least = np.where(groups[least[:len(ahead)]] <= groups[ahead], least[:len(ahead)], ahead)
        reach *= 2
    row_end = np.repeat(words.ends[1:], np.diff(words.ends))[:len(least)]
    full = np.flatnonzero(np.arange(len(least)) + WINDOW <= row_end)
    return full, least[full], groups


def _block_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    anchors = [np.empty(0, np.uint64)]
    for words in word_hashes(rows["text"], lower=False):
        _, anchor, groups = _anchored(words)
        anchors.append(groups[distinct(anchor)])
    # Anchors are the smallest of many hashes; mixed, they spread over all ranges of keys.
    return np.unique(mix(np.concatenate(anchors)), return_counts=True)


def _find_segments(rows: pa.Table, totals: np.ndarray) -> pa.Table:
    """The segments of rows with repeated anchors; equal ones of a block carry their groups once."""
    keys = _block_keys(rows)[0]
    owners, found, sent = [], [], set()
    for words in word_hashes(rows["text"], lower=False):
        place, anchor, groups = _anchored(words)
        repeated = totals[np.searchsorted(keys, mix(groups[anchor]))] > 1
        place, anchor = place[repeated], anchor[repeated]
        if not len(place):
            continue
        cuts = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(place) != 1)) + 1
        begins, stops = place[np.concatenate([[0], cuts])], place[np.concatenate([cuts - 1, [-1]])] + 1
        in_row = np.searchsorted(words.ends, begins, "right") - 1
        owners.append(in_row + words.first)
        short = groups.astype(np.uint32)
        for begin, stop, key, start in zip(begins.tolist(), stops.tolist(), groups[anchor[np.concatenate([[0], cuts])]].view(np.int64).tolist(),
                                           (begins - words.ends[in_row]).tolist(), strict=True):
            content = short[begin:stop + _SPAN - 1].tobytes()
            digest = int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little", signed=True)
            found.append((key, digest, start, None if digest in sent else content))
            sent.add(digest)
    kinds = [("anchor", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("groups", pa.binary())]
    owner = pa.array(np.concatenate([np.empty(0, np.int64), *owners]), pa.int64())
    return pa.table({"uid": rows["uid"].take(owner), "doc_id": rows["doc_id"].take(owner)}
                    | {name: pa.array([f[i] for f in found], kind) for i, (name, kind) in enumerate(kinds)})


_RUN = np.dtype([("window", "<i4"), ("start", "<i4"), ("id", "<i8")])


def _search_shard(table: pa.Table) -> pa.Table:
    """For each segment, where its windows start earliest in the corpus.

    A run says that from ``window`` on, windows start earliest at ``start``
    and on in document ``id``.
    """
    contents = [np.frombuffer(g, np.uint32) for g in table["groups"].to_pylist()]
    lengths = np.array([len(c) for c in contents])
    ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
    values = np.unique(np.concatenate(contents), return_inverse=True)[1] + 1
    segment = np.repeat(np.arange(len(contents)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # A window is every fifth group: the text holds each segment five times, by offset, ends marked 0.
    rows = np.concatenate([segment, np.repeat(np.arange(len(contents)), GROUP)])
    offset = np.concatenate([place % GROUP, np.tile(np.arange(GROUP), len(contents))])
    step = np.concatenate([place, np.full(len(contents) * GROUP, np.iinfo(np.int32).max)])
    order = np.lexsort((step, offset, rows))
    text = np.concatenate([values, np.zeros(len(contents) * GROUP, np.int64)])[order]
    source = np.concatenate([np.arange(len(values)), np.full(len(contents) * GROUP, -1)])[order]

    index = FmIndex(text, _STEPS)
    first = np.flatnonzero(place + _SPAN <= lengths[segment])
    low, high = index.search(values[first[:, None] + np.arange(_STEPS) * GROUP])
    # Rank all places by document and start; the least in a window's interval is its earliest.
    by_place = np.lexsort((starts[segment] + place, ids[segment]))
    rank = np.empty(len(values) + 1, np.int64)
    rank[by_place] = np.arange(len(values))
    rank[-1] = len(values)
    in_order = np.append(rank[source[index.suffixes]], len(values))
    span = len(in_order)
    intervals, which = np.unique(low.astype(np.int64) * span + high, return_inverse=True)
    bounds = np.stack(np.divmod(intervals, span), axis=1)
    least = np.minimum.reduceat(in_order, bounds.ravel())[::2] if len(bounds) else in_order[:0]
    earliest = by_place[least[which]]

    begin, id_at = (starts[segment] + place)[earliest], ids[segment][earliest]
    new = np.ones(len(first), bool)
    new[1:] = (segment[first][1:] != segment[first][:-1]) | (id_at[1:] != id_at[:-1]) | (begin[1:] != begin[:-1] + 1)
    runs = np.zeros(int(new.sum()), _RUN)
    runs["window"], runs["start"], runs["id"] = place[first][new], begin[new], id_at[new]
    cuts = np.searchsorted(segment[first][new], np.arange(len(contents) + 1))
    return pa.table({"digest": table["digest"], "windows": pa.array(lengths - _SPAN + 1, pa.int32()),
                     "runs": pa.array([runs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``uid, begin, stop``: words under windows that start earlier elsewhere."""
    for batch in batches:
        out: list[tuple[int, int, int]] = []
        for uid, own, start, count, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            runs = np.frombuffer(packed, _RUN)
            for i, (window, begin, doc) in enumerate(runs.tolist()):
                if doc != own or begin != start + window:
                    stop = int(runs["window"][i + 1]) if i + 1 < len(runs) else count
                    out.append((uid, start + window, start + stop + WINDOW - 1))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(3)],
                                         names=["uid", "begin", "stop"])


def _without_covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, digests = [], [], []
        for text, parts in zip(batch["text"], batch["parts"].to_pylist(), strict=True):
            words = (text.as_py() or "").encode().split()
            keep = np.ones(len(words), bool)
            for part in parts or []:
                keep[part["begin"]:part["stop"]] = False
            left = [words[i] for i in np.flatnonzero(keep)] if parts else words
            counts.append(len(words))
            removed.append(len(words) - len(left))
            digests.append(hashlib.sha256(b" ".join(left)).hexdigest())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(digests, pa.string())],
                                         names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every row; the digest is of the words left."""
    numbered = docs.select(F.monotonically_increasing_id().alias("uid"), "doc_id", "text")
    texts = BlockedTexts(numbered)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = texts.apply(texts.totals(_block_keys), _find_segments,
                        f"uid long, doc_id {kind}, anchor long, digest long, start int, groups binary")
    path = output_dir(docs.sparkSession, "passage-segments")
    found.write.parquet(path)
    placed = docs.sparkSession.read.schema(found.schema).parquet(path).withColumn(
        "id", F.coalesce("doc_id", F.lit(_LAST_ID)))

    different = placed.groupBy("digest").agg(
        F.min(F.struct("id", "start")).alias("at"), F.max("groups").alias("groups"), F.min("anchor").alias("anchor"))
    shards = texts.blocks // 2 + 1
    searched = (different.select("digest", "groups", "at.id", "at.start", F.pmod("anchor", F.lit(shards)).alias("shard"))
                .groupBy("shard").applyInArrow(_search_shard, "digest long, windows int, runs binary"))
    covered = (placed.select("uid", "id", "start", "digest").join(searched, "digest")
               .select("uid", "id", "start", "windows", "runs")
               .mapInArrow(_covered, "uid long, begin long, stop long"))
    parts = covered.groupBy("uid").agg(F.collect_list(F.struct("begin", "stop")).alias("parts"))
    return (numbered.join(parts, "uid", "left").select("doc_id", "text", "parts")
            .mapInArrow(_without_covered, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier passage, and a digest of the rest."""
    return remove_repeats(corpus.documents(spark, data_dir))
