"""Scoring texts with an n-gram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the
pair follows the first word, how often the word occurs at all, and a uniform
share for the unknown. How far to trust the pair depends on how often its
first word was seen, so there is one set of mixture weights for each bucket of
context frequency. The weights maximise the likelihood of held-out counts: a
training document is scored with its own words deleted from all counts, and
expectation-maximisation runs on a histogram of the estimates' ratios. The
histogram covers all training documents. Its grid is fixed, so what the driver
gets doesn't grow with the corpus.

Counts are of the whole training part and grow with it; they stay in Spark
(see ``corpus_counts``).

A null text is empty: its one token is the end. Rows without an id are held
out. Repeated rows count and are scored like any others. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import corpus
from citeweave.llm.corpus_counts import BlockedTexts
from citeweave.llm.hashing import distinct, mix, word_hashes

_END = np.uint64(0x5DEECE66D1234568)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_ONE = np.uint64(1)
BUCKETS = 48          # by the binary logarithm of the context's count
GRID = 4              # steps of the histogram for each doubling of a ratio
_STEPS = 1 << 12      # more than any ratio's step
LEAST_UNIFORM = 1e-6
FOLDS = 10


class Tokens(NamedTuple):
    """Tokens of a run of rows: row ``i`` has those from ``starts[i]`` to ``starts[i + 1]``.

    Every row ends with an end token, which is also what comes before the
    first word of a row. Token keys are even, those of pairs with the token
    before are odd. ``keys`` are the distinct ones; ``place`` finds each
    token's, then each pair's.
    """
    first: int
    starts: np.ndarray
    keys: np.ndarray
    place: np.ndarray


def _runs(rows: pa.Table) -> Iterator[Tokens]:
    for words in word_hashes(rows["text"], lower=True):
        tokens = np.insert(words.hashes, words.ends[1:], _END) & ~_ONE
        before = np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)
        keys, place = np.unique(np.concatenate([tokens, mix(before * _PAIR + tokens) | _ONE]), return_inverse=True)
        yield Tokens(words.first, words.ends + np.arange(len(words.ends)), keys, place.astype(np.int32))


def _in_training(rows: pa.Table, run: Tokens) -> np.ndarray:
    folds = rows["fold"].to_numpy()[run.first:run.first + len(run.starts) - 1]
    return np.repeat(folds != 0, np.diff(run.starts))


def _block_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    found, counts = [], []
    for run in _runs(rows):
        found.append(run.keys)
        counts.append(np.bincount(run.place, weights=np.tile(_in_training(rows, run), 2), minlength=len(run.keys)))
    keys, place = np.unique(np.concatenate(found), return_inverse=True)
    return keys, np.bincount(place, weights=np.concatenate(counts))


def _counts(rows: pa.Table, totals: np.ndarray) -> Iterator[tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run of rows, the training counts of each token, its pair and its context."""
    runs = list(_runs(rows))
    keys = distinct(np.concatenate([run.keys for run in runs]))
    for run in runs:
        found = totals[np.searchsorted(keys, run.keys)].astype(np.float64)[run.place]
        single, pair = np.split(found, 2)
        end_count = single[run.starts[1] - 1]
        yield run, single, pair, np.concatenate([[end_count], single[:-1]])


def _own_counts(run: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often a token, its pair and its context occur in their own row."""
    row = np.repeat(np.arange(len(run.starts) - 1), np.diff(run.starts)) * len(run.keys)

    def within(places: np.ndarray) -> np.ndarray:
        _, place, counts = np.unique(row + places, return_inverse=True, return_counts=True)
        return counts[place].astype(np.float64)

    single, pair = map(within, np.split(run.place, 2))
    context = np.concatenate([[1.0], single[:-1]])
    context[run.starts[:-1]] = 1
    return single, pair, context


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)


def _step(ratio: np.ndarray) -> np.ndarray:
    """A ratio's place on the logarithmic grid; 0 where it is 0."""
    return np.where(ratio > 0, np.round(np.log2(np.maximum(ratio, 1e-300)) * GRID) + 1000, 0).astype(np.int64)


def learn_weights(texts: BlockedTexts, totals: DataFrame, n_tokens: int, n_distinct: int,
                  rounds: int = 60) -> np.ndarray:
    """Weights of the pair, single and uniform estimates for each bucket of context frequency."""
    def histogram(rows: pa.Table, answers: np.ndarray) -> pa.Table:
        found = []
        for run, single, pair, context in _counts(rows, answers):
            chosen = _in_training(rows, run)
            own_single, own_pair, own_context = _own_counts(run)
            context = np.maximum(context - own_context, 0)[chosen]
            pair = np.maximum(pair - own_pair, 0)[chosen] / np.maximum(context, 1)
            single = np.maximum(single - own_single, 0)[chosen] / n_tokens
            found.append((_bucket(context) * _STEPS + _step(pair * (n_distinct + 1))) * _STEPS
                         + _step(single * (n_distinct + 1)))
        cells, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.table({"bucket": cells // _STEPS ** 2, "pair": cells // _STEPS % _STEPS, "single": cells % _STEPS, "n": n})

    cells = (texts.apply(totals, histogram, "bucket long, pair long, single long, n long")
             .groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n")).toArrow())
    bucket, n = cells["bucket"].to_numpy(), cells["n"].to_numpy().astype(float)
    ratios = np.stack([np.where(s > 0, 2.0 ** ((s - 1000) / GRID), 0) for s in
                       (cells["pair"].to_numpy(), cells["single"].to_numpy())] + [np.ones(len(n))], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        shares = weights[bucket] * ratios
        shares *= (n / np.maximum(shares.sum(axis=1), 1e-300))[:, None]
        sums = np.stack([np.bincount(bucket, shares[:, i], BUCKETS) for i in range(3)], axis=1)
        overall = (sums.sum(axis=0) + 1) / (sums.sum() + 3)
        weights = (sums + overall) / (sums.sum(axis=1, keepdims=True) + 1)
    weights[:, 2] = np.maximum(weights[:, 2], LEAST_UNIFORM)
    return weights / weights.sum(axis=1, keepdims=True)


def score(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Documents whose checksum of the id is 0 modulo 10 are held out; all others
    are the training part. ``base_score`` is that of single words with
    additive smoothing, ``score`` that of the interpolated model; both are
    sums of decimal logarithms.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS, F.lit(0))
    texts = BlockedTexts(docs.select("doc_id", "text", fold.alias("fold")))
    totals = texts.totals(_block_keys)
    n_distinct, n_tokens = totals.agg(F.coalesce(F.sum("n_keys"), F.lit(0)), F.coalesce(F.sum("n_counted"), F.lit(0))).first()
    weights = learn_weights(texts, totals, max(n_tokens, 1), n_distinct)

    def scores(rows: pa.Table, answers: np.ndarray) -> pa.Table:
        found = []
        for run, single, pair, context in _counts(rows, answers):
            mixture = weights[_bucket(context)]
            chance = (mixture[:, 0] * pair / np.maximum(context, 1) + mixture[:, 1] * single / max(n_tokens, 1)
                      + mixture[:, 2] / (n_distinct + 1))
            base = (single + 0.1) / (n_tokens + 0.1 * (n_distinct + 1))
            found.append([np.diff(run.starts)] + [np.add.reduceat(values, run.starts[:-1]) for values in
                                                  ((single > 0).astype(np.int64), np.log10(base), np.log10(chance))])
        lengths, known, base, model = map(np.concatenate, zip(*found, strict=True))
        return pa.table({
            "doc_id": rows["doc_id"], "held_out": pa.array(rows["fold"].to_numpy() == 0), "n_tokens": lengths,
            "n_known": known, "train_tokens": np.full(len(rows), n_tokens, np.int64), "base_score": base, "score": model})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.apply(totals, scores, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                                       "train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, from a model of nine tenths of the documents."""
    return score(corpus.documents(spark, data_dir))
