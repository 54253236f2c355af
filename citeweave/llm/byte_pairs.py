"""Byte-pair encoding by backtracking over longest token matches, and decoding by offsets.

A byte-pair encoding is the one token sequence in which every neighbouring
pair is compatible: encoding the two tokens' bytes together gives the same two
tokens back. The encoder therefore walks along a word with the longest token
that matches at each place (found by an Aho-Corasick automaton over the
vocabulary's bytes), shortens it while it is incompatible with the token
before, and steps back where none fits. A bit for each place that led nowhere
keeps this linear in the word's length. Whether a pair is compatible follows
from the merge rules and is remembered.

Decoding lays all tokens' bytes end to end; a table of offsets turns a sequence
of ids into one gather.

Texts are encoded where they are read, without a shuffle. Each Python worker
loads the vocabulary once and remembers a bounded number of words. A null text
is empty and has no tokens. Extra columns are ignored.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import corpus
from citeweave.llm.hashing import text_chunks

# The split pattern of byte-level encodings.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_INNER_SPACE = regex.compile(r"\s \s")
REMEMBERED_WORDS = 400_000
DECODED_TOKENS = 1 << 16


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _pieces(text: str) -> list[str]:
    """Cut ``text`` before its spaces where that can't split a word of ``WORD``, else don't cut it.

    A cut before a space is wrong only inside a longer run of white space.
    """
    if "\0" in text or _INNER_SPACE.search(text):
        return WORD.findall(text)
    return [p for p in text.replace(" ", "\0 ").split("\0") if p]


class _Known(dict):
    """The encodings of pieces seen lately; a missing one is worked out."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        ids = [i for word in WORD.findall(piece) for i in self.pairs.encode_word(word)]
        out = array("i", ids).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(piece) <= 64:
            self[piece] = out
        return out


class BytePairs:
    """A vocabulary read from the JSON text of a byte-level tokenizer file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ids = {word: i for word, i in model["model"]["vocab"].items() if word not in self.special}
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["model"]["merges"]]
        self.bytes_of = {i: bytes(letters[c] for c in word) for word, i in ids.items()}
        # Merge rules by result: rank 0 for single bytes, then 1, 2, ... in the order they apply.
        self.rank = dict.fromkeys(self.bytes_of, 0)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges, 1):
            token = ids[left + right]
            self.rank[token], self.halves[token] = rank, (ids[left], ids[right])
            self.merged[ids[left], ids[right]] = token
        by_bytes = {b: i for i, b in self.bytes_of.items()}
        self.shorter = {i: next((by_bytes[b[:n]] for n in range(len(b) - 1, 0, -1) if b[:n] in by_bytes), None)
                        for b, i in by_bytes.items()}
        self.automaton = ahocorasick.Automaton()
        for token, raw in self.bytes_of.items():
            self.automaton.add_word(raw.decode("latin-1"), (token, len(raw)))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.sizes = {i: len(b) for i, b in self.bytes_of.items()}
        self.known = _Known(self)

        pieces = self.bytes_of | {i: text.encode() for text, i in self.special.items()}
        count = max(pieces) + 1
        self.lengths = np.array([len(pieces.get(i, b"")) for i in range(count)], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(count)), np.uint8)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded together.

        Undo merges on both sides of the boundary, latest first. If a merge
        across it would have come before the one undone last, it would have
        happened, and the pair would not.
        """
        answer = self.compatible.get((left, right))
        if answer is None:
            a, b, limit, answer = left, right, len(self.merged) + 1, True
            while True:
                across = self.merged.get((a, b))
                if across is not None and self.rank[across] < limit:
                    answer = False
                    break
                if not self.rank[a] and not self.rank[b]:
                    break
                # On the left a merge wins a tie, as merges of one rank apply from left to right.
                if self.rank[a] > self.rank[b]:
                    limit, a = self.rank[a], self.halves[a][1]
                else:
                    limit, b = self.rank[b] + 1, self.halves[b][0]
            if len(self.compatible) >= REMEMBERED_WORDS:
                self.compatible.clear()
            self.compatible[left, right] = answer
        return answer

    def encode_word(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1")
        end = len(text)
        longest = [0] * end
        # The automaton reports matches by their end; later, longer ones overwrite shorter ones.
        for last, (token, size) in self.automaton.iter(text):
            longest[last - size + 1] = token
        sizes, shorter, compatible = self.sizes, self.shorter, self.compatible
        tokens: list[int] = []
        dead, at, token = set(), 0, longest[0]
        while True:
            after = at + sizes[token]
            if after not in dead:
                fits = not tokens or compatible.get((tokens[-1], token))
                if fits is None:
                    fits = self.fits(tokens[-1], token)
                if fits:
                    tokens.append(token)
                    if after == end:
                        return tokens
                    at, token = after, longest[after]
                    continue
            token = shorter[token]
            if token is None:
                dead.add(at)
                token = tokens.pop()
                at -= sizes[token]

    def encode(self, text: str) -> np.ndarray:
        pieces = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                pieces.append(np.int32(self.special[part]).tobytes())
            elif part:
                pieces += map(self.known.__getitem__, _pieces(part))
        return np.frombuffer(b"".join(pieces), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self._gather(ids[i:i + DECODED_TOKENS]) for i in range(0, len(ids), DECODED_TOKENS))

    def _gather(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.letters[np.repeat(self.offsets[ids] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> BytePairs:
    """The vocabulary of this worker, which keeps it from task to task."""
    return BytePairs(definition)


def _encoded(pairs: BytePairs, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, _ in text_chunks(batch["text"]):
            part = batch.slice(first, len(offsets) - 1)
            ids = [pairs.encode(text.as_py() or "") for text in part["text"]]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(ids))], names=["doc_id", "ids"])


def _decoded(pairs: BytePairs, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [pairs.decode(ids.values.to_numpy()).decode("utf-8", "replace") for ids in batch["ids"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                         names=["doc_id", "ids", "text"])


def _apply(rows: DataFrame, tokenizer: str, columns: str,
           step: Callable[[BytePairs, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Run ``step`` on every batch of ``rows``; returns ``doc_id`` and ``columns``.

    The driver reads the tokenizer file and sends its text to the executors.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = rows.sparkSession.sparkContext.broadcast(f.read())
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: step(_vocabulary(definition.value), batches), f"doc_id {kind}, {columns}")


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level tokenizer file. A special token's
    name in a text becomes that token.
    """
    return _apply(docs.select("doc_id", "text"), tokenizer, "ids array<int>", _encoded)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text`` for rows of ``doc_id, ids``. Bytes that are no UTF-8 become U+FFFD."""
    return _apply(encoded.select("doc_id", "ids"), tokenizer, "ids array<int>, text string", _decoded)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """What ``decode`` returns for ``encode``, with one worker for both, so that each core holds one vocabulary."""
    return _apply(docs.select("doc_id", "text"), tokenizer, "ids array<int>, text string",
                  lambda pairs, batches: _decoded(pairs, _encoded(pairs, batches)))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the text decoded from them."""
    return round_trip(corpus.documents(spark, data_dir), tokenizer)


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``; the tokenizer defaults to one in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_and_decode(docs, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
