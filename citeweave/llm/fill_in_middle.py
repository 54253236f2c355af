"""Fill-in-the-middle texts: some of a document's lines are moved to its end, to be predicted from both sides.

A text is cut at two places between lines. Its three pieces are written behind
marks, as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).
The places and the form follow from a hash of the document's id and a seed, so
every run and every retried task gives the same text.

The lines of a text form an indexable skip list: nodes of the express lanes
carry how many lines and how many code points they skip, so the way to a line
also tells where in the text it starts.

Null and empty texts, and texts that hold a mark themselves, stay plain. Rows
are treated one by one, so repeated rows give repeated results. A null id is
hashed as an empty one. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import corpus

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = re.compile("|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
FAN = 16


class LineList:
    """A text's lines, found by rank. Each lane's node stands for ``FAN`` nodes of the lane below."""

    def __init__(self, text: str):
        chars = [len(line) + 1 for line in text.split("\n")]
        chars[-1] -= 1
        if not chars[-1]:
            chars.pop()
        self.size = len(chars)
        self.lanes = [([1] * len(chars), chars)]
        while len(self.lanes[-1][0]) > FAN:
            self.lanes.append(tuple([sum(widths[i:i + FAN]) for i in range(0, len(widths), FAN)]
                                    for widths in self.lanes[-1]))

    def start(self, rank: int) -> int:
        """The code points before line ``rank``, counted from 0."""
        node = lines = chars = 0
        for line_widths, char_widths in reversed(self.lanes):
            node *= FAN
            while node < len(line_widths) and lines + line_widths[node] <= rank:
                lines += line_widths[node]
                chars += char_widths[node]
                node += 1
        return chars


def _draws(doc_id: object, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange_text(text: str, draws: list[int], percent: int, spm_percent: int) -> tuple:
    """``text, n_lines, form, prefix_chars, middle_chars``; the last two are None for a plain text."""
    lines = LineList(text)
    if not text or draws[2] % 100 >= percent or _MARK.search(text):
        return text, lines.size, "plain", None, None
    first, second = sorted(lines.start(draw % (lines.size + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < spm_percent:
        return SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle, lines.size, "spm", first, second - first
    return PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle, lines.size, "psm", first, second - first


def rearrange(docs: DataFrame, percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """``doc_id, text, n_lines, form, prefix_chars, middle_chars`` for every row of ``docs``.

    ``percent`` of the texts are rearranged, ``spm_percent`` of those with the suffix first.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearrange_text(text.as_py() or "", _draws(doc_id.as_py(), seed), percent, spm_percent)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)]
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns],
                names=["doc_id", "text", "n_lines", "form", "prefix_chars", "middle_chars"])

    return docs.select("doc_id", "text").mapInArrow(
        each, f"doc_id {kind}, text string, n_lines long, form string, prefix_chars long, middle_chars long")


def restored(text: Column, form: Column) -> Column:
    """The original of a rearranged ``text``."""
    pieces = F.split(text, _MARK.pattern, -1)
    return (F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
            .when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1]))
            .otherwise(text))


def middle_last_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of lines, the form chosen, the pieces' lengths, and digests of the new text and of
    the original rebuilt from it."""
    made = rearrange(corpus.documents(spark, data_dir))
    return made.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
