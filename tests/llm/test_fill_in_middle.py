"""Fill-in-the-middle texts against a plain version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from citeweave.llm.fill_in_middle import LineList, rearrange, restored

LINES = re.compile(r"[^\n]*\n|[^\n]+")


def plain(doc_id: int | None, text: str | None, percent: int, spm: int) -> tuple:
    text = text or ""
    lines = LINES.findall(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, text, len(lines), "plain", None, None
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < spm:
        return doc_id, f"<S>{suffix}<P>{prefix}<M>{middle}", len(lines), "spm", len(prefix), len(middle)
    return doc_id, f"<P>{prefix}<S>{suffix}<M>{middle}", len(lines), "psm", len(prefix), len(middle)


@pytest.mark.parametrize(("percent", "spm"), [(100, 50), (40, 0), (100, 100)])
def test_texts_match_plain_version_and_come_back(spark, percent, spm):
    rng = random.Random(2)
    texts = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\r\nb\n", "holds <M> itself\nb", "ends with <\nS> <P\n", "<\n<\n",
             "\n".join("猫é🙂x" * rng.randrange(9) for _ in range(5000)), "y" * 300_000]
    rows = [(i, t, "f", 1) for i, t in enumerate(texts * 4)] + [(None, "a\nb\nc", None, None), (3, texts[3], "f", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n_lines int").repartition(3)
    made = rearrange(docs, percent, spm)
    got = made.select("*", restored(F.col("text"), F.col("form")).alias("original")).collect()
    want = {plain(r[0], r[1], percent, spm) + (r[1] or "",) for r in rows}
    assert len(got) == len(rows) and {tuple(r) for r in got} == want
    assert rearrange(docs.limit(0)).count() == 0


def test_line_starts_in_every_lane():
    text = "".join("x" * (i % 7) + "\n" for i in range(1000)) + "end"
    lines, at = LineList(text), 0
    assert lines.size == 1001 and len(lines.lanes) == 3
    for rank, line in enumerate(LINES.findall(text)):
        assert lines.start(rank) == at
        at += len(line)
    assert lines.start(1001) == len(text)
