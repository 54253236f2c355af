"""Finding character spans with regular expressions, as column expressions.

Spark returns the matched strings of a pattern but not where they are. The
gaps between matches (the text split by the same pattern) supply the missing
lengths, so positions are running sums of gap and match lengths. All offsets
are code points, the end is exclusive. Each span also carries its string and
the characters before it up to the last word, in which ``#`` stands for each earlier match
and ``^ ^`` for the text's start.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string,before:string>>"
BEFORE = 64


@dataclass(frozen=True)
class SpanKind:
    """A kind of span: its name, pattern and the test that a match must pass.

    ``needs`` is a cheap pattern found in every text that has a match.
    """
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    needs: str


def _placed(gaps: Column, found: Column, kind: str, rank: int) -> Column:
    first = F.struct(F.lit(0).alias("at"), F.lit("^ ^ ").alias("tail"), F.array().cast(SPANS).alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        before = F.right(F.rtrim(F.concat(acc["tail"], pair["gap"]), F.lit(" \t\n\x0b\f\r")), F.lit(BEFORE))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["value"].alias("value"),
                        before.alias("before"))
        return F.struct(end.alias("at"), F.concat(before, F.lit(" # ")).alias("tail"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)),
                       lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.aggregate(pairs, first, step, lambda acc: acc["spans"])


def _passes(kind: SpanKind) -> Callable[[Column], Column]:
    return lambda span: kind.valid(span["value"])


def with_spans(df: DataFrame, text: str, kinds: list[SpanKind], out: str) -> DataFrame:
    """Add ``out``: the valid matches of every kind, by start and then by the kinds' order.

    Each kind matches on its own, leftmost and without overlaps; a match that
    fails its test is dropped and not tried again. ``text`` must not be null.
    """
    found = {f"_found{i}": F.when(
                F.col(text).rlike(k.needs), F.regexp_extract_all(F.col(text), F.lit(k.pattern), F.lit(0)))
             .otherwise(F.array().cast("array<string>")) for i, k in enumerate(kinds)}
    per_kind = [
        F.when(F.size(f"_found{i}") > 0,
               F.filter(_placed(F.split(F.col(text), k.pattern, -1), F.col(f"_found{i}"), k.name, i),
                        _passes(k)))
        .otherwise(F.array().cast(SPANS)) for i, k in enumerate(kinds)]
    return (df.withColumns(found).withColumn(out, F.array_sort(F.concat(*per_kind)))
            .drop(*found))


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in capitals and brackets.

    ``spans`` are sorted by start; where two overlap, both placeholders stand
    and the characters covered by either are gone.
    """
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.concat(acc["parts"], F.array(gap, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
                        .alias("parts"))

    return F.aggregate(spans, first, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
