"""Finding personal data: fixed formats, then identifiers known by their context.

E-mail addresses, IP addresses, payment cards and phone numbers have formats
that a pattern and a check can name. They seed a bootstrapped search for
identifiers in other formats (a customer number, a phone number without a
plus): the two words before each seed are a lexical pattern, in which other
words with digits and the text's start have a sign of their own. Patterns and
instances form a graph, and a few rounds pass scores over it. A pattern is as
good as the share of its instances that are personal data of one kind; an
unknown string is as likely to be of that kind as the patterns that introduce
it say.
Strings of high score become further spans of the pattern's kind.

Everything is a column expression, an aggregate or a join. Texts are read once
and never shuffled; only words with a digit or an ``@`` enter the graph, and
counts are summed before rows move, so a frequent context is no hot key.

Null and empty texts have no spans. Repeated rows and ids are treated row by
row. Extra columns are ignored by ``find`` and kept by ``redact``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import corpus
from citeweave.llm.spans import SpanKind, count_kind, replaced, spans_text, with_spans
from citeweave.session import materialize


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """14 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.reverse(_digits(value))
    length = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.when(length.between(14, 19),
                  F.aggregate(F.sequence(F.lit(1), length), F.lit(0), add) % 10 == 0).otherwise(F.lit(False))


# Possessive repeats and look-behinds keep each search linear in long runs of one
# character class. \G lets an address start where the one before it ended.
_LOCAL = "A-Za-z0-9._%+-"
KINDS = [
    SpanKind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             lambda v: F.lit(True), needs="@"),
    SpanKind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
             lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"), needs=r"[0-9]\."),
    SpanKind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _luhn, needs=r"[0-9][\x20-]?[0-9]"),
    SpanKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(10, 15), needs=r"\+"),
]

# Words with a digit or an @, joined over single spaces: what an identifier can look like.
_ID_WORD = r"[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
CANDIDATE = SpanKind("", rf"(?<![^\x20\x09-\x0D]){_ID_WORD}(?:\x20{_ID_WORD})*+", lambda v: F.length(v) >= 5,
                     needs="[0-9@]")
_CONTEXT = r"(?:(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]++[\x20\x09-\x0D]++)?[^\x20\x09-\x0D]++$"


def _known_kind(value: Column) -> Column:
    """The kind whose format and test a part of ``value`` meets; strings that fail the test are unknown."""
    return F.coalesce(*[F.when(F.exists(F.regexp_extract_all(value, F.lit(k.pattern), F.lit(0)), k.valid), F.lit(k.name))
                        for k in KINDS])


def extract(docs: DataFrame) -> DataFrame:
    """``uid, key_id, key_text, base, words``: spans by format, and the strings for the graph."""
    texts = docs.select(*corpus.row_key(), F.coalesce("text", F.lit("")).alias("body"))
    found = with_spans(with_spans(texts, "body", KINDS, "base"), "body", [CANDIDATE], "words")
    words = F.transform("words", lambda w: F.struct(
        w["start"].alias("start"), w["end"].alias("end"), _known_kind(w["value"]).alias("kind"),
        F.xxhash64(F.lower(w["value"])).alias("instance"),
        F.regexp_extract(F.lower(w["before"]), _CONTEXT, 0).alias("pattern")))
    return found.select(F.monotonically_increasing_id().alias("uid"), "key_id", "key_text", "base",
                        words.alias("words"))


def score_graph(words: DataFrame, rounds: int, min_support: int, min_score: float) -> DataFrame:
    """``instance, kind, score`` of the unknown strings that reliable patterns introduce.

    ``words`` has ``pattern, instance, kind`` (null where unknown). A pattern
    counts for a kind once it has ``min_support`` distinct instances of it. Its
    score is the mean score of all its instances, and an instance's score is
    the chance that not all of its patterns are wrong.
    """
    edges = materialize(words.groupBy("pattern", "instance").agg(F.max("kind").alias("kind")))
    seeds = edges.where("kind is not null").select("instance", "kind", F.lit(1.0).alias("score")).distinct()
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
    unknown = edges.where("kind is null").select("pattern", "instance")
    found = seeds.limit(0)
    for _ in range(rounds):
        patterns = (edges.select("pattern", "instance").join(seeds.unionByName(found), "instance")
                    .groupBy("pattern", "kind").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= min_support).join(sizes, "pattern")
                    .select("pattern", "kind", (F.col("total") / F.col("size")).alias("score"))
                    .where(F.col("score") >= min_score))
        found = materialize(
            unknown.join(patterns, "pattern").groupBy("instance", "kind")
            .agg((1 - F.exp(F.sum(F.log(1.000001 - F.col("score"))))).alias("score")))
    best = found.groupBy("instance").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"),
                                         F.max("score").alias("score"))
    return best.where(F.col("score") >= min_score)


def find(docs: DataFrame, rounds: int = 2, min_support: int = 5, min_score: float = 0.8) -> DataFrame:
    """``doc_id, key_id, key_text, base, all_spans`` for every row of ``docs``."""
    rows = materialize(extract(docs))
    words = rows.select("uid", F.explode("words").alias("w")).select("uid", "w.*")
    scored = score_graph(words.select("pattern", "instance", "kind"), rounds, min_support, min_score)
    rank = F.array_position(F.array(*[F.lit(k.name) for k in KINDS]), F.col("found")).cast("int") - 1
    added = (words.where("kind is null").drop("kind")
             .join(scored.select("instance", F.col("kind").alias("found")), "instance")
             .groupBy("uid").agg(F.collect_list(F.struct(
                 "start", rank.alias("rank"), "end", F.col("found").alias("kind"))).alias("added")))
    base = F.transform("base", lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    apart = F.filter(F.coalesce("added", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")),
                     lambda a: ~F.exists("base", lambda b: (b["start"] < a["end"]) & (a["start"] < b["end"])))
    return (rows.join(added, "uid", "left")
            .select(F.col("key_id").alias("doc_id"), "key_id", "key_text", "base",
                    F.array_sort(F.concat(base, apart)).alias("all_spans")))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    Null texts stay null; texts without personal data stay as they are.
    """
    spans = (find(docs).where(F.size("all_spans") > 0)
             .groupBy("key_id", "key_text").agg(F.first("all_spans").alias("all_spans")))
    rows = corpus.join_by_key(corpus.whole_rows(docs), spans)
    text = F.col("row.text")
    clean = F.when(F.col("all_spans").isNotNull(), replaced(text, F.col("all_spans"))).otherwise(text)
    return corpus.unpacked(rows, docs.columns, text=clean)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each fixed format, a digest of them, and all spans."""
    found = find(corpus.documents(spark, data_dir))
    return found.select(
        "doc_id", *[count_kind("base", k.name).alias(f"n_{k.name}") for k in KINDS],
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.col("all_spans")).alias("spans"))
