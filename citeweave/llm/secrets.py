"""Finding secrets, and telling live credentials from widely copied examples.

Three fixed formats are always reported: assignments to a password-like name,
access key ids and long hexadecimal strings. Beyond them, any long string of
mixed letters and digits is a candidate. What such a string is shows in who
holds it: an example from a manual turns up with many owners or in many
repositories of one owner, a live credential in few places. Candidates are
aggregated over the whole corpus by hash; those held by few become further spans of kind ``live``, and fixed
spans get a verdict by the same counts.

Only hashes and offsets are shuffled, never texts, and distinct owners are
counted on rows already reduced to one for each (hash, repository, owner).

Null and empty texts have no spans. Rows without an owner share the null
owner. Repeated rows count once for their repository. Extra columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import corpus
from citeweave.llm.spans import SpanKind, count_kind, spans_text, with_spans
from citeweave.session import materialize

_ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
           r"([A-Za-z0-9+/_.=-]+)")
KINDS = [
    SpanKind("assign", _ASSIGN, lambda v: F.length(F.regexp_extract(v, _ASSIGN, 2)) >= 8, needs="[:=]"),
    SpanKind("access", r"AKIA[A-Z0-9]++", lambda v: F.length(v) >= 16, needs="AKIA"),
    SpanKind("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", lambda v: F.lit(True), needs="[0-9a-f]{8}"),
]


def _mixed(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")


CANDIDATE = SpanKind("live", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", _mixed, needs="[0-9]")


def _secret(value: Column) -> Column:
    """What an assignment assigns; any other match as it is. The same secret then has one hash."""
    assigned = F.regexp_extract(value, _ASSIGN, 2)
    return F.when(assigned != "", assigned).otherwise(value)


def find(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
         max_owners: int = 2, max_repositories: int = 10) -> DataFrame:
    """``doc_id, base, all_spans, n_example``: spans by format, all spans, copied examples among the first.

    A secret is an example if more than ``max_owners`` owners or more than
    ``max_repositories`` repositories hold it.
    """
    texts = docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                        F.coalesce("text", F.lit("")).alias("body"))
    found = with_spans(with_spans(texts, "body", KINDS, "base"), "body", [CANDIDATE], "other")
    apart = F.filter("other", lambda o: ~F.exists(
        "base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    hashed = F.transform(F.concat("base", apart), lambda s: F.struct(
        s["start"].alias("start"), F.when(s["kind"] == "live", len(KINDS)).otherwise(s["rank"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"), F.xxhash64(_secret(s["value"])).alias("secret")))
    rows = materialize(found.select(F.monotonically_increasing_id().alias("uid"), "doc_id",
                                    "repository", "owner", hashed.alias("spans")))
    held = rows.select("uid", "repository", "owner", F.explode("spans").alias("s"))
    holders = (held.groupBy(F.col("s.secret").alias("secret"), "owner")
               .agg(F.count_distinct("repository").alias("repositories"))
               .groupBy("secret").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (held.select("uid", "s.*").join(holders, "secret")
              .withColumn("example", (F.col("owners") > max_owners) | (F.col("repositories") > max_repositories))
              .where((F.col("kind") != "live") | ~F.col("example"))
              .groupBy("uid").agg(F.array_sort(F.collect_list(F.struct(
                  "start", "rank", "end", "kind", "example"))).alias("all_spans")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,example:boolean>>")
    out = rows.select("uid", "doc_id").join(judged, "uid", "left").select(
        "doc_id", F.coalesce("all_spans", none).alias("all_spans"))
    return out.select("doc_id", F.filter("all_spans", lambda s: s["kind"] != "live").alias("base"), "all_spans",
                      F.size(F.filter("all_spans", lambda s: s["example"])).cast("long").alias("n_example"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each fixed format, a digest of them, all spans, and copied examples."""
    return find(corpus.documents(spark, data_dir)).select(
        "doc_id", *[count_kind("base", k.name).alias(f"n_{k.name}") for k in KINDS],
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.col("all_spans")).alias("spans"), "n_example")
