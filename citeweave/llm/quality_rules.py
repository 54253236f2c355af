"""Quality rules: counts within each text, and lines that many documents of a host share.

A document fails on its own if it is very short or mostly repeats itself. The
corpus-wide rule finds boilerplate: each line is normalised and hashed, and
the distinct documents that hold it are counted for each host. Lines above
the limit are removed, and a document left with too few words is rejected.

Copies of one document must not make its lines look like boilerplate. Documents
with equal lines count as one. Edited copies are told from different documents
by their other lines: an edited line still starts or ends like a line that many
documents hold, a line of another document does not. So a line is boilerplate
if more than ``max_documents`` documents hold it that differ in such lines of
their own. Only documents with a frequent line are compared in this way.

Everything is a column expression, an aggregate or a join; texts stay in the
tasks that read them, except in ``clean``, which returns them. Rows are summed
before they are shuffled, so a line in a third of all documents is no hot key.

A null text has no words and fails. Rows without a host share the null host.
Repeated rows count as copies. Extra columns are ignored by ``judge`` and kept
by ``clean``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import corpus
from citeweave.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
END_WORDS = 4


def _without(text: str, letters: str) -> Column:
    return reduce(lambda left, letter: F.replace(left, F.lit(letter), F.lit("")), letters, F.col(text))


def _with_counts(df: DataFrame) -> DataFrame:
    """Add the counts that a text alone decides; ``body`` must not be null."""
    words = F.filter(F.split("body", SPACE, -1), lambda w: w != "")
    filled = F.filter(F.split("body", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = (df.withColumn("words", F.transform(words, lambda w: F.xxhash64(w)))
          .withColumn("filled", filled)
          .withColumn("n_words", F.size("words").cast("long"))
          .withColumn("windows", F.when(F.size("words") >= WINDOW, F.transform(
              F.sequence(F.lit(1), F.size("words") - WINDOW + 1),
              lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))))
    # Only texts with a repeated window sort theirs, to find where the repeats start.
    df = df.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    repeated = F.filter("placed", lambda p, i: (
        F.coalesce(F.get("placed", i - 1)["h"] == p["h"], F.lit(False))
        | F.coalesce(F.get("placed", i + 1)["h"] == p["h"], F.lit(False))))
    df = df.withColumn("starts", F.array_sort(F.transform(repeated, lambda p: p["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return (df.withColumn("word_chars", F.length(_without("body", " \t\n\x0b\f\r")).cast("long"))
            .withColumn("n_symbols", (F.length("body") - F.length(_without("body", "#*$%&|<>"))).cast("long"))
            .withColumn("n_dup_lines", (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long"))
            .withColumn("n_repeat_words", covered)
            .drop("words", "filled", "windows", "placed", "starts"))


def _lines(text: Column) -> Column:
    """Each line's place, hash without case, digits and outer spacing, number of words, and hashes of its start and
    end; empty lines left out."""
    plain = F.lower(text)
    plain = F.when(text.rlike("[0-9]"), F.regexp_replace(plain, "[0-9]+", "0")).otherwise(plain)

    def parted(line: Column, i: Column) -> Column:
        words = F.split(F.btrim(line, F.lit(" \t\x0b\f\r")), SPACE, -1)
        return F.struct(i.alias("i"), words.alias("w"))

    def described(x: Column) -> Column:
        words = F.size(x["w"])
        end = F.greatest(F.lit(1), F.least(F.lit(END_WORDS), F.floor(words / 2).cast("int")))
        # Starts and ends of short lines are alike only in lines of the same length.
        length = F.when(words < 2 * END_WORDS, words).otherwise(0)
        return F.struct(x["i"].alias("i"), F.xxhash64(x["w"]).alias("h"), words.alias("words"),
                        F.xxhash64(length, F.slice(x["w"], F.lit(1), end)).alias("start"),
                        F.xxhash64(length, F.slice(x["w"], words - end + 1, end), F.lit(1)).alias("end"))

    lines = F.transform(F.split(plain, "\n", -1), parted)
    return F.transform(F.filter(lines, lambda x: x["w"][0] != ""), described)


def _more_than(limit: int, rows: DataFrame, key: str) -> DataFrame:
    """``_host, _key``: the values of ``key`` that more than ``limit`` rows of a host have."""
    return (rows.groupBy("host", key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
            .select(F.col("host").alias("_host"), F.col(key).alias("_key")))


def _same(key: str) -> Column:
    return (F.col(key) == F.col("_key")) & F.col("host").eqNullSafe(F.col("_host"))


def _boilerplate(rows: DataFrame, max_documents: int) -> DataFrame:
    """``_host, _key``: the lines that more than ``max_documents`` different documents of a host hold."""
    different = (rows.select("host", F.xxhash64("host", F.transform("lines", lambda x: x["h"])).alias("doc"), "lines")
                 .dropDuplicates(["doc"]))
    lines = different.select("doc", "host", F.explode(F.array_distinct(F.transform("lines", lambda x: x["h"]))).alias("h"))
    frequent = materialize(_more_than(max_documents, lines, "h"))
    holders = lines.join(frequent, _same("h"), "left_semi").select("doc").distinct()
    held = materialize(different.join(holders, "doc", "left_semi").select("doc", "host", F.explode("lines").alias("x"))
                       .select("doc", "host", "x.h", "x.start", "x.end").distinct())

    parts = held.select("doc", "host", "h", F.explode(F.array("start", "end")).alias("part"))
    common = _more_than(max_documents, parts.select("doc", "host", "part").distinct(), "part")
    own = (parts.join(common, _same("part"), "left").groupBy("doc", "host", "h").agg(F.count("_key").alias("n"))
           .where("n = 0").groupBy("doc").agg(F.min("h").alias("own")))
    documents = held.join(frequent, _same("h"), "left_semi").join(own, "doc").select("host", "h", "own").distinct()
    return _more_than(max_documents, documents, "h")


def judge(docs: DataFrame, host: str = "source", min_words: int = 20, max_repeat_percent: int = 30,
          max_documents: int = 10) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the places of its ``removed`` lines.

    A line is removed if more than ``max_documents`` different documents of
    its host hold it; a document without a line of its own is no different one. ``kept`` needs ``min_words`` words outside such lines.
    """
    texts = docs.select(*corpus.row_key(), F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("body"))
    counted = _with_counts(texts.withColumn("lines", _lines(F.col("body")))).drop("body")
    rows = materialize(counted.select(F.monotonically_increasing_id().alias("uid"), "*"))

    frequent = _boilerplate(rows, max_documents)
    removed = (rows.select("uid", "host", F.explode("lines").alias("x"))
               .join(frequent, (F.col("x.h") == F.col("_key")) & F.col("host").eqNullSafe(F.col("_host")))
               .groupBy("uid").agg(F.sum("x.words").alias("removed_words"), F.collect_list("x.i").alias("removed")))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (rows.drop("lines", "host").join(removed, "uid", "left").drop("uid")
            .withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= min_words)))


def clean(docs: DataFrame, **rules: int) -> DataFrame:
    """``docs`` without rejected documents and without the lines that many documents of a host share."""
    verdicts = (judge(docs, **rules).where("kept").groupBy("key_id", "key_text")
                .agg(F.first("removed").alias("removed")))
    rows = corpus.join_by_key(corpus.whole_rows(docs), verdicts, "inner")
    lines = F.filter(F.split(F.col("row.text"), "\n", -1), lambda line, i: ~F.array_contains("removed", i))
    text = F.when(F.size("removed") > 0, F.array_join(lines, "\n")).otherwise(F.col("row.text"))
    return corpus.unpacked(rows, docs.columns, text=text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether the rules keep it."""
    return judge(corpus.documents(spark, data_dir)).select(
        F.col("key_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", F.size("removed").cast("long").alias("n_removed_lines"))
