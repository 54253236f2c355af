"""Structured Streaming jobs that keep the project's outputs current as rows arrive.

Every job reads its table as a file stream (a batch takes new files up to
``BATCH_BYTES``, or a given number of them), keeps its progress in a checkpoint folder, and writes through
``foreachBatch`` into :class:`ChangeLog` tables, so a restart resumes after the
last committed batch and a replayed batch overwrites only its own versions.
The cohort extract uses the file sink, whose commit log gives exactly-once
output by itself. ``trigger(availableNow=True)`` processes what is there and
stops; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from citeweave.functions.numeric import clean_key, parse_whole
from citeweave.operators import cohort as C
from citeweave.operators import collaboration as K
from citeweave.operators.citation import link_degrees
from citeweave.plans.common import PROJECT_COHORT, CohortSpec, cohort_ids, out_folder, recent_cohort_ids
from citeweave.session import materialize
from citeweave.sources.tables import SCHEMAS, Tables, table_path
from citeweave.streaming.changelog import ChangeLog


# A batch looks up the state of its keys in the stored tables, so few large batches cost far less than one for each file.
BATCH_BYTES = 1 << 30


def stream_path(spark: SparkSession, path: str, schema: StructType) -> str:
    """The path to watch: a folder as is, a single file through a glob matching only it.

    The file source watches folders; a one-character class on the last letter
    keeps the pattern exact. Whether the path is a file is read from the batch
    reader's file listing (no data is read). A missing path is taken as a folder.
    """
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return path
    bare = path.rstrip("/").split(":", 1)[-1].lstrip("/")
    if len(files) == 1 and files[0].split(":", 1)[-1].lstrip("/") == bare:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def table_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of table ``name`` at ``path`` (a folder or file of Parquet)."""
    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(SCHEMAS[name]).option(*size).parquet(stream_path(spark, path, SCHEMAS[name]))


def _adaptive(on_batch):
    """``on_batch`` with adaptive execution, which Spark turns off in the session that it makes for a stream.

    Without it each shuffle of a small batch runs, and writes, as many parts as one of a large table.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        on_batch(batch, batch_id)
    return run


def run_available(stream: DataFrame, checkpoint: str, on_batch=None, sink=None) -> None:
    """Run a stream over all available input, then stop (resuming from ``checkpoint``)."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if on_batch is not None:
        w = w.foreachBatch(_adaptive(on_batch))
    if sink is not None:
        w = sink(w)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"Streaming query failed: {q.exception()}")


# -- papers per year over uploaded extract rows -------------------------------------------

FIRST_ROW = StructType([StructField("key", StringType()), StructField("source_file", StringType()),
                        StructField("row_index", LongType()), StructField("year", IntegerType())])
YEAR_COUNT = StructType([StructField("year", IntegerType()), StructField("paper_count", LongType())])


def papers_per_year_batch(firsts: ChangeLog, counts: ChangeLog):
    """Merge one batch: a paper's first row may move earlier when late rows arrive."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(clean_key("PaperID").alias("key"), "source_file", "row_index",
                            parse_whole("Year", "int").alias("year")).where(F.col("key").isNotNull())
        cand = rows.groupBy("key").agg(F.min(F.struct("source_file", "row_index", "year")).alias("c"))
        cand = cand.select("key", "c.*")
        cur = firsts.latest(batch_id).join(cand.select("key"), "key", "left_semi")
        old = cur.select("key", F.col("source_file").alias("_of"), F.col("row_index").alias("_or"),
                         F.col("year").alias("_oy"))
        joined = cand.join(old, "key", "left")
        moved = joined.where(F.col("_of").isNull() | (F.struct("source_file", "row_index")
                                                      < F.struct("_of", "_or"))).cache()
        try:
            firsts.write(moved.select("key", "source_file", "row_index", "year"), batch_id)
            delta = (moved.where(F.col("year").isNotNull()).select("year", F.lit(1).alias("d"))
                     .unionByName(moved.where(F.col("_oy").isNotNull())
                                  .select(F.col("_oy").alias("year"), F.lit(-1).alias("d")))
                     .groupBy("year").agg(F.sum("d").alias("d")).where(F.col("d") != 0))
            prev = counts.latest(batch_id)
            new = (delta.join(prev, "year", "left")
                   .select("year", (F.coalesce("paper_count", F.lit(0)) + F.col("d"))
                           .cast("bigint").alias("paper_count")))
            counts.write(new, batch_id, F.col("paper_count") <= 0)
        finally:
            moved.unpersist()
    return merge


def stream_papers_per_year(spark: SparkSession, data_dir: str, source: str | None = None,
                           out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Papers per year of the uploaded extract, kept current batch by batch.

    A paper counts in the year of its row with the smallest (file, row index),
    so rows that arrive late (days after their load time) still move a paper
    to the right year; nothing is dropped for lateness.
    """
    root = out_folder(spark, "stream_papers_per_year", out_dir)
    firsts = ChangeLog(spark, f"{root}/first_rows", FIRST_ROW, ["key"])
    counts = ChangeLog(spark, f"{root}/year_counts", YEAR_COUNT, ["year"])
    stream = table_stream(spark, source or table_path(data_dir, "extract_rows"), "extract_rows",
                          files_per_batch)
    run_available(stream, f"{root}/checkpoint", papers_per_year_batch(firsts, counts))
    return counts.latest()


# -- citation counts of every paper -------------------------------------------------------

DEGREES = StructType([StructField("id", LongType()), StructField("in_degree", LongType()),
                      StructField("out_degree", LongType()), StructField("distinct_citers", LongType())])
PAIR = StructType([StructField("citing_paperid", LongType()), StructField("cited_paperid", LongType())])


def citation_degrees_batch(pairs: ChangeLog, degrees: ChangeLog):
    def merge(batch: DataFrame, batch_id: int) -> None:
        refs = batch.select("citing_paperid", "cited_paperid")
        deg = link_degrees(refs.select(F.col("citing_paperid").alias("source"),
                                       F.col("cited_paperid").alias("target")))
        new_pairs = (refs.distinct().join(pairs.latest(batch_id), ["citing_paperid", "cited_paperid"],
                                          "left_anti")).cache()
        try:
            pairs.write(new_pairs, batch_id)
            citers = new_pairs.groupBy(F.col("cited_paperid").alias("id")).agg(
                F.count(F.lit(1)).alias("c"))
            delta = deg.join(citers, "id", "left")
            prev = degrees.latest(batch_id)
            new = (delta.join(prev, "id", "left").select(
                "id", (F.coalesce(prev["in_degree"], F.lit(0)) + delta["in_degree"]).alias("in_degree"),
                (F.coalesce(prev["out_degree"], F.lit(0)) + delta["out_degree"]).alias("out_degree"),
                (F.coalesce("distinct_citers", F.lit(0)) + F.coalesce("c", F.lit(0)))
                .alias("distinct_citers")))
            degrees.write(new, batch_id)
        finally:
            new_pairs.unpersist()
    return merge


def stream_citation_degrees(spark: SparkSession, data_dir: str, source: str | None = None,
                            out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """In-degree, out-degree and distinct citers of every paper, upserted per batch."""
    root = out_folder(spark, "stream_citation_degrees", out_dir)
    pairs = ChangeLog(spark, f"{root}/seen_pairs", PAIR, ["citing_paperid", "cited_paperid"])
    degrees = ChangeLog(spark, f"{root}/degrees", DEGREES, ["id"])
    stream = table_stream(spark, source or table_path(data_dir, "paperrefs"), "paperrefs",
                          files_per_batch)
    run_available(stream, f"{root}/checkpoint", citation_degrees_batch(pairs, degrees))
    return degrees.latest()


# -- cohort extract organised by year -----------------------------------------------------

def stream_cohort_extract(spark: SparkSession, data_dir: str, source: str | None = None,
                          spec: CohortSpec = PROJECT_COHORT, start_year: int = 2014,
                          out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Append arriving non-retracted cohort papers rows to a year-organised Parquet folder.

    The cohort comes from the static tables and is stored once when the job
    starts, so micro-batches join against the stored ids instead of recomputing
    them; the file sink's commit log makes the output exactly-once across
    restarts.
    """
    root = out_folder(spark, "stream_cohort_extract", out_dir)
    cohort = materialize(cohort_ids(Tables(spark, data_dir), spec))
    stream = table_stream(spark, source or table_path(data_dir, "papers"), "papers", files_per_batch)
    extract = C.cohort_papers(stream, cohort, start_year)
    run_available(extract, f"{root}/checkpoint",
                  sink=lambda w: w.format("parquet").partitionBy("year").option("path", f"{root}/extract"))
    return spark.read.schema(extract.schema).parquet(f"{root}/extract").select(*C.EXTRACT_COLUMNS)


# -- co-authorship links with the team cap ------------------------------------------------

MEMBER = StructType([StructField("paperid", LongType()), StructField("authorid", LongType())])
LINK = StructType([StructField("source", LongType()), StructField("target", LongType()),
                   StructField("weight", LongType()),
                   StructField("shared_papers", ArrayType(LongType()))])


def collaboration_links_batch(recent: DataFrame, members: ChangeLog, links: ChangeLog,
                              max_authors: int):
    """Merge one batch of authorships into the link weights.

    Only papers that gained an author are recomputed: their pair contributions
    before and after the batch are compared, so a paper that grows past the
    team cap withdraws the pairs it used to give.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        named = (batch.where(F.col("authorid").isNotNull() & F.col("display_name").isNotNull())
                 .select("paperid", "authorid").distinct().join(recent, "paperid", "left_semi"))
        before = members.latest(batch_id)
        added = named.join(before, ["paperid", "authorid"], "left_anti").cache()
        try:
            members.write(added, batch_id)
            touched = added.select("paperid").distinct()
            old_m = before.join(touched, "paperid", "left_semi")
            new_m = old_m.unionByName(added)

            def contributions(m: DataFrame) -> DataFrame:
                pairs = K.member_pairs(K.eligible_members(m, 2, max_authors))
                return pairs.groupBy("source", "target").agg(
                    F.count(F.lit(1)).alias("n"), F.collect_list("paperid").alias("p"))

            old_c = contributions(old_m).select("source", "target", F.col("n").alias("_on"),
                                                F.col("p").alias("_op"))
            new_c = contributions(new_m).select("source", "target", F.col("n").alias("_nn"),
                                                F.col("p").alias("_np"))
            change = old_c.join(new_c, ["source", "target"], "full")
            prev = links.latest(batch_id)
            upd = change.join(prev, ["source", "target"], "left").select(
                "source", "target",
                (F.coalesce("weight", F.lit(0)) - F.coalesce("_on", F.lit(0))
                 + F.coalesce("_nn", F.lit(0))).cast("bigint").alias("weight"),
                F.array_sort(F.array_union(
                    F.array_except(F.coalesce("shared_papers", F.array().cast("array<bigint>")),
                                   F.coalesce("_op", F.array().cast("array<bigint>"))),
                    F.coalesce("_np", F.array().cast("array<bigint>")))).alias("shared_papers"))
            links.write(upd, batch_id, F.col("weight") <= 0)
        finally:
            added.unpersist()
    return merge


def stream_collaboration_links(spark: SparkSession, data_dir: str, source: str | None = None,
                               spec: CohortSpec = PROJECT_COHORT, max_authors: int = 60,
                               out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Co-authorship links of the recent cohort kept current as authorships arrive."""
    root = out_folder(spark, "stream_collaboration_links", out_dir)
    recent = materialize(recent_cohort_ids(Tables(spark, data_dir), spec))
    members = ChangeLog(spark, f"{root}/memberships", MEMBER, ["paperid", "authorid"])
    links = ChangeLog(spark, f"{root}/links", LINK, ["source", "target"])
    stream = table_stream(spark, source or table_path(data_dir, "author_papers"), "author_papers",
                          files_per_batch)
    run_available(stream, f"{root}/checkpoint",
                  collaboration_links_batch(recent, members, links, max_authors))
    out = links.latest()
    return out.select("source", "target", "weight", F.col("weight").alias("shared_paper_count"),
                      "shared_papers", F.lit("collaboration").alias("type"))
