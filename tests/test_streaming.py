"""Streaming jobs: several batches, a stop and a restart give the batch answer."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from citeweave.plans import citation_jobs, cohort_jobs, collaboration_jobs
from citeweave.sources.tables import Tables
from citeweave.streaming import jobs as S
from tests.oracle import rows_of_spark


def split_table(df, folder: str, pieces: int, key) -> list[str]:
    """Write ``df`` as ``pieces`` Parquet files, one write each, so arrival order is fixed."""
    staged = f"{folder}/staged"
    df.withColumn("_piece", F.pmod(key, F.lit(pieces))).write.partitionBy("_piece").parquet(staged)
    files = []
    for i in range(pieces):
        for f in glob.glob(f"{staged}/_piece={i}/*.parquet"):
            files.append(f)
    return files


def feed(files: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, f"{source}/part-{i:05d}.parquet")


@pytest.fixture()
def run_dir(out_dir):
    return out_dir


def test_citation_degrees_never_count_twice(spark, odd_dir, run_dir):
    t = Tables(spark, odd_dir)
    files = split_table(t.paperrefs(), run_dir, 5, F.xxhash64("citing_paperid", "year"))
    source, out = f"{run_dir}/source", f"{run_dir}/out"
    feed(files[:3], source)
    S.stream_citation_degrees(spark, odd_dir, source=source, out_dir=out, files_per_batch=1)
    S.stream_citation_degrees(spark, odd_dir, source=source, out_dir=out, files_per_batch=1)
    feed(files, source)
    got = rows_of_spark(S.stream_citation_degrees(spark, odd_dir, source=source, out_dir=out, files_per_batch=1))
    assert got == rows_of_spark(citation_jobs.global_citation_degrees(spark, odd_dir))


def test_cohort_extract_exactly_once(spark, odd_dir, run_dir):
    t = Tables(spark, odd_dir)
    files = split_table(t.papers(), run_dir, 3, F.col("paperid"))
    source, out = f"{run_dir}/source", f"{run_dir}/out"
    feed(files[:1], source)
    S.stream_cohort_extract(spark, odd_dir, source=source, out_dir=out, files_per_batch=1)
    feed(files, source)
    S.stream_cohort_extract(spark, odd_dir, source=source, out_dir=out, files_per_batch=1)
    got = rows_of_spark(S.stream_cohort_extract(spark, odd_dir, source=source, out_dir=out, files_per_batch=1))
    want = rows_of_spark(cohort_jobs.cohort_papers(spark, odd_dir, start_years=(2014,)))
    assert got == want


def test_collaboration_links_withdraw_pairs_past_the_cap(spark, run_dir):
    # Made up for the test: paper 1 first has two authors, then grows past a cap of 3.
    rows = [(1, "A", 1), (2, "B", 1), (3, "C", 2), (2, "B", 2)]
    later = [(3, "C", 1), (4, "D", 1), (1, "A", 1)]
    schema = "authorid bigint, display_name string, paperid bigint"
    source = f"{run_dir}/source"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{run_dir}/b0")
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(f"{run_dir}/b1")
    recent = spark.createDataFrame([(1,), (2,)], "paperid bigint")
    from citeweave.streaming.changelog import ChangeLog
    members = ChangeLog(spark, f"{run_dir}/m", S.MEMBER, ["paperid", "authorid"])
    links = ChangeLog(spark, f"{run_dir}/l", S.LINK, ["source", "target"])
    merge = S.collaboration_links_batch(recent, members, links, 3)
    merge(spark.read.parquet(f"{run_dir}/b0"), 0)
    first = {(r["source"], r["target"]): r["weight"] for r in links.latest().collect()}
    assert first == {(1, 2): 1, (2, 3): 1}
    merge(spark.read.parquet(f"{run_dir}/b1"), 1)
    merge(spark.read.parquet(f"{run_dir}/b1"), 1)
    after = {(r["source"], r["target"]): (r["weight"], r["shared_papers"]) for r in links.latest().collect()}
    assert after == {(2, 3): (1, [2])}
    del source


def test_collaboration_stream_matches_batch(spark, odd_dir, run_dir):
    t = Tables(spark, odd_dir)
    files = split_table(t.author_papers(), run_dir, 4, F.col("paperid"))
    source, out = f"{run_dir}/source", f"{run_dir}/out"
    feed(files[:2], source)
    S.stream_collaboration_links(spark, odd_dir, source=source, out_dir=out, files_per_batch=1)
    feed(files, source)
    got = rows_of_spark(S.stream_collaboration_links(spark, odd_dir, source=source, out_dir=out, files_per_batch=1))
    assert got == rows_of_spark(collaboration_jobs.collaboration_links(spark, odd_dir))


@pytest.mark.parametrize("job, table", [
    (S.stream_citation_degrees, "paperrefs"),
    (S.stream_collaboration_links, "author_papers"),
    (S.stream_papers_per_year, "extract_rows"),
    (S.stream_cohort_extract, "papers"),
])
def test_small_files_that_wait_are_taken_in_one_batch(spark, small_dir, run_dir, job, table):
    Tables(spark, small_dir)(table).repartition(5).write.parquet(f"{run_dir}/source")
    job(spark, small_dir, source=f"{run_dir}/source", out_dir=f"{run_dir}/out")
    assert len(glob.glob(f"{run_dir}/out/checkpoint/commits/[0-9]*")) == 1


def test_change_log_snapshots_keep_the_same_answer(spark, run_dir):
    from citeweave.streaming.changelog import ChangeLog
    from pyspark.sql.types import LongType, StructField, StructType
    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    log = ChangeLog(spark, f"{run_dir}/log", schema, ["k"], snapshot_every=2)
    for batch in range(7):
        rows = spark.createDataFrame([(batch % 3, batch), (10 + batch, batch)], schema)
        log.write(rows, batch, F.col("v") == 4)
    got = {r["k"]: r["v"] for r in log.latest().collect()}
    # Batch 4 withdraws keys 1 and 14.
    want = {0: 6, 2: 5, **{10 + b: b for b in range(7) if b != 4}}
    assert got == want
    assert {r["k"]: r["v"] for r in log.latest(4).collect()} == {0: 3, 1: 1, 2: 2, 10: 0, 11: 1, 12: 2, 13: 3}


def test_watched_path_of_a_file_a_folder_and_nothing(spark, run_dir):
    df = spark.range(3)
    df.coalesce(1).write.parquet(f"{run_dir}/folder")
    file = glob.glob(f"{run_dir}/folder/*.parquet")[0]
    assert S.stream_path(spark, file, df.schema) == f"{file[:-1]}[t]"
    assert S.stream_path(spark, f"{run_dir}/folder", df.schema) == f"{run_dir}/folder"
    assert S.stream_path(spark, f"{run_dir}/missing", df.schema) == f"{run_dir}/missing"
