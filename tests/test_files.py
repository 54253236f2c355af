"""Readers and writers: exact round trips, header binding, suffixes, documents."""

from __future__ import annotations

import glob
import json
import os

import pytest

from citeweave.sources import files as io
from citeweave.sources.tables import AUTHOR_PAPERS, EXTRACT_ROWS, PAPERS, Tables


def local(path: str) -> str:
    return path[5:] if path.startswith("file:") else path


def test_csv_round_trip_keeps_text_exactly(spark, out_dir):
    # Made up for the test: quotes, commas, line breaks, leading zeros, 'NA', blanks.
    rows = [("a,b.csv", 0, None, "007", "NA", "", 'x "q" y', "line1\nline2", None, " 3 "),
            ("ü.csv", 1, None, None, "", '""', ",", '"', "ñ", None)]
    df = spark.createDataFrame(rows, EXTRACT_ROWS)
    path = io.write_csv(df, f"{out_dir}/x.csv")
    back = io.read_csv(spark, path, EXTRACT_ROWS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_binds_columns_by_header_name(spark, out_dir):
    df = spark.createDataFrame([(7, "Ann", 1)], AUTHOR_PAPERS).select("paperid", "display_name", "authorid")
    path = io.write_csv(df, f"{out_dir}/swapped.csv")
    back = io.read_csv(spark, path, AUTHOR_PAPERS)
    assert [tuple(r) for r in back.collect()] == [(7, "Ann", 1)]


def test_csv_missing_declared_column_raises(spark, out_dir):
    path = io.write_csv(spark.createDataFrame([(1,)], "authorid bigint"), f"{out_dir}/one.csv")
    with pytest.raises(ValueError, match="display_name"):
        io.read_csv(spark, path, AUTHOR_PAPERS)


def test_extract_round_trip_on_odd_rows(spark, odd_dir, out_dir):
    t = Tables(spark, odd_dir).extract_rows()
    back = io.read_csv(spark, io.write_csv(t, f"{out_dir}/e.csv"), EXTRACT_ROWS)
    assert back.exceptAll(t).count() == 0 and t.exceptAll(back).count() == 0


def test_json_records_write_nulls_and_round_trip(spark, odd_dir, out_dir):
    t = Tables(spark, odd_dir).author_papers()
    path = io.write_json_records(t, f"{out_dir}/a.jsonl")
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(local(path) + "/part-*"))
    assert '"display_name":null' in text
    back = io.read_json_records(spark, path, AUTHOR_PAPERS)
    assert back.exceptAll(t).count() == 0 and t.exceptAll(back).count() == 0


def test_json_document_keeps_nulls_and_maps(spark, out_dir):
    doc = spark.sql("SELECT 't' AS title, CAST(NULL AS BIGINT) AS total, "
                    "map('2019', array(named_struct('patent_count', 0L, 'paper_count', 3L))) AS m")
    path = io.write_json_document(doc, f"{out_dir}/d")
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(local(path) + "/part-*"))
    parsed = json.loads(text)
    assert parsed["total"] is None and parsed["m"]["2019"][0]["paper_count"] == 3
    assert "\n" in text.strip()


@pytest.mark.parametrize("suffix", [".csv", ".jsonl", ".parquet", ".pq", ".PARQUET"])
def test_load_table_by_suffix(spark, small_dir, out_dir, suffix):
    papers = Tables(spark, small_dir).papers()
    path = f"{out_dir}/papers{suffix}"
    kind = io.SUFFIX_FORMATS[suffix.lower()]
    if kind == "csv":
        io.write_csv(papers, path)
    elif kind == "jsonl":
        io.write_json_records(papers, path)
    else:
        papers.write.parquet(path)
    back = io.load_table(spark, path, PAPERS)
    assert back.exceptAll(papers).count() == 0 and papers.exceptAll(back).count() == 0


def test_load_table_json_array_file(spark, out_dir):
    os.makedirs(out_dir, exist_ok=True)
    path = os.path.join(out_dir, "t.js")
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"paperid": 1, "year": 2020}, {"paperid": 2, "year": None}], f)
    back = io.load_table(spark, path, PAPERS).select("paperid", "year")
    assert sorted(tuple(r) for r in back.collect()) == [(1, 2020), (2, None)]


def test_unknown_suffix_is_rejected(spark):
    with pytest.raises(ValueError, match=r"\.xlsx"):
        io.load_table(spark, "/nowhere/papers.xlsx")


def test_empty_table_round_trip(spark, out_dir):
    empty = spark.createDataFrame([], AUTHOR_PAPERS)
    back = io.read_csv(spark, io.write_csv(empty, f"{out_dir}/empty.csv"), AUTHOR_PAPERS)
    assert back.count() == 0


def test_csv_without_line_breaks_is_split(spark, out_dir):
    ids = spark.range(20_000).withColumnRenamed("id", "paperid")
    path = io.write_csv(ids, f"{out_dir}/ids.csv", single_file=True)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "32768")
    try:
        back = io.read_csv(spark, path, ids.schema, line_breaks=False)
        assert back.rdd.getNumPartitions() > 1
        assert back.distinct().count() == back.count() == 20_000
    finally:
        spark.conf.set(size, before)


def test_table_converted_to_a_json_array_loads_again(spark, out_dir):
    rows = spark.createDataFrame([(2, "b"), (1, None)], "k bigint, v string")
    rows.write.parquet(f"{out_dir}/rows.parquet")
    path = io.convert_format(spark, f"{out_dir}/rows.parquet", f"{out_dir}/rows.json")
    assert sorted(io.load_table(spark, path, rows.schema).collect()) == [(1, None), (2, "b")]
