"""Cohort jobs: from the raw tables to the institution's field cohort and its extracts.

Each job takes a session and the folder holding the tables, writes what the
project hands on to later steps (id lists, extracts, timelines), and returns a
DataFrame read back from what it wrote, so the result is exactly the output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.operators import cohort as C
from citeweave.operators import cohort_store
from citeweave.plans.common import (PROJECT_COHORT, PROJECT_ROR, CohortSpec, cohort_ids,
                                    field_id, institution_id, out_folder)
from citeweave.session import materialize
from citeweave.sources import files as io
from citeweave.sources.tables import AFFILIATIONS, SCHEMAS, Tables
from pyspark.sql.types import IntegerType, LongType, StructField, StructType


def resolve_institution(spark: SparkSession, data_dir: str, pattern: str = PROJECT_ROR,
                        out_dir: str | None = None) -> DataFrame:
    """Affiliations rows whose ROR matches ``pattern`` (any case), written as CSV."""
    t = Tables(spark, data_dir)
    path = out_folder(spark, "resolve_institution", out_dir) + "/matched_affiliations"
    io.write_csv(C.resolve_institution(t.affiliations(), pattern), path)
    return io.read_csv(spark, path, AFFILIATIONS)


def institution_papers(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                       out_dir: str | None = None) -> DataFrame:
    """Distinct papers with an author at the institution, written as an id list."""
    t = Tables(spark, data_dir)
    path = out_folder(spark, "institution_papers", out_dir) + "/institution_paper_ids"
    io.write_csv(C.institution_papers(t.paa(), institution_id(t, spec)), path)
    return io.read_csv(spark, path, StructType([StructField("paperid", LongType())]), line_breaks=False)


def field_cohort(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                 out_dir: str | None = None) -> DataFrame:
    """cohort(I, F): the institution's papers tagged with the field, as an id list."""
    t = Tables(spark, data_dir)
    path = out_folder(spark, "field_cohort", out_dir) + "/cohort_paper_ids"
    io.write_csv(cohort_ids(t, spec), path)
    return io.read_csv(spark, path, StructType([StructField("paperid", LongType())]), line_breaks=False)


def cohort_papers(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                  start_years: tuple[int, ...] = (2014, 2019),
                  out_dir: str | None = None) -> DataFrame:
    """Year-bounded extracts of non-retracted cohort papers rows, one CSV per start year.

    The cohort is computed once and stored, since every extract reuses it.
    Returns the extract of the first start year.
    """
    t = Tables(spark, data_dir)
    root = out_folder(spark, "cohort_papers", out_dir)
    cohort = materialize(cohort_ids(t, spec))
    papers = t.papers()
    paths = []
    for year in start_years:
        extract = C.cohort_papers(papers, cohort, year)
        path = f"{root}/cohort_papers_from_{year}"
        io.write_csv(extract, path)
        paths.append((path, extract.schema))
    return io.read_csv(spark, paths[0][0], paths[0][1])


def cohort_first_rows(t: Tables, spec: CohortSpec) -> DataFrame:
    """The first papers row (file order) of every cohort paper."""
    return C.first_paper_rows(t.papers(ordered=True), cohort_ids(t, spec))


TIMELINE_SCHEMA = StructType([StructField("year", IntegerType()),
                              StructField("paper_count", LongType())])


def cohort_timeline(spark: SparkSession, data_dir: str, ror_pattern: str | None = PROJECT_ROR,
                    spec: CohortSpec = PROJECT_COHORT, start_year: int = 2014,
                    out_dir: str | None = None) -> DataFrame:
    """Non-retracted cohort papers per year since ``start_year``, from the raw tables.

    The institution must be the only affiliations row matching both the ROR
    pattern and the name (``ror_pattern=None`` selects by name alone);
    otherwise the job stops with an error. Each paper counts once, by its
    first papers row. Written as a JSON array of records.
    """
    t = Tables(spark, data_dir)
    inst = C.lookup_institution_id(t.affiliations(), spec.institution, ror_pattern)
    cohort = C.field_cohort(t.paa(), t.paperfields(), inst, field_id(t, spec))
    first = C.first_paper_rows(t.papers(ordered=True), cohort)
    kept = first.where((F.col("year") >= start_year) & (F.col("is_retracted") == F.lit(False)))
    timeline = C.papers_per_year(kept)
    path = out_folder(spark, "cohort_timeline", out_dir) + "/paper_growth"
    io.write_json_array(timeline, path, ["year"])
    return io.read_json_array(spark, path, TIMELINE_SCHEMA)


def partition_by_year(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                      start_year: int = 2014, out_dir: str | None = None) -> DataFrame:
    """Write the cohort extract as Parquet organised by year; rows per year read back.

    Writes use dynamic partition overwrite, so writing a new batch replaces
    only the years it contains. Reading one year prunes to that folder.
    """
    t = Tables(spark, data_dir)
    path = out_folder(spark, "partition_by_year", out_dir) + "/cohort_extract_by_year"
    extract = C.cohort_papers(t.papers(), cohort_ids(t, spec), start_year)
    write_by_year(extract, path)
    return (spark.read.schema(extract.schema).parquet(path).groupBy("year")
            .agg(F.count(F.lit(1)).alias("row_count")))


def write_by_year(rows: DataFrame, path: str) -> str:
    """Write rows as Parquet under ``year=`` folders, replacing only the years present.

    The rebalance hint spreads a large year over tasks by its size and keeps
    small years in one file each.
    """
    (rows.hint("rebalance", "year").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))
    return path


def read_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Rows of one year from a year-organised folder (partition pruning applies)."""
    return spark.read.parquet(path).where(F.col("year") == year)


def yearly_top_cited(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                     k: int = 10) -> DataFrame:
    """The ``k`` most cited cohort papers of each year (null citations last, ties by id).

    Uses each paper's first papers row; null years and retracted or unknown
    retraction status are dropped. The rank filter lets Spark keep only the
    top ``k`` per year in each task before the shuffle.
    """
    t = Tables(spark, data_dir)
    first = cohort_first_rows(t, spec)
    kept = first.where(F.col("year").isNotNull() & (F.col("is_retracted") == F.lit(False)))
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("citation_count"), "paperid")
    return (kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int"), "paperid", "citation_count"))


def institutions_by_ror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institutions grouped by canonical ROR id, to see which ones share a ROR.

    The ROR column holds 'https://ror.org/<id>', a bare id or an upper-cased
    form; the canonical id is the lower-cased last path segment. Rows without
    a ROR are left out.
    """
    aff = Tables(spark, data_dir).affiliations()
    canon = F.lower(F.regexp_extract(F.trim(F.col("ror")), r"([^/]+)/*$", 1))
    keyed = aff.where(F.col("ror").isNotNull()).select(canon.alias("ror_id"), "institution_id") \
        .where(F.col("ror_id") != "")
    return keyed.groupBy("ror_id").agg(
        F.count(F.lit(1)).alias("institution_count"),
        F.array_sort(F.collect_list("institution_id")).alias("institution_ids"))


def cohort_ready_tables(spark: SparkSession, data_dir: str, spec: CohortSpec = PROJECT_COHORT,
                        out_dir: str | None = None) -> DataFrame:
    """Store the large tables by cohort, then load one cohort from them; rows stored and loaded per table."""
    t = Tables(spark, data_dir)
    root = out_folder(spark, "cohort_ready_tables", out_dir)
    cohort_store.store({name: t(name) for name in cohort_store.PAPER_KEYS}, root)
    loaded = cohort_store.load_cohort(spark, root, SCHEMAS, institution_id(t, spec), field_id(t, spec))
    counts = [cohort_store.stored(spark, root, SCHEMAS, name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        rows.agg(F.count(F.lit(1))).scalar().alias("cohort_row_count")) for name, rows in loaded.items()]
    return reduce(DataFrame.unionByName, counts)
