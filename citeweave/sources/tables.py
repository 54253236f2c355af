"""Declared schemas of the scholarly tables and a reader that applies them.

Every table is one Parquet dataset per name under a data folder. Reading with a
declared schema keeps types stable whatever the writer inferred. ``ordered=True``
adds the file path and row position of each row, which define "the first row of
a paper" for the deduplication rules that depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

FILE_COL = "_file"
ROW_COL = "_row"
ORDER_COLS = (FILE_COL, ROW_COL)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PAPERS = _schema(
    ("paperid", LongType()), ("year", IntegerType()), ("date", StringType()),
    ("cited_by_count", LongType()), ("reference_count", LongType()),
    ("citation_count", LongType()), ("patent_count", LongType()),
    ("doctype", StringType()), ("is_retracted", BooleanType()),
    ("team_size", LongType()), ("institution_count", LongType()))

PAPERREFS = _schema(
    ("citing_paperid", LongType()), ("cited_paperid", LongType()),
    ("year", IntegerType()), ("ref_year", IntegerType()), ("year_diff", IntegerType()))

PAPER_AUTHOR_AFFILIATION = _schema(
    ("paperid", LongType()), ("authorid", LongType()), ("institutionid", LongType()),
    ("author_sequence_number", IntegerType()), ("original_affiliation", StringType()))

AUTHOR_PAPERS = _schema(
    ("authorid", LongType()), ("display_name", StringType()), ("paperid", LongType()))

PAPERFIELDS = _schema(("paperid", LongType()), ("fieldid", LongType()))

AFFILIATIONS = _schema(
    ("institution_id", LongType()), ("display_name", StringType()), ("ror", StringType()),
    ("homepage_url", StringType()), ("country_code", StringType()), ("type", StringType()),
    ("h_index", DoubleType()), ("productivity", DoubleType()),
    ("avg_c10", DoubleType()), ("avg_logc10", DoubleType()))

FIELD_CATALOG = _schema(
    ("fieldid", LongType()), ("display_name", StringType()),
    ("level", IntegerType()), ("parent_fieldid", LongType()))

EXTRACT_ROWS = _schema(
    ("source_file", StringType()), ("row_index", LongType()), ("loaded_at", TimestampType()),
    ("PaperID", StringType()), ("Year", StringType()), ("Date", StringType()),
    ("Cited_By_Count", StringType()), ("Reference_Count", StringType()),
    ("Citation_Count", StringType()), ("Patent_Count", StringType()))

PAPER_TITLES = _schema(("paperid", LongType()), ("title", StringType()))

UNRESOLVED_AFFILIATIONS = _schema(
    ("paperid", LongType()), ("authorid", LongType()), ("author_sequence_number", IntegerType()),
    ("original_affiliation", StringType()))

SCHEMAS: dict[str, StructType] = {
    "papers": PAPERS,
    "paperrefs": PAPERREFS,
    "paper_author_affiliation": PAPER_AUTHOR_AFFILIATION,
    "author_papers": AUTHOR_PAPERS,
    "paperfields": PAPERFIELDS,
    "affiliations": AFFILIATIONS,
    "field_catalog": FIELD_CATALOG,
    "extract_rows": EXTRACT_ROWS,
    "paper_titles": PAPER_TITLES,
    "unresolved_affiliations": UNRESOLVED_AFFILIATIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, ordered: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    With ``ordered`` the columns ``_file`` and ``_row`` give each row's place in
    the files, so that "first row in file order" can be computed in parallel.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if ordered:
        df = df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                       F.col("_metadata.row_index").alias(ROW_COL))
    return df


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __call__(self, name: str, ordered: bool = False) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, ordered=ordered)

    def papers(self, ordered: bool = False) -> DataFrame:
        return self("papers", ordered)

    def paperrefs(self) -> DataFrame:
        return self("paperrefs")

    def paa(self) -> DataFrame:
        return self("paper_author_affiliation")

    def author_papers(self) -> DataFrame:
        return self("author_papers")

    def paperfields(self) -> DataFrame:
        return self("paperfields")

    def affiliations(self) -> DataFrame:
        return self("affiliations")

    def field_catalog(self) -> DataFrame:
        return self("field_catalog")

    def extract_rows(self) -> DataFrame:
        return self("extract_rows")

    def paper_titles(self) -> DataFrame:
        return self("paper_titles")

    def unresolved_affiliations(self) -> DataFrame:
        return self("unresolved_affiliations")
