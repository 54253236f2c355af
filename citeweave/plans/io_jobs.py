"""Format jobs: the conversions done before visualisation, with exact round trips.

Raw Parquet tables become CSV for inspection and JSON records for the web.
Each job reads its own output back with the table's declared schema, so a
change of value anywhere in the chain shows up in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeweave.plans.common import out_folder
from citeweave.sources import files as io
from citeweave.sources.tables import AFFILIATIONS, AUTHOR_PAPERS, Tables, table_path


def write_json_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the authorship table as JSON records and read it back with its schema."""
    path = out_folder(spark, "write_json_records", out_dir) + "/author_papers.jsonl"
    io.write_json_records(Tables(spark, data_dir).author_papers(), path)
    return io.read_json_records(spark, path, AUTHOR_PAPERS)


def convert_format(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Affiliations: Parquet to CSV, that CSV to JSON records, read back with the schema."""
    root = out_folder(spark, "convert_format", out_dir)
    csv_path = f"{root}/affiliations.csv"
    json_path = f"{root}/affiliations.jsonl"
    io.convert_format(spark, table_path(data_dir, "affiliations"), csv_path, AFFILIATIONS)
    io.convert_format(spark, csv_path, json_path, AFFILIATIONS)
    return io.read_json_records(spark, json_path, AFFILIATIONS)
