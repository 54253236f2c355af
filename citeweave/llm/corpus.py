"""Reading the corpus tables and keeping a row's other columns through a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def whole_rows(docs: DataFrame, *extra: Column) -> DataFrame:
    """``row`` (every column of ``docs`` as one struct), ``key_id`` and ``key_text``, then ``extra``.

    Packing the row keeps its columns apart from a job's own, whatever they
    are called. Rows equal in ``doc_id`` and text share a key, and any result
    computed from these two columns, so a result joined by key needs one row
    per key.
    """
    return docs.select(F.struct("*").alias("row"), *row_key(), *extra)


def row_key() -> tuple[Column, Column]:
    return F.col("doc_id").alias("key_id"), F.xxhash64("text", F.length("text")).alias("key_text")


def join_by_key(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``key_id`` and ``key_text``; null ids match each other."""
    renamed = right.withColumnsRenamed({"key_id": "_right_id", "key_text": "_right_text"})
    on = (F.col("key_text") == F.col("_right_text")) & F.col("key_id").eqNullSafe(F.col("_right_id"))
    return left.join(renamed, on, how).drop("_right_id", "_right_text")


def unpacked(rows: DataFrame, columns: list[str], **replaced: Column) -> DataFrame:
    """The original ``columns`` out of ``row``, with some of them replaced."""
    return rows.select(*[replaced[c].alias(c) if c in replaced else F.col("row").getField(c).alias(c)
                         for c in columns])
