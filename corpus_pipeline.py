"""From raw documents to token statistics: five stages, each working on all that the one before kept.

1. Quality rules: rejected documents go, and so do lines that many documents of a source share.
2. Similar documents: one document of each group of near copies stays.
3. Benchmark leaks: documents that contain a benchmark item go.
4. Personal data: e-mail and IP addresses, card and phone numbers are replaced by their kind.
5. Byte pairs: every text is encoded, and decoded again as a check.

A stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the
last return the columns of ``docs``. ``n_chars`` follows the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import byte_pairs, contamination, corpus, personal_data, quality_rules, similar_documents
from citeweave.session import output_dir


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _measured(quality_rules.clean(docs))


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return similar_documents.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return contamination.remove(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _measured(personal_data.redact(docs))


def encode_byte_pairs(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return byte_pairs.round_trip(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", apply_quality_rules),
    ("similar documents", drop_similar_documents),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("byte pairs", encode_byte_pairs),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = corpus.documents(spark, data_dir)
    folder = output_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
