"""The large tables stored so that any institution's cohort is loaded without reading them whole.

Every paper gets a bucket, and all its rows in all tables are stored in that
bucket's folder. A paper lives with its institution of the fewest papers, so a
small institution's papers share few buckets; those of a large one are dealt
over many. A small index tells in which buckets an institution has papers, and
a cohort reads only those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from citeweave.operators.cohort import field_cohort, restrict
from citeweave.session import materialize

#: The column that names a paper's row in each stored table.
PAPER_KEYS = {"papers": "paperid", "paperrefs": "citing_paperid", "paper_author_affiliation": "paperid",
              "author_papers": "paperid", "paperfields": "paperid"}
BUCKET = "cohort_bucket"
INDEX = "institution_buckets"
PAPERS_PER_BUCKET = 250_000
LEAST_BUCKETS = 32


def store(tables: dict[str, DataFrame], root: str) -> None:
    """Write ``tables`` (named as in ``PAPER_KEYS``) and the index of institutions under ``root``.

    Rows are stored as they are, repeated ones and ones without an institution
    too; papers without any institution are dealt by their id.
    """
    held = materialize(tables["paper_author_affiliation"].where("institutionid is not null")
                       .select("paperid", "institutionid").distinct())
    sizes = held.groupBy("institutionid").agg(F.count(F.lit(1)).alias("n_papers"))
    buckets = max(LEAST_BUCKETS, held.count() // PAPERS_PER_BUCKET)
    share = F.pmod(F.xxhash64("paperid"), F.floor(F.col("home.n_papers") / PAPERS_PER_BUCKET) + 1)
    homes = materialize(
        held.join(sizes, "institutionid").groupBy("paperid").agg(F.min(F.struct("n_papers", "institutionid")).alias("home"))
        .select("paperid", F.pmod(F.xxhash64("home.institutionid", share), F.lit(buckets)).cast("int").alias(BUCKET)))

    for name, key in PAPER_KEYS.items():
        rows = tables[name].join(homes.withColumnRenamed("paperid", "home_paper"), F.col(key) == F.col("home_paper"), "left")
        by_id = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        placed = rows.withColumn(BUCKET, F.coalesce(BUCKET, by_id)).drop("home_paper")
        # Rebalancing splits a bucket that is too large for one task.
        placed.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(f"{root}/{name}")
    (held.join(homes, "paperid").select("institutionid", BUCKET).distinct()
     .repartitionByRange("institutionid").sortWithinPartitions("institutionid").write.parquet(f"{root}/{INDEX}"))


def institution_buckets(spark: SparkSession, root: str, institution_id: int) -> list[int]:
    """The buckets with papers of the institution; there are no more than folders."""
    rows = spark.read.parquet(f"{root}/{INDEX}").where(F.col("institutionid") == institution_id)
    return sorted(r[0] for r in rows.select(BUCKET).distinct().collect())


def load_cohort(spark: SparkSession, root: str, schemas: dict[str, StructType], institution_id: int, field_id: int) -> dict[str, DataFrame]:
    """The rows of each stored table that belong to the institution's papers in the field."""
    buckets = institution_buckets(spark, root, institution_id)
    near = {name: stored(spark, root, schemas, name).where(F.col(BUCKET).isin(buckets)).drop(BUCKET) for name in PAPER_KEYS}
    ids = materialize(field_cohort(near["paper_author_affiliation"], near["paperfields"], institution_id, field_id))
    return {name: restrict(rows, ids, PAPER_KEYS[name]) for name, rows in near.items()}


def stored(spark: SparkSession, root: str, schemas: dict[str, StructType], name: str) -> DataFrame:
    """A stored table with its bucket column; ``schemas`` also serves tables without rows."""
    schema = StructType([*schemas[name].fields, StructField(BUCKET, IntegerType())])
    return spark.read.schema(schema).parquet(f"{root}/{name}")
