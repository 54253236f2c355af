"""Row-order rules: "first row per key" and "first non-null value per key".

Spark rows have no inherent order, so every rule here takes explicit order
columns (a file path and row position, or an upload's file name and row
index). Both helpers shuffle once on the key; neither collects a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the whole first row of each key under ``order`` (ascending).

    Implemented as ``row_number() == 1`` over a window partitioned by the key,
    which Spark plans with a group limit, so each key keeps one row per task
    before the final pick.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_non_null(value: Column | str, order: Column) -> Column:
    """Aggregate: the value of the earliest row (by ``order``) where it is not null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(v, F.when(v.isNotNull(), order))
