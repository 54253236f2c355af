"""An upsert table made of micro-batch versions, for exactly-once streaming outputs.

Each micro-batch writes the new versions of the keys it changed into its own
``batch_id=<n>`` partition with dynamic partition overwrite. Replaying a batch
after a failure rewrites that one partition with the same content, so nothing
is counted twice. Reading returns, per key, the version of the highest batch
(optionally only batches before a given one, which is what a batch reads as
"the state before me"). A version can be a tombstone that withdraws the key.

Every ``snapshot_every`` batches the live state is also written as a snapshot
(in a sibling folder, one partition per snapshot). Readers start from the
newest snapshot before the batch they need and add only the later batch
partitions, which partition pruning keeps to a handful, so the cost of a read
stays proportional to the live state rather than to the stream's history.
Nothing is deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

BATCH_COL = "batch_id"
DELETED_COL = "_deleted"


class ChangeLog:
    """Versioned rows keyed by ``keys``, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str],
                 snapshot_every: int = 20):
        self.spark = spark
        self.path = path
        self.snapshots = path.rstrip("/") + "_snapshots"
        self.snapshot_every = snapshot_every
        self.keys = keys
        self.schema = schema
        self.values = [f.name for f in schema.fields if f.name not in keys]
        self.stored = StructType(list(schema.fields) + [StructField(DELETED_COL, BooleanType()),
                                                        StructField(BATCH_COL, LongType())])
        # A new log starts with one tombstone in batch -1, so that readers always
        # discover the batch partition column, even before the first batch.
        marker = spark.createDataFrame([tuple([None] * len(schema.fields)) + (True, -1)], self.stored)
        marker.write.mode("ignore").partitionBy(BATCH_COL).parquet(path)
        marker.write.mode("ignore").partitionBy(BATCH_COL).parquet(self.snapshots)

    def _snapshot_before(self, before: int | None) -> int | None:
        """The newest snapshot batch id below ``before`` (from the file listing, no data read)."""
        files = self.spark.read.schema(self.stored).parquet(self.snapshots).inputFiles()
        ids = []
        for f in files:
            m = re.search(BATCH_COL + r"=(-?[0-9]+)/", f)
            if m:
                n = int(m.group(1))
                if n >= 0 and (before is None or n < before):
                    ids.append(n)
        return max(ids) if ids else None

    def _log(self, before: int | None) -> DataFrame:
        log = self.spark.read.schema(self.stored).parquet(self.path)
        if before is not None:
            log = log.where(F.col(BATCH_COL) < before)
        snap = self._snapshot_before(before)
        if snap is None:
            return log
        base = self.spark.read.schema(self.stored).parquet(self.snapshots) \
            .where(F.col(BATCH_COL) == snap)
        return base.unionByName(log.where(F.col(BATCH_COL) > snap))

    def latest(self, before: int | None = None, keep_deleted: bool = False) -> DataFrame:
        """The newest version of each key (from batches before ``before`` when given)."""
        log = self._log(before)
        ver = F.struct(*[F.col(c) for c in self.values], F.col(DELETED_COL))
        top = log.groupBy(*self.keys).agg(F.max_by(ver, F.col(BATCH_COL)).alias("_v"))
        out = top.select(*self.keys, "_v.*")
        if not keep_deleted:
            out = out.where(~F.col(DELETED_COL)).drop(DELETED_COL)
        return out

    def write(self, changes: DataFrame, batch_id: int, deleted=None) -> None:
        """Store new versions of the keys in ``changes`` as batch ``batch_id``.

        ``deleted`` is a boolean column marking withdrawn keys (default none).
        """
        flag = F.lit(False) if deleted is None else deleted
        rows = changes.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                              flag.alias(DELETED_COL), F.lit(batch_id).cast("bigint").alias(BATCH_COL))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL).parquet(self.path))
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            live = self.latest(batch_id + 1)
            (live.select(*[F.col(f.name) for f in self.schema.fields], F.lit(False).alias(DELETED_COL),
                         F.lit(batch_id).cast("bigint").alias(BATCH_COL))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH_COL).parquet(self.snapshots))
