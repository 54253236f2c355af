"""Counting documents and tokens in flat token files that have no index.

Such a file is a run of fixed-width token ids in which one id ends each
document. Files are cut into blocks; each block is searched for that id with
one vectorised comparison, on its own and in parallel. A document may reach
over many blocks, so the blocks' summaries are stitched by a prefix scan: the
last end before a block gives the length of the document that the block
finishes, and the number of ends before it gives the document's place in its
file.

Files are read by Spark, from any store it knows, as one row per file of up to
2 GB. A block without an end passes its tokens on. Tokens after the last end
are one more document. An empty file has no documents, and an end that follows
another makes an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SUMMARY = "file string, block long, total long, ends long, first long, last long, between array<long>"


def _summaries(end_id: int, width: int, block_tokens: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for file, block, total, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = np.flatnonzero(np.frombuffer(content, f"<u{width}") == end_id) + block * block_tokens
                first, last = (int(found[0]), int(found[-1])) if len(found) else (None, None)
                rows.append((file, block, total, len(found), first, last, np.diff(found) - 1))
            types = [pa.string(), *[pa.int64()] * 5, pa.list_(pa.int64())]
            names = ["file", "block", "total", "ends", "first", "last", "between"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)
    return scan


def document_lengths(spark: SparkSession, path: str, end_id: int, width: int = 2,
                     block_tokens: int = 1 << 20) -> DataFrame:
    """``file, place, n_tokens``: each document's place in its file, from 0, and its tokens without the end."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    total = F.expr(f"length div {width}")
    blocks = (files.select(F.col("path").alias("file"), total.alias("total"), "content",
                           F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(length div {width} - 1) div {block_tokens}")))
                           .alias("block"))
              .select("file", "block", "total", F.expr(
                  f"substring(content, cast(block * {block_tokens * width} + 1 as int), {block_tokens * width})").alias("ids")))
    found = blocks.mapInArrow(_summaries(end_id, width, block_tokens), _SUMMARY)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (found.withColumn("before", F.coalesce(F.max("last").over(earlier), F.lit(-1)))
                .withColumn("place", F.coalesce(F.sum("ends").over(earlier), F.lit(0))))
    none = F.array().cast("array<long>")
    final = F.greatest(F.coalesce("last", F.lit(-1)), "before")
    is_last = F.col("block") == F.expr(f"(total - 1) div {block_tokens}")
    lengths = F.concat(
        F.when(F.col("ends") > 0, F.concat(F.array(F.col("first") - F.col("before") - 1), "between")).otherwise(none),
        F.when(is_last & (final < F.col("total") - 1), F.array(F.col("total") - 1 - final)).otherwise(none))
    return (stitched.select("file", F.col("place").alias("base"), F.posexplode(lengths).alias("i", "n_tokens"))
            .select("file", (F.col("base") + F.col("i")).alias("place"), "n_tokens"))
