"""Readers and writers for the exchange formats: CSV, JSON records, JSON documents.

CSV is written with a header, quotes doubled inside quoted fields, nulls as
empty unquoted fields and timestamps with microseconds. It is read back with
every field as text and cast by header name, so a column order change or a
value such as '007' or 'NA' never changes meaning.

A JSON *document* is one JSON value per file (a dashboard, a node-link part).
It is built as one row with ``to_json`` and written as text, so it must be a
bounded summary; whole tables are written as JSON records instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}
# Read marker for a quoted empty field, so that it stays an empty string while
# an empty unquoted field reads as null.
EMPTY_MARK = "\u0000empty\u0000"

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header, replacing ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             line_breaks: bool = True) -> DataFrame:
    """Read CSV written with a header.

    With ``schema`` the columns are bound by header name and cast to the
    declared types; without it every column stays text. Types are never
    inferred. Only empty unquoted fields read as null.

    A file whose fields may hold line breaks is read by one task. Pass
    ``line_breaks=False`` where none can, and large files are split.
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("multiLine", line_breaks).option("quote", '"').option("escape", '"')
           .option("nullValue", "").option("emptyValue", EMPTY_MARK)
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("mode", "FAILFAST").csv(path))

    def text(name: str) -> Column:
        c = F.col(f"`{name}`")
        return F.when(c == EMPTY_MARK, F.lit("")).otherwise(c)

    if schema is None:
        return raw.select(*[text(c).alias(c) for c in raw.columns])
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks declared column(s): {missing}")
    return raw.select(*[_cast_text(text(f.name), f.dataType.simpleString()).alias(f.name)
                        for f in schema.fields])


def _cast_text(c: Column, dtype: str) -> Column:
    if dtype == "string":
        return c
    if dtype == "timestamp":
        return F.to_timestamp(c, TIMESTAMP_FORMAT)
    if dtype == "boolean":
        return F.when(F.lower(c) == "true", True).when(F.lower(c) == "false", False)
    return c.try_cast(dtype)


def write_json_records(df: DataFrame, path: str) -> str:
    """Write one JSON object per row (UTF-8, nulls written as null), replacing ``path``."""
    df.write.mode("overwrite").options(**JSON_WRITE_OPTIONS).json(path)
    return path


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON records (one object per line) with a declared schema."""
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file holding one JSON array of records with a declared schema."""
    return (spark.read.schema(schema).option("multiLine", "true")
            .option("timestampFormat", TIMESTAMP_FORMAT).json(path))


def document_text(value: Column, pretty: bool = False) -> Column:
    """JSON text of one struct or array value, nulls kept as null."""
    opts = {"ignoreNullFields": "false"}
    if pretty:
        opts["pretty"] = "true"
    return F.to_json(value, opts)


def write_text_document(doc: DataFrame, path: str, column: str = "doc") -> str:
    """Write a one-row DataFrame's text column as a single file under ``path``."""
    doc.select(column).coalesce(1).write.mode("overwrite").option("lineSep", "\n").text(path)
    return path


def write_json_document(doc: DataFrame, path: str, pretty: bool = True) -> str:
    """Write each row of ``doc`` (one expected) as an indented JSON document."""
    text = doc.select(document_text(F.struct(*[F.col(c) for c in doc.columns]),
                                    pretty).alias("doc"))
    return write_text_document(text, path)


def write_json_array(df: DataFrame, path: str, order: list[str], pretty: bool = True) -> str:
    """Write a bounded table as one JSON array of records, sorted by ``order``.

    The array is built inside one row, so use it only for summaries such as a
    timeline; sorting happens inside the array because ``collect_list`` does
    not keep an earlier sort.
    """
    rec = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in df.columns if c not in order])
    arr = df.agg(F.array_sort(F.collect_list(rec)).alias("records"))
    text = arr.select(document_text(F.transform("records", lambda r: F.struct(
        *[r[c].alias(c) for c in df.columns])), pretty).alias("doc"))
    return write_text_document(text, path)


def read_json_document(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read whole-file JSON documents with a declared schema (one row per file).

    Declare year-keyed objects as maps; inference would make them structs.
    A field missing from the document reads as null.
    """
    return spark.read.schema(schema).option("multiLine", "true").json(path)


SUFFIX_FORMATS = {
    ".csv": "csv",
    ".json": "json_array",
    ".js": "json_array",
    ".jsonl": "jsonl",
    ".parquet": "parquet",
    ".pq": "parquet",
}


def suffix_of(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return ("." + name.rsplit(".", 1)[-1].lower()) if "." in name else ""


def load_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str | None = None) -> DataFrame:
    """Load a table, choosing the reader from the path's lower-cased suffix.

    ``.csv`` CSV with header; ``.json``/``.js`` one JSON array; ``.jsonl`` one
    object per line; ``.parquet``/``.pq`` Parquet. Any other suffix raises
    ``ValueError`` naming it. ``fmt`` overrides the suffix (for folders).
    """
    suffix = suffix_of(path)
    kind = fmt or SUFFIX_FORMATS.get(suffix)
    if kind is None:
        raise ValueError(f"Unsupported file type: {suffix or '(no suffix)'}")
    if kind == "csv":
        return read_csv(spark, path, schema)
    if kind == "json_array":
        reader = spark.read.option("multiLine", "true")
        return (reader.schema(schema) if schema is not None else reader).json(path)
    if kind == "jsonl":
        reader = spark.read
        return (reader.schema(schema) if schema is not None else reader).json(path)
    if kind == "parquet":
        reader = spark.read
        return (reader.schema(schema) if schema is not None else reader).parquet(path)
    raise ValueError(f"Unsupported file type: {kind}")


def convert_format(spark: SparkSession, src: str, dst: str, schema: StructType | None = None,
                   src_fmt: str | None = None, dst_fmt: str | None = None) -> str:
    """Convert a table between formats; the destination format comes from its suffix."""
    df = load_table(spark, src, schema, src_fmt)
    kind = dst_fmt or SUFFIX_FORMATS.get(suffix_of(dst))
    if kind == "csv":
        return write_csv(df, dst)
    if kind in ("jsonl", "json_records"):
        return write_json_records(df, dst)
    if kind == "parquet":
        df.write.mode("overwrite").parquet(dst)
        return dst
    if kind == "json_array":
        return write_json_array(df, dst, df.columns[:1])
    raise ValueError(f"Unsupported destination type: {kind}")
