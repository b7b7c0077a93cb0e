"""Batch readers for the tables the jobs consume."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger("txnguard")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table, optionally with a declared schema and a column subset.

    A declared schema is applied by name, so columns are never matched by position, and
    the selected columns are the only ones the scan reads.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             infer: bool = False) -> DataFrame:
    """A CSV file with a header row. Columns are matched to ``schema`` by header name.

    Without a schema every column is text unless ``infer`` asks for an extra inference
    pass over the file.
    """
    raw = spark.read.option("header", True).option("inferSchema", infer and schema is None).csv(path)
    if schema is None:
        return raw
    lowered = {c.lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        src = lowered.get(field.name.lower())
        value = F.col(f"`{src}`").try_cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def load_dataset(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Choose the reader by file type: ``.csv`` or ``.parquet``; any other type is an error."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext == ".csv":
        return csv_scan(spark, path, schema)
    if ext == ".parquet":
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    raise ValueError(f"unsupported file type {ext!r} for {path}: use .csv or .parquet")


def newest_files(spark: SparkSession, folder: str, n: int, glob: str = "*.parquet") -> list[str]:
    """Paths of the ``n`` most recently modified files under ``folder`` (recursive).

    Only the file listing is read (no content), and only the top ``n`` paths reach the
    driver.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", "true").load(folder)
               .select("path", "modificationTime"))
    rows = listing.orderBy(F.col("modificationTime").desc(), F.col("path").desc()).limit(n).collect()
    return [r.path for r in rows]


def read_parquet_skipping_bad(spark: SparkSession, paths: list[str],
                              schema: StructType | None = None) -> DataFrame:
    """Read Parquet files, skipping files that cannot be read instead of failing."""
    reader = spark.read.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)
