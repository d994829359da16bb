"""Batch table readers.

Each table is a Parquet dataset named ``<name>.parquet`` below a tables folder.  The
reader always applies the declared schema from :mod:`kestrel.schemas`, so Spark does
not infer types, and Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kestrel import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` below ``tables_dir`` with its declared schema."""
    declared = schema or schemas.BY_NAME.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(tables_dir, name))


def source_range(spark: SparkSession, n: int) -> DataFrame:
    """A table of ``id`` from 0 to n - 1, generated in parallel."""
    return spark.range(n)


def source_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """Distribute a small in-memory collection as a DataFrame."""
    return spark.createDataFrame(rows, schema)


def source_documents(spark: SparkSession, options: dict, schema: T.StructType | None = None) -> DataFrame:
    """Read a document collection as a table.

    With a ``connection.uri`` option the MongoDB Spark connector reads the collection
    (``database``, ``collection``, read preference and partitioner options are passed
    through; per-read options override session ones).  With a ``path`` option, an
    exported collection in JSON lines is read instead.  Pass ``schema`` to skip
    inference; without it the connector samples documents to infer one.
    """
    opts = dict(options)
    if "connection.uri" in opts:
        reader = spark.read.format("mongodb").options(**opts)
        return (reader.schema(schema) if schema is not None else reader).load()
    path = opts.pop("path")
    reader = spark.read.options(**opts)
    return (reader.schema(schema) if schema is not None else reader).json(path)
