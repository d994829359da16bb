"""Streaming sinks with exactly-once results under retries and restarts.

* :class:`JsonLinesRowWriter` is a ``foreach`` row writer: every (partition, epoch)
  writes one file, named by both, through a temporary name that is renamed on a
  clean close.  A retried task or a batch replayed after a restart rewrites the same
  file, so nothing is counted twice.
* :func:`batch_snapshot_writer` is a ``foreachBatch`` callback that writes each
  micro-batch's rows to a folder named by the batch id, replacing that folder on a
  replay.
* The ``latest_*`` readers turn what the sinks hold back into tables.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def arrow_file_system(uri: str):
    """The Arrow file system for a folder URI.  Row writers run in Python workers,
    so they reach shared storage through Arrow; Hadoop's ``s3a://`` and ``s3n://``
    spellings of S3 are mapped to Arrow's ``s3://``."""
    from pyarrow import fs

    for hadoop_scheme in ("s3a://", "s3n://"):
        if uri.startswith(hadoop_scheme):
            uri = "s3://" + uri[len(hadoop_scheme) :]
    return fs.FileSystem.from_uri(uri)


def _plain(v):
    if isinstance(v, _dt.datetime):
        # PySpark hands timestamps to Python as naive local times; .timestamp()
        # reads them back in the same zone.
        return int(v.replace(microsecond=0).timestamp()) * 1_000_000 + v.microsecond
    if isinstance(v, _dt.date):
        return v.isoformat()
    return v


class JsonLinesRowWriter:
    """``foreach`` writer: JSON lines under ``<folder>/epoch=<id>/part-<partition>.json``.

    Timestamps are written as epoch microseconds.  ``open`` returns True, so every
    row of the partition is processed; ``close`` publishes the file only when the
    partition finished without error.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def open(self, partition_id, epoch_id):
        self.fs, base = arrow_file_system(self.folder)
        self.final = f"{base}/epoch={epoch_id}/part-{partition_id:05d}.json"
        self.tmp = f"{base}/_tmp/{uuid.uuid4().hex}.json"
        self.fs.create_dir(f"{base}/epoch={epoch_id}", recursive=True)
        self.fs.create_dir(f"{base}/_tmp", recursive=True)
        self.out = self.fs.open_output_stream(self.tmp)
        return True

    def process(self, row):
        record = {k: _plain(v) for k, v in row.asDict().items()}
        self.out.write((json.dumps(record, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self, error):
        self.out.close()
        if error is None:
            self.fs.move(self.tmp, self.final)
        else:
            self.fs.delete_file(self.tmp)


def read_row_writer_output(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Everything a :class:`JsonLinesRowWriter` published, with its ``epoch`` column.

    ``schema`` is the row schema; its timestamp columns are read from microseconds.
    """
    wire = T.StructType(
        [T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in schema.fields]
        + [T.StructField("epoch", T.LongType())]
    )
    raw = spark.read.schema(wire).json(folder.rstrip("/"))
    cols = [
        F.timestamp_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols, "epoch")


def latest_per_key(updates: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """For update-mode output: the last emitted row of every key (NULL keys included)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    return updates.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", order_col)


def batch_snapshot_writer(folder: str):
    """``foreachBatch`` callback writing each batch to ``<folder>/batch=<id>`` (replaced on replay)."""
    root = folder.rstrip("/")

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All batches written by :func:`batch_snapshot_writer`, with their ``batch`` id."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    return spark.read.schema(full).parquet(folder.rstrip("/"))
