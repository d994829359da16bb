"""Streaming jobs over the message log and the line feed.

Each ``*_stream`` function builds the streaming DataFrame; each ``*_job`` function runs
it over a tables folder replayed as a file stream (``availableNow``: process what is
there, then stop), with its checkpoint and output below the session's shared folder,
and returns the result read back from the sink.  Restarting a job with the same
``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from kestrel.functions.text import space_tokens
from kestrel.plans.messages import WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE, decode_messages
from kestrel.session import run_folder, ship_package
from kestrel.sinks.published import PublishedTable
from kestrel.streaming.sinks import (
    JsonLinesRowWriter,
    batch_snapshot_writer,
    latest_per_key,
    read_batches,
    read_row_writer_output,
)
from kestrel.streaming.sources import stream_source_lines, stream_source_messages, table_stream_options

WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def stream_watermark(sdf: DataFrame, col: str = "timestamp", delay: str = WATERMARK_DELAY) -> DataFrame:
    return sdf.withWatermark(col, delay)


def sliding_window_counts_stream(
    raw: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Counts per message value in event-time windows, with late rows dropped per
    window once the watermark (largest timestamp seen minus ``delay``) passes its end."""
    decoded = stream_watermark(decode_messages(raw), "timestamp", delay)
    return stream_sliding_count(decoded, "timestamp", ("value",), size, slide)


def stream_sliding_count(
    sdf: DataFrame, col: str = "timestamp", keys: tuple[str, ...] = ("value",), size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Rows per event-time window and key; windows ``[s, s + size)`` start every ``slide``.

    Apply :func:`stream_watermark` first to bound the state and drop late rows."""
    counted = sdf.groupBy(F.window(col, size, slide).alias("w"), *keys).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "count")


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running count per space-separated word; the state grows with the vocabulary, so run it in
    a session with :data:`STATE_ON_DISK`."""
    words = lines.select(F.explode(space_tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the query, process everything available, stop, and surface any failure."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def stream_word_count(lines: DataFrame) -> DataFrame:
    """Running word count of a line stream (see :func:`word_count_stream`)."""
    return word_count_stream(lines)


def stream_sink_rows(sdf: DataFrame, writer, checkpoint: str, mode: str = "update") -> None:
    """Hand every output row to a row writer with ``open(partition, epoch)``,
    ``process(row)`` and ``close(error)``, on the executors."""
    ship_package(sdf.sparkSession)
    run_until_caught_up(sdf.writeStream.outputMode(mode).foreach(writer), checkpoint)


def stream_output_update(sdf: DataFrame, folder: str, checkpoint: str) -> None:
    """Update mode: the rows that changed in each batch, to the per-row writer."""
    stream_sink_rows(sdf, JsonLinesRowWriter(folder), checkpoint, "update")


def stream_output_append(sdf: DataFrame, folder: str, checkpoint: str) -> None:
    """Append mode to Parquet files: each row once, exactly once across restarts."""
    run_until_caught_up(sdf.writeStream.outputMode("append").format("parquet").option("path", folder), checkpoint)


def stream_sink_batches(sdf: DataFrame, fn, checkpoint: str, mode: str = "update") -> None:
    """Hand every micro-batch and its id to ``fn`` (on the driver)."""
    run_until_caught_up(sdf.writeStream.outputMode(mode).foreachBatch(fn), checkpoint)


def stream_output_complete(sdf: DataFrame, fn, checkpoint: str) -> None:
    """Complete mode: the whole result table after every batch, to ``fn(df, batch_id)``."""
    stream_sink_batches(sdf, fn, checkpoint, "complete")


def stream_passthrough(sdf: DataFrame, folder: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append the unaggregated rows to files of a built-in file format, exactly once."""
    run_until_caught_up(sdf.writeStream.outputMode("append").format(fmt).option("path", folder), checkpoint)


def _session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session of its own with the caller's settings and ``settings``."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _late_rows_session(spark: SparkSession) -> SparkSession:
    """A session in which each batch drops the rows that are late by its own watermark.

    By default Spark compares with the watermark of the batch before, which lets streams
    chain several aggregations; these have only one."""
    return _session_with(spark, {"spark.sql.streaming.statefulOperator.allowMultiple": "false"})


#: Keeps a stream's state in RocksDB on the executors' disks instead of their heap.  Each batch
#: stores only what it changed in the checkpoint folder.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _out(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return (output_dir or run_folder(spark, job)).rstrip("/")


def sliding_window_counts_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, source_options: dict | None = None
) -> DataFrame:
    """Update-mode windowed counts through the row writer; returns the final state."""
    out = _out(spark, "sliding_window_counts", output_dir)
    raw = stream_source_messages(_late_rows_session(spark), source_options or table_stream_options(tables_dir, "messages"))
    stream_output_update(sliding_window_counts_stream(raw), f"{out}/updates", f"{out}/checkpoint")
    emitted = read_row_writer_output(spark, f"{out}/updates", WINDOW_COUNT_SCHEMA)
    return latest_per_key(emitted, ["window_start", "value"], "epoch")


def sliding_window_counts_append_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, source_options: dict | None = None
) -> DataFrame:
    """Append-mode windowed counts: each window once, when the watermark closes it."""
    out = _out(spark, "sliding_window_counts_append", output_dir)
    raw = stream_source_messages(_late_rows_session(spark), source_options or table_stream_options(tables_dir, "messages"))
    stream_output_append(sliding_window_counts_stream(raw), f"{out}/windows", f"{out}/checkpoint")
    return spark.read.schema(WINDOW_COUNT_SCHEMA).parquet(f"{out}/windows")


def running_word_count_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, source_options: dict | None = None
) -> DataFrame:
    """Update-mode running word counts handed to a batch callback; returns the final state."""
    out = _out(spark, "running_word_count", output_dir)
    lines = stream_source_lines(_session_with(spark, STATE_ON_DISK), source_options or table_stream_options(tables_dir, "text_lines"))
    stream_sink_batches(word_count_stream(lines), batch_snapshot_writer(f"{out}/updates"), f"{out}/checkpoint", "update")
    return latest_per_key(read_batches(spark, f"{out}/updates", WORD_COUNT_SCHEMA), ["word"], "batch")


def word_count_complete_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, source_options: dict | None = None
) -> DataFrame:
    """Complete-mode word counts: the whole table after every batch; returns the last one."""
    out = _out(spark, "word_count_complete", output_dir)
    lines = stream_source_lines(_session_with(spark, STATE_ON_DISK), source_options or table_stream_options(tables_dir, "text_lines"))
    table = PublishedTable(spark, f"{out}/tables")
    stream_output_complete(word_count_stream(lines), table.replace, f"{out}/checkpoint")
    counts = table.read(WORD_COUNT_SCHEMA)
    return spark.createDataFrame([], WORD_COUNT_SCHEMA) if counts is None else counts


def line_passthrough_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, source_options: dict | None = None
) -> DataFrame:
    """Append every received line, unchanged, to Parquet files; returns them read back."""
    out = _out(spark, "line_passthrough", output_dir)
    lines = stream_source_lines(spark, source_options or table_stream_options(tables_dir, "text_lines"))
    stream_passthrough(lines.select("value", "timestamp"), f"{out}/lines", f"{out}/checkpoint")
    return spark.read.schema("value string, timestamp timestamp").parquet(f"{out}/lines")


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used to test the jobs above.
# ---------------------------------------------------------------------------

WORD_COUNT_DUCKDB = """
WITH t AS (
  SELECT CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM text_lines
)
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM t) GROUP BY word
"""

LINE_PASSTHROUGH_DUCKDB = 'SELECT value, "timestamp" FROM text_lines'
