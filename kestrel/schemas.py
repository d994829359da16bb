"""Declared schemas of the input tables.

Reading with a declared schema means no sampling pass over the data, a stable
result type whatever the files hold, and an early failure when a column is missing.
"""

from __future__ import annotations

from pyspark.sql import types as T

ARTICLES = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("media_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("impression_count", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("create_time", T.LongType()),
        T.StructField("crawl_time", T.TimestampType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The decoded message record: what the windowed counts and masks work on.
MESSAGE_RECORD = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

VERTICES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

EDGES = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("relation", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

PROFILE_ROWS = T.StructType(
    [
        T.StructField("pk", T.LongType()),
        T.StructField("save_time", T.LongType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)

FLAG_MASKS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("mask", T.LongType()),
    ]
)

FLAG_BITS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("bit", T.IntegerType()),
    ]
)

BY_NAME = {
    "articles": ARTICLES,
    "messages": MESSAGES,
    "text_lines": TEXT_LINES,
    "vertices": VERTICES,
    "edges": EDGES,
    "profile_rows": PROFILE_ROWS,
    "flag_masks": FLAG_MASKS,
    "flag_bits": FLAG_BITS,
}
