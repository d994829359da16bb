"""Label report family: small hand-checked cases and DuckDB statements at two scales."""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel.functions.labels import label_array
from kestrel.schemas import ARTICLES

AS_OF = 1705363200  # 2024-01-16 00:00 UTC


def small_articles(spark):
    # Made-up articles for the test, including deliberately malformed label text.
    rows = [
        ("d1", "movie", 100, '["a","b"]', 1705276800),
        ("d2", "news_entertainme", 50, '[" a","c"]', 1705300000),
        ("d3", "news_entertainment", None, '["a"]', 1705300000),
        ("d4", "digital", 10, '["x","x"]', 1705300000),
        ("d5", "news_game", 7, "[]", 1705300000),
        ("d6", None, None, '["z",null]', 1705300000),
        ("d7", "news_tech", 999, '["x"]', 1705363200),
        ("d8", "news_tech", 5, '["x"] trailing', 1705300000),
        ("d9", "news_tech", 5, "['x']", 1705300000),
        ("d10", "news_tech", 5, None, 1705300000),
        ("d11", "news_tech", 5, '["y"]', None),
    ]
    df = spark.createDataFrame(
        [(d, None, None, None, None, c, label, imp, None, t, None) for d, c, imp, label, t in rows], ARTICLES
    )
    return df


def test_strict_label_parsing(spark):
    # Made-up label texts, several of them deliberately malformed.
    cases = {
        '["a","b"]': ["a", "b"],
        "[]": [],
        "['a']": None,
        '["a"]]': None,
        '["a"]}': None,
        '["a"] x': None,
        '["a"],"b"': None,
        '["a"],"w":1': None,
        '["a",': None,
        "null": None,
        '"a"': None,
        "": None,
        "[NaN]": None,
        ' ["a"] \n': ["a"],
        '[1, null, "\\u4e2d"]': ["1", None, "中"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.a for r in df.select("s", label_array("s").alias("a")).collect()}
    assert got == cases
