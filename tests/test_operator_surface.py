"""The smaller operators, each on rows built here (including NULLs and repeats)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from kestrel.functions import labels as lb
from kestrel.functions.udf import register_scalar_function
from kestrel.operators import relational as rel
from kestrel.operators.graph import (
    graph_aggregate_messages,
    graph_build,
    graph_filter_edges,
    graph_filter_vertices,
    graph_map_edges,
    graph_map_vertices,
    graph_out_degrees,
)
from kestrel.schemas import EDGES, VERTICES
from kestrel.sources.tables import source_rows
from kestrel.streaming.jobs import stream_word_count


def test_label_column_operators(spark):
    df = source_rows(spark, [('["a", " b"]', "movie"), ("['x']", None), (None, "News_Tech")], "label string, category string")
    parsed = lb.parse_label_arrays(df, "label", alias="labels")
    assert [r.labels for r in parsed.collect()] == [["a", " b"], None, None]
    formatted = lb.format_label_arrays(parsed, "labels", alias="text")
    assert [r.text for r in formatted.collect()] == ['["a"," b"]', None, None]
    cats = [r.category for r in lb.normalize_category(df, "category").collect()]
    assert cats == ["entertainment", "other", "other"]
    trimmed = lb.trim_labels(source_rows(spark, [("  a　 ",)], "l string"), "l")
    assert trimmed.first().l == "a　"
    assert lb.stamp_run_date(df, 1705363199).first().date == "2024-01-15 00:00:00"
    lb.register_scalar_functions(spark)
    assert spark.sql("SELECT map_category('digital') AS c").first().c == "technology"


def test_strict_parse_can_fail_the_job(spark):
    df = source_rows(spark, [('["a"] extra',)], "label string")
    try:
        lb.parse_label_arrays(df, "label", on_error="raise").collect()
    except Exception as e:
        assert "not a JSON array" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_relational_operators(spark):
    df = source_rows(
        spark,
        [("a", 1, 10), ("a", 2, None), ("b", 3, 5), ("b", 3, 5), (None, 4, 7)],
        "k string, t bigint, m bigint",
    )
    assert sorted(r.t for r in rel.filter_trailing_window(df, "t", 4, 2).collect()) == [2, 3, 3]
    got = {r.k: (r.m_sum, r.m_avg, r["count"]) for r in rel.agg_sum_avg_count(df, ["k"], "m").collect()}
    assert got == {"a": (10, 10.0, 1), "b": (10, 5.0, 2), None: (7, 7.0, 1)}
    assert {r.k: r["count"] for r in rel.agg_count_by_key(df, ["k"]).collect()} == {"a": 2, "b": 2, None: 1}
    assert rel.agg_count_rows(df).first()["count"] == 5
    assert {r.k: r.t_max for r in rel.agg_reduce_by_key(df, ["k"], {"t": "max"}).collect()} == {"a": 2, "b": 3, None: 4}
    mapped = rel.map_rows(df, {"t2": F.col("t") * 2})
    assert [r.t2 for r in mapped.orderBy("t").collect()] == [2, 4, 6, 6, 8]
    assert rel.project(df, "k", "t + 1 AS u").columns == ["k", "u"]


def test_graph_surface(spark):
    v = spark.createDataFrame([(1, "a", "prof"), (2, "b", "postdoc"), (2, "b", "postdoc")], VERTICES)
    e = spark.createDataFrame([(1, 2, "x", 1.5), (1, 2, "x", 1.5), (2, 3, None, 0.0), (3, 3, "self", 2.0)], EDGES)
    g = graph_build(v, e)
    assert graph_filter_vertices(g, F.col("role") == "postdoc").count() == 1
    assert graph_filter_edges(g, F.col("src") > F.col("dst")).count() == 0
    assert sorted(tuple(r) for r in graph_out_degrees(g).collect()) == [(1, 2), (2, 1), (3, 1)]
    sums = {r.id: r.msg for r in graph_aggregate_messages(g, F.col("weight"), F.sum).collect()}
    assert sums == {2: 3.0, 3: 2.0}
    g2 = graph_map_edges(graph_map_vertices(g, {"role": F.upper("role")}), {"weight": F.col("weight") + 1})
    assert sorted(r.role for r in g2.vertices.collect()) == ["MISSING", "POSTDOC", "PROF"]
    assert sorted(r.weight for r in g2.edges.collect()) == [1.0, 2.5, 2.5, 3.0]


def test_word_count_stream_and_scalar_registration(spark, tmp_path):
    folder = tmp_path / "lines"
    source_rows(spark, [("a b a",), ("",), ("  ",)], "value string").write.text(str(folder))
    lines = spark.readStream.text(str(folder))
    out = []
    query = (
        stream_word_count(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, _id: out.append(sorted(tuple(r) for r in df.collect())))
        .trigger(availableNow=True)
        .option("checkpointLocation", str(tmp_path / "cp"))
        .start()
    )
    query.awaitTermination()
    assert out[-1] == [("", 1), ("a", 2), ("b", 1)]

    def double(s: pd.Series) -> pd.Series:
        return s * 2

    register_scalar_function(spark, "double_it", double, "long")
    assert spark.sql("SELECT double_it(21L) AS x").first().x == 42
