"""Relational building blocks and function registration."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from kestrel.functions.labels import register_label_functions
from kestrel.functions.udf import register_aggregate_function
from kestrel.operators.relational import (
    agg_by_derived_key,
    explode_with_siblings,
    flat_map_rows,
    limit_preview,
    typed_view,
)
from kestrel.sources.tables import source_documents


def test_sql_functions_by_name(spark):
    register_label_functions(spark)
    row = spark.sql(
        "SELECT map_category('movie') AS a, map_category(NULL) AS b, parse_labels('[\"x\", 1]') AS c, "
        "format_labels(array('é', NULL)) AS d, parse_labels('[\"x\"] junk') AS e"
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e) == ("entertainment", "other", ["x", "1"], '["é",null]', None)


def test_derived_key_and_siblings(spark):
    df = spark.createDataFrame([("movie", 3, ["x", "y"]), (None, None, ["x"])], "c string, imp bigint, labels array<string>")
    ex = explode_with_siblings(df, "labels", "label")
    assert ex.count() == 3 and ex.where(F.size("labels") == 2).count() == 2
    agg = agg_by_derived_key(ex, {"label": F.col("label")}, "imp", "c").orderBy("label").collect()
    assert [(r.label, r.c_count, r.imp_sum) for r in agg] == [("x", 1, 3), ("y", 1, 3)]


def test_flat_map_typed_view_preview(spark):
    df = spark.createDataFrame([("ann", 3), ("bob", 5)], "name string, age int")
    rows = flat_map_rows(df, [F.struct(F.col("name").alias("n")), F.struct(F.upper("name").alias("n"))])
    assert sorted(r.n for r in rows.collect()) == ["ANN", "BOB", "ann", "bob"]
    assert typed_view(df, df.schema).columns == ["name", "age"]
    assert [r.name for r in limit_preview(df, 1, [F.desc("age")]).collect()] == ["bob"]


def test_aggregate_registration_and_documents(spark, tmp_path):
    def longest(s: pd.Series) -> str:
        return max(s, key=len)

    register_aggregate_function(spark, "longest_text", longest, "string")
    spark.createDataFrame([("a", "xx"), ("a", "xyz"), ("b", "q")], "k string, v string").createOrReplaceTempView("kv")
    got = {r.k: r.l for r in spark.sql("SELECT k, longest_text(v) AS l FROM kv GROUP BY k").collect()}
    assert got == {"a": "xyz", "b": "q"}
    path = tmp_path / "docs"
    spark.createDataFrame([("d1", 5)], "doc_id string, impression_count bigint").write.json(str(path))
    docs = source_documents(spark, {"path": str(path)}, spark.createDataFrame([], "doc_id string, impression_count bigint").schema)
    assert [tuple(r) for r in docs.collect()] == [("d1", 5)]
