"""Report sinks: JSON export, JDBC append, catalog insert, document write, backfill."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from kestrel.plans import report_exports as rx
from kestrel.sinks.catalog import catalog_create_table, catalog_show_tables, catalog_use_database, describe_query, sql_over_views


def test_table_insert_fails_on_long_value(spark):
    name = f"kestrel_test.too_long_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS kestrel_test")
    row = [("2024-01-16 00:00:00", "entertainment", "x" * 60, 1, 1.0, 1, '["x"]')]
    report = spark.createDataFrame(row, rx.REPORT_SCHEMA)
    with pytest.raises(Exception):
        rx.label_report_table_insert(report, name)


def test_catalog_helpers(spark):
    catalog_use_database(spark, "kestrel_cat")
    try:
        catalog_create_table(spark, "kestrel_cat.people", [("name", "varchar(10)"), ("age", "int")])
        with pytest.raises(Exception):
            catalog_create_table(spark, "kestrel_cat.people", [("name", "varchar(10)"), ("age", "int")])
        catalog_create_table(spark, "kestrel_cat.people", [("name", "varchar(10)"), ("age", "int")], if_not_exists=True)
        assert "people" in [r.tableName for r in catalog_show_tables(spark, "kestrel_cat").collect()]
    finally:
        spark.catalog.setCurrentDatabase("default")
    ids = spark.range(10)
    got = sql_over_views(spark, "SELECT CAST(id AS VARCHAR(10)) AS t FROM ids WHERE id < :n", {"ids": ids}, {"n": 10})
    assert [r.t for r in got.collect()] == [str(i) for i in range(10)]
    desc = {r.col_name: r.data_type for r in describe_query(spark, "SELECT CAST(1 AS BIGINT) AS id").collect()}
    assert desc == {"id": "bigint"}
