"""Catalog helpers: databases, typed tables, listings and schema descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _ident(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def catalog_use_database(spark: SparkSession, name: str, create: bool = True) -> None:
    """Select the current database (created first if asked)."""
    if create:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(name)}")
    spark.catalog.setCurrentDatabase(name)


def catalog_create_table(
    spark: SparkSession, name: str, columns: list[tuple[str, str]], if_not_exists: bool = False, provider: str = "parquet"
) -> None:
    """Create a typed table; without ``if_not_exists`` an existing table is an error."""
    cols = ", ".join(f"{_ident(c)} {t}" for c, t in columns)
    guard = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {guard}{_ident(name)} ({cols}) USING {provider}")


def catalog_show_tables(spark: SparkSession, database: str) -> DataFrame:
    """A database's tables as a relation."""
    return spark.sql(f"SHOW TABLES IN {_ident(database)}")


def sql_over_views(spark: SparkSession, sql: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Name DataFrames as temporary views and run a parameterised SQL step over them
    (values are bound as ``:name`` parameters, never pasted into the text)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def describe_query(spark: SparkSession, sql: str) -> DataFrame:
    """Column names and types of a query's result (``DESCRIBE QUERY``)."""
    return spark.sql(f"DESCRIBE QUERY {sql}")
