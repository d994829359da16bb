"""Small relational building blocks: projections, range filters, typed views, explodes,
per-group aggregates and ordered previews.  Each is a thin, plan-friendly composition
of built-in DataFrame operations, so Catalyst keeps pruning columns and pushing
filters into the scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatchError(ValueError):
    """A DataFrame lacks a column of a record type, or has it with another type."""


def project(df: DataFrame, *exprs) -> DataFrame:
    """Select, compute and rename columns (Column objects or SQL expression strings)."""
    return df.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])


def filter_trailing_window(df: DataFrame, col: str, as_of: int, seconds: int = 86400) -> DataFrame:
    """Rows with ``as_of - seconds <= col < as_of`` on the bare column, so the bounds
    reach the Parquet scan as pushed filters."""
    return df.where((F.col(col) >= F.lit(int(as_of) - int(seconds))) & (F.col(col) < F.lit(int(as_of))))


def range_condition(column: str, lo, hi) -> Column:
    """Half-open ``lo <= column < hi``; a NULL value fails it; a None bound is open."""
    c = F.col(column)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c < F.lit(hi))
    return cond


def filter_ranges(df: DataFrame, ranges: Iterable[tuple[str, object, object]]) -> DataFrame:
    """Conjunction of half-open ranges; an empty list keeps every row."""
    cond = F.lit(True)
    for column, lo, hi in ranges:
        cond = cond & range_condition(column, lo, hi)
    return df.where(cond)


def check_columns(df: DataFrame, schema: T.StructType) -> None:
    """Raise :class:`SchemaMismatchError` unless every field of ``schema`` is a column of
    ``df`` with exactly that type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in have:
            raise SchemaMismatchError(f"missing column {f.name!r} of type {f.dataType.simpleString()}")
        if have[f.name] != f.dataType:
            raise SchemaMismatchError(
                f"column {f.name!r} has type {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )


def typed_view(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name to a record type: validate first (no NULL filling, no
    narrowing), then select the record's columns in its order."""
    check_columns(df, schema)
    return df.select(*[F.col(f.name) for f in schema.fields])


def explode_with_siblings(df: DataFrame, col: str, alias: str = "element") -> DataFrame:
    """One row per array element, each row keeping the whole array."""
    return df.select("*", F.explode(col).alias(alias))


def map_rows(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """One-to-one row transform."""
    return df.withColumns(exprs)


def key_text(*keys: str) -> Column:
    """A primary key as compact JSON object text, e.g. ``{"pk":10000042152}``."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def flat_map_rows(df: DataFrame, rows: Sequence[Column]) -> DataFrame:
    """One-to-many row transform: each input row yields one row per struct in ``rows``."""
    return df.select(F.inline(F.array(*rows)))


def agg_sum_avg_count(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(measure).alias(f"{measure}_sum"), F.avg(measure).alias(f"{measure}_avg"), F.count(measure).alias("count")
    )


def agg_count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def agg_count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count"))


def agg_by_derived_key(df: DataFrame, key_exprs: dict[str, Column], measure: str, counted: str) -> DataFrame:
    """Group by computed keys; count non-NULL ``counted`` and sum and average ``measure``."""
    return df.groupBy(*[e.alias(k) for k, e in key_exprs.items()]).agg(
        F.count(counted).alias(f"{counted}_count"),
        F.sum(measure).alias(f"{measure}_sum"),
        F.avg(measure).alias(f"{measure}_avg"),
    )


def agg_merge_arrays(df: DataFrame, keys: Sequence[str], col: str, alias: str = "merged") -> DataFrame:
    """Concatenate each group's arrays, duplicates kept, sorted (NULL last).

    Each distinct element is counted first (a combinable aggregate), then spelled
    out, so only the (element, count) pairs of a group meet in one task.
    """
    elements = df.select(*keys, F.explode(col).alias("_e"))
    counted = elements.groupBy(*keys, "_e").agg(F.count(F.lit(1)).alias("_c"))
    runs = counted.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_e").isNull().alias("n"), F.col("_e").alias("v"), F.col("_c").alias("c")))).alias("_r")
    )
    merged = F.flatten(F.transform("_r", lambda x: F.array_repeat(x.getField("v"), x.getField("c").cast("int"))))
    return runs.select(*keys, merged.alias(alias))


def agg_reduce_by_key(df: DataFrame, keys: Sequence[str], aggs: dict[str, str]) -> DataFrame:
    """Associative reduction per key, e.g. ``{"weight": "sum"}``."""
    return df.groupBy(*keys).agg(*[getattr(F, fn)(c).alias(f"{c}_{fn}") for c, fn in aggs.items()])


def limit_preview(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` rows in a total order: a per-partition top-n, then a merge."""
    if order_by is None:
        order_by = [F.asc_nulls_last(c) for c in df.columns]
    return df.orderBy(*order_by).limit(int(n))


def describe_schema(df: DataFrame) -> DataFrame:
    """Column names and SQL type names as a relation."""
    spark = df.sparkSession
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields], "col_name string, data_type string")
