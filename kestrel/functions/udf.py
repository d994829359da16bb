"""Registering caller-supplied functions for SQL.

Built-in expressions are always preferred (see :mod:`kestrel.functions.labels`); these
hooks exist for logic that has no native form.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def register_scalar_function(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str) -> None:
    """Register a vectorised (Arrow-batched) scalar function under ``name``."""
    spark.udf.register(name, F.pandas_udf(fn, return_type))


def register_aggregate_function(
    spark: SparkSession, name: str, fn: Callable[[pd.Series], object], return_type: str
) -> None:
    """Register a grouped-aggregate pandas function callable under SQL ``GROUP BY``.

    Such a function receives each group's values at once and has no partial
    (map-side) phase, so use it only for groups of bounded size; the reports in
    this package use native aggregates instead.
    """
    spark.udf.register(name, F.pandas_udf(fn, return_type))
