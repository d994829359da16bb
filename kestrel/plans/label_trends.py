"""Rising labels, and the numbered report of several days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.labels import register_label_functions, trim_spaces
from kestrel.operators.aggregates import checked_bigint, exact_sum
from kestrel.operators.numbering import number_rows
from kestrel.plans.articles import CALENDAR_SECONDS
from kestrel.plans.label_report import PARSED_LABELS_DUCKDB, DAY_SECONDS, DEFAULT_K, explode_labels, label_report_daily
from kestrel.sources.tables import read_table

TREND_DAYS = 7


def label_trends(articles: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Per publish day, category and label: impressions against the mean of the ``days`` before.

    Days without the label count as 0.  ``rise_rank`` orders a day's labels of a category
    by their rise, equal ones by label (NULL last).  Ranks follow the exact rise, a whole
    number of ``days``-th parts, so rounding never parts or orders equal labels.
    """
    register_label_functions(articles.sparkSession)
    dated = articles.where(F.col("create_time").between(*CALENDAR_SECONDS)).selectExpr(
        f"CAST(floor(create_time / {DAY_SECONDS}) AS INT) AS day_number",
        "map_category(category) AS category",
        "parse_labels(label) AS labels",
        "impression_count",
    )
    labelled = explode_labels(dated).select("day_number", "category", trim_spaces("label").alias("label1"), "impression_count")
    daily = labelled.groupBy("day_number", "category", "label1").agg(F.coalesce(exact_sum("impression_count"), F.lit(0)).alias("total"))
    # One row for each day on which the label occurs.
    before = Window.partitionBy("category", "label1").orderBy("day_number").rangeBetween(-days, -1)
    compared = daily.withColumn("prior", F.coalesce(F.sum("total").over(before), F.lit(0)).cast("decimal(38,0)"))
    risen = compared.select(
        F.date_from_unix_date("day_number").alias("day"),
        "category",
        "label1",
        checked_bigint("total", "impressions").alias("impressions"),
        (F.col("prior").cast("double") / days).alias("prior_mean"),
        (F.col("total") * days - F.col("prior")).cast("decimal(38,0)").alias("parts"),
    )
    order = [F.asc("day"), F.asc("category"), F.desc("parts"), F.asc_nulls_last("label1")]
    ranked = number_rows(risen, order, "rise_rank", ["day", "category"])
    rise = (F.col("parts").cast("double") / days).alias("rise")
    return ranked.select("day", "category", "label1", "impressions", "prior_mean", rise, "rise_rank")


def label_trends_job(spark: SparkSession, tables_dir: str, days: int = TREND_DAYS) -> DataFrame:
    return label_trends(read_table(spark, tables_dir, "articles"), days)


PREVIEW_FIRST_DAY = _dt.date(2023, 12, 1)
PREVIEW_LAST_DAY = _dt.date(2024, 2, 1)


def label_report_multi_day_preview_job(
    spark: SparkSession, tables_dir: str, first_day: _dt.date = PREVIEW_FIRST_DAY, last_day: _dt.date = PREVIEW_LAST_DAY, k: int = DEFAULT_K
) -> DataFrame:
    """The label report of every day of a range, its rows numbered by date, category and label."""
    report = label_report_daily(read_table(spark, tables_dir, "articles"), first_day, last_day, k)
    numbered = number_rows(report, [F.asc("date"), F.asc("category"), F.asc_nulls_last("label1")], "position")
    return numbered.select("position", *report.columns)


LABEL_TRENDS_DUCKDB = (
    "WITH"
    + PARSED_LABELS_DUCKDB
    + """,
ex AS (
  SELECT CAST(floor(create_time / 86400) AS INTEGER) AS day_number, category, impression_count, trim(unnest(labels), ' ') AS label1
  FROM parsed WHERE create_time BETWEEN -62135596800 AND 253402300799
),
daily AS (
  SELECT day_number, category, label1, coalesce(sum(impression_count), 0) AS total FROM ex GROUP BY ALL
),
compared AS (
  SELECT d.day_number, d.category, d.label1, d.total, coalesce(sum(p.total), 0) AS prior
  FROM daily d LEFT JOIN daily p ON p.category = d.category AND p.label1 IS NOT DISTINCT FROM d.label1
                                AND p.day_number BETWEEN d.day_number - 7 AND d.day_number - 1
  GROUP BY ALL
)
SELECT DATE '1970-01-01' + day_number AS day, category, label1, CAST(total AS BIGINT) AS impressions, prior / 7 AS prior_mean,
       (7 * total - prior) / 7 AS rise,
       row_number() OVER (PARTITION BY day_number, category ORDER BY 7 * total - prior DESC, label1 ASC NULLS LAST) AS rise_rank
FROM compared
"""
)


def multi_day_preview_duckdb(daily_sql: str) -> str:
    """Numbers the rows of a statement that gives the daily reports."""
    return f"SELECT row_number() OVER (ORDER BY date, category, label1 ASC NULLS LAST) AS position, * FROM ({daily_sql})"
