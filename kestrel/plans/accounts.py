"""Publishing accounts compared by output, impressions and the spread of their topics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.labels import label_set
from kestrel.functions.udf import register_aggregate_function
from kestrel.operators.aggregates import checked_bigint, exact_sum
from kestrel.operators.quantiles import group_medians
from kestrel.plans.articles import last_documents
from kestrel.session import StepTables, ship_package
from kestrel.sources.tables import read_table


def topic_spread(counts: pd.Series) -> float | None:
    """Effective number of topics: exp of the entropy of ``counts``, one for each topic.

    It is 1 for a single topic and the number of topics if all are equally frequent."""
    known = counts.dropna().to_numpy(dtype=float)
    if not len(known):
        return None
    share = known / known.sum()
    return float(min(np.exp(-(share * np.log(share)).sum()), len(known)))


def media_account_report(articles: DataFrame) -> DataFrame:
    """One row per ``media_id`` over the last document of each article.

    ``topic_spread`` is registered for SQL.  It gets counted labels, so a group is never longer than
    an account's list of different labels."""
    spark = articles.sparkSession
    ship_package(spark)
    register_aggregate_function(spark, "topic_spread", topic_spread, "double")
    steps = StepTables(spark, "accounts")
    # A struct, as accounts without an id form a group, too.
    account = F.struct("media_id").alias("account")
    items = steps.write(last_documents(articles, ["media_id", "impression_count", "label"]).select(account, "impression_count", label_set("label").alias("labels")))
    totals = items.groupBy("account").agg(F.count(F.lit(1)).alias("articles"), exact_sum("impression_count").alias("impressions"))
    medians = group_medians(items, "account", "impression_count", "impression_median")
    counted = items.select("account", F.explode("labels").alias("label")).groupBy("account", "label").agg(F.count(F.lit(1)).alias("articles"))
    spread = spark.sql("SELECT account, topic_spread(articles) AS topic_spread FROM {counted} GROUP BY account", counted=counted)
    labels = counted.groupBy("account").agg(F.count(F.lit(1)).alias("labels"))
    return (
        totals.join(medians, "account", "left").join(labels, "account", "left").join(spread, "account", "left")
        .select(
            "account.media_id", "articles", checked_bigint("impressions", "impression_count").alias("impression_count"),
            "impression_median", F.coalesce("labels", F.lit(0)).cast("bigint").alias("labels"), "topic_spread",
        )
    )


def media_account_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return media_account_report(read_table(spark, tables_dir, "articles"))


MEDIA_ACCOUNT_REPORT_DUCKDB = """
WITH items AS (
  SELECT item_id, media_id, impression_count,
         CASE WHEN CASE WHEN json_valid(label) THEN json_type(label) END = 'ARRAY'
              THEN list_distinct(list_transform(json_extract_string(label, '$[*]'), lambda x: trim(x, ' '))) END AS labels
  FROM articles WHERE item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY crawl_time DESC NULLS LAST, doc_id DESC) = 1
),
counted AS (
  SELECT media_id, label, count(*) AS n FROM (SELECT media_id, unnest(labels) AS label FROM items)
  WHERE label IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY media_id) AS p FROM counted),
spread AS (SELECT media_id, count(*) AS labels, exp(-sum(p * ln(p))) AS topic_spread FROM shares GROUP BY media_id),
totals AS (
  SELECT media_id, count(*) AS articles, CAST(sum(impression_count) AS BIGINT) AS impression_count,
         median(impression_count) AS impression_median
  FROM items GROUP BY media_id
)
SELECT t.*, coalesce(s.labels, 0) AS labels, s.topic_spread
FROM totals t LEFT JOIN spread s ON t.media_id IS NOT DISTINCT FROM s.media_id
"""
