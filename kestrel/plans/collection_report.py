"""The daily label report over a document collection, as SQL steps over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.functions.labels import register_label_functions, run_date_text
from kestrel.plans.label_report import DAY_SECONDS, DEFAULT_K
from kestrel.sources.tables import source_documents

#: The fields that the report reads.  One that a document lacks counts as NULL.
COLLECTION_FIELDS = "category string, label string, impression_count bigint, create_time bigint"

#: View -> the statement behind it.  Each reads the views before it.
STEPS = {
    "day_articles": """
        SELECT map_category(category) AS category, parse_labels(label) AS labels, impression_count
        FROM article_documents WHERE create_time >= :as_of - :seconds AND create_time < :as_of""",
    "article_labels": """
        SELECT category, trim(BOTH ' ' FROM label) AS label1, impression_count, labels
        FROM day_articles LATERAL VIEW explode(labels) AS label""",
    "label_totals": """
        SELECT category, label1, CAST(sum(CAST(impression_count AS DECIMAL(38, 0))) AS BIGINT) AS impression_count,
               count(impression_count) AS count
        FROM article_labels GROUP BY category, label1""",
    "related_counts": """
        SELECT category, label1, related, count(*) AS times
        FROM article_labels LATERAL VIEW explode(labels) AS related GROUP BY category, label1, related""",
    "related_ranks": """
        SELECT *, row_number() OVER (PARTITION BY category, label1 ORDER BY times DESC, related ASC NULLS LAST) AS place
        FROM related_counts""",
    "related_tops": """
        SELECT category, label1, transform(array_sort(collect_list(struct(place, related))), x -> x.related) AS top
        FROM related_ranks WHERE place <= :k GROUP BY category, label1""",
    "collection_report": """
        SELECT :date AS date, t.category, t.label1, t.impression_count,
               try_divide(CAST(t.impression_count AS DOUBLE), t.count) AS impression_avg, t.count, format_labels(r.top) AS relate_labels
        FROM label_totals t JOIN related_tops r ON t.category = r.category AND t.label1 <=> r.label1""",
}


def collection_label_report(spark: SparkSession, options: dict, as_of: int, k: int = DEFAULT_K) -> DataFrame:
    """The label report of the 24 hours before ``as_of`` over the collection that ``options``
    reach (see :func:`kestrel.sources.tables.source_documents`).

    The steps stay behind as temporary views of a session of their own, which the
    result's ``sparkSession`` gives."""
    session = spark.newSession()
    register_label_functions(session)
    source_documents(session, options, COLLECTION_FIELDS).createOrReplaceTempView("article_documents")
    values = {"as_of": int(as_of), "seconds": DAY_SECONDS, "k": int(k), "date": run_date_text(int(as_of))}
    for view, statement in STEPS.items():
        used = {name: value for name, value in values.items() if f":{name}" in statement}
        session.sql(statement, args=used).createOrReplaceTempView(view)
    return session.table("collection_report")
