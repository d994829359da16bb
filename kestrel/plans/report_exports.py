"""Where the label report goes: JSON files, a SQL database, a catalog table, a
document store, and a partitioned daily table filled by a backfill.

Each job computes the report with :func:`kestrel.plans.label_report.label_report`,
writes it, and returns what the target holds for this run, read back.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.label_report import (
    DEFAULT_AS_OF,
    DEFAULT_K,
    REPORT_COLUMNS,
    label_report,
    label_report_daily,
)
from kestrel.session import StepTables, run_folder
from kestrel.sinks.batch import read_jdbc, sink_documents, sink_insert_into, sink_jdbc, sink_json
from kestrel.sinks.catalog import catalog_create_table
from kestrel.sources.tables import read_table

REPORT_SCHEMA = (
    "date string, category string, label1 string, impression_count bigint, impression_avg double, "
    "count bigint, relate_labels string"
)

# Columns of the catalog report table, in insert order.
REPORT_TABLE_COLUMNS = [
    ("category", "varchar(50)"),
    ("label1", "varchar(50)"),
    ("impression_count", "bigint"),
    ("impression_avg", "double"),
    ("relate_labels", "varchar(255)"),
    ("date", "date"),
]

# Session settings a caller uses to point the JDBC job at its database.
JDBC_URL_CONF = "spark.kestrel.jdbc.url"
JDBC_USER_CONF = "spark.kestrel.jdbc.user"
JDBC_PASSWORD_CONF = "spark.kestrel.jdbc.password"
JDBC_DRIVER_CONF = "spark.kestrel.jdbc.driver"


def _report(spark: SparkSession, tables_dir: str, as_of: int, k: int) -> DataFrame:
    return label_report(read_table(spark, tables_dir, "articles"), as_of, k)


def label_report_json_export(report: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with the report as JSON lines; return the folder read back."""
    sink_json(report, path)
    return report.sparkSession.read.schema(REPORT_SCHEMA).json(path)


def label_report_jdbc_append(report: DataFrame, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Append the report to a SQL table (created on first use); return the table."""
    sink_jdbc(report, url, table, properties)
    back = read_jdbc(report.sparkSession, url, table, properties)
    return back.select(*[F.col(c).cast(t) for c, t in (x.split(" ") for x in REPORT_SCHEMA.split(", "))])


def label_report_table_insert(report: DataFrame, table: str) -> DataFrame:
    """Insert the report into a typed catalog table by position: ``count`` dropped and
    the run date last, as a DATE.  A value longer than its column fails the job."""
    spark = report.sparkSession
    catalog_create_table(spark, table, REPORT_TABLE_COLUMNS, if_not_exists=True)
    rows = report.select(
        "category",
        "label1",
        "impression_count",
        "impression_avg",
        "relate_labels",
        F.to_date(F.substring("date", 1, 10)).alias("date"),
    )
    sink_insert_into(rows, table)
    return spark.table(table)


def with_document_ids(report: DataFrame, run: str) -> DataFrame:
    """``report`` with the ``_id`` that every stored document has; it starts with ``run``, by which
    the run's documents are found again without a field of their own."""
    return report.withColumn("_id", F.concat(F.lit(f"{run}-"), F.monotonically_increasing_id().cast("string")))


def label_report_document_write(report: DataFrame, options: dict) -> DataFrame:
    """Add one document per report row to a collection; return the documents added.

    Without a reachable store (no ``connection.uri``), the collection is a folder of
    JSON lines and each run adds its documents in a subfolder of its own.
    """
    opts = dict(options)
    if "connection.uri" in opts:
        run = uuid.uuid4().hex
        sink_documents(with_document_ids(report, run), opts)
        back = report.sparkSession.read.format("mongodb").options(**opts).load()
        return back.where(F.col("_id").startswith(run)).select(*REPORT_COLUMNS)
    target = f"{opts['path'].rstrip('/')}/run={uuid.uuid4().hex}"
    sink_documents(report, {**opts, "path": target})
    return report.sparkSession.read.schema(REPORT_SCHEMA).json(target)


def label_report_daily_backfill(
    articles: DataFrame, first_day: _dt.date, last_day: _dt.date, path: str, k: int = DEFAULT_K
) -> DataFrame:
    """Write the report of every day in the range into a table partitioned by ``date``.

    Partitions are overwritten dynamically, so rerunning a day replaces that day's
    rows only.  A day of the range that has no rows now is overwritten with none.
    Returns the range's rows read back.
    """
    spark = articles.sparkSession
    lo, hi = f"{first_day.isoformat()} 00:00:00", f"{last_day.isoformat()} 00:00:00"
    in_range = (F.col("date") >= lo) & (F.col("date") <= hi)
    steps = StepTables(spark, "label_report_days")
    daily = steps.write(label_report_daily(articles, first_day, last_day, k))
    # Few files for each day, but several tasks for a large one.
    writer = daily.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date").parquet(path)
    back = spark.read.schema(REPORT_SCHEMA).parquet(path).where(in_range)
    stale = back.select("date").distinct().join(daily.select("date").distinct(), "date", "left_anti").collect()
    for row in stale:  # one for each day of the range at most
        folder = f"{path.rstrip('/')}/date={row['date'].replace(':', '%3A')}"
        daily.drop("date").limit(0).write.mode("overwrite").parquet(folder)
    steps.drop(daily)
    return spark.read.schema(REPORT_SCHEMA).parquet(path).where(in_range).select(*REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------


def label_report_json_export_job(
    spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, k: int = DEFAULT_K, path: str | None = None
) -> DataFrame:
    target = path or f"{run_folder(spark, 'label_report_json_export')}/report"
    return label_report_json_export(_report(spark, tables_dir, as_of, k), target)


def jdbc_settings(spark: SparkSession) -> tuple[str, dict]:
    """The caller's JDBC URL and properties from the session settings.

    When no URL is configured, a private in-memory embedded Derby database stands
    in; it lives inside this JVM only, so it suits local runs, not a cluster.
    """
    url = spark.conf.get(JDBC_URL_CONF, None)
    props = {}
    if url:
        for key, conf in (("user", JDBC_USER_CONF), ("password", JDBC_PASSWORD_CONF), ("driver", JDBC_DRIVER_CONF)):
            value = spark.conf.get(conf, None)
            if value:
                props[key] = value
        return url, props
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError(f"set {JDBC_URL_CONF} to the database that the report is appended to")
    return f"jdbc:derby:memory:kestrel_{uuid.uuid4().hex};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def label_report_jdbc_append_job(
    spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, k: int = DEFAULT_K, table: str | None = None
) -> DataFrame:
    url, props = jdbc_settings(spark)
    return label_report_jdbc_append(_report(spark, tables_dir, as_of, k), url, table or "label_report", props)


def label_report_table_insert_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: int = DEFAULT_AS_OF,
    k: int = DEFAULT_K,
    database: str = "kestrel_reports",
    table: str | None = None,
) -> DataFrame:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"{database}.{table or 'label_report_' + uuid.uuid4().hex[:12]}"
    return label_report_table_insert(_report(spark, tables_dir, as_of, k), name)


def label_report_document_write_job(
    spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, k: int = DEFAULT_K, options: dict | None = None
) -> DataFrame:
    opts = options or {"path": f"{run_folder(spark, 'label_report_documents')}/collection"}
    return label_report_document_write(_report(spark, tables_dir, as_of, k), opts)


# Default backfill range: the month of January 2024.
DEFAULT_FIRST_DAY = _dt.date(2024, 1, 1)
DEFAULT_LAST_DAY = _dt.date(2024, 1, 31)


def label_report_daily_backfill_job(
    spark: SparkSession,
    tables_dir: str,
    first_day: _dt.date = DEFAULT_FIRST_DAY,
    last_day: _dt.date = DEFAULT_LAST_DAY,
    k: int = DEFAULT_K,
    path: str | None = None,
) -> DataFrame:
    target = path or f"{run_folder(spark, 'label_report_daily')}/report"
    return label_report_daily_backfill(read_table(spark, tables_dir, "articles"), first_day, last_day, target, k)


# ---------------------------------------------------------------------------
# DuckDB statements that state what the targets hold after one run.
# ---------------------------------------------------------------------------


def table_insert_duckdb(report_sql: str) -> str:
    return (
        "SELECT category, label1, impression_count, impression_avg, relate_labels, "
        "CAST(substr(date, 1, 10) AS DATE) AS date FROM (" + report_sql + ")"
    )
