"""Scans of the profile store: time-sliced paged reads, key listings, range queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.quantiles import group_medians
from kestrel.operators.relational import key_text
from kestrel.sinks.batch import sink_foreach
from kestrel.session import StepTables, run_folder
from kestrel.sources.paged_store import source_paged, source_time_sliced
from kestrel.sources.tables import table_path

PROFILE_SCHEMA = "pk bigint, save_time bigint, attributes map<string,string>"
DAY_MS = 86_400_000
# Default read: the 7 days before 2024-01-16 00:00 UTC, in 1-day slices (epoch ms).
DEFAULT_END_MS = 1705363200 * 1000
DEFAULT_START_MS = DEFAULT_END_MS - 7 * DAY_MS
PARQUET_CLIENT = "kestrel.sources.parquet_store:open_client"


def parquet_store_options(tables_dir: str, table: str = "profile_rows") -> dict:
    """Client settings that serve a Parquet table as the paged store."""
    return {"path": table_path(tables_dir, table)}


def time_sliced_scan(
    spark: SparkSession,
    client: str,
    client_options: dict,
    start: int,
    end: int,
    period: int = DAY_MS,
    page_size: int = 100,
    on_row: Callable | None = None,
    schema: str = PROFILE_SCHEMA,
) -> DataFrame:
    """Profile rows with ``start <= save_time < end``; runs ``on_row`` per row if given.

    Only the columns of ``schema`` are asked for."""
    rows = source_time_sliced(spark, client, schema, "save_time", start, end, period, page_size, options=client_options)
    return rows if on_row is None else with_action(rows, on_row)


def with_action(rows: DataFrame, on_row: Callable) -> DataFrame:
    """``rows`` after ``on_row`` has run on each; they are read once and stored for both."""
    stored = StepTables(rows.sparkSession, "profile_rows").write(rows)
    sink_foreach(stored, on_row)
    return stored


def profile_multi_range_scan(
    spark: SparkSession, client: str, client_options: dict, ranges: list, period: int = DAY_MS, page_size: int = 100
) -> DataFrame:
    """Rows satisfying every half-open ``(column, lo, hi)`` range; the store evaluates them.

    A bounded save_time range is cut into time slices; otherwise the store's shards
    are read in parallel.
    """
    time = [r for r in ranges if r[0] == "save_time" and r[1] is not None and r[2] is not None]
    if time:
        _, lo, hi = time[0]
        others = [r for r in ranges if r is not time[0]]
        return source_time_sliced(
            spark, client, PROFILE_SCHEMA, "save_time", lo, hi, period, page_size, others, client_options
        )
    return source_paged(spark, client, PROFILE_SCHEMA, ranges, page_size, client_options)


def time_sliced_scan_job(
    spark: SparkSession,
    tables_dir: str,
    start: int = DEFAULT_START_MS,
    end: int = DEFAULT_END_MS,
    period: int = DAY_MS,
    on_row: Callable | None = None,
    client: str = PARQUET_CLIENT,
    client_options: dict | None = None,
) -> DataFrame:
    """The profile table, or the store that ``client`` and its options reach, read in time slices."""
    return time_sliced_scan(spark, client, client_options or parquet_store_options(tables_dir), start, end, period, on_row=on_row)


def scan_primary_keys_job(
    spark: SparkSession, tables_dir: str, start: int = DEFAULT_START_MS, end: int = DEFAULT_END_MS
) -> DataFrame:
    rows = time_sliced_scan(spark, PARQUET_CLIENT, parquet_store_options(tables_dir), start, end, schema="pk bigint")
    return rows.select("pk", key_text("pk").alias("pk_text"))


#: Attributes that become text columns of their own.
TEXT_ATTRIBUTES = ["nickname", "gender", "city", "signature", "share_key"]
#: First and last millisecond of the years 1 to 9999, which timestamps can show.
CALENDAR_MS = (-62135596800000, 253402300799999)


def typed_profiles(rows: DataFrame) -> DataFrame:
    """Profile rows with a column for each known attribute; the rest stays in ``other``.

    ``follower_text`` is the follower count as stored, where it is no number."""
    named = {name: F.try_element_at("attributes", F.lit(name)) for name in [*TEXT_ATTRIBUTES, "follower_count", "verified"]}
    count = F.when(named["follower_count"].rlike(r"^[0-9]+\z"), named["follower_count"].try_cast("bigint"))
    rest = F.map_filter("attributes", lambda name, _: ~name.isin(*named))
    return rows.select(
        "pk",
        F.when(F.col("save_time").between(*CALENDAR_MS), F.timestamp_millis("save_time")).alias("saved_at"),
        *[named[name].alias(name) for name in TEXT_ATTRIBUTES],
        count.alias("follower_count"),
        F.coalesce(named["verified"] == "true", F.lit(False)).alias("verified"),
        F.coalesce(rest, F.create_map().cast("map<string,string>")).alias("other"),
        F.when(count.isNull(), named["follower_count"]).alias("follower_text"),
    )


def profile_typed_load_job(
    spark: SparkSession,
    tables_dir: str,
    target_dir: str | None = None,
    on_row: Callable | None = None,
    client: str = PARQUET_CLIENT,
    client_options: dict | None = None,
) -> DataFrame:
    """Load the whole profile store into the typed table ``profiles`` below ``target_dir``.

    ``on_row`` runs on each loaded row.  Follower counts that are no numbers are NULL there
    and are reported with their pk in ``follower_quarantine``.
    """
    target = target_dir or run_folder(spark, "profile_typed_load")
    rows = source_paged(spark, client, PROFILE_SCHEMA, page_size=10_000, options=client_options or parquet_store_options(tables_dir))
    steps = StepTables(spark, "profile_typed_load")
    typed = steps.write(typed_profiles(rows))
    typed.drop("follower_text").write.mode("overwrite").parquet(f"{target}/profiles")
    unread = typed.where(F.col("follower_text").isNotNull())
    unread.select("pk", F.col("follower_text").alias("follower_count")).write.mode("overwrite").parquet(f"{target}/follower_quarantine")
    steps.drop(typed)
    loaded = spark.read.parquet(f"{target}/profiles")
    if on_row is not None:
        sink_foreach(loaded, on_row)
    return loaded


#: Default end of the audience overview: 2024-01-31 00:00 UTC, epoch milliseconds.
SEGMENT_END_MS = 1706659200 * 1000


def profile_segment_report(profiles: DataFrame) -> DataFrame:
    """Typed profiles by city and gender: how many are verified, and how many followers they have."""
    steps = StepTables(profiles.sparkSession, "profile_segments")
    # A struct, as profiles without a city or gender form groups, too.
    rows = steps.write(profiles.select(F.struct("city", "gender").alias("segment"), "verified", "follower_count"))
    counts = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("profiles"), F.count_if("verified").alias("verified"), F.count("follower_count").alias("followers_known")
    )
    followers = group_medians(rows, "segment", "follower_count", "follower_median", follower_p90=lambda n: F.floor((n * 9 + 9) / 10))
    return counts.join(followers, "segment", "left").select("segment.*", "profiles", "verified", "followers_known", "follower_median", "follower_p90")


def profile_segment_report_job(
    spark: SparkSession,
    tables_dir: str,
    start: int = SEGMENT_END_MS - 7 * DAY_MS,
    end: int = SEGMENT_END_MS,
    client: str = PARQUET_CLIENT,
    client_options: dict | None = None,
) -> DataFrame:
    """The overview of profiles saved in ``[start, end)``; the store evaluates that condition."""
    rows = source_paged(spark, client, PROFILE_SCHEMA, page_size=10_000, options=client_options or parquet_store_options(tables_dir))
    return profile_segment_report(typed_profiles(rows.where((F.col("save_time") >= start) & (F.col("save_time") < end))))


# Default range query: the 7 days before the default end, for keys in a band.
DEFAULT_RANGES = [("save_time", DEFAULT_START_MS, DEFAULT_END_MS), ("pk", 10_000_000_000, 10_015_000_000)]


def profile_multi_range_scan_job(spark: SparkSession, tables_dir: str, ranges: list | None = None) -> DataFrame:
    return profile_multi_range_scan(
        spark, PARQUET_CLIENT, parquet_store_options(tables_dir), DEFAULT_RANGES if ranges is None else ranges
    )


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used to test the jobs above.
# ---------------------------------------------------------------------------

TIME_SLICED_SCAN_DUCKDB = (
    f"SELECT pk, save_time, attributes FROM profile_rows WHERE save_time >= {DEFAULT_START_MS} AND save_time < {DEFAULT_END_MS}"
)

SCAN_PRIMARY_KEYS_DUCKDB = (
    f"SELECT pk, '{{\"pk\":' || pk || '}}' AS pk_text FROM profile_rows "
    f"WHERE save_time >= {DEFAULT_START_MS} AND save_time < {DEFAULT_END_MS}"
)

PROFILE_MULTI_RANGE_SCAN_DUCKDB = (
    "SELECT pk, save_time, attributes FROM profile_rows WHERE "
    + " AND ".join(f"{c} >= {lo} AND {c} < {hi}" for c, lo, hi in DEFAULT_RANGES)
)

PROFILE_TYPED_LOAD_DUCKDB = """
SELECT pk, CASE WHEN save_time BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamptz(save_time * 1000) END AS saved_at,
       map_extract(attributes, 'nickname')[1] AS nickname, map_extract(attributes, 'gender')[1] AS gender,
       map_extract(attributes, 'city')[1] AS city, map_extract(attributes, 'signature')[1] AS signature,
       map_extract(attributes, 'share_key')[1] AS share_key,
       CASE WHEN regexp_full_match(map_extract(attributes, 'follower_count')[1], '[0-9]+')
            THEN try_cast(map_extract(attributes, 'follower_count')[1] AS BIGINT) END AS follower_count,
       coalesce(map_extract(attributes, 'verified')[1] = 'true', false) AS verified,
       coalesce(map_from_entries(list_filter(map_entries(attributes), lambda e: e.key NOT IN
         ('nickname', 'gender', 'city', 'signature', 'share_key', 'follower_count', 'verified'))), MAP {}) AS other
FROM profile_rows
"""

PROFILE_SEGMENT_REPORT_DUCKDB = f"""
WITH typed AS ({PROFILE_TYPED_LOAD_DUCKDB.replace("FROM profile_rows", f"FROM profile_rows WHERE save_time >= {SEGMENT_END_MS - 7 * DAY_MS} AND save_time < {SEGMENT_END_MS}")})
SELECT city, gender, count(*) AS profiles, count(*) FILTER (verified) AS verified, count(follower_count) AS followers_known,
       median(follower_count) AS follower_median, quantile_disc(follower_count, 0.9) AS follower_p90
FROM typed GROUP BY city, gender
"""
