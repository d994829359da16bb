"""Paged store source: slice planning, paging, failures, and the profile scan jobs."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel.plans import profiles as pr
from kestrel.sources.paged_store import source_time_sliced, time_slices
from kestrel.sources.parquet_store import ParquetStoreClient

from table_checks import assert_same_rows, duck, rows_of, tables

MEMORY = "paged_clients:open_memory_store"


@pytest.fixture(scope="module", autouse=True)
def ship_clients(spark):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "paged_clients.py"))


def test_slices():
    assert time_slices(0, 30, 10) == [(0, 10), (10, 20), (20, 30)]
    assert time_slices(0, 25, 10) == [(0, 10), (10, 20), (20, 25)]
    assert time_slices(0, 5, 10) == [(0, 5)]
    assert time_slices(5, 5, 10) == []
    with pytest.raises(ValueError):
        time_slices(0, 10, 0)


def _memory_scan(spark, rows, start, end, period, **extra):
    opts = {"rows": json.dumps(rows), **{k: str(v) for k, v in extra.items()}}
    return source_time_sliced(spark, MEMORY, pr.PROFILE_SCHEMA, "save_time", start, end, period, options=opts)


@pytest.mark.parametrize("n", [0, 100, 101, 250])
def test_pages_and_boundaries(spark, n, tmp_path):
    # Rows spread over [0, 1000) plus one exactly on the slice boundary 500.
    rows = [{"pk": i, "save_time": (i * 7) % 1000, "attributes": {"k": str(i)}} for i in range(n)]
    rows.append({"pk": 10_000, "save_time": 500, "attributes": None})
    rows.append({"pk": 10_001, "save_time": None, "attributes": {}})
    closed = tmp_path / "closed"
    got = sorted(r.pk for r in _memory_scan(spark, rows, 0, 1000, 500, closed_dir=closed).collect())
    expected = sorted(r["pk"] for r in rows if r["save_time"] is not None and 0 <= r["save_time"] < 1000)
    assert got == expected
    assert len(os.listdir(closed)) == 2  # one client per slice, each closed


def test_sharded_slices_give_the_same_rows(spark, tmp_path):
    # One slice holds most rows; sharding spreads it over two read units.
    rows = [{"pk": i, "save_time": 5 if i % 4 else 700, "attributes": None} for i in range(300)]
    plain = _memory_scan(spark, rows, 0, 1000, 500, sharded="true")
    sharded = _memory_scan(spark, rows, 0, 1000, 500, sharded="true", shard_slices="true")
    assert plain.rdd.getNumPartitions() == 2 and sharded.rdd.getNumPartitions() == 4
    assert sorted(r.pk for r in sharded.collect()) == sorted(r.pk for r in plain.collect()) == list(range(300))


@pytest.mark.parametrize("fail_page", [0, 2])
def test_failed_page_fails_the_read(spark, fail_page, tmp_path):
    rows = [{"pk": i, "save_time": i, "attributes": None} for i in range(450)]
    closed = tmp_path / "closed"
    with pytest.raises(Exception, match="store unavailable"):
        _memory_scan(spark, rows, 0, 1000, 1000, fail_page=fail_page, closed_dir=closed).collect()
    assert os.listdir(closed)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_jobs_match_duckdb(spark, scale):
    d = tables(scale)
    con = duck(d)
    assert_same_rows(rows_of(pr.time_sliced_scan_job(spark, d)), con.execute(pr.TIME_SLICED_SCAN_DUCKDB).fetchall())
    assert_same_rows(rows_of(pr.scan_primary_keys_job(spark, d)), con.execute(pr.SCAN_PRIMARY_KEYS_DUCKDB).fetchall())
    assert_same_rows(
        rows_of(pr.profile_multi_range_scan_job(spark, d)), con.execute(pr.PROFILE_MULTI_RANGE_SCAN_DUCKDB).fetchall()
    )


def test_any_period_gives_the_same_rows(spark):
    d = tables("sf0.01")
    whole = sorted(rows_of(pr.time_sliced_scan_job(spark, d, period=7 * pr.DAY_MS)))
    for period in (pr.DAY_MS, 12_345_678):
        assert sorted(rows_of(pr.time_sliced_scan_job(spark, d, period=period))) == whole


def test_multi_range_is_intersection_and_empty_is_all(spark):
    d = tables("sf0.01")
    opts = pr.parquet_store_options(d)
    a = ("save_time", pr.DEFAULT_START_MS, pr.DEFAULT_END_MS)
    b = ("pk", 10_000_000_000, 10_015_000_000)
    both = {r.pk for r in pr.profile_multi_range_scan(spark, pr.PARQUET_CLIENT, opts, [a, b]).collect()}
    only_a = {r.pk for r in pr.profile_multi_range_scan(spark, pr.PARQUET_CLIENT, opts, [a]).collect()}
    only_b = {r.pk for r in pr.profile_multi_range_scan(spark, pr.PARQUET_CLIENT, opts, [b]).collect()}
    assert both == only_a & only_b
    assert pr.profile_multi_range_scan(spark, pr.PARQUET_CLIENT, opts, []).count() == spark.read.parquet(f"{d}/profile_rows.parquet").count()


def test_side_effect_runs_per_row(spark):
    acc = spark.sparkContext.accumulator(0)

    def bump(_row):
        acc.add(1)

    d = tables("sf0.01")
    rows = pr.time_sliced_scan(spark, pr.PARQUET_CLIENT, pr.parquet_store_options(d), pr.DEFAULT_START_MS, pr.DEFAULT_END_MS, on_row=bump)
    assert acc.value == rows.count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_load_matches_duckdb(spark, scale, tmp_path):
    d = tables(scale)
    seen = spark.sparkContext.accumulator(0)
    got = pr.profile_typed_load_job(spark, d, str(tmp_path), on_row=lambda row: seen.add(1))
    expected = f"SELECT * REPLACE (epoch_us(saved_at) AS saved_at) FROM ({pr.PROFILE_TYPED_LOAD_DUCKDB})"
    rows = rows_of(got.withColumn("saved_at", F.unix_micros("saved_at")))
    assert_same_rows(rows, duck(d).execute(expected).fetchall())
    assert seen.value == len(rows)
    unread = "SELECT pk, map_extract(attributes, 'follower_count')[1] AS t FROM profile_rows WHERE t IS NOT NULL AND NOT regexp_full_match(t, '[0-9]{1,18}')"
    assert_same_rows(rows_of(spark.read.parquet(f"{tmp_path}/follower_quarantine")), duck(d).execute(unread).fetchall())


def test_store_client_pages_without_loss(tmp_path):
    """Pages of a filtered scan over two files, in turn and from a token alone."""
    for part in range(2):
        pq.write_table(pa.table({"pk": range(part * 20_000, part * 20_000 + 20_000), "x": [part] * 20_000}), tmp_path / f"{part}.parquet")
    client = ParquetStoreClient(str(tmp_path))
    ranges, token, found = [("pk", 5, 39_995)], None, []
    while True:
        page, token = client.search(ranges, ["pk"], 997, token)
        found += page["pk"].to_pylist()
        if token is None:
            break
    assert found == list(range(5, 39_995))
    again, _ = ParquetStoreClient(str(tmp_path)).search(ranges, ["pk"], 10, "30000")
    assert again["pk"].to_pylist() == list(range(30_005, 30_015))


def test_plain_filters_reach_the_store(spark, tmp_path):
    rows = [{"pk": i, "save_time": i * 10, "attributes": None} for i in range(100)]
    rows.append({"pk": 200, "save_time": None, "attributes": None})

    def asked(condition, expected):
        folder = tmp_path / str(len(os.listdir(tmp_path)))
        folder.mkdir()
        got = _memory_scan(spark, rows, 0, 1000, 500, asked_dir=folder).where(condition)
        assert sorted(r.pk for r in got.collect()) == expected
        return sorted(json.loads((folder / name).read_text()) for name in os.listdir(folder))

    assert asked("pk >= 30 AND pk < 33", [30, 31, 32]) == [[["pk", 30, None], ["pk", None, 33], ["save_time", low, low + 500]] for low in (0, 500)]
    # A bound on the slices' own column leaves out whole slices.
    assert asked("save_time > 880 AND pk % 2 = 1", [89, 91, 93, 95, 97, 99]) == [[["save_time", 881, 1000], ["save_time", 881, None]]]
    assert asked("pk = 7 OR pk = 9", [7, 9]) == [[["save_time", low, low + 500]] for low in (0, 500)]
    assert asked("save_time > 5000", []) == []
