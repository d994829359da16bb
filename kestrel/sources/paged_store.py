"""A parallel, paged reader for a remote row store, as a PySpark Python data source.

The store is reached through a *client* that the caller names (``client`` option,
``"package.module:factory"``); the factory gets the read options and returns an
object with

* ``search(ranges, columns, limit, token) -> (pyarrow.Table, next_token)``: one page
  of the rows matching every half-open ``(column, lo, hi)`` range, evaluated by the
  store; ``next_token`` is None on the last page;
* ``close()``;
* optionally ``splits() -> list``: opaque shard ids, used when no time range bounds
  the read, with ``search(..., split=...)``.

Planning happens on the driver and only produces the slice bounds: the requested
``[start, end)`` range of the ``key`` column is cut into ``period``-long slices plus a
shorter tail, one Spark input partition each.  With ``shard_slices=true`` and a client
that lists its shards, every slice is read once per shard instead, so a time slice
that holds a large share of the rows is spread over several tasks.  Every task opens its own client,
follows the continuation tokens page by page (yielding one Arrow batch per page, so
nothing is buffered), closes the client whatever happens, and raises on a failed
page so that Spark retries the task; a failed attempt's rows are never part of the
result.  Comparisons of a whole-number column with a constant, from any ``where`` on the
result, become ranges that the store evaluates; on the key they leave out whole slices.
Neighbouring slices share an endpoint, and with half-open bounds a row on
the boundary belongs to the later slice only.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import IntegerType, LongType

from kestrel.session import ship_package

FORMAT = "kestrel_paged_store"
DEFAULT_PAGE_SIZE = 100


def time_slices(start: int, end: int, period: int) -> list[tuple[int, int]]:
    """Slices that cover ``[start, end)``: one begins every ``period``, none passes ``end``."""
    if period <= 0:
        raise ValueError("period must be positive")
    return [(low, min(low + period, end)) for low in range(start, end, period)]


class StorePartition(InputPartition):
    """One read unit: the ranges of one time slice, or one shard of the store."""

    def __init__(self, ranges, split=None):
        super().__init__(None)
        self.ranges = ranges
        self.split = split


class PageError(RuntimeError):
    """A page of a slice could not be read completely."""


def _open_client(options: dict):
    spec = options.get("client")
    if not spec:
        raise ValueError("the 'client' option must name a client factory 'module:function'")
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)(options)


def range_of(condition: Filter) -> tuple[str, int | None, int | None] | None:
    """The half-open range that a comparison of a column with a whole number stands for."""
    value = getattr(condition, "value", None)
    if len(getattr(condition, "attribute", ())) != 1 or type(value) is not int:
        return None
    bounds = {EqualTo: (value, value + 1), GreaterThan: (value + 1, None), GreaterThanOrEqual: (value, None), LessThan: (None, value), LessThanOrEqual: (None, value + 1)}
    return (condition.attribute[0], *bounds[type(condition)]) if type(condition) in bounds else None


class PagedStoreReader(DataSourceReader):
    def __init__(self, schema, options: dict):
        self.schema = schema
        self.options = dict(options)
        self.pushed: list[tuple] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Leave ranges of whole-number columns to the store; Spark evaluates the rest."""
        whole = {f.name for f in self.schema.fields if isinstance(f.dataType, (LongType, IntegerType))}
        rest = []
        for condition in filters:
            asked = range_of(condition)
            if asked and asked[0] in whole:
                self.pushed.append(asked)
            else:
                rest.append(condition)
        return rest

    def partitions(self):
        o = self.options
        key = o.get("key")
        extra = [*(tuple(r) for r in json.loads(o.get("ranges", "[]"))), *self.pushed]
        timed = key and o.get("start") is not None and o.get("end") is not None
        sharded = not timed or o.get("shard_slices", "false").lower() == "true"
        splits = self._splits() if sharded else [None]
        if timed:
            period = int(o.get("period", int(o["end"]) - int(o["start"]) or 1))
            start = max([int(o["start"]), *(low for column, low, _ in self.pushed if column == key and low is not None)])
            end = min([int(o["end"]), *(high for column, _, high in self.pushed if column == key and high is not None)])
            slices = time_slices(start, end, period)
            return [StorePartition([(key, lo, hi), *extra], s) for lo, hi in slices for s in splits]
        return [StorePartition(extra, s) for s in splits]

    def _splits(self) -> list:
        client = _open_client(self.options)
        try:
            return list(client.splits()) if hasattr(client, "splits") else [None]
        finally:
            client.close()

    def read(self, partition):
        if partition is None:
            return
        columns = [f.name for f in self.schema.fields]
        limit = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))
        client = _open_client(self.options)
        try:
            token = None
            while True:
                try:
                    kwargs = {} if partition.split is None else {"split": partition.split}
                    page, token = client.search(partition.ranges, columns, limit, token, **kwargs)
                except Exception as e:
                    raise PageError(f"page read failed for ranges {partition.ranges}: {e}") from e
                if page is not None and page.num_rows:
                    yield from page.select(columns).to_batches()
                if token is None:
                    break
        finally:
            client.close()


class PagedStoreSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return self.options["schema"]

    def reader(self, schema):
        return PagedStoreReader(schema, self.options)


def register(spark: SparkSession) -> None:
    """Make the format known, and let filters on it reach the store."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedStoreSource)


def source_time_sliced(
    spark: SparkSession,
    client: str,
    schema: str,
    key: str,
    start: int,
    end: int,
    period: int,
    page_size: int = DEFAULT_PAGE_SIZE,
    ranges: list | None = None,
    options: dict | None = None,
    shard_slices: bool = False,
) -> DataFrame:
    """Rows with ``start <= key < end`` (and every extra range), one task per time slice
    (per slice and store shard with ``shard_slices``)."""
    if period <= 0:
        raise ValueError("period must be positive")
    register(spark)
    reader = (
        spark.read.format(FORMAT)
        .option("client", client)
        .option("schema", schema)
        .option("key", key)
        .option("start", str(int(start)))
        .option("end", str(int(end)))
        .option("period", str(int(period)))
        .option("page_size", str(int(page_size)))
        .option("ranges", json.dumps([list(r) for r in ranges or []]))
        .option("shard_slices", str(bool(shard_slices)).lower())
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def source_paged(
    spark: SparkSession,
    client: str,
    schema: str,
    ranges: list | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
    options: dict | None = None,
) -> DataFrame:
    """Rows matching every range, read from the client's shards page by page."""
    register(spark)
    reader = (
        spark.read.format(FORMAT)
        .option("client", client)
        .option("schema", schema)
        .option("page_size", str(int(page_size)))
        .option("ranges", json.dumps([list(r) for r in ranges or []]))
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
