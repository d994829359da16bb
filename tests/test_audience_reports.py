"""Accounts, related reading, funnels, flags, circles, segments and the live monitor against other ways to count."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.operators.quantiles import group_medians
from kestrel.plans import accounts


def test_medians_of_groups_over_many_ranges(spark):
    pick = random.Random(5)
    rows = [(pick.choice([None, "a", "a", "a", "b"]), pick.choice([None, 7, 7, pick.randrange(1000)])) for _ in range(3000)] + [("c", None), ("d", 2**62), ("d", -5)]
    table = spark.createDataFrame(rows, "g string, v long").select(F.struct("g").alias("g"), "v")
    found = {r.g.g: (r.m, r.p90) for r in group_medians(table, "g", "v", "m", p90=lambda n: F.ceil(n * 9 / 10)).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    assert found == {g: (float(np.median(v)), sorted(v)[math.ceil(len(v) * 9 / 10) - 1]) for g, v in groups.items()}
    assert group_medians(table.limit(0), "g", "v", "m").count() == 0


def test_topic_spread_laws():
    assert accounts.topic_spread(pd.Series([9])) == 1
    assert accounts.topic_spread(pd.Series([4] * 7)) == pytest.approx(7) and accounts.topic_spread(pd.Series([4] * 7)) <= 7
    assert 1 < accounts.topic_spread(pd.Series([100, 1])) < 2
    assert accounts.topic_spread(pd.Series([], dtype=float)) is None


def _audience(rows):
    """Windows of made-up or stored messages, counted one by one."""
    records = {(r.topic, r.partition, r.offset): r for r in rows}
    messages, users = defaultdict(int), defaultdict(set)
    for r in records.values():
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        try:
            parsed = json.loads(text) if text is not None else None
        except ValueError:
            parsed = None
        action = parsed.get("action") if isinstance(parsed, dict) else text
        action = None if action is None else "".join(c.lower() if c.isascii() else c for c in action.strip(" "))
        start = r.timestamp.replace(minute=r.timestamp.minute // 5 * 5, second=0, microsecond=0)
        key = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
        for window in (start, start - dt.timedelta(minutes=5)):
            messages[window, action] += 1
            if key and key.lstrip("-").isascii() and key.lstrip("-").isdigit():
                users[window, action].add(int(key))
    return [(w, w + dt.timedelta(minutes=10), a, n, len(users[w, a])) for (w, a), n in messages.items()]
