"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.llm.hard_negatives import SortedLists, hard_negatives


def expected(rows):
    """By plain loops: (anchor, positive, rank, negative, both scores)."""
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor in usable:
        if anchor[0] is None or anchor[0] % 3:
            continue
        others = [(-sum(a * b for a, b in zip(anchor[2], r[2])), r[0] is None, r[0] or 0, r) for r in usable if r is not anchor and len(r[2]) == len(anchor[2])]
        others.sort()
        for positive in [o for o in others if o[3][1] == anchor[1]][:5]:
            near = [o for o in others if o[3][1] != anchor[1] and 80 * -positive[0] <= 100 * -o[0] <= 100 * -positive[0]]
            found |= {(anchor[0], positive[3][0], n + 1, o[3][0], -positive[0], -o[0]) for n, o in enumerate(near[:5])}
    return found


def test_negatives_match_all_pairs(spark):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((12, 6))[random.integers(0, 12, 240)] + random.standard_normal((240, 6)).round(1) * 0.3
    rows = [(i, v.tolist(), int(i % 4 == 1) + int(i % 11 == 0)) for i, v in enumerate(vectors)]
    rows += [rows[0], rows[5], (500, rows[3][1], 2), (None, rows[6][1], 1), (501, [1.0, 2.0], 0), (504, [1.0, 2.0], 0), (502, [1.0, 1.9], 1)]
    rows += [(600, None, 0), (603, [], 0), (606, [None] * 6, 0), (609, [float("nan")] * 6, 0), (612, rows[0][1], None), (615, [float("inf")] * 6, 0), (618, [0.0] * 6, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("clash")).withColumn("block", F.lit(1))
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 3 == 0, block_rows=50).collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == expected(rows)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 3 == 0).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(*[st.integers(-9, 9)] * 3), min_size=1, max_size=300), st.tuples(*[st.integers(-9, 9)] * 3), st.integers(-60, 60), st.sampled_from([1, 10**12]))
def test_no_better_vector_is_left_unread(vectors, anchor, low, scale):
    lists = SortedLists(np.array(vectors, float) * scale)
    anchor = np.array(anchor, float)
    rows, scores = lists.search(anchor, np.ones(len(vectors), bool), [(low * scale, 10**15)], 3)
    every = sorted((int(s) for s in (np.array(vectors, object) * scale) @ anchor.astype(int).astype(object)), reverse=True)
    assert sorted((s for s in scores.tolist() if s >= low * scale), reverse=True)[:3] == [s for s in every if s >= low * scale][:3]
    assert len(set(rows.tolist())) == len(rows)
