"""Property tests: slice tiling, mask round trips, tokenising and strict label parsing."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.functions.bitmask import set_bits
from kestrel.functions.labels import label_array
from kestrel.sources.paged_store import time_slices

SPARK_SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@given(st.integers(-10**12, 10**12), st.integers(0, 10**6), st.integers(1, 10**5))
@settings(max_examples=300, deadline=None)
def test_slices_tile_the_range(start, length, period):
    end = start + length
    slices = time_slices(start, end, period)
    if length == 0:
        assert slices == []
        return
    assert slices[0][0] == start and slices[-1][1] == end
    assert all(a[1] == b[0] for a, b in zip(slices, slices[1:]))
    assert all(hi - lo == period for lo, hi in slices[:-1])
    assert 0 < slices[-1][1] - slices[-1][0] <= period


@SPARK_SETTINGS
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=40))
def test_masks_round_trip(spark, masks):
    df = spark.createDataFrame([(m,) for m in masks], "mask bigint")
    got = [r.b for r in df.select(set_bits("mask").alias("b")).collect()]
    for m, bits in zip(masks, got):
        assert bits == [i for i in range(64) if (m >> i) & 1]
        assert sum(1 << i for i in bits) - (1 << 64 if 63 in bits else 0) == m


def java_split(s: str) -> list[str]:
    """String.split(" ") in Java: trailing empty tokens are removed."""
    parts = s.split(" ")
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


scalars = st.one_of(st.none(), st.booleans(), st.integers(-1000, 1000), st.text(max_size=6))
json_values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=2), max_leaves=6)


def strict_elements(text: str):
    def no_constants(_):
        raise ValueError("not strict JSON")

    try:
        v = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return None
    if not isinstance(v, list):
        return None
    out = []
    for e in v:
        if e is None or isinstance(e, str):
            out.append(e)
        elif isinstance(e, bool):
            out.append("true" if e else "false")
        elif isinstance(e, int):
            out.append(str(e))
        else:
            out.append(json.dumps(e, separators=(",", ":"), ensure_ascii=False))
    return out


texts = st.one_of(
    st.lists(json_values, max_size=5).map(lambda v: json.dumps(v, ensure_ascii=False)),
    st.tuples(st.lists(scalars, max_size=4), st.sampled_from(["]", "}", ",1", ' "x"', ", \"a\": 1", " ", "\n", "]]", "x"])).map(
        lambda p: json.dumps(p[0]) + p[1]
    ),
    st.text(alphabet='[]{}",:ab1 \\', max_size=12),
)


@SPARK_SETTINGS
@given(st.lists(texts, min_size=1, max_size=30))
def test_label_parsing_is_strict_json(spark, cases):
    df = spark.createDataFrame([(t,) for t in cases], "s string")
    got = [r.a for r in df.select(label_array("s").alias("a")).collect()]
    expected = [strict_elements(t) for t in cases]
    # Nested elements are JSON text; their escapes may differ in case (\u001F), so
    # they are compared as parsed values.
    assert [_nested_as_values(x) for x in got] == [_nested_as_values(x) for x in expected]


def _nested_as_values(arr):
    if arr is None:
        return None
    return [("json", json.loads(e)) if isinstance(e, str) and e[:1] in "[{" and _is_json(e) else e for e in arr]


def _is_json(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False
