"""Personal data: the rules against plain patterns, the model on spellings it must learn.

All addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm import queries
from kestrel.llm.personal_data import find_personal_data, place, respelled, best_spans, spans_by_rule, train

from table_checks import tables

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, found):
    digits = [int(d) for d in re.findall("[0-9]", found)]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        check = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and check % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def by_patterns(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(k, m[0])]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["1", "12", "255", "0.", "4111111111111111", "+1 555 010", *".- +()@aé\n%", "b.c", "@x.y", "1.2.3.4"]), max_size=16).map("".join))
def test_rules_match_the_patterns(text):
    assert [tuple(s) for s in spans_by_rule(text)] == by_patterns(text)


def _snippets(first, count):
    """Invented sentences, each with an invented address or number."""
    random = np.random.default_rng(first)
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    for _ in range(count):
        card = digits(15)
        card += next(d for d in "0123456789" if _valid("card", card + d))
        data = [f"jo.{digits(2)}@mail{digits(1)}.example.org", ".".join(map(str, random.integers(0, 256, 4))), card, f"+1 ({random.integers(200, 999)}) 555-{digits(4)}"]
        other = [f"Of 20{digits(2)}-0{random.integers(1, 9)}-1{digits(1)} it", f"item {digits(16)} is", f"with {digits(7)} of", "look at the dot"]
        yield f"the {other[random.integers(4)]} was {data[random.integers(4)]} and more"


@pytest.fixture(scope="module")
def model():
    return train(list(_snippets(1, 500)))


def test_other_spellings_are_found(model):
    random = np.random.default_rng(8)
    texts = [respelled(text, spans[0], random) for text in _snippets(2, 200) if len(spans := spans_by_rule(text)) == 1]
    found = [{(s["kind"], s["start"], s["end"]) for s in find_personal_data(text, model)} for text, _ in texts]
    assert sum(tuple(span) in f for (_, span), f in zip(texts, found)) >= 0.95 * len(texts)


def test_clean_texts_have_none(model):
    clean = ["", None, "look at the dot on the map", "in 2024-01-16 about 1,234,567 of 20", "v1.2.3 at 12:30:45", "a@b", "1" * 100_000, "hash 2321bac4d15ec8f90433955b"]
    assert [find_personal_data(text, model) for text in clean] == [[]] * len(clean)
    assert find_personal_data("1 jo@a.org", train([])) == find_personal_data("1 jo@a.org", model)


def test_spans_are_the_best_ones(model):
    """The dynamic programme against all sets of spans that don't overlap."""
    for text in _snippets(3, 40):
        found = place(text, 0, len(text))
        known = [[model.features[f] for f in fs if f in model.features] for fs in found.features]
        scored = [(i, j, max(model.weights[k].sum(axis=0).tolist())) for (i, j), k in zip(found.candidates, known)]
        scored = [s for s in scored if s[2] > 0]

        def best(i):
            return max([0.0, *(score + best(b) for a, b, score in scored if a >= i)])

        total = 0.0
        for span in best_spans(found, model):
            n = next(n for n, (i, j) in enumerate(found.candidates) if (found.tokens[i][0], found.tokens[j - 1][1]) == (span.start, span.end))
            total += max(model.weights[known[n]].sum(axis=0))
        assert total == pytest.approx(best(0))


def test_spans_of_a_table(spark):
    folder = tables("odd")
    rows = queries.personal_data_spans(spark, folder).collect()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = set()
    for doc_id, text in texts:
        spans = by_patterns(text or "")
        counts = [sum(s[0] == kind for s in spans) for kind in PATTERNS]
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        expected.add((doc_id, *counts, digest))
    assert len(rows) == len(texts)
    assert {tuple(r)[:6] for r in rows} == expected
    assert sum(bool(r.spans) for r in rows) > 10
