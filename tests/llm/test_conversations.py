"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

from __future__ import annotations

from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.llm import conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant", "s": "system", "o": "tool", "x": "user"}


def cheapest(marks, before="", ends=("", "a")):
    """Cost and edits, over all ways with at most three turns put in at one place."""

    @lru_cache(None)
    def best(i, role, put_in):
        found = [(0, "")] if i == len(marks) and role in ends else []
        mark = marks[i : i + 1]
        steps = [(2, "I", (i, FOLLOWS[role], put_in + 1))] if put_in < 3 else []
        if mark:
            steps.append((3, "D", (i + 1, role, 0)))
        if mark and mark != "x":
            steps.append((2 + mark.isupper(), "R", (i + 1, FOLLOWS[role], 0)))
            if mark.lower() == FOLLOWS[role] or (role == "" and mark.lower() == "s"):
                steps.append((int(mark.isupper()), "K", (i + 1, mark.lower(), 0)))
        found += [(cost + rest[0], edit + rest[1]) for cost, edit, node in steps if (rest := best(*node))]
        return min(found, default=None)

    return best(0, before, 0)


@settings(max_examples=400, deadline=None)
@given(st.text("uuaaUAsSox", max_size=11), st.sampled_from(["", "s", "u", "a"]), st.sampled_from([("", "a"), ("u",), ("a",)]))
def test_edits_are_the_cheapest_and_first(marks, before, ends):
    assert conversations.cheapest_edits(marks, before, ends) == cheapest(marks, before, ends)[1]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["uauaua", "auau", "uauauauaua", "u", "a", "U", "s", "o", "x", "aa"]), max_size=14).map("".join))
def test_sections_change_nothing(marks):
    turns = [(i, ROLES[m.lower()], "" if m == "x" else f"text {i}" + "." * m.islower()) for i, m in enumerate(marks)]
    whole, conversations.SECTION_TURNS = conversations.SECTION_TURNS, 8
    try:
        edits = "".join(row[2] for row in conversations.edit_turns(turns))
    finally:
        conversations.SECTION_TURNS = whole
    assert edits == cheapest(marks)[1]


def test_repair_of_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 2, "assistant", "Hi"), (1, None, None, None),
        (None, 5, "tool", "No id."), (2, 3, "assistant", "x" * 3_000_000 + "!"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("edit", F.lit("clash"))
    edits = {}
    for row in conversations.repair_conversations(turns).collect():
        edits.setdefault(row.conv_id, []).append((row.fault, row.edit, row.role, len(row.text)))
    assert edits == {
        1: [("blank", "D", None, 0), (None, "K", "user", 6), ("duplicate", "D", None, 6), ("truncated", "K", "assistant", 2)],
        None: [(None, "D", None, 6)],
        2: [(None, "I", "user", 0), (None, "K", "assistant", 3_000_001)],
    }
    reports = {r.conv_id: r for r in conversations.conversation_reports(turns).collect()}
    report = reports[1]
    assert (report.gaps, report.blank, report.duplicate, report.truncated, report.illegal, report.cost) == (1, 1, 1, 1, 2, 7)
    assert conversations.conversation_reports(turns.limit(0)).count() == 0
