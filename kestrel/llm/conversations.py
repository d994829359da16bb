"""Repairs the turns of damaged conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Blank turns and repeats must go; other turns are kept, renamed to the
role that fits, or dropped, and missing ones are put in with an empty text.

The edits are found by iterative-deepening A*: a depth-first search tries them in alphabetical
order and turns back where the cost so far plus a lower bound of the rest exceeds the current
limit.  Each failed search raises the bound of the place where it began, and then the limit.
The first path that ends well is thus the cheapest, and the first in alphabetical order of
those.

Conversations are read as a stream, turn by turn.  Where eight faultless turns in a row
alternate, every cheapest repair keeps the fourth of them (:func:`_settled`), so a long
conversation is searched in sections and its texts are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, RENAME = "DIKR"
#: Cost of each edit; a turn that is cut off and stays costs 1 more.
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
ROLES = {"u": "user", "a": "assistant"}
BLANK, REPEATED, CUT_OFF = "blank", "duplicate", "truncated"

#: Role that may follow each role; nothing stands before the first turn.
_FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_GONE = "x"
_SPACE = " \t\n\v\f\r"
_ROWS_AT_ONCE = 4096
#: A section has at least so many turns.
SECTION_TURNS = 64
_CALM_TURNS = 8

EDITS = "turn long, fault string, edit string, old_role string, role string, text string"


def _fits(before: str, role: str) -> bool:
    return role == _FOLLOWS[before] or (before == "" and role == "s")


def _lower_bounds(marks: str, ends: tuple[str, ...]):
    """Function of a place and the role before it: the least that the rest can cost.

    Forced deletions and cut-off turns cost what they must.  Besides, of two neighbours that
    don't fit, one must change or something come between: 2 for each pair, no turn in two."""
    size = len(marks)
    forced, clashes = [0] * (size + 1), [0] * (size + 2)
    following, after = [size] * (size + 1), [size + 1] * (size + 1)
    for i in range(size - 1, -1, -1):
        mark = marks[i]
        forced[i] = forced[i + 1] + (COSTS[DELETE] if mark == _GONE else mark.isupper())
        if mark == _GONE:
            clashes[i], following[i], after[i] = clashes[i + 1], following[i + 1], after[i + 1]
            continue
        following[i], after[i] = i, following[i + 1]
        nearest = following[i + 1]
        clash = mark.lower() not in ends if nearest == size else not _fits(mark.lower() if mark.lower() in _FOLLOWS else "a", marks[nearest].lower())
        clashes[i] = max(clashes[i + 1], clash + clashes[after[i + 1]] if nearest < size else int(clash))

    def bound(place: int, before: str) -> int:
        nearest = following[place]
        clash = before not in ends if nearest == size else not _fits(before, marks[nearest].lower())
        return forced[place] + 2 * max(clashes[place], clash + clashes[after[place]])

    return bound


@lru_cache(maxsize=1 << 15)
def cheapest_edits(marks: str, before: str = "", ends: tuple[str, ...] = _ENDS) -> str:
    """Initials of the cheapest edits, the first in alphabetical order of equally cheap ones.

    ``marks`` has a letter for each turn: ``x`` if it must go, else its role's initial, as a
    capital if the turn is cut off.  ``before`` is the initial of the role in front, and the
    repaired turns must end with one of ``ends``.
    """
    size, lower_bound = len(marks), _lower_bounds(marks, ends)
    known: dict[tuple[int, str], int] = {}  # what failed searches have shown

    def least(node: tuple[int, str]) -> int:
        return known[node] if node in known else lower_bound(*node)

    def edits(place: int, role: str) -> Iterator[tuple[int, str, tuple[int, str]]]:
        mark = marks[place] if place < size else ""
        if mark:
            yield COSTS[DELETE], DELETE, (place + 1, role)
        yield COSTS[INSERT], INSERT, (place, _FOLLOWS[role])
        if mark and mark != _GONE:
            if _fits(role, mark.lower()):
                yield COSTS[KEEP] + mark.isupper(), KEEP, (place + 1, mark.lower())
            yield COSTS[RENAME] + mark.isupper(), RENAME, (place + 1, _FOLLOWS[role])

    start = (0, before)
    while True:
        limit = least(start)
        # Node, cost up to it, cost of the step to it, edits not tried yet, least cost seen beyond.
        trail = [[start, 0, 0, edits(*start), float("inf")]]
        path: list[str] = []
        while trail:
            node, spent, step, untried, lowest = frame = trail[-1]
            if node[0] == size and node[1] in ends:
                return "".join(path)
            for cost, letter, following in untried:
                total = cost + least(following)
                if spent + total <= limit:
                    trail.append([following, spent + cost, cost, edits(*following), float("inf")])
                    path.append(letter)
                    break
                frame[4] = min(frame[4], total)
            else:
                known[node] = max(least(node), frame[4])
                trail.pop()
                if trail:
                    path.pop()
                    trail[-1][4] = min(trail[-1][4], step + known[node])


def _settled(marks: str) -> bool:
    """Whether every cheapest repair keeps the fourth of these eight turns.

    It does if all are faultless and users and assistants take turns.  Leaving the fourth out
    or renaming it is of use only if the repair is out of step on one side for at least four
    turns, at 2 or more for each; getting into step and out again costs less than that."""
    return marks in ("uauauaua", "auauauau")


def _fault(role: str, text: str, seen: set[bytes]) -> str | None:
    bare = text.rstrip(_SPACE)
    if not bare:
        return BLANK
    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    if key in seen:
        return REPEATED
    seen.add(key)
    return None if bare[-1] in ".!?" else CUT_OFF


def _mark(role: str, fault: str | None) -> str:
    if fault in (BLANK, REPEATED):
        return _GONE
    initial = role[0] if role[:1] in ("u", "a", "s") else "o"
    return initial.upper() if fault == CUT_OFF else initial


def _edited(turns: list[tuple], marks: str, before: str, ends: tuple[str, ...]) -> Iterator[tuple]:
    rest = iter(turns)
    for edit in cheapest_edits(marks, before, ends):
        if edit == INSERT:
            before = _FOLLOWS[before]
            yield None, None, edit, None, ROLES[before], ""
            continue
        turn, fault, role, text = next(rest)
        new = None
        if edit == KEEP:
            new, before = role, role[0]
        elif edit == RENAME:
            before = _FOLLOWS[before]
            new = ROLES[before]
        yield turn, fault, edit, role, new, text


def edit_turns(turns: Iterable[tuple[int | None, str | None, str | None]]) -> Iterator[tuple]:
    """Repair one conversation, given as (turn, role, text) in order.

    Yields turn, fault, edit, old role, new role and text for every turn and every one put
    in.  Held at a time are one section's turns, and 16 bytes for each different turn."""
    seen: set[bytes] = set()
    waiting: list[tuple] = []
    marks, before = "", ""
    for turn, role, text in turns:
        role, text = role or "", text or ""
        fault = _fault(role, text, seen)
        waiting.append((turn, fault, role, text))
        marks += _mark(role, fault)
        if len(marks) >= SECTION_TURNS and _settled(marks[-_CALM_TURNS:]):
            cut = len(marks) - _CALM_TURNS // 2
            yield from _edited(waiting[:cut], marks[:cut], before, (marks[cut - 1],))
            before, waiting, marks = marks[cut - 1], waiting[cut:], marks[cut:]
    yield from _edited(waiting, marks, before, _ENDS)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) >= _ROWS_AT_ONCE or size > 1 << 22:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns(conv_id, turn, role, text)``.

    Returns a row for each turn, in order within its conversation, and for each one put in
    (whose ``turn`` and ``old_role`` are null): ``fault`` (blank, duplicate, truncated or null),
    ``edit`` (D deleted, I put in, K kept, R renamed), ``role`` (null if deleted) and ``text``.

    Turns are ordered by ``turn``, nulls first, then by role and text.  Rows without conv_id are
    one conversation.  A null text is blank; a turn without a role, or with one that starts
    with none of u, a and s, is never kept as it is.  Other columns are ignored.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    own = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    ordered = own.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        texts = [(c, pa.string()) for c in ("fault", "edit", "old_role", "role", "text")]
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), ("turn", pa.int64()), *texts])
        rows = (row for part in ([first], batches) for row in _rows(part))
        edited = ((conv_id, *edit) for conv_id, own in groupby(rows, itemgetter(0)) for edit in edit_turns(row[1:] for row in own))
        yield from _batches(edited, schema)

    return ordered.mapInArrow(repair, f"conv_id {key}, {EDITS}")


def _report(edits: Iterator[tuple]) -> tuple:
    """Numbers, edits and digest of one conversation, from its rows in order."""
    faults = dict.fromkeys((BLANK, REPEATED, CUT_OFF), 0)
    first = last = previous = None
    different = illegal = cost = 0
    letters: list[str] = []
    digest, parted = hashlib.sha256(), b""
    for turn, fault, edit, old_role, role, text in edits:
        letters.append(edit)
        cost += COSTS[edit] + (fault == CUT_OFF and edit != DELETE)
        if edit != INSERT:
            if fault:
                faults[fault] += 1
            if turn is not None:
                first = turn if first is None else first
                different += turn != last
                last = turn
            illegal += previous is not None and previous + old_role[:1] not in ("su", "ua", "au")
            previous = old_role[:1]
        if role is not None:
            digest.update(parted + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            parted = b"\n"
    gaps = last - first + 1 - different if first is not None else 0
    return gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()


def conversation_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``, on the repair by :func:`repair_conversations`.

    ``gaps`` counts the numbers missing between the first and the last turn; ``blank``,
    ``duplicate`` and ``truncated`` the faulty turns; ``illegal`` the neighbours whose roles don't
    follow each other; ``cost`` and ``audit`` are the edits' cost and initials;
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    edits = repair_conversations(turns)
    counts = ("gaps", BLANK, REPEATED, CUT_OFF, "illegal", "cost")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        rows = (row for part in ([first], batches) for row in _rows(part))
        yield from _batches(((conv_id, *_report(row[1:] for row in own)) for conv_id, own in groupby(rows, itemgetter(0))), schema)

    schema = f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in counts)
    return edits.mapInArrow(report, f"{schema}, audit string, repaired_sha256 string")
