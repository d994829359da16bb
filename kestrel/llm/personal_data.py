"""Finds personal data in texts: by fixed rules, and by a model that also knows other spellings.

The rules find e-mail and IP addresses, card and phone numbers in their usual spelling.  A
semi-Markov conditional random field adds what they miss, such as "jo at example dot org",
"(555) 010-0199" or a card number with another number right in front.  It scores whole
candidate spans, by their digits, groups, marks and surroundings, and a dynamic programme over
spans of bounded length chooses boundaries and kinds of all spans together.

The model learns from the table itself: the rules label a sample of its texts, and each span
found is also shown in spellings that the rules don't know.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: A candidate has at most so many tokens, and digits.
SPAN_TOKENS, SPAN_DIGITS = 24, 20
#: Characters looked at on either side of a place where personal data may stand.
REACH = 48

SPANS = "array<struct<kind: string, start: int, end: int, by_rule: boolean, text: string>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
#: At least four digits, no two of them far apart.  Every IP address and card number lies in one.
_NUMBERS = re.compile(r"[0-9](?:[^A-Za-z0-9\n]{0,3}[0-9]){3,}")

_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\S")
_AT = r"(?:@| ?[(\[{<] ?(?:@|at|AT) ?[)\]}>] ?| (?:@|at|AT) )"
_DOT = r"(?:\.| ?[(\[{<] ?(?:\.|dot|DOT) ?[)\]}>] ?| (?:dot|DOT) )"
_ADDRESS = re.compile(rf"[A-Za-z0-9][A-Za-z0-9._%+-]*({_AT})[A-Za-z0-9][A-Za-z0-9-]*({_DOT})[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)*")
_AT_SIGNS = ("@", " at ", " AT ", "at)", "AT)", "at]", "AT]", "at}", "AT}", "at>", "AT>")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Place(NamedTuple):
    """A stretch of text where personal data may stand, cut into tokens, with its candidates."""

    tokens: list[tuple[int, int]]
    candidates: list[tuple[int, int]]  # first token, and the one after the last
    features: list[list[str]]


class SpanModel(NamedTuple):
    features: dict[str, int]
    weights: np.ndarray  # a row for each feature, a column for each kind
    following: np.ndarray  # added for a span right behind another one


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits]
    doubled[-2::-2] = [d * 2 - 9 * (d > 4) for d in doubled[-2::-2]]
    return sum(doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield Span("email", start, end)
        at = text.find("@", max(at + 1, end))


def _phones(text: str) -> Iterator[Span]:
    at = text.find("+")
    while at >= 0:
        found = _PHONE.match(text, at)
        if found and 8 <= len(_digits(found[0])) <= 15:
            yield Span("phone", at, found.end())
        at = text.find("+", found.end() if found else at + 1)


def spans_by_rule(text: str) -> list[Span]:
    """Leftmost matches of each kind's rule, by kind and place.

    A match whose numbers are wrong (a part of an IP address above 255, a card number of other
    than 16 to 19 digits or with a wrong check digit, a phone number of other than 8 to 15
    digits) is dropped as a whole."""
    ips, cards = [], []
    for region in _NUMBERS.finditer(text):
        for found in _IP.finditer(text, *region.span()):
            if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in found[0].split(".")):
                ips.append(Span("ip", *found.span()))
        for found in _CARD.finditer(text, *region.span()):
            digits = _digits(found[0])
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                cards.append(Span("card", *found.span()))
    return [*_emails(text), *ips, *cards, *_phones(text)]


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches around numbers and at signs, in order and apart from each other."""
    around = [m.span() for m in _NUMBERS.finditer(text)]
    for sign in _AT_SIGNS:
        at = text.find(sign)
        while at >= 0:
            around.append((at, at + len(sign)))
            at = text.find(sign, at + 1)
    regions: list[tuple[int, int]] = []
    for start, end in sorted(around):
        start, end = max(0, start - REACH), end + REACH
        if regions and start <= regions[-1][1]:
            regions[-1] = regions[-1][0], max(end, regions[-1][1])
        else:
            regions.append((start, end))
    return regions


def _kind_of(text: str, at: int) -> str:
    c = text[at : at + 1]
    return "end" if not c or at < 0 else "space" if c.isspace() else "digit" if c.isdigit() else "letter" if c.isalpha() else c


def _features(text: str, start: int, end: int) -> list[str] | None:
    """Features of a whole span; None if it can't be personal data."""
    span = text[start:end]
    around = [f"before {_kind_of(text, start - 1)}", f"after {_kind_of(text, end)}"]
    if address := _ADDRESS.fullmatch(span):
        signs = [f"{name} {sign.strip(' ()[]{}<>').lower()} {'bare' if sign.strip() == sign.strip('()[]{}<> ') else 'marked'}" for name, sign in zip(("at", "dot"), address.groups())]
        ending = re.split(r"[^A-Za-z0-9]", span)[-1]
        return ["address", *signs, " ".join(signs), f"ending {ending.isalpha()} {min(len(ending), 5)}", *(f"address {a}" for a in around)]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    if len(digits) > SPAN_DIGITS or len(digits) < 4 or re.search("[A-Za-z\n]", span):
        return None
    octets = len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)
    if len(digits) < 7 and not octets:
        return None
    marks = "".join(sorted(set(re.sub("[0-9]", "", span))))
    lengths = "-".join(str(len(g)) for g in groups)
    card = 16 <= len(digits) <= 19
    checked = f"check digit {_passes_luhn(digits)}" if card else "no card"
    # A number that goes on before or behind the span was cut in two.
    goes_on = [f"number before {bool(re.search(r'[0-9][ .-]?$', text[max(0, start - 2) : start]))}", f"number after {bool(re.match(r'[ .-]?[0-9]', text[end : end + 2]))}"]
    first = span[0] if span[0] in "+(" else "digit"
    shape = f"{first} {lengths}" if len(groups) < 7 else f"{first} many"
    return [
        "number", f"digits {len(digits)}", f"marks {marks}", f"lengths {shape}", f"octets {octets} {'.' in marks}", checked,
        f"{checked} {len(groups) in (1, 4, 5)}", f"starts {first}", *around, *goes_on, *(f"{checked} {g}" for g in goes_on),
    ]


def place(text: str, start: int, end: int) -> Place:
    """Tokens of a region and all spans of them that may be personal data."""
    tokens = [m.span() for m in _TOKEN.finditer(text, start, min(end, len(text)))]
    candidates, features = [], []
    for i, (first, _) in enumerate(tokens):
        if not (text[first].isascii() and text[first].isalnum()) and text[first] not in "+(":
            continue
        digits = 0
        letters = text[first].isalpha()
        for j in range(i, min(len(tokens), i + SPAN_TOKENS)):
            a, b = tokens[j]
            if "0" <= text[a] <= "9":
                digits += b - a
            elif not (text[a].isascii() and text[a].isalnum()):
                continue
            else:
                letters = True
            if (digits > SPAN_DIGITS and not letters) or "\n" in text[first:b]:
                break
            if (letters or digits > 3) and (found := _features(text, first, b)):
                candidates.append((i, j + 1))
                features.append(found)
    return Place(tokens, candidates, features)


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    if a < b:
        a, b = b, a
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


def _sums(size: int, candidates: list[tuple[int, int]], scores: list[list[float]], following: list[float]):
    """Log of the summed weights of all ways to part the tokens before and from each place,
    each in two versions: with no span, or with one, right in front of the place."""
    ending: list[list[int]] = [[] for _ in range(size + 1)]
    starting: list[list[int]] = [[] for _ in range(size + 1)]
    for n, (i, j) in enumerate(candidates):
        ending[j].append(n)
        starting[i].append(n)
    before = [(0.0, -math.inf)] * (size + 1)
    for j in range(1, size + 1):
        span = -math.inf
        for n in ending[j]:
            free, joined = before[candidates[n][0]]
            for score, extra in zip(scores[n], following):
                span = _add(span, score + _add(free, joined + extra))
        before[j] = _add(*before[j - 1]), span
    beyond = [(0.0, 0.0)] * (size + 1)
    for i in range(size - 1, -1, -1):
        free = joined = beyond[i + 1][0]
        for n in starting[i]:
            rest = beyond[candidates[n][1]][1]
            for score, extra in zip(scores[n], following):
                free, joined = _add(free, score + rest), _add(joined, score + extra + rest)
        beyond[i] = free, joined
    return before, beyond


def _scores(found: Place, model: SpanModel) -> list[list[float]]:
    known = [[model.features[f] for f in features if f in model.features] for features in found.features]
    return [model.weights[k].sum(axis=0).tolist() for k in known]


def best_spans(found: Place, model: SpanModel) -> list[Span]:
    """The spans and kinds with the highest total score, none of them overlapping."""
    size = len(found.tokens)
    ending: dict[int, list[tuple[int, list[float]]]] = {}
    for (i, j), scores in zip(found.candidates, _scores(found, model)):
        ending.setdefault(j, []).append((i, scores))
    following = model.following.tolist()
    # Highest score without and with a span right in front, and how each was reached.
    best = [((0.0, None), (-math.inf, None))]
    for j in range(1, size + 1):
        (free, _), (joined, _) = best[-1]
        outside = (free, (j - 1, 0, None)) if free >= joined else (joined, (j - 1, 1, None))
        inside = (-math.inf, None)
        for i, scores in ending.get(j, ()):
            for kind, score in enumerate(scores):
                for state, extra in ((0, 0.0), (1, following[kind])):
                    total = best[i][state][0] + score + extra
                    if total > inside[0]:
                        inside = total, (i, state, kind)
        best.append((outside, inside))
    spans, j = [], size
    state = int(best[j][1][0] > best[j][0][0])
    while j > 0:
        i, before, kind = best[j][state][1]
        if kind is not None:
            spans.append(Span(KINDS[kind], found.tokens[i][0], found.tokens[j - 1][1]))
        j, state = i, before
    return spans[::-1]


def respelled(text: str, span: Span, random: np.random.Generator) -> tuple[str, Span]:
    """``text`` with the span written in a way that the rules don't know."""
    old = text[span.start : span.end]
    digits = _digits(old)
    ahead = ""
    if span.kind == "email":
        at, dot = [(" at ", " dot "), ("(at)", "(dot)"), ("[at]", "[dot]"), (" [at] ", " [dot] "), (" (at) ", "."), ("[at]", "."), (" (at) ", " (dot) ")][random.integers(7)]
        local, domain = old.split("@")
        new = local + at + domain.replace(".", dot)
    elif span.kind == "ip":
        new = old.replace(".", ["[.]", "(.)", " . "][random.integers(3)])
    elif span.kind == "card":
        fours = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        ahead = ["", "", f"{random.integers(1, 99)} "][random.integers(3)]
        new = digits if ahead else [".", " - ", "/"][random.integers(3)].join(fours)
    else:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        new = [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"1-{a}-{b}-{c}", f"001 {a} {b} {c}"][random.integers(5)]
    start = span.start + len(ahead)
    return text[: span.start] + ahead + new + text[span.end :], Span(span.kind, start, start + len(new))


def train(snippets: list[str], seed: int = 7, rounds: int = 60) -> SpanModel:
    """Fit the model to short texts, labelled by the rules; each also counts respelled."""
    random = np.random.default_rng(seed)
    examples: list[tuple[str, list[Span]]] = []
    for snippet in snippets:
        spans = spans_by_rule(snippet)
        examples.append((snippet, spans))
        examples += [(text, [span]) for text, span in (respelled(snippet, s, random) for s in spans if len(spans) == 1)]
    vocabulary: dict[str, int] = {}
    places, wanted = [], []
    for text, spans in examples:
        found = place(text, 0, len(text))
        edges = {(found.tokens[i][0], found.tokens[j - 1][1]): n for n, (i, j) in enumerate(found.candidates)}
        if found.candidates and all((s.start, s.end) in edges for s in spans):
            places.append(found)
            wanted.append([(edges[s.start, s.end], KINDS.index(s.kind)) for s in spans])
    rows = [[vocabulary.setdefault(f, len(vocabulary)) for f in features] for p in places for features in p.features]
    weights, following = np.zeros((len(vocabulary) + 1, len(KINDS))), np.full(len(KINDS), -1.0)
    if not rows:
        return SpanModel({}, weights, following)
    flat, starts = np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])])
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    offsets = np.cumsum([0, *(len(p.candidates) for p in places)])
    seen = np.full_like(weights, 1e-3)
    for _ in range(rounds):
        scores = np.add.reduceat(weights[flat], starts, axis=0)
        error = np.zeros_like(scores)  # expected less wanted number of each span and kind
        for p, gold, first in zip(places, wanted, offsets.tolist()):
            own = scores[first : first + len(p.candidates)]
            before, beyond = _sums(len(p.tokens), p.candidates, own.tolist(), following.tolist())
            total = beyond[0][0]
            free, joined, rest = (np.array(x) for x in zip(*((*before[i], beyond[j][1]) for i, j in p.candidates)))
            error[first : first + len(own)] = np.exp(own + np.logaddexp(free[:, None], joined[:, None] + following) + rest[:, None] - total)
            for n, kind in gold:
                error[first + n, kind] -= 1
        gradient = np.stack([np.bincount(flat, error[owner, k], len(weights)) for k in range(len(KINDS))], axis=1) + 0.02 * weights
        seen += gradient**2
        weights -= 0.5 * gradient / np.sqrt(seen)
    return SpanModel(vocabulary, weights, following)


def fit_personal_data(docs: DataFrame, sample_documents: int = 20_000, sample_places: int = 1500, longest: int = 400) -> SpanModel:
    """Learn from a bounded sample of ``docs(doc_id, text)``: of about ``sample_documents`` texts,
    chosen by a hash of doc_id, ``sample_places`` stretches with numbers or at signs, none longer
    than ``longest`` characters.

    Without any personal data in the sample, the model finds nothing."""

    def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t[a:b] for text in batch["text"] for t in [text.as_py() or ""] for a, b in _regions(t) if b - a <= longest]
            yield pa.RecordBatch.from_pydict({"snippet": pa.array(found, pa.string())})

    share = min(1.0, sample_documents / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    found = sample.select("text").mapInArrow(snippets, "snippet string").distinct()
    rows = found.orderBy(F.xxhash64("snippet"), "snippet").limit(sample_places).collect()
    return train([r["snippet"] for r in rows])


def find_personal_data(text: str | None, model: SpanModel) -> list[dict]:
    text = text or ""
    rules = spans_by_rule(text)
    taken = sorted((s.start, s.end) for s in rules)
    found = [(s, True) for s in rules]
    for region in _regions(text):
        candidates = place(text, *region)
        if candidates.candidates:
            found += [(s, False) for s in best_spans(candidates, model) if not any(a < s.end and s.start < b for a, b in taken)]
    found.sort(key=lambda f: (KINDS.index(f[0].kind), f[0].start))
    return [{"kind": s.kind, "start": s.start, "end": s.end, "by_rule": rule, "text": text[s.start : s.end]} for s, rule in found]


def personal_data(text: Column, model: SpanModel) -> Column:
    """Array of the personal data in the whole ``text``, by kind (email, ip, card, phone) and place.

    ``start`` and ``end`` count characters (code points), the end exclusive; ``by_rule`` tells
    what the rules found.  These spans always stay; the model's don't overlap them.  A null
    or empty text has none."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_()), ("text", pa.string())])

    @F.arrow_udf(SPANS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([find_personal_data(t.as_py(), model) for t in texts], pa.list_(kind))

    return found(text)
