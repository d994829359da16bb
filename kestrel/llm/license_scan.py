"""Finds licence notices in texts, word for word or with a few edits.

Base phrases count where their words stand consecutively.  Short notices are also found
with up to a given number of edits: of a notice cut into one part more than that, at least
one part is unharmed, so only places around exact copies of a part are looked at.  There a
bounded-error match decides and gives the span.  The words that name the licence must be
right, as notices of other licences often differ in these alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases and the labels that they stand for.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that are also found with edits: label, and the words that name the licence.
NOTICES = {
    "licensed under the apache license": ("apache", "apache"),
    "released under the mit license": ("mit", "mit"),
    "released under the bsd license": ("bsd", "bsd"),
    "licensed under cc by nc": ("cc-by-nc", "cc by nc"),
    "licensed under the gnu general public license": ("gpl", "general public"),
    "redistribution and use in source and binary forms": ("bsd", "redistribution"),
    "mozilla public license": ("mpl", "mozilla"),
    "all rights reserved": ("reserved", "reserved"),
}
LETTERS_PER_EDIT = 8
#: A naming word of at least so many letters may have one edit behind its first letter.
LONG_NAME = 6

FOUND = "array<struct<label: string, exact: boolean, first_word: int, words: int, edits: int, text: string>>"
SCAN = f"struct<n_words: long, found: {FOUND}>"

#: A-Z become a-z, other ASCII characters than digits and letters become spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class Notice(NamedTuple):
    label: str
    text: bytes
    name: list[bytes]
    edits: int
    seeds: list[tuple[int, bytes]]  # place in the notice, and text
    pattern: regex.Pattern


def prepare(notice: str, label: str, name: str, letters_per_edit: int = LETTERS_PER_EDIT) -> Notice:
    """Split ``notice`` into seeds and compile its bounded-error pattern."""
    text = notice.encode()
    edits = len(text) // letters_per_edit
    cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
    seeds = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
    pattern = regex.compile(b"(?b)(?:%b){e<=%d}" % (regex.escape(text, literal_spaces=True), edits))
    return Notice(label, text, name.encode().split(), edits, seeds, pattern)


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def _one_edit(a: bytes, b: bytes) -> bool:
    """Whether at most one letter is changed, missing or too many, or two neighbours are swapped."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b) and a[same : same + 2] == b[same : same + 2][::-1]:
        return a[same + 2 :] == b[same + 2 :]
    return len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _names(words: list[bytes], name: list[bytes]) -> bool:
    """Whether the words of ``name`` stand next to each other in ``words``."""
    right = lambda word, wanted: word == wanted or (len(wanted) >= LONG_NAME and word[:1] == wanted[:1] and _one_edit(word, wanted))
    return any(all(map(right, words[i:], name)) for i in range(len(words) - len(name) + 1))


def fuzzy_spans(text: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """Start, end and edits of the places in ``text`` that are like ``notice``.

    ``text`` has a space around each word.  Each place is searched by itself, so a better match
    close by doesn't hide it."""
    size, reach = len(notice.text), notice.edits
    spans, last = [], 0
    for start in sorted({at - place for place, seed in notice.seeds for at in _places(text, seed)}):
        if start < last:
            continue
        if text.startswith(notice.text, start):
            first, end, edits = start, start + size, 0
        elif not _names(text[max(0, start - reach) : start + size + reach].split(), notice.name):
            continue  # the pattern would take long to find nothing
        elif match := notice.pattern.search(text, max(last, start - reach), start + size + reach):
            first, end, edits = match.start(), match.end(), sum(match.fuzzy_counts)
        else:
            continue
        whole = text[text.rfind(b" ", 0, first + 1) + 1 : text.find(b" ", end - 1)]
        if _names(whole.split(), notice.name):
            spans.append((first, end, edits))
            last = end
    return spans


def scan(text: str | None, phrases: dict[str, str], notices: list[Notice]) -> dict:
    """Number of words, and what was found in order of place."""
    words = (text or "").encode("utf-8", "replace").translate(_PLAIN).split()
    joined = b" %b " % b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    found = []

    def add(label: str, exact: bool, start: int, end: int, edits: int) -> None:
        first = int(np.searchsorted(spaces, start, "right")) - 1
        matched = joined[start:end].decode("utf-8", "replace").strip()
        found.append({"label": label, "exact": exact, "first_word": first, "words": matched.count(" ") + 1, "edits": edits, "text": matched})

    for phrase, label in phrases.items():
        for at in _places(joined, b" %b " % phrase.encode()):
            add(label, True, at, at + len(phrase) + 1, 0)
    for notice in notices:
        for start, end, edits in fuzzy_spans(joined, notice):
            add(notice.label, False, start, end, edits)
    found.sort(key=lambda f: (f["first_word"], not f["exact"], f["label"]))
    return {"n_words": len(words), "found": found}


def license_notices(text: Column, phrases: dict[str, str] | None = None, notices: dict[str, tuple[str, str]] | None = None) -> Column:
    """Struct of ``n_words`` and ``found``, the places of phrases (``exact``) and of notices
    with edits, each with its label, first word (from 0), words, edits and matched text.

    Phrases and notices are lower-case words parted by one space; each notice has a label and
    the words that name its licence.  The whole text is searched; a null or empty text has no
    words and no finds.
    """
    exact = BASE_PHRASES if phrases is None else phrases
    fuzzy = NOTICES if notices is None else notices

    @F.arrow_udf(SCAN)
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prepared = [prepare(notice, *named) for notice, named in fuzzy.items()]
        find = pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int32()), ("words", pa.int32()), ("edits", pa.int32()), ("text", pa.string())])
        kind = pa.struct([("n_words", pa.int64()), ("found", pa.list_(find))])
        for texts in batches:
            yield pa.array([scan(t.as_py(), exact, prepared) for t in texts], kind)

    return scanned(text)
