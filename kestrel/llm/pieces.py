"""Tokenising whole texts piece by piece, with a memo of the pieces seen before.

A text is cut where white space follows a non-space character.  No token of the BPE
vocabularies used here reaches across such a place, so the pieces' ids, put together,
are the ids of the whole text.  Most pieces are frequent words, which are then encoded
once per Python worker instead of once per occurrence.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Leading white space with the characters up to the next white space.
_PIECES = re.compile(r"\s*\S+|\s+\Z")
_SAFE_CUT = re.compile(r"\S(?=[ \n])")
#: Latin letters with ASCII marks behind them; the two parts never share a token.
_WORD_AND_MARKS = re.compile(r"(\s*[a-zA-ZÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]+)")
#: White space for Python's expressions, but not for the tokenizers'.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Characters of plain words that are encoded as one text.
_JOINED = 1 << 16
_PLAIN_WORD = re.compile(r"[a-zA-ZÀ-ÖØ-öø-ÿ]+")


class PieceMemo:
    """The ids of pieces seen before, in a few flat arrays: some 25 bytes a piece.

    Pieces are known by their 64-bit hash, which Python keys anew in every process."""

    def __init__(self):
        self._hashes = np.zeros(0, np.int64)  # sorted
        self._starts = np.zeros(0, np.int64)  # where the piece's ids lie in the pool
        self._sizes = np.zeros(0, np.int32)
        self._pool = np.zeros(0, "<u4")

    @property
    def nbytes(self) -> int:
        return self._hashes.nbytes + self._starts.nbytes + self._sizes.nbytes + self._pool.nbytes

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash, and whether it is known."""
        at = np.searchsorted(self._hashes, hashes)
        if not len(self._hashes):
            return at, np.zeros(len(hashes), bool)
        return at, self._hashes[np.minimum(at, len(self._hashes) - 1)] == hashes

    def add(self, hashes: np.ndarray, ids: list[bytes]) -> None:
        """Store the ids of new, sorted hashes."""
        at = np.searchsorted(self._hashes, hashes)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self._starts = np.insert(self._starts, at, len(self._pool) + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._pool = np.concatenate((self._pool, np.frombuffer(b"".join(ids), "<u4")))

    def ids(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids at ``places`` one after the other, and where each place's ids end."""
        sizes = self._sizes[places].astype(np.int64)
        ends = np.cumsum(sizes)
        shift = np.repeat(self._starts[places] - ends + sizes, sizes)
        return self._pool[shift + np.arange(len(shift))], ends


class PieceEncoder:
    """Encodes texts with the tokenizer in the .json file ``path``.

    No begin, end or other special token is added; special strings inside a text are
    treated as the tokenizer treats them by default.  The memo is emptied once it takes
    ``memo_bytes``; it can pass that by the pieces of one call.
    """

    def __init__(self, path: str, memo_bytes: int = 1 << 26):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._memo = PieceMemo()
        self._memo_bytes = memo_bytes
        # Where a word's last token, and no other, ends in </w>, white space has no tokens.
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        last = [i for token, i in vocabulary.items() if token.endswith("</w>")]
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size() + 1, dtype=bool)
        self._ends_word[last] = True
        self._drops_spaces = bool(last) and not self._tokenizer.encode("  ", add_special_tokens=False).ids

    def pieces(self, text: str) -> list[str]:
        if self._drops_spaces:
            return text.split(" ")
        return [text] if _SEPARATORS.search(text) else _PIECES.findall(text)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if self._memo.nbytes > self._memo_bytes:
            self._memo = PieceMemo()
        pieces: list[str] = []
        counts = [0]
        for text in texts:
            pieces += self.pieces(text)
            counts.append(len(pieces))
        ids, ends = self._ids(pieces)
        cuts = np.concatenate(([0], ends))[counts].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def _ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        hashes, first, which = np.unique(np.fromiter(map(hash, pieces), np.int64, len(pieces)), return_index=True, return_inverse=True)
        places, known = self._memo.places(hashes)
        if not known.all():
            self._learn(hashes[~known], [pieces[i] for i in first[~known].tolist()])
            places, _ = self._memo.places(hashes)
        return self._memo.ids(places[which])

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces; a word with marks behind it is made up of two pieces."""
        parts = {p: m.groups() for p in pieces if (m := _WORD_AND_MARKS.fullmatch(p))}
        found: dict[str, bytes] = {}
        if parts:
            ids, ends = self._ids([x for pair in parts.values() for x in pair])
            cuts = [0, *ends[1::2].tolist()]
            found = {piece: ids[a:b].tobytes() for piece, a, b in zip(parts, cuts, cuts[1:])}
            # Some of the new pieces were parts of others and are known by now.
            new = ~self._memo.places(hashes)[1]
            hashes, pieces = hashes[new], [p for p, is_new in zip(pieces, new.tolist()) if is_new]
        found |= self._encode_new([p for p in pieces if p not in parts])
        self._memo.add(hashes, [found[p] for p in pieces])

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        found: dict[str, bytes] = {}
        rest = pieces
        if self._drops_spaces:
            plain = [p for p in pieces if _PLAIN_WORD.fullmatch(p)]
            for batch in batches_by_size(plain, _JOINED):
                found |= self._encode_joined(batch)
            rest = [p for p in pieces if p not in found]
        for batch in batches_by_size(sorted(rest, key=len)):
            for piece, e in zip(batch, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                found[piece] = np.array(e.ids, dtype="<u4").tobytes()
        return found

    def _encode_joined(self, words: list[str]) -> dict[str, bytes]:
        """Encode plain words as one text and part its ids at the word ends; none if they don't match."""
        if not words:
            return {}
        encoded = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(encoded[0].ids, dtype="<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return {}
        data, cuts = ids.tobytes(), [0, *(ends * 4).tolist()]
        return {word: data[a:b] for word, a, b in zip(words, cuts, cuts[1:])}


def batches_by_size(texts: Iterable[str], characters: int = 1 << 18) -> Iterator[list[str]]:
    """Part ``texts`` into batches of about equal numbers of characters."""
    batch: list[str] = []
    size = 0
    for text in texts:
        if batch and size + len(text) > characters:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def split_long(text: str, characters: int = 1 << 20) -> Iterator[str]:
    """Cut a long text in front of white space, where no token is cut."""
    start = 0
    while len(text) - start > characters and (cut := _SAFE_CUT.search(text, start + characters)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def encode_documents(encoder: PieceEncoder, texts: Iterable[str | None]) -> Iterator[bytes]:
    """The ids of each text, in order; a null text has none.

    Texts are encoded in batches of about equal size and long ones part by part, so
    memory follows the batch size and the longest text's ids, not the number of texts.
    """
    counts: deque[int] = deque()

    def parts() -> Iterator[str]:
        for text in texts:
            cut = list(split_long(text or ""))
            counts.append(len(cut))
            yield from cut

    waiting: list[bytes] = []
    for batch in batches_by_size(parts(), 1 << 20):
        waiting += encoder.encode(batch)
        done = 0
        while counts and len(waiting) - done >= counts[0]:
            n = counts.popleft()
            yield b"".join(waiting[done : done + n])
            done += n
        del waiting[:done]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, which lives on between tasks."""
    give_back_memory()
    return PieceEncoder(path)


def forget_pieces() -> None:
    """Free the memory that encoders of earlier jobs hold in this Python worker."""
    if piece_encoder.cache_info().currsize:
        piece_encoder.cache_clear()
        give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system, where the C library can; it keeps much of it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
