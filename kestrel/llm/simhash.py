"""Near-duplicate texts by the bit distance of their 64-bit SimHash fingerprints.

Fingerprints at most 3 bits apart are found without comparing all pairs.  Of a
fingerprint's four 16-bit blocks, at least one is the same in both.  The other 48 bits hold
two 23-bit segments, and at least one of these differs in at most one bit.  The binary Golay
code puts every 23-bit value within 3 bits of exactly one codeword, so that codeword lies
within 4 bits of the other segment.  A join on (equal block, codeword) therefore meets every
pair; the bit distance is then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.pieces import forget_pieces
from kestrel.operators.iterative import component_labels
from kestrel.session import StepTables

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_HASHES_AT_ONCE = 1 << 16
#: Generator polynomial of the (23, 12) Golay code.
_GENERATOR = 0b110001110101


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the shingles of ``words`` words, repeats included; 0 without words.

    A-Z is lower-cased and ASCII white space parts words.  A text of fewer words is one
    shingle.  A bit is set if it is set in more than half of the shingles' XXH64 values.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    shingles = map(b" ".join, zip(*[islice(found, i, None) for i in range(size)]))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total, bits = len(found) - size + 1, np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, _HASHES_AT_ONCE), np.uint64)):
        bits += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > total, bitorder="little").view("<u8")[0])


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit values divided by the generator; 0 for codewords."""
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - 11), 0)
    return rest


@lru_cache(maxsize=1)
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the one error of at most 3 bits, and all of at most 4 bits.

    There are one or six of the latter; one alone is repeated."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    syndromes = _syndrome(patterns)
    order = np.argsort(syndromes, kind="stable")  # errors of fewer bits stay first
    first = np.searchsorted(syndromes[order], np.arange(2048))
    counts = np.bincount(syndromes, minlength=2048)
    near = patterns[order][first[:, None] + np.arange(6) % counts[:, None]]
    return near[:, 0], near


def golay_keys(fingerprints: np.ndarray, near: bool) -> np.ndarray:
    """Join keys of unsigned fingerprints, a row each: with their nearest codewords, or with
    all codewords within 4 bits (repeats included)."""
    keys = []
    for block in range(4):
        low = np.uint64(16 * block)
        equal = (fingerprints >> low & np.uint64(0xFFFF)).astype(np.int64)
        below = fingerprints & ((np.uint64(1) << low) - np.uint64(1))
        above = fingerprints >> low >> np.uint64(16)
        rest = (above << low | below).astype(np.int64)
        for part in range(2):
            segment = rest >> 23 * part & (1 << 23) - 1
            errors = _errors()[near][_syndrome(segment)]
            codewords = (segment[:, None] if near else segment) ^ errors
            key = (2 * block + part << 28) + (equal[:, None] if near else equal) * 4096 + (codewords >> 11)
            keys.append(key if near else key[:, None])
    return np.concatenate(keys, axis=1)


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of the whole ``text`` as a long that holds the 64 bits."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget_pieces()
        for texts in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64)
            yield pa.array(values.view(np.int64))

    return hashed(text)


def _keys(bits: Column, near: bool) -> Column:
    @F.arrow_udf("array<int>")
    def keys(values: pa.Array) -> pa.Array:
        found = golay_keys(values.to_numpy(zero_copy_only=False).view(np.uint64), near)
        rows = [np.unique(row) for row in found] if near else list(found)
        return pa.array(rows, pa.list_(pa.int32()))

    return F.explode(keys(bits))


def fingerprint_links(known: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(src, dst)``: the ``first_id`` of each two rows of ``known(fingerprint, first_id)`` at most
    ``max_bits`` bits apart.

    Each fingerprint has up to 48 keys, which Spark's size estimate leaves out.  Without the hint, it
    would send all of them through the driver to every executor."""
    own = known.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("src"), _keys(F.col("fingerprint"), False).alias("key"))
    near = known.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("dst"), _keys(F.col("fingerprint"), True).alias("key"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    met = own.join(near.hint("merge"), (own["key"] == near["key"]) & (F.col("a") < F.col("b")) & close)
    return met.select("src", "dst")


def simhash_components(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of texts linked by fingerprints at most ``max_bits`` (up to 3) bits apart.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest doc_id that
    links reach, for every row of ``docs(doc_id, text)``; other columns are ignored.  Null
    and empty texts have fingerprint 0 and are linked with each other.  A row without
    doc_id belongs to the group of its fingerprint, which is null if no row has an id.

    Copies are merged before the search: only distinct fingerprints are joined, and a
    fingerprint shared by a large part of the table is one row there.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("the search covers distances of 0 to 3 bits")
    steps = StepTables(docs.sparkSession, "simhash")
    hashed = steps.write(docs.select("doc_id", simhash(F.col("text"), words).alias("fingerprint")))
    distinct = steps.write(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    known = distinct.where(F.col("first_id").isNotNull())
    labels = component_labels(fingerprint_links(known, max_bits)).withColumnRenamed("id", "first_id")
    groups = distinct.join(labels.hint("merge"), "first_id", "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "first_id").alias("component_id")
    )
    # In memory, the fingerprints take several times the size of their files, by which Spark would
    # choose to send them through the driver.
    joined = hashed.join(groups.hint("merge"), F.col("fingerprint") == F.col("_print"))
    return joined.select("doc_id", "fingerprint", "component_id")
