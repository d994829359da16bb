"""Packs tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence.  The pieces of a random group of
documents are then packed by first-fit decreasing: longest first, each into the first
sequence that still has room for it.  A tournament tree over the sequences' free space
finds that sequence in logarithmic time.  A group holds some thousand documents however
large the table is, so groups are packed independently and at most one sequence or so
per group stays partly empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.pieces import encode_documents, piece_encoder

SEQUENCE_TOKENS = 4096
DOCUMENTS_PER_GROUP = 4096
#: Room for the sequences of one group in a sequence id.
_GROUP_BITS = 32
_OUTPUT_BYTES = 1 << 23

PIECES = "group int, doc_id long, start long, length long, doc_tokens long, ids binary"


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset in it of each item.  Sizes lie between 0 and ``capacity``; equal
    sizes are placed in their given order."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    # free[1] is the root; a node holds the most free space of any bin below it.
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def tokenised_pieces(
    docs: DataFrame, tokenizer: str, end_token: int, capacity: int = SEQUENCE_TOKENS,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and cut each document into pieces.

    Returns ``group``, ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers).  Each
    document ends with ``end_token``; a null or empty text is that token alone.  Other
    columns are ignored, repeated rows are documents of their own, and a null doc_id
    stays null.  ``docs`` is counted and then read, so it should be a stored table.
    """
    groups = max(1, math.ceil(docs.count() / documents_per_group))
    end = np.array([end_token], dtype="<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("group", pa.int32()), *[(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens")], ("ids", pa.binary())])
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            texts = encode_documents(piece_encoder(tokenizer), (t.as_py() for t in batch["text"]))
            for group, doc_id, ids in zip(batch["group"].to_pylist(), batch["doc_id"].to_pylist(), texts):
                ids += end
                for start in range(0, len(ids), step):
                    piece = ids[start : start + step]
                    rows.append((group, doc_id, start // 4, len(piece) // 4, len(ids) // 4, piece))
                size += len(ids)
                if size >= _OUTPUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # The seed makes a repeated task deal its rows out as before.
    dealt = docs.select((F.rand(seed=11) * groups).cast("int").alias("group"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return dealt.mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has a ``group`` and a ``length`` of at most ``capacity``; its other columns
    are carried along.  Offsets of a sequence start at 0 and leave no gaps.
    """
    carried = [f for f in pieces.schema.fields if f.name != "group"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in carried] + ["sequence_id long", "offset long"])

    def pack(group: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        first = group["group"][0].as_py() << _GROUP_BITS
        return group.drop_columns("group").append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    return pieces.groupBy("group").applyInArrow(pack, schema)
