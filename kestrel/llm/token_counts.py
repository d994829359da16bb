"""Token counts of whole texts, as a tokenizer's own library gives them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.llm.pieces import encode_documents, piece_encoder


@lru_cache(maxsize=2)
def _sentencepiece(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _lengths(path: str, texts: pa.Array) -> list[int]:
    values = (value.as_py() for value in texts)
    if path.endswith(".model"):
        model = _sentencepiece(path)
        return [len(model.encode(text or "")) for text in values]
    return [len(ids) // 4 for ids in encode_documents(piece_encoder(path), values)]


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of ``text`` under the tokenizer file ``tokenizer``.

    A .json file is read by tokenizers, a .model file by sentencepiece; the path must
    be readable on every executor.  No special token is added, nothing is cut off.  A
    null or empty text has 0 tokens.  Only the lengths travel back from Python; within
    an Arrow batch, texts are encoded in batches of equal size, long ones in parts cut
    at places that no token crosses.
    """
    if not tokenizer.endswith((".json", ".model")):
        raise ValueError(f"neither a .json nor a .model tokenizer file: {tokenizer}")

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_lengths(tokenizer, texts), pa.int64())

    return count(text)
