"""Language identification with high-dimensional random vectors.

Every letter has a fixed random vector of +1 and -1.  A trigram's vector is the product
of its letters' vectors, each shifted by the letter's place, so "the" and "het" differ.
A text's profile is the sum of its trigrams' vectors, a language's prototype the sum of
the profiles of its texts.  A text gets the language whose prototype has the largest
cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.pieces import forget_pieces

UNDETERMINED = "und"
DIMENSIONS = 1024
#: Letters are told apart by code point modulo this prime; slot 0 is what parts words.
_SLOTS = 509
#: Trigrams bound at a time; their vectors then stay in the processor cache.
_CHUNK = 128


class LanguageModel(NamedTuple):
    languages: list[str]
    prototypes: np.ndarray  # one row of length 1 for each language


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Slot of each code point; 0 for what is not a letter."""
    slots = np.zeros(0x110000, np.int32)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    slots[letters] = letters % _SLOTS + 1
    return slots


@lru_cache(maxsize=1)
def _vectors() -> list[np.ndarray]:
    """The letters' vectors as they are shifted at each place of a trigram."""
    own = np.random.default_rng(20240101).choice(np.array([-1, 1], np.int8), (_SLOTS + 1, DIMENSIONS))
    return [np.roll(own, place, axis=1) for place in range(3)]


def profile(text: str | None) -> np.ndarray | None:
    """Sum of the vectors of all trigrams of ``text``, word ends included; None without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    slots = _letters()[codes]
    if not slots.any():
        return None
    slots = np.concatenate(([0], slots, [0]))
    slots = slots[np.concatenate(([True], (slots[1:] > 0) | (slots[:-1] > 0)))]
    trigrams = (slots[:-2].astype(np.int64) * (_SLOTS + 1) + slots[1:-1]) * (_SLOTS + 1) + slots[2:]
    trigrams, counts = np.unique(trigrams[slots[1:-1] > 0], return_counts=True)
    first, second, third = _vectors()
    total = np.zeros(DIMENSIONS, np.float64)
    for i in range(0, len(trigrams), _CHUNK):
        part = trigrams[i : i + _CHUNK]
        bound = third[part % (_SLOTS + 1)] * second[part // (_SLOTS + 1) % (_SLOTS + 1)]
        bound *= first[part // (_SLOTS + 1) ** 2]
        total += counts[i : i + _CHUNK].astype(np.float32) @ bound.astype(np.float32)
    return total


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def fit_languages(labelled: DataFrame, texts_per_language: int = 1000, max_languages: int = 1000) -> LanguageModel:
    """Learn the prototypes of the languages in ``labelled(doc_id, text, lang)``.

    A sample of about ``texts_per_language`` texts of each language is enough and bounds
    the work; it is chosen by a hash of doc_id.  All languages are learned; the model is held in
    memory, so more than ``max_languages`` distinct values of lang are an error.  Null languages
    are not learned; an empty table gives a model without languages.
    """
    known = labelled.where(F.col("lang").isNotNull())
    sizes = known.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(sizes) > max_languages:
        raise ValueError(f"lang has more than {max_languages} distinct values; raise max_languages or clean the column")
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS)))
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, texts_per_language / r["count"]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = known.where(draw < F.element_at(shares, F.col("lang"))).select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if (vector := profile(text.as_py())) is not None:
                    sums[language] = sums.get(language, 0) + _unit(vector)
        rows = {"lang": pa.array(list(sums), pa.string()), "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))}
        yield pa.RecordBatch.from_pydict(rows)

    # A few partitions, so that the sums which reach the driver are few as well.
    parts = sample.repartition(16).mapInArrow(bundle, "lang string, vector array<double>").collect()
    sums: dict[str, np.ndarray] = {}
    for part in sorted(parts, key=lambda r: (r["lang"], r["vector"])):
        sums[part["lang"]] = sums.get(part["lang"], 0) + np.array(part["vector"])
    return LanguageModel(sorted(sums), _unit(np.array([sums[k] for k in sorted(sums)]).reshape(-1, DIMENSIONS)))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``, the cosine with that language's prototype (0 to 1).

    The whole text counts.  A text that is null or has no letter is ``und`` with score 0,
    as is every text under a model without languages.  Of equal cosines, the language
    first in alphabetical order wins.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget_pieces()
        for texts in batches:
            found = []
            for text in texts:
                vector = profile(text.as_py())
                if vector is None or not model.languages:
                    found.append({"lang": UNDETERMINED, "score": 0.0})
                    continue
                cosines = model.prototypes @ _unit(vector)
                best = int(np.argmax(cosines))
                found.append({"lang": model.languages[best], "score": float(np.clip(cosines[best], 0, 1))})
            yield pa.array(found, kind)

    # Otherwise Spark scores a text again for a filter on the result.
    return identify.asNondeterministic()(text)


def length_class(text: Column) -> Column:
    """Texts of one class differ less than twofold in length."""
    return F.floor(F.log2(F.greatest(F.length(text), F.lit(1)))).cast("int")


def typical_scores(labelled: DataFrame, model: LanguageModel, texts_per_language: int = 1000) -> DataFrame:
    """``lang``, ``length_class`` and ``typical``: the median score of a language's own texts.

    The shorter a text, the lower its score.  About ``texts_per_language`` texts of each language
    in ``labelled(doc_id, text, lang)`` are scored, chosen by a hash of doc_id; those taken for
    another language don't count.
    """
    known = labelled.where(F.col("lang").isin(model.languages))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    shares = F.create_map(*[F.lit(x) for k in model.languages for x in (k, min(1.0, texts_per_language / sizes.get(k, 1)))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = known.where(draw < F.element_at(shares, F.col("lang")))
    scored = sample.select("lang", length_class(F.col("text")).alias("length_class"), identify_language(F.col("text"), model).alias("found"))
    own = scored.where(F.col("found.lang") == F.col("lang"))
    return own.groupBy("lang", "length_class").agg(F.percentile_approx("found.score", 0.5).alias("typical"))
