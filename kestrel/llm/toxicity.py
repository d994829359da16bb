"""Toxicity scores from subword embeddings and a linear softmax, trained together.

A word's vector is the mean of the embeddings of its character n-grams and of the word
itself, so a misspelt insult lies close to the word it hides.  A window of some words is
the mean of its words' vectors, and a linear softmax over it gives the window's score.  A
text scores as its most toxic window: one insult counts the same in a long text as in a
short one.  Longer strings than any word, as in scripts without spaces, are cut into
overlapping parts that count as words.  Training starts with windows as long as the texts and goes on with the window
of each text that scores highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.pieces import forget_pieces

BUCKETS = 1 << 17
DIMENSIONS = 8
WINDOW_WORDS = 16
NGRAMS = (3, 4, 5)
#: Longer words are cut into parts of ``PART_LETTERS``, each starting halfway through the last.
LONGEST_WORD, PART_LETTERS = 100, 16
_PRIME = np.uint64(1099511628211)
_MEMO_SIZE = 1 << 18


class ToxicityModel(NamedTuple):
    """What scoring needs: each bucket's embedding times the softmax's weights, the bias
    and the scale and shift that turn a text's highest window into a probability."""

    weights: np.ndarray
    bias: float
    scale: float
    shift: float


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word number and bucket of every subword of ``words``, which aren't empty."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words])
    ends = np.repeat(np.cumsum(lengths), lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    # The whole word is a polynomial in its letters, as the n-grams are.
    powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(lengths.max(), 1), _PRIME))))
    hashes, owners = [np.add.reduceat(codes * powers[place], starts) + np.uint64(1)], [np.arange(len(words))]
    rolling = np.zeros(len(codes), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        rolling = rolling[: len(codes) - n + 1] * _PRIME + codes[n - 1 :] if len(codes) >= n else rolling[:0]
        if n in NGRAMS:
            inside = np.arange(len(rolling)) + n <= ends[: len(rolling)]
            hashes.append(rolling[inside] * np.uint64(n))
            owners.append(owner[: len(rolling)][inside])
    mixed = np.concatenate(hashes) * np.uint64(0x9E3779B97F4A7C15)
    return np.concatenate(owners), (mixed >> np.uint64(64 - 17)).astype(np.int64)


def _core(word: str) -> str:
    """The word without marks around it; a word of marks only stays as it is."""
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end] or word


def words_of(text: str | None) -> list[str]:
    words = (text or "").lower().split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [part for word in words for part in _word_parts(word)]


def _word_parts(word: str) -> list[str]:
    if len(word) <= LONGEST_WORD or len(core := _core(word)) <= LONGEST_WORD:
        return [word]
    step = PART_LETTERS // 2
    return [core[i : i + PART_LETTERS] for i in range(0, len(core) - step, step)]


def _word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(words))
    for i in range(0, len(words), 20_000):
        owner, bucket = subwords([_core(w) for w in words[i : i + 20_000]])
        n = np.bincount(owner)
        scores[i : i + len(n)] = np.bincount(owner, weights=weights[bucket]) / n
    return scores


class WordScores(dict):
    """Scores of words under one model, each worked out when it is first needed."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self._weights = weights

    def of(self, texts: list[list[str]]) -> list[np.ndarray]:
        if len(self) > _MEMO_SIZE:
            self.clear()
        new = list(set().union(*texts).difference(self))
        self.update(zip(new, _word_scores(new, self._weights).tolist()))
        return [np.fromiter(map(self.__getitem__, words), np.float64, len(words)) for words in texts]


def _windows(scores: np.ndarray, words: int = WINDOW_WORDS) -> np.ndarray:
    """Mean score of every window of ``words`` words; the whole of a shorter text."""
    if len(scores) <= words:
        return np.array([scores.mean() if len(scores) else 0.0])
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    return (sums[words:] - sums[:-words]) / words


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Trainer:
    """Embeddings and softmax weights under stochastic gradient descent (AdaGrad)."""

    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)
        self.embeddings = self.random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
        self.softmax = self.random.uniform(-0.5, 0.5, (DIMENSIONS, 2))
        self.bias = np.zeros(2)
        self._seen = np.full(BUCKETS, 1e-6)

    @property
    def weights(self) -> np.ndarray:
        return self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])

    def step(self, windows: list[list[str]], labels: np.ndarray, rate: float) -> None:
        number: dict[str, int] = {}
        token = np.array([number.setdefault(_core(w), len(number)) for x in windows for w in x])
        words = list(number)
        lengths = np.array([len(x) for x in windows])
        owner, bucket = subwords(words)
        per_word = np.bincount(owner, minlength=len(words))
        # Share of each word in each window's mean, and of each subword in its word's.
        vectors = np.stack([np.bincount(owner, self.embeddings[bucket, d], len(words)) for d in range(DIMENSIONS)], 1) / per_word[:, None]
        window = np.repeat(np.arange(len(windows)), lengths)
        means = np.stack([np.bincount(window, vectors[token, d], len(windows)) for d in range(DIMENSIONS)], 1) / lengths[:, None]
        logits = means @ self.softmax + self.bias
        shares = np.exp(logits - logits.max(1, keepdims=True))
        error = shares / shares.sum(1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        back = (error @ self.softmax.T) / lengths[:, None]
        to_words = np.stack([np.bincount(token, back[window, d], len(words)) for d in range(DIMENSIONS)], 1) / per_word[:, None]
        touched, place = np.unique(bucket, return_inverse=True)
        gradient = np.stack([np.bincount(place, to_words[owner, d], len(touched)) for d in range(DIMENSIONS)], 1)
        self._seen[touched] += (gradient**2).mean(1)
        self.embeddings[touched] -= rate * gradient / np.sqrt(self._seen[touched])[:, None]
        self.softmax -= rate * means.T @ error / len(labels)
        self.bias -= rate * error.mean(0)


def train(texts: list[str | None], toxic: list[int], seed: int = 5, epochs: tuple[int, int] = (1, 6), rate: float = 0.1) -> ToxicityModel:
    """Fit embeddings and softmax to labelled texts; ``epochs`` with whole texts, then windows."""
    documents = [words_of(t) or [""] for t in texts]
    labels = np.array(toxic, np.int64)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0, 30.0 if len(labels) and labels.all() else -30.0)
    trainer = _Trainer(seed)
    for epoch in range(sum(epochs)):
        windows = documents
        if epoch >= epochs[0]:
            best = [int(_windows(s).argmax()) for s in WordScores(trainer.weights).of(documents)]
            windows = [d[i : i + WINDOW_WORDS] for d, i in zip(documents, best)]
        order = trainer.random.permutation(len(labels))
        for i in range(0, len(order), 32):
            part = order[i : i + 32]
            trainer.step([windows[j] for j in part], labels[part], rate)
    weights, bias = trainer.weights, float(trainer.bias[1] - trainer.bias[0])
    highest = np.array([_windows(s).max() for s in WordScores(weights).of(documents)]) + bias
    # Words never seen score 0; texts of such words count as harmless.
    unseen = len(labels) // 200 + 1
    scale, shift = _calibrate(np.append(highest, np.full(unseen, bias)), np.append(labels, np.zeros(unseen)))
    return ToxicityModel(weights.astype(np.float32), bias, scale, shift)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one input, by Newton's method with a little shrinkage."""
    mean, spread = logits.mean(), logits.std() + 1e-9
    x = np.stack([(logits - mean) / spread, np.ones(len(logits))], 1)
    w = np.zeros(2)
    for _ in range(25):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-2])
        w -= np.linalg.solve(hessian, x.T @ (p - labels) + 1e-2 * w)
    return float(w[0] / spread), float(w[1] - w[0] * mean / spread)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    A classifier needs no more than a bounded sample: about ``sample_rows`` labelled
    documents, half of them toxic where there are as many, chosen by a hash of doc_id.
    Labels other than 0 and 1 and labels without a document are ignored.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    shares = [min(1.0, sample_rows / 2 / sizes.get(k, 1)) for k in (0, 1)]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.where(draw < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]))
    # At most about sample_rows rows of two numbers each.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "toxic").collect()
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that the whole ``text`` is toxic; 0 for null and empty texts."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = WordScores(model.weights)
        forget_pieces()
        for texts in batches:
            found: list[float] = []
            for i in range(0, len(texts), 256):
                parted = [words_of(t.as_py()) for t in texts[i : i + 256]]
                found += [_windows(s).max() + model.bias if len(s) else -np.inf for s in memo.of(parted)]
            logits = np.array(found)
            scores = _sigmoid(np.where(np.isfinite(logits), logits, 0) * model.scale + model.shift)
            yield pa.array(np.where(np.isfinite(logits), scores, 0.0))

    return score(text)
