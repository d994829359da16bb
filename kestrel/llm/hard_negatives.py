"""Mines hard negatives: vectors of other labels that lie about as close as a positive.

Vectors are searched by Fagin's threshold algorithm.  Every dimension has a list of the
vectors sorted by that component.  An anchor reads all lists at once, from the top where its
own component is positive and from the bottom where it is negative, and works out the whole
score of each vector that it meets.  No vector still unread can score higher than the
components last read allow together.  Once that falls below the last place of every list of
results, the rest need not be read.

Anchors are compared with all rows block by block: a task holds one block of each, with the
lists of its rows, and returns a few results for each anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import StepTables

SCALE = 256
#: A task holds at most about so many anchors, and as many other rows.
BLOCK_ROWS = 8192
_FIRST_READ = 64
_LONGS = np.iinfo(np.int64)

FOUND = "anchor long, target long, positive_id long, positive_score long, row long, vec_id long, score long"


class SortedLists:
    """Vectors of whole numbers with, for each dimension, their order by that component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = np.argsort(vectors.T, axis=1, kind="stable").astype(np.int32)
        self._largest = np.abs(vectors).max(initial=0)

    def scores(self, vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products; those that no 64-bit number can hold become the nearest one."""
        if self._largest * np.abs(anchor).sum() < 2**53:  # exact in double precision
            return (vectors @ anchor).astype(np.int64)
        whole = [int(a) for a in anchor]
        exact = (sum(int(x) * a for x, a in zip(v, whole)) for v in vectors)
        return np.array([min(max(s, _LONGS.min), _LONGS.max) for s in exact], np.int64)

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of vectors among which are the ``k`` best of each window.

        A window is a lowest and a highest score; ``wanted`` marks the rows that may be found.
        All rows that tie with a window's last place are there."""
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        size, read, step = len(wanted), 0, _FIRST_READ
        waiting = wanted.copy()
        while read < size and waiting.any():
            until = min(size, read + step)
            high, low = self.lists[up, size - until : size - read], self.lists[down, read:until]
            met = np.zeros(size, bool)
            met[high.ravel()] = met[low.ravel()] = True
            if not len(up) and not len(down):  # every vector scores 0
                met[:] = True
            new = np.flatnonzero(met & waiting)
            waiting[new] = False
            rows, scores = np.append(rows, new), np.append(scores, self.scores(self.vectors[new], anchor))
            edge = np.zeros((1, len(anchor)))
            edge[0, up], edge[0, down] = self.vectors[high[:, 0], up], self.vectors[low[:, -1], down]
            threshold = self.scores(edge, anchor)[0]
            if all(threshold < _last_place(scores, window, k) for window in windows):
                break
            read, step = until, 2 * step
        return rows, scores


def _last_place(scores: np.ndarray, window: tuple[int, int], k: int) -> int:
    """The window's k-th best score, or its lowest while fewer have been found."""
    inside = scores[(scores >= window[0]) & (scores <= window[1])]
    return np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else window[0]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _search_blocks(k: int, share: tuple[int, int]):
    """Function that finds each anchor's ``k`` best rows in a block: rows of its own label, or,
    where the anchor lists positives, rows of other labels in each positive's window."""

    def search(anchors: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        # A side without rows has no columns either.
        sizes = set(anchors["size"].to_pylist()) & set(block["size"].to_pylist()) if anchors.num_rows and block.num_rows else ()
        for size in sorted(sizes):
            own, rows = (t.filter(pc.equal(t["size"], size)) for t in (anchors, block))
            lists = SortedLists(_matrix(rows["vector"], size))
            labels, numbers = np.array(rows["label"].to_pylist()), rows["row"].to_numpy()
            ids = rows["vec_id"].to_pylist()
            places = np.array([_LONGS.max if i is None else i for i in ids])
            for anchor, row, label, positives in zip(_matrix(own["vector"], size), own["row"].to_pylist(), own["label"].to_pylist(), own["positives"].to_pylist()):
                if positives is None:
                    wanted = (labels == label) & (numbers != row)
                    targets = [{"vec_id": None, "score": None}]
                    windows = [(_LONGS.min, _LONGS.max)]
                else:
                    wanted, targets = labels != label, positives
                    windows = [(-(-share[0] * p["score"] // 100), share[1] * p["score"] // 100) for p in positives]
                at, scores = lists.search(anchor, wanted, windows, k)
                order = np.lexsort((numbers[at], places[at], -scores))
                at, scores = at[order], scores[order]
                for number, (target, (low, high)) in enumerate(zip(targets, windows)):
                    for i in np.flatnonzero((scores >= low) & (scores <= high))[:k].tolist():
                        found.append((row, number, target["vec_id"], target["score"], int(numbers[at[i]]), ids[at[i]], int(scores[i])))
        columns = list(zip(*found)) or [[]] * 7
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in FOUND.split(", ")])

    return search


def _best(anchors: DataFrame, rows: DataFrame, blocks: int, groups: int, k: int, share: tuple[int, int]) -> DataFrame:
    """The ``k`` best finds of every anchor, or of each of its positives, over all blocks."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.select("*", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("group"), every(blocks).alias("block"))
    # Both sides come from one table; a cogroup mixes up columns that they share, so these are renamed.
    held = rows.select(*[F.col(c).alias(f"{c}_") for c in rows.columns], every(groups).alias("group_")).toDF(*rows.columns, "group")
    keys = ("group", "block")
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(_search_blocks(k, share), FOUND)
    place = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
    share: tuple[int, int] = (80, 100), scale: int = SCALE, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Hard negatives of every anchor and positive in ``rows(vec_id, embedding, label)``.

    Components are rounded down to multiples of 1/``scale`` and count as whole numbers, so
    scores are exact.  An anchor's positives are the ``positives`` rows of its label with the
    highest scores; the negatives of each are the ``negatives`` highest-scoring rows of other
    labels whose score lies between the two percentages ``share`` of the positive's.  Equal
    scores go by vec_id, nulls last.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows with a null label, or a vector that is null or empty or holds a
    null or non-finite component, take no part.  Repeated rows count once; vectors of
    different lengths aren't compared; other columns are ignored.
    """
    steps = StepTables(rows.sparkSession, "hard_negatives")
    vector = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    own = rows.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), whole.alias("vector"))
    distinct = steps.write(own.distinct().withColumn("size", F.size("vector")))
    sorted_rows = distinct.repartitionByRange(max(1, math.ceil(distinct.count() / block_rows)), "size", "label", F.xxhash64("vec_id", "vector"))
    # Row numbers are stored, so a repeated task can't number rows anew.
    numbered = steps.write(sorted_rows.select("*", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("row")))
    blocks, count = numbered.agg(F.coalesce(F.max("block"), F.lit(0)) + 1, F.count_if("is_anchor")).first()
    groups = max(1, math.ceil(count / block_rows))
    held = numbered.select("block", "row", "vec_id", "label", "size", "vector")
    anchors = numbered.where("is_anchor").select("row", "vec_id", "label", "size", "vector")
    anything = F.lit(None).cast("array<struct<vec_id: long, score: long>>")
    nearest = _best(anchors.withColumn("positives", anything), held, blocks, groups, positives, share)
    listed = F.transform(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))), lambda p: F.struct(p["vec_id"], p["score"]))
    own_label = steps.write(nearest.groupBy(F.col("anchor").alias("row")).agg(listed.cast("array<struct<vec_id: long, score: long>>").alias("positives")))
    found = _best(anchors.join(own_label, "row"), held, blocks, groups, negatives, share)
    named = found.join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    result = steps.write(named.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    for step in (distinct, numbered, own_label):
        steps.drop(step)
    return result
