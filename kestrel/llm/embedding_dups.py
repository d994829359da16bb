"""Near-duplicate vectors by collisions on many one-dimensional projections.

Vectors are projected on random directions, and each projection is cut into windows of equal
width at a random offset.  Several projections together form a cell, and there are several
sets of such projections.  Close vectors share a cell in many sets, others hardly ever.  Only
pairs that share enough cells are compared exactly; how many are enough follows from the
share of pairs at the similarity limit that may be missed.

A cell has more projections the more vectors a label has, so that chance meetings stay as rare
as before and work grows little faster than the number of vectors.

Vectors alone in a cell are dropped before any vector is moved.  The others are sorted by
cell and, within it, by one more projection, and cut into blocks.  Only vectors in a window
around each other on that projection are compared, so a crowded cell is shared by several tasks.
Pairs never leave their task: it returns link counts and one link to each vector's group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.iterative import component_labels
from kestrel.session import StepTables

BLOCK_ROWS = 1024
#: Share of the pairs right at the similarity limit that the collision count may miss.
MISSED = 1e-4
#: Number of cells that two vectors must share.
NEEDED = 2
#: Vectors that meet by chance in a cell, on average.
CHANCE_MEETINGS = 0.1
#: Width of a projection's windows, in standard deviations of the difference at the limit.
WINDOW = 7.5
#: Half the window on the sorting projection, in the same unit.
SORT_WINDOW = 4.0
_SEED = 97
_PAIRS_AT_ONCE = 1 << 17


def _same_window(deviation: float, width: float) -> float:
    """Probability that two normal values with a difference of ``deviation`` share a window."""
    ratio = width / deviation
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def cell_plan(vectors: int, min_cosine: float) -> tuple[int, int]:
    """Projections in a cell and sets of cells for a label with ``vectors`` vectors."""
    apart = math.sqrt(max(2 - 2 * min_cosine, 1e-12))
    near, far = _same_window(apart, WINDOW * apart), _same_window(math.sqrt(2), WINDOW * apart)
    size = max(1, math.ceil(math.log(max(vectors, 1) / CHANCE_MEETINGS) / -math.log(far)))
    p, sets = near**size, NEEDED
    while sum(math.comb(sets, c) * p**c * (1 - p) ** (sets - c) for c in range(NEEDED)) > MISSED:
        sets += 1
    return size, sets


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; the largest component is taken out first, so nothing overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sketch(vectors: np.ndarray, plan: tuple[int, int], min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Place of each unit vector on the sorting projection, and its cell in each set."""
    size, sets = plan
    rng = np.random.default_rng([_SEED, vectors.shape[1]])
    place = vectors @ rng.standard_normal(vectors.shape[1])
    width = WINDOW * math.sqrt(max(2 - 2 * min_cosine, 1e-12))
    cells = np.empty((len(vectors), sets), np.int32)
    for s in range(sets):
        along = vectors @ rng.standard_normal((vectors.shape[1], size))
        windows = np.floor(along / width + rng.random(size)).astype(np.int64).astype(np.uint64)
        mixed = (windows * (rng.integers(1 << 62, size=size, dtype=np.uint64) * 2 + 1)).sum(axis=1, dtype=np.uint64)
        cells[:, s] = (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return place, cells


def close_pairs(
    vectors: np.ndarray, cells: np.ndarray, chosen: np.ndarray, place: np.ndarray, first_right: int, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of unit vectors that share enough cells and reach ``min_cosine``.

    Rows are in the order of (``chosen``, cell, ``place``), ``chosen`` being the set whose cell brought
    the row here.  A pair is returned only for the first set in which it shares a cell.  With
    ``first_right`` above 0, rows before it are compared with the others only."""
    n = len(vectors)
    cell = cells[np.arange(n), chosen]
    new = np.r_[False, (chosen[1:] != chosen[:-1]) | (cell[1:] != cell[:-1])]
    reach = SORT_WINDOW * math.sqrt(max(2 - 2 * min_cosine, 1e-12))
    along = np.cumsum(new) * (np.ptp(place) + 2 * reach + 1) + place
    start = np.maximum(np.arange(n) + 1, first_right)
    counts = np.maximum(np.searchsorted(along, along + reach, "right") - start, 0)
    if first_right:
        counts[first_right:] = 0
    ends = np.cumsum(counts)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for low in range(0, int(ends[-1]), _PAIRS_AT_ONCE):
        pair = np.arange(low, min(low + _PAIRS_AT_ONCE, int(ends[-1])))
        i = np.searchsorted(ends, pair, "right")
        j = start[i] + pair - (ends[i] - counts[i])
        shared = cells[i] == cells[j]
        passed = (shared.argmax(axis=1) == chosen[i]) & (np.count_nonzero(shared, axis=1) >= NEEDED)
        i, j = i[passed], j[passed]
        close = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= min_cosine
        found.append((i[close], j[close]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _groups(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest row number that links reach from each row."""
    lowest = np.arange(size)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, i, lowest[j])
        np.minimum.at(lowest, j, lowest[i])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def embedding_components(rows: DataFrame, min_cosine: float = 0.98, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between vectors of equal label and a cosine of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest vec_id that links reach)
    and ``kept`` for every row of ``rows(vec_id, embedding, label)``; other columns are
    ignored.  A row without vec_id or label links with nothing, as does a vector that is
    null, empty or zero or holds a null or non-finite component.  Vectors of different
    lengths aren't compared.  Equal vectors are merged before the search, so a vector
    that fills a large part of the table is one row there.
    """
    steps = StepTables(rows.sparkSession, "embeddings")
    vector = F.col("embedding").cast("array<double>")
    own = rows.select("vec_id", "label", F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(vector), vector).alias("vector"))
    distinct = steps.write(
        own.where(F.col("vector").isNotNull()).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )

    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    plan = cell_plan(largest, min_cosine)

    @F.arrow_udf("struct<place: double, cells: array<int>>")
    def sketched(vectors: pa.Array) -> pa.Array:
        lengths = np.diff(vectors.offsets.to_numpy())
        values, starts = vectors.values.to_numpy(), vectors.offsets.to_numpy()[:-1]
        place, cells = np.empty(len(vectors)), np.empty((len(vectors), plan[1]), np.int32)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            place[rows], cells[rows] = sketch(unit(values[starts[rows, None] + np.arange(length)]), plan, min_cosine)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * plan[1], pa.int32()), pa.array(cells.ravel()))
        return pa.StructArray.from_arrays([pa.array(place), lists], ["place", "cells"])

    # Cells are stored, as each task that meets a pair must see the same ones.
    known_cells = steps.write(distinct.select("*", F.size("vector").alias("size"), sketched("vector").alias("s")).select("*", "s.*").drop("s"))
    cell = ["label", "size", "chosen", "cell"]
    places = known_cells.select("label", "size", "first_id", F.posexplode("cells").alias("chosen", "cell"))
    crowded = places.groupBy(cell).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = steps.write(places.join(crowded, cell, "left_semi").select("first_id", "chosen", "cell"))
    parts = max(1, math.ceil(met.count() / block_rows))
    ordered = met.join(known_cells, "first_id").repartitionByRange(parts, *cell, "place", "first_id")
    blocks = steps.write(ordered.withColumn("block", F.spark_partition_id()))

    # Two blocks share at most one cell: the last of one and the first of the other.
    reach = SORT_WINDOW * math.sqrt(max(2 - 2 * min_cosine, 1e-12))
    spans = steps.write(blocks.groupBy(*cell, "block").agg(F.min("place").alias("low"), F.max("place").alias("high")))
    split = spans.groupBy(cell).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    left = spans.join(split, cell, "left_semi")
    right = left.select(*cell, F.col("block").alias("right"), F.col("low").alias("low2"))
    near = (F.col("block") < F.col("right")) & (F.col("low2") <= F.col("high") + reach)
    pairs = steps.write(left.join(right, cell).where(near).select(*cell, F.col("block").alias("left"), "right"))
    columns = ["left", "right", "block", "chosen", "cell", "place", "first_id", "copies", "size", "label", "vector", "cells"]
    members = blocks.withColumns({"left": F.col("block"), "right": F.col("block")}).select(columns)
    for side in ("left", "right"):
        members = members.unionByName(blocks.join(pairs.withColumn("block", F.col(side)), [*cell, "block"]).select(columns))

    def compare(table: pa.Table) -> pa.Table:
        across = table["left"][0] != table["right"][0]
        ids, copies = table["first_id"].to_numpy(), table["copies"].to_numpy()
        src, dst, links = [], [], []
        # Vectors of different labels or lengths are never compared.
        kind = table.select(["label", "size"]).to_pandas().groupby(["label", "size"], sort=False).ngroup().to_numpy()
        for k in range(kind.max() + 1):
            rows = np.flatnonzero(kind == k)
            part = table.take(pa.array(rows))
            order = np.lexsort([part[c].to_numpy() for c in ("place", "cell", "chosen", "block")])
            rows, part = rows[order], part.take(pa.array(order))
            vectors = unit(part["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1))
            cells = part["cells"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            first_right = int((part["block"].to_numpy() == part["left"].to_numpy()).sum()) if across else 0
            i, j = close_pairs(vectors, cells, part["chosen"].to_numpy(), part["place"].to_numpy(), first_right, min_cosine)
            # A vector may be here for several cells; its links are added up.
            own_ids, number = np.unique(ids[rows], return_inverse=True)
            count = np.bincount(number[i], copies[rows][j], len(own_ids)) + np.bincount(number[j], copies[rows][i], len(own_ids))
            linked = np.flatnonzero(count)
            src.append(own_ids[linked])
            dst.append(own_ids[_groups(len(own_ids), number[i], number[j])[linked]])
            links.append(count[linked].astype(np.int64))
        return pa.table({"src": np.concatenate(src), "dst": np.concatenate(dst), "links": np.concatenate(links)})

    found = steps.write(members.groupBy("left", "right").applyInArrow(compare, "src long, dst long, links long"))
    for done in (known_cells, met, blocks, spans, pairs):
        steps.drop(done)
    labels = component_labels(found.select("src", "dst")).withColumnRenamed("id", "first_id")
    counts = found.groupBy(F.col("src").alias("first_id")).agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "first_id", "left").join(labels, "first_id", "left")
    known = known.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    judged = own.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").cast("long").alias("component_id")
    )
    return judged.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
