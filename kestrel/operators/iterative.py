"""Iterative graph algorithms: connected components, a Pregel loop, shortest paths.

Every round ends by writing its state as a table in the session's shared folder
(:class:`kestrel.session.StepTables`) and reading it back.  That cuts the lineage, so
plans do not grow with the number of rounds, and a lost executor only costs the
current round.  (Chained ``DataFrame.checkpoint()`` calls were measured to make each
round's planning time double, so they are not used here.)  Only the changing side -
the active vertices and their messages - is joined against the edge table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.graph import Graph, splittable
from kestrel.session import StepTables


class NotConvergedError(RuntimeError):
    """Raised when an iteration has not settled within its round limit."""


# ---------------------------------------------------------------------------
# Connected components: alternating large-star / small-star
# (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014)
# ---------------------------------------------------------------------------


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected pairs (u, v) with u > v; self-loops dropped."""
    pairs = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    return pairs.where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of x to the smallest id around x."""
    both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    low = both.groupBy("x").agg(F.least(F.col("x"), F.min("y")).alias("m"))
    # Duplicates are left in: the small-star step is insensitive to them and
    # removes them with its own final distinct.
    joined = both.join(splittable(low), "x").where(F.col("y") > F.col("x"))
    return joined.select(F.col("y").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    """Link x and its smaller neighbours to the smallest of them."""
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    moved = e.join(splittable(low), "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _with_star_flag(e: DataFrame) -> DataFrame:
    """Mark the pairs that keep the pair set from being a forest of stars.

    A pair (u, v) is unsettled when u has more than one parent or v is itself
    somebody's child.  When no pair is unsettled, every component is one star whose
    centre is its smallest id, which is exactly the fixed point of the two steps.
    """
    parents = splittable(e.groupBy("u").agg(F.count(F.lit(1)).alias("_parents")))
    children = parents.select(F.col("u").alias("_child"))
    flagged = e.join(parents, "u").join(children, F.col("v") == F.col("_child"), "left")
    return flagged.select("u", "v", ((F.col("_parents") > 1) | F.col("_child").isNotNull()).alias("unsettled"))


def component_labels(pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component)`` for every id of ``pairs(src, dst)`` that isn't its component's
    smallest, which is ``component``.

    Each round is one large-star and one small-star step over the current pair set,
    written as one table split by the star test of :func:`_with_star_flag`; the loop
    ends as soon as no unsettled pair was written (a directory check, no extra Spark
    job).  Every non-minimal vertex then points straight at its component's
    minimum.  The number of rounds grows with log^2 of the vertex count, not with
    the graph's diameter.
    """
    steps = StepTables(pairs.sparkSession, "components")
    # The input pairs are not tested: the first round always runs.
    current = steps.write(_undirected(pairs))
    for done in range(max_rounds + 1):
        if done > 0 and not steps.has_rows(current, "unsettled"):
            break
        if done == max_rounds:
            raise NotConvergedError(f"connected components did not settle in {max_rounds} rounds")
        pairs = current.select("u", "v")
        nxt = steps.write(_with_star_flag(_small_star(_large_star(pairs))), partition_by="unsettled")
        steps.drop(current)
        current = nxt
    return current.select(F.col("u").alias("id"), F.col("v").alias("component"))


def graph_connected_components(g: Graph, max_rounds: int = 200) -> DataFrame:
    """``(id, component)``: the smallest id of each vertex's weakly connected component."""
    labels = component_labels(g.edges, max_rounds)
    labelled = g.vertices.select("id").join(labels, "id", "left")
    return labelled.select("id", F.coalesce("component", "id").alias("component"))


# ---------------------------------------------------------------------------
# Pregel
# ---------------------------------------------------------------------------


class _Values:
    """The vertices' values: a base that is written once, and the updates of later supersteps.

    Updates of single supersteps are merged ``MERGED`` at a time, those again, and so on.  A
    value is thus rewritten a logarithmic number of times, and only if it changed; few tables
    have to be read to find the newest."""

    MERGED = 8

    def __init__(self, steps: StepTables, start: DataFrame):
        self._steps = steps
        self._levels: list[list[DataFrame]] = []
        self._superstep = 0
        self.base = steps.write(start)
        self.written: list[int] = []  # bytes of each superstep's update

    def _newest(self, updates: list[DataFrame]) -> DataFrame:
        rows = self._steps.together(updates)
        return rows.groupBy("id").agg(F.max_by("value", "_superstep").alias("value"), F.max("_superstep").alias("_superstep"))

    def of(self, ids: DataFrame) -> DataFrame:
        """``ids`` with each id's ``value``; ids that are no vertex go."""
        found = ids.join(self.base.select("id", F.col("value").alias("_first")), "id")
        updates = [update for level in self._levels for update in level]
        if not updates:
            return found.withColumnRenamed("_first", "value")
        newest = self._newest(updates).withColumnRenamed("value", "_newest")
        value = F.when(F.col("_superstep").isNotNull(), F.col("_newest")).otherwise(F.col("_first"))
        return found.join(newest, "id", "left").withColumn("value", value).drop("_first", "_newest", "_superstep")

    def update(self, changed: DataFrame) -> DataFrame | None:
        """Store new values and return them; None if there are none."""
        self._superstep += 1
        stored = self._steps.write_if_any(changed.select("id", "value", F.lit(self._superstep).alias("_superstep")))
        if stored is None:
            return None
        self.written.append(self._steps.bytes_of(stored))
        merged, level = stored, 0
        while True:
            if level == len(self._levels):
                self._levels.append([])
            self._levels[level].append(merged)
            if len(self._levels[level]) < self.MERGED:
                return stored
            merged = self._steps.write(self._newest(self._levels[level]))
            # The latest update is still read by the next superstep.
            for old in self._levels[level]:
                if old is not stored:
                    self._steps.drop(old)
            self._levels[level] = []
            level += 1


def _received(frontier: DataFrame, edges: DataFrame, values: _Values, send, merge) -> DataFrame:
    """``(id, value, _msg)``: what the frontier sends along its out-edges, merged per receiver."""
    out = frontier.select(F.col("id").alias("src"), F.col("value").alias("_sv")).join(edges, "src")
    out = values.of(out.withColumnRenamed("dst", "id")).withColumnsRenamed({"id": "dst", "value": "_dv"})
    sent = out.select(F.col("dst").alias("id"), F.col("_dv"), send(F.col("_sv"), F.col("_dv"), edges).alias("_m"))
    return sent.where(F.col("_m").isNotNull()).groupBy("id").agg(F.any_value("_dv").alias("value"), merge(F.col("_m")).alias("_msg"))


def graph_pregel(
    g: Graph,
    initial: Column,
    initial_message: Column,
    update: Callable[[Column, Column], Column],
    send: Callable[[Column, Column, DataFrame], Column],
    merge: Callable[[Column], Column],
    max_iter: int = 1000,
) -> DataFrame:
    """Vertex-centric iteration; returns ``(id, value)``.

    * ``initial``: expression over the vertex columns giving each vertex's start value;
      every vertex then gets ``update(value, initial_message)``.
    * ``send(src_value, dst_value, edges)``: message from an edge's source to its
      destination, NULL for none (``edges`` gives access to the edge columns).
    * ``merge``: aggregate that reduces the messages a vertex receives (``F.min`` ...).
    * ``update(value, message)``: new value of a vertex that received a message.

    In the first superstep every edge may send; afterwards only the out-edges of
    vertices that were updated.  Stops when no message is sent and raises
    :class:`NotConvergedError` if messages are still flowing after ``max_iter``
    supersteps.

    Each superstep joins the edges with the vertices updated in the last one and writes the
    vertices that it updates, no others (:class:`_Values`).
    """
    steps = StepTables(g.vertices.sparkSession, "pregel")
    edges = steps.write(g.edges)
    values = _Values(steps, g.vertices.select("id", update(initial, initial_message).alias("value")))
    frontier = values.base
    for _ in range(max_iter):
        received = _received(frontier, edges, values, send, merge)
        frontier = values.update(received.select("id", update(F.col("value"), F.col("_msg")).alias("value")))
        if frontier is None:
            break
    else:
        if not _received(frontier, edges, values, send, merge).isEmpty():
            raise NotConvergedError(f"pregel still sending messages after {max_iter} supersteps")
    steps.drop(edges)
    return values.of(values.base.select("id"))


def graph_shortest_paths(
    g: Graph, source: int | None, weight: str | None = "weight", max_iter: int = 1000
) -> DataFrame:
    """``(id, distance)``: least total weight of a directed path from ``source``.

    0.0 for the source, +Infinity when unreachable or when ``source`` is NULL or not a vertex.
    ``weight=None`` makes every edge cost 1.0 (hop counts).  Relaxation is strict, so
    with non-negative weights the loop ends after at most as many supersteps as
    the longest shortest path has edges; ``max_iter`` is the caller's bound.
    """
    inf = F.lit(float("inf"))
    cost = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    edges = g.edges.select("src", "dst", cost.alias("_w"))
    # Parallel edges count by their cheapest; a self-loop can never shorten a path.
    edges = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min("_w").alias("_w"))
    result = graph_pregel(
        Graph(g.vertices.select("id"), edges),
        initial=F.when(F.col("id") == F.lit(source).cast("long"), F.lit(0.0)).otherwise(inf),
        initial_message=inf,
        update=lambda value, m: F.least(value, m),
        send=lambda sv, dv, e: F.when(sv + F.col("_w") < dv, sv + F.col("_w")),
        merge=F.min,
        max_iter=max_iter,
    )
    return result.select("id", F.col("value").alias("distance"))


def min_reaching_id(g: Graph, max_iter: int = 1000) -> DataFrame:
    """``(id, min_reaching_id)``: the smallest id from which a directed path leads to
    each vertex (the vertex itself included), computed with :func:`graph_pregel`."""
    big = F.lit(2**63 - 1)
    result = graph_pregel(
        Graph(g.vertices.select("id"), g.edges.select("src", "dst")),
        initial=F.col("id"),
        initial_message=big,
        update=lambda value, m: F.least(value, m),
        send=lambda sv, dv, e: F.when(sv < dv, sv),
        merge=F.min,
        max_iter=max_iter,
    )
    return result.select("id", F.col("value").alias("min_reaching_id"))


# ---------------------------------------------------------------------------
# Influence (PageRank)
# ---------------------------------------------------------------------------


def graph_influence(g: Graph, damping: float = 0.85, accuracy: float = 5e-4, max_rounds: int = 300) -> DataFrame:
    """``(id, influence)``: who links to a vertex, and how influential those are.

    Solves ``x(v) = 1 - damping + damping * sum(x(u) / links leaving u)`` over all links
    from any u to v and scales the values to a mean of 1.  Every row of the edges is a link.

    Once no value changes by more than ``accuracy * (1 - damping) / (1 + accuracy)`` in a
    round, every value is within that relative ``accuracy`` of the solution: the values times
    ``1 + accuracy`` then only fall under a further round and those times ``1 - accuracy``
    only rise, so the solution lies between.  Raises :class:`NotConvergedError` if that takes
    more than ``max_rounds`` rounds.
    """
    steps = StepTables(g.vertices.sparkSession, "influence")
    links = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    leaving = splittable(g.edges.groupBy("src").agg(F.count(F.lit(1)).alias("leaving")))
    shares = steps.write(links.join(leaving, "src").select("src", "dst", (damping * F.col("links") / F.col("leaving")).alias("share")))
    limit = accuracy * (1 - damping) / (1 + accuracy)
    values = steps.write(g.vertices.select("id", F.lit(1.0).alias("value"), F.lit(True).alias("moving")), partition_by="moving")
    for _ in range(max_rounds):
        if not steps.has_rows(values, "moving"):
            break
        # Small tables would be broadcast in every round, which adds up in the driver.
        sent = shares.join(values.select(F.col("id").alias("src"), "value").hint("merge"), "src")
        received = sent.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * F.col("value")).alias("received"))
        following = values.join(received.hint("merge"), "id", "left").select(
            "id", F.col("value").alias("before"), (1 - damping + F.coalesce("received", F.lit(0.0))).alias("value")
        )
        moved = following.select("id", "value", (F.abs(F.col("value") - F.col("before")) > limit).alias("moving"))
        values = steps.replace(values, moved, partition_by="moving")
    if steps.has_rows(values, "moving"):
        raise NotConvergedError(f"influence did not settle in {max_rounds} rounds")
    steps.drop(shares)
    mean = values.agg(F.avg("value")).first()[0]
    return values.select("id", (F.col("value") / F.lit(mean)).alias("influence"))
