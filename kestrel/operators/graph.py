"""Property-graph operators on a pair of DataFrames.

A :class:`Graph` is ``vertices(id, ...)`` with unique ids and ``edges(src, dst, ...)``.
Everything is written with joins and aggregations, so Spark partitions the work by
vertex id; nothing is collected to the driver.  High-degree vertices are handled by
the map-side partial aggregation of ``groupBy`` and, in joins with :func:`splittable`
tables, by adaptive execution, which splits a frequent key over several tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import StepTables

# Attributes given to ids that appear only as edge endpoints.
DEFAULT_VERTEX = {"name": "John Doe", "role": "Missing"}


def splittable(df: DataFrame) -> DataFrame:
    """``df`` without the partitioning it has by a key, for a join with a skewed table.

    Spark joins an aggregated table where it lies and moves only the other side, which
    then can't be split at a frequent key.  With both sides moved for the join, adaptive
    execution splits such a key over several tasks.
    """
    return df.hint("rebalance")


class Graph(NamedTuple):
    vertices: DataFrame
    edges: DataFrame


def smallest_attributes(vertices: DataFrame) -> DataFrame:
    """One row per id: its smallest attribute tuple (first attribute first, NULL lowest)."""
    attrs = [c for c in vertices.columns if c != "id"]
    best = vertices.groupBy("id").agg(F.min(F.struct(*attrs) if attrs else F.lit(True)).alias("a"))
    return best.select("id", *[F.col("a").getField(c).alias(c) for c in attrs])


def _filled(known: Column, column: str, kind, default: dict) -> Column:
    return F.when(known.isNull(), F.lit(default.get(column)).cast(kind)).otherwise(F.col(column)).alias(column)


def graph_build(vertices: DataFrame, edges: DataFrame, default: dict | None = None) -> Graph:
    """One vertex per id of ``vertices`` and of the edge endpoints; edges as given.

    An id listed several times keeps its smallest attributes; an id found only in edges
    gets ``default``.  The endpoints are reduced to distinct ids before they meet the
    listed vertices.
    """
    default = DEFAULT_VERTEX if default is None else default
    ends = edges.select(F.explode(F.array("src", "dst")).alias("_end")).distinct()
    listed = smallest_attributes(vertices)
    joined = listed.join(ends, F.col("id") == F.col("_end"), "full")
    kept = [_filled(F.col("id"), c, vertices.schema[c].dataType, default) for c in listed.columns if c != "id"]
    return Graph(joined.select(F.coalesce("id", "_end").alias("id"), *kept), edges)


def graph_filter_vertices(g: Graph, pred: Column) -> DataFrame:
    return g.vertices.where(pred)


def graph_filter_edges(g: Graph, pred: Column) -> DataFrame:
    return g.edges.where(pred)


def graph_in_degrees(g: Graph) -> DataFrame:
    """Incoming edges per vertex; vertices with none are absent."""
    return g.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def graph_out_degrees(g: Graph) -> DataFrame:
    return g.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def graph_triplets(g: Graph, vertex_cols: list[str] | None = None, default: dict | None = None) -> DataFrame:
    """Every edge with its source's and destination's attributes (``src_*``, ``dst_*``).

    An endpoint that isn't among the vertices gets ``default``, so listed vertices with
    unique ids are enough; the graph needn't be built first."""
    default = DEFAULT_VERTEX if default is None else default
    cols = vertex_cols or [c for c in g.vertices.columns if c != "id"]
    joined, filled = g.edges, []
    for end in ("src", "dst"):
        named = splittable(g.vertices).select(F.col("id").alias(f"_{end}"), *[F.col(c).alias(f"{end}_{c}") for c in cols])
        joined = joined.join(named, F.col(end) == F.col(f"_{end}"), "left")
        for c in cols:
            missing = F.lit(default.get(c)).cast(g.vertices.schema[c].dataType)
            filled.append(F.when(F.col(f"_{end}").isNull(), missing).otherwise(F.col(f"{end}_{c}")).alias(f"{end}_{c}"))
    return joined.select(*g.edges.columns, *filled)


def graph_aggregate_messages(g: Graph, message: Column, agg, to: str = "dst", alias: str = "msg") -> DataFrame:
    """Send ``message`` (an expression over the edge's columns) along every edge to its
    ``dst`` (or ``src``) and reduce per receiver with ``agg`` (e.g. ``F.sum``).
    Vertices receiving nothing are absent."""
    return (
        g.edges.select(F.col(to).alias("id"), message.alias("_m"))
        .where(F.col("_m").isNotNull())
        .groupBy("id")
        .agg(agg(F.col("_m")).alias(alias))
    )


def graph_map_vertices(g: Graph, exprs: dict[str, Column]) -> Graph:
    return Graph(g.vertices.withColumns(exprs), g.edges)


def graph_map_edges(g: Graph, exprs: dict[str, Column]) -> Graph:
    return Graph(g.vertices, g.edges.withColumns(exprs))


def graph_subgraph(g: Graph, vertex_pred: Column) -> Graph:
    """Vertices satisfying ``vertex_pred`` (NULL counts as false) and the edges whose
    two ends are both kept.

    Edges are dropped by anti-joining the removed ids, normally the smaller set, so
    adaptive execution can broadcast it once its real size is known.
    """
    keep = F.coalesce(vertex_pred, F.lit(False))
    kept = g.vertices.where(keep)
    removed = g.vertices.where(~keep).select("id")
    edges = g.edges.join(removed.withColumnRenamed("id", "src"), "src", "left_anti").join(
        removed.withColumnRenamed("id", "dst"), "dst", "left_anti"
    )
    return Graph(kept, edges.select(*g.edges.columns))


def graph_mask(g: Graph, other: Graph) -> Graph:
    """``g`` restricted to the vertex ids and (src, dst) pairs present in ``other``."""
    v = g.vertices.join(other.vertices.select("id"), "id", "left_semi")
    e = g.edges.join(other.edges.select("src", "dst"), ["src", "dst"], "left_semi")
    return Graph(v, e)


def vertex_inner_join(a: DataFrame, b: DataFrame, combine) -> DataFrame:
    """Join two vertex sets on id and combine their values: ``combine(a_value, b_value)``."""
    x = a.select("id", F.col(a.columns[1]).alias("_a"))
    y = b.select("id", F.col(b.columns[1]).alias("_b"))
    return x.join(y, "id", "inner").select("id", combine(F.col("_a"), F.col("_b")).alias("value"))


def vertex_aggregate_by_index(index: DataFrame, messages: DataFrame, agg) -> DataFrame:
    """Reduce ``messages(id, value)`` per id, keeping ids that are in ``index``."""
    reduced = messages.groupBy("id").agg(agg(F.col(messages.columns[1])).alias("value"))
    return reduced.join(index.select("id"), "id", "left_semi")


def graph_clustering(g: Graph) -> DataFrame:
    """``id, contacts, triangles, clustering`` of each vertex; the direction and number of edges don't matter.

    Each contact is turned towards the vertex with more contacts (then the higher id).  A vertex then points to
    at most sqrt(2 * contacts in the graph) others, so pairs of contacts stay few around hubs, too."""
    steps = StepTables(g.edges.sparkSession, "clustering")
    ends = g.edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    ends = steps.write(ends)
    degrees = steps.write(ends.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("contacts")))
    sized = ends
    for end in ("a", "b"):
        sized = sized.join(degrees.select(F.col("id").alias(end), F.struct("contacts", "id").alias(f"{end}_rank")), end)
    low, high = F.least("a_rank", "b_rank"), F.greatest("a_rank", "b_rank")
    turned = steps.write(sized.select(low["id"].alias("low"), high["id"].alias("high"), high.alias("rank")))
    second = turned.select("low", F.col("high").alias("third"), F.col("rank").alias("third_rank"))
    wedges = turned.join(second, "low").where(F.col("rank") < F.col("third_rank")).select("low", "high", "third")
    closing = turned.select(F.col("low").alias("high"), F.col("high").alias("third"))
    corners = wedges.join(closing, ["high", "third"]).select(F.explode(F.array("low", "high", "third")).alias("id"))
    triangles = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    n, t = F.coalesce("contacts", F.lit(0)).cast("bigint"), F.coalesce("triangles", F.lit(0)).cast("bigint")
    pairs = n.cast("double") * (n - 1) / 2
    return g.vertices.select("id").join(degrees, "id", "left").join(triangles, "id", "left").select(
        "id", n.alias("contacts"), t.alias("triangles"), F.when(n > 1, t / pairs).alias("clustering")
    )
