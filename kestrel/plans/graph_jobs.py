"""Jobs over the people graph (``vertices``, ``edges``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.graph import (
    DEFAULT_VERTEX,
    Graph,
    graph_build,
    graph_clustering,
    graph_in_degrees,
    graph_mask,
    graph_subgraph,
    graph_triplets,
    smallest_attributes,
)
from kestrel.operators.iterative import graph_connected_components, graph_influence, graph_shortest_paths, min_reaching_id
from kestrel.sources.tables import read_table

PLACEHOLDER_ROLE = DEFAULT_VERTEX["role"]


def people_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """The built people graph: every id of ``vertices`` and of edge endpoints."""
    return graph_build(read_table(spark, tables_dir, "vertices"), read_table(spark, tables_dir, "edges"))


def is_real_person() -> Column:
    """Role is not exactly the placeholder role (NULL roles are real people)."""
    return ~F.col("role").eqNullSafe(F.lit(PLACEHOLDER_ROLE))


def busiest_source(g: Graph) -> int | None:
    """The vertex with the most outgoing edges, lowest id first (one small aggregate)."""
    row = (
        g.edges.groupBy("src")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("src"))
        .select("src")
        .first()
    )
    return None if row is None else int(row[0])


def graph_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_graph(spark, tables_dir).vertices


def edge_triplets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = smallest_attributes(read_table(spark, tables_dir, "vertices"))
    t = graph_triplets(Graph(listed, read_table(spark, tables_dir, "edges")), ["name", "role"])
    return t.select("src", "dst", "relation", "weight", "src_name", "src_role", "dst_name", "dst_role")


def in_degrees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_in_degrees(people_graph(spark, tables_dir))


def incoming_weight_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = people_graph(spark, tables_dir)
    return (
        g.edges.groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("weight").alias("weight_sum"))
    )


def vertex_role_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = people_graph(spark, tables_dir)
    return g.vertices.groupBy("role").agg(F.count(F.lit(1)).alias("vertices"))


def backward_edge_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = read_table(spark, tables_dir, "edges")
    return edges.where(F.col("src") > F.col("dst")).agg(F.count(F.lit(1)).alias("edges"))


def role_subgraph(g: Graph) -> Graph:
    """People whose role is not the placeholder, and the edges between them."""
    return graph_subgraph(g, is_real_person())


def role_subgraph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return role_subgraph(people_graph(spark, tables_dir)).edges.select("src", "dst", "relation", "weight")


def role_subgraph_vertices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return role_subgraph(people_graph(spark, tables_dir)).vertices.select("id", "name", "role")


def connected_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_connected_components(people_graph(spark, tables_dir))


def valid_components(g: Graph, vertex_pred: Column | None = None) -> DataFrame:
    """Components found on the whole graph, then shown only for the vertices that
    satisfy ``vertex_pred`` (default: real people).  Hidden vertices still join
    components and can supply their label, because they are masked afterwards."""
    labelled = Graph(graph_connected_components(g), g.edges)
    kept = graph_subgraph(g, is_real_person() if vertex_pred is None else vertex_pred)
    return graph_mask(labelled, kept).vertices.select("id", "component")


def valid_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the full graph, shown only for real people (placeholders hidden)."""
    return valid_components(people_graph(spark, tables_dir))


def shortest_paths_job(spark: SparkSession, tables_dir: str, source: int | None = None, max_iter: int = 10000) -> DataFrame:
    """Weighted distances from ``source`` (default: the vertex with the most out-edges)."""
    g = people_graph(spark, tables_dir)
    src = busiest_source(g) if source is None else source
    return graph_shortest_paths(g, src, "weight", max_iter)


def hop_distances_job(spark: SparkSession, tables_dir: str, source: int | None = None, max_iter: int = 10000) -> DataFrame:
    """Fewest directed edges from ``source`` (default: the vertex with the most out-edges)."""
    g = people_graph(spark, tables_dir)
    src = busiest_source(g) if source is None else source
    return graph_shortest_paths(g, src, None, max_iter)


def person_influence_ranks_job(spark: SparkSession, tables_dir: str, max_rounds: int = 300) -> DataFrame:
    """Influence of every person, 1 on average."""
    return graph_influence(people_graph(spark, tables_dir), max_rounds=max_rounds)


def person_clustering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each person's contacts are in contact with each other."""
    return graph_clustering(people_graph(spark, tables_dir))


def vertex_index_sum_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index A = rows per listed id; B = incoming weights; A joined to sum(B) by id, a + b."""
    vertices = read_table(spark, tables_dir, "vertices")
    edges = read_table(spark, tables_dir, "edges")
    a = vertices.groupBy("id").agg(F.count(F.lit(1)).alias("a"))
    b = edges.groupBy(F.col("dst").alias("id")).agg(F.sum("weight").alias("b"))
    return a.join(b, "id", "inner").select("id", (F.col("a") + F.col("b")).alias("total"))


def vertex_program_iteration_job(spark: SparkSession, tables_dir: str, max_iter: int = 10000) -> DataFrame:
    """Generic Pregel loop over the built graph: per person, the smallest id that reaches them."""
    return min_reaching_id(people_graph(spark, tables_dir), max_iter)


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results, used to test the jobs above.
# ---------------------------------------------------------------------------

GRAPH_BUILD_DUCKDB = """
WITH listed AS (
  SELECT id, name, role,
         row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS FIRST, role ASC NULLS FIRST) AS rn
  FROM vertices
),
ends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT id, name, role FROM listed WHERE rn = 1
UNION ALL
SELECT id, 'John Doe', 'Missing' FROM ends WHERE id NOT IN (SELECT id FROM vertices)
"""

_BUILT = "WITH built AS (" + GRAPH_BUILD_DUCKDB + ")\n"

EDGE_TRIPLETS_DUCKDB = (
    _BUILT
    + """SELECT e.src, e.dst, e.relation, e.weight, s.name AS src_name, s.role AS src_role,
       d.name AS dst_name, d.role AS dst_role
FROM edges e JOIN built s ON s.id = e.src JOIN built d ON d.id = e.dst
"""
)

IN_DEGREES_DUCKDB = "SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst"

INCOMING_WEIGHT_SUM_DUCKDB = "SELECT dst AS id, count(*) AS messages, sum(weight) AS weight_sum FROM edges GROUP BY dst"

VERTEX_ROLE_COUNTS_DUCKDB = _BUILT + "SELECT role, count(*) AS vertices FROM built GROUP BY role"

BACKWARD_EDGE_COUNT_DUCKDB = "SELECT count(*) AS edges FROM edges WHERE src > dst"

ROLE_SUBGRAPH_DUCKDB = (
    _BUILT
    + """, kept AS (SELECT id FROM built WHERE role IS DISTINCT FROM 'Missing')
SELECT src, dst, relation, weight FROM edges
WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)
"""
)

ROLE_SUBGRAPH_VERTICES_DUCKDB = _BUILT + "SELECT id, name, role FROM built WHERE role IS DISTINCT FROM 'Missing'"

VERTEX_INDEX_SUM_JOIN_DUCKDB = """
WITH a AS (SELECT id, count(*) AS a FROM vertices GROUP BY id),
b AS (SELECT dst AS id, sum(weight) AS b FROM edges GROUP BY dst)
SELECT a.id, a.a + b.b AS total FROM a JOIN b ON a.id = b.id
"""

# Minimum-label propagation to a fixed point (a keyed recursive CTE keeps one label
# per id and only re-emits labels that decreased).
CONNECTED_COMPONENTS_DUCKDB = """
WITH RECURSIVE built AS (""" + GRAPH_BUILD_DUCKDB + """),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
lab(id, c) USING KEY (id) AS (
  SELECT id, id FROM built
  UNION
  (SELECT u.b, min(l.c) FROM lab l JOIN und u ON u.a = l.id JOIN recurring.lab r ON r.id = u.b
   GROUP BY u.b, r.c HAVING min(l.c) < r.c)
)
SELECT id, c AS component FROM lab
"""

VALID_COMPONENTS_DUCKDB = (
    "SELECT c.id, c.component FROM (" + CONNECTED_COMPONENTS_DUCKDB + ") c "
    "JOIN (" + GRAPH_BUILD_DUCKDB + ") b ON b.id = c.id WHERE b.role IS DISTINCT FROM 'Missing'"
)

# Bellman-Ford from the vertex with the most out-edges (lowest id first); {cost} is
# the edge cost expression.
_DISTANCES_DUCKDB = """
WITH RECURSIVE built AS (""" + GRAPH_BUILD_DUCKDB + """),
source AS (SELECT src AS id FROM edges GROUP BY src ORDER BY count(*) DESC, src ASC LIMIT 1),
sp(id, d) USING KEY (id) AS (
  SELECT id, 0.0::DOUBLE FROM source
  UNION
  (SELECT e.dst, min(s.d + {cost}) FROM sp s JOIN edges e ON e.src = s.id
   LEFT JOIN recurring.sp r ON r.id = e.dst
   GROUP BY e.dst, r.d HAVING min(s.d + {cost}) < coalesce(r.d, 'inf'::DOUBLE))
)
SELECT b.id, coalesce(sp.d, 'inf'::DOUBLE) AS distance FROM built b LEFT JOIN sp ON sp.id = b.id
"""
SHORTEST_PATHS_DUCKDB = _DISTANCES_DUCKDB.replace("{cost}", "e.weight")
HOP_DISTANCES_DUCKDB = _DISTANCES_DUCKDB.replace("{cost}", "1.0")

MIN_REACHING_ID_DUCKDB = """
WITH RECURSIVE built AS (""" + GRAPH_BUILD_DUCKDB + """),
lab(id, c) USING KEY (id) AS (
  SELECT id, id FROM built
  UNION
  (SELECT e.dst, min(l.c) FROM lab l JOIN edges e ON e.src = l.id JOIN recurring.lab r ON r.id = e.dst
   GROUP BY e.dst, r.c HAVING min(l.c) < r.c)
)
SELECT id, c AS min_reaching_id FROM lab
"""

PERSON_CLUSTERING_DUCKDB = """
WITH ends AS (SELECT DISTINCT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
people AS (SELECT id FROM vertices UNION SELECT src FROM edges UNION SELECT dst FROM edges),
contacts AS (SELECT a AS id, count(*) AS n FROM ends GROUP BY a),
closed AS (
  SELECT x.a AS id, count(*) AS n FROM ends x JOIN ends y ON x.a = y.a AND x.b < y.b JOIN ends z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT p.id, coalesce(c.n, 0) AS contacts, coalesce(t.n, 0) AS triangles,
       CASE WHEN c.n > 1 THEN coalesce(t.n, 0) / (c.n * (c.n - 1) / 2) END AS clustering
FROM people p LEFT JOIN contacts c USING (id) LEFT JOIN closed t USING (id)
"""
