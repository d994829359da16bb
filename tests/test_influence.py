"""Influence ranks against a solution by dense linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from kestrel.operators.graph import Graph
from kestrel.operators.iterative import NotConvergedError, graph_influence
from kestrel.plans import graph_jobs as gj
from kestrel.session import StepTables

from table_checks import rows_of, tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_influence_matches_the_exact_solution(spark, scale):
    g = gj.people_graph(spark, tables(scale))
    ids = sorted(r[0] for r in rows_of(g.vertices))
    place = {v: i for i, v in enumerate(ids)}
    links = np.zeros((len(ids), len(ids)))
    for src, dst in rows_of(g.edges.select("src", "dst")):
        links[place[dst], place[src]] += 1
    shares = links / np.maximum(links.sum(axis=0), 1)
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * shares, np.full(len(ids), 0.15))
    exact *= len(ids) / exact.sum()
    got = dict(rows_of(gj.person_influence_ranks_job(spark, tables(scale))))
    assert sorted(got) == ids
    assert np.allclose([got[v] for v in ids], exact, rtol=1e-3, atol=0)


def test_too_few_rounds_fail(spark):
    with pytest.raises(NotConvergedError):
        graph_influence(gj.people_graph(spark, tables("sf0.001")), max_rounds=1)


def test_rounds_do_not_broadcast(spark, monkeypatch):
    plans, write = [], StepTables.write

    def planned(self, df, partition_by=None):
        if partition_by == "moving":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, df, partition_by)

    monkeypatch.setattr(StepTables, "write", planned)
    edges = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "src long, dst long")
    graph_influence(Graph(spark.range(1, 4), edges))
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans[1:])
