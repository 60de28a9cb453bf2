"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Each step is an aggregation and a join that handles skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, given edges (`a`, `b`) of any orderable type.

    The minimum nodes themselves are omitted from the result.
    """
    graph = materialize(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while not _is_star_forest(graph):
        graph = materialize(_small_star(materialize(_large_star(graph))))
    return graph.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    joined = lookup_join(
        edges,
        _min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined = lookup_join(edges, _min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return materialize(aggregate(edges, ["node"], least="min(parent)"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        aggregate(endpoints, ["node"], unsettled="bool_or(is_child) AND count(*) > 1")
        .filter("unsettled")
        .isEmpty()
    )
