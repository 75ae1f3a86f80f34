"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014).

Each step preserves the components and never increases the edge count. Its output is materialized in shared storage
to truncate lineage, so losing an executor requires recomputing at most one step.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedcast.operators.joins import salted_join
from seedcast.storage.workspace import stage, stage_with_metrics


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or both a parent and a child, with their minimum parent as `least`."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    is_unconverged = F.expr("count(parent) > 0 AND count(*) > 1 AS is_unsettled")
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("least"), is_unconverged
    )
    return nodes.filter("is_unsettled").select("node", "least")


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent and link its other parents to that parent."""
    joined = salted_join(edges, unsettled, ["node"], "left")
    return joined.selectExpr(
        "if(least < parent, parent, node) AS node", "coalesce(least, parent) AS parent"
    )


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reparent each node's children to its minimum parent."""
    joined = salted_join(
        edges, unsettled.withColumnRenamed("node", "parent"), ["parent"], "left"
    )
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the minimum node of its component as `root`.

    Edges must point from a `node` to a smaller `parent`. Root nodes have no row of their own in the result.
    """
    steps = cycle([_small_star, _large_star])
    while True:
        edges = stage(edges.select("node", "parent").distinct())
        unconverged, metrics = stage_with_metrics(
            _find_unconverged_nodes(edges), n_nodes="1"
        )
        if not metrics["n_nodes"]:
            return edges.withColumnRenamed("parent", "root")
        edges = next(steps)(edges, unconverged)
