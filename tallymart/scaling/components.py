"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the edge count never
increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.scaling.joins import join_dimension
from tallymart.scaling.staging import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node ID in its ``component``."""
    endpoint_columns = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("neighbour"),
    )
    edges = materialize(edges.filter("node > neighbour").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    roots = (
        edges.select("neighbour")
        .distinct()
        .selectExpr("neighbour AS node", "neighbour")
    )
    return edges.unionByName(roots).withColumnRenamed("neighbour", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("neighbour AS node", "node AS larger")
    edges_with_min = join_dimension(
        reversed_edges,
        _find_min_neighbours(edges),
        ["node"],
        spread_by="larger",
        how="left",
    )
    return materialize(
        edges_with_min.selectExpr(
            "larger AS node", "coalesce(smallest, node) AS neighbour"
        ).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = join_dimension(
        edges, _find_min_neighbours(edges), ["node"], spread_by="neighbour"
    )
    return materialize(
        edges_with_min.selectExpr(
            "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
        ).distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, pointing to its root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, is_larger_end)"
    )
    not_converged = F.expr("bool_or(is_larger_end) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()
