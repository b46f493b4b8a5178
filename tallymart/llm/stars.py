"""Connected components of the near-duplicate graph, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Nodes are structs of ``id`` and
``key``. Minimum neighbours are grouped by the struct but joined on its fields. This forces a separate shuffle on
each side of the join, which lets adaptive query execution split a high-degree node's edges across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.scaling.staging import materialize


def find_connected_components(edge_list: DataFrame, n_partitions: int) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted. Each large-star/small-star iteration runs as one job, and its
    output is coalesced to ``n_partitions`` and materialized.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("neighbour"),
    )
    while True:
        edges = materialize(edges.distinct().coalesce(n_partitions))
        if _is_star_forest(edges, n_partitions):
            return edges.withColumnRenamed("neighbour", "component")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    edges_with_min = _with_min_neighbor(edges, around="neighbour")
    return edges_with_min.selectExpr(
        "node", "coalesce(smallest, neighbour) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = _with_min_neighbor(edges, around="node")
    return edges_with_min.selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    )


def _with_min_neighbor(edges: DataFrame, around: str) -> DataFrame:
    """Add ``smallest``: the minimum neighbour of the ``around`` endpoint, or null if it has no smaller neighbour."""
    min_neighbors = (
        edges.groupBy("node")
        .agg(F.min("neighbour").alias("smallest"))
        .select("node.*", "smallest")
    )
    return edges.select("*", f"{around}.*").join(min_neighbors, ["id", "key"], "left")


def _is_star_forest(edges: DataFrame, n_partitions: int) -> bool:
    """Check for convergence: every node is either a star's centre or has a single edge, to its centre."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, is_larger_end)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_larger_end) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").coalesce(n_partitions).isEmpty()
