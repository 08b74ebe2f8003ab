"""Graph algorithms implemented as joins and aggregations over an edge table.

Each iteration is materialized to a working table, which truncates lineage and tolerates executor loss.
Adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.operators.relational import lookup_join
from lapwise.sources.workspace import materialize, release, materialize_and_release


def depths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Compute the minimum number of ``source`` to ``target`` hops from any start ``node`` to each reachable node.

    Uses breadth-first search: each iteration expands only the current frontier and materializes only new nodes.
    """
    out_edges = materialize(
        edges.selectExpr("source AS node", "target").distinct(), "moves"
    )
    visited = frontier = materialize(
        start_nodes.selectExpr("node", "0 AS depth").distinct(), "frontier"
    )
    while not frontier.isEmpty():
        neighbours = (
            lookup_join(out_edges, frontier, ["node"])
            .selectExpr("target AS node", "depth + 1 AS depth")
            .distinct()
        )
        frontier = materialize(
            neighbours.join(visited, "node", "left_anti"), "frontier"
        )
        visited = visited.unionByName(frontier)
    release(out_edges)
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    Edges between ``source`` and ``target`` are undirected. Uses the alternating large-star and small-star
    algorithm of Kiveris et al. (2014), which needs only a logarithmic number of iterations even on a path graph.
    """

    def with_smallest_neighbour(links: DataFrame, endpoint_col: str) -> DataFrame:
        smallest_neighbours = links.groupBy(F.expr(f"high AS {endpoint_col}")).agg(
            F.expr("min(low) AS smallest")
        )
        return lookup_join(links, smallest_neighbours, [endpoint_col], "left")

    links = edges.selectExpr(
        "greatest(source, target) AS high",
        "least(source, target) AS low",
        "true AS moved",
    )
    links = materialize(links.filter("high != low").distinct(), "links")
    while not links.filter("moved").isEmpty():
        large_star = with_smallest_neighbour(links, "low").selectExpr(
            "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
        )
        small_star = with_smallest_neighbour(large_star, "high").selectExpr(
            "if(low = smallest, high, low) AS high",
            "smallest AS low",
            "moved OR low != smallest AS moved",
        )
        links = materialize_and_release(
            links,
            small_star.groupBy("high", "low").agg(F.expr("bool_or(moved) AS moved")),
            "links",
        )
    return links.selectExpr("high AS node", "low AS root")
