"""Chain resolution and connected components, each in O(log n) checkpointed iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.storage.workspace import checkpoint

# Each iteration doubles the distance covered, so exceeding this limit implies a cycle.
_MAX_POINTER_JUMPS = 48


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each node to the end of its chain by pointer jumping.

    ``links`` must be acyclic, with one ``(node, target)`` row per node.
    Returns ``(node, target, chain_end, n_hops)``.
    """
    paths = checkpoint(
        links.selectExpr("node", "target", "target AS chain_end", "1L AS n_hops")
    )
    for _ in range(_MAX_POINTER_JUMPS):
        next_paths = paths.selectExpr(
            "node AS chain_end", "chain_end AS further", "n_hops AS n_more"
        )
        extended_paths = paths.join(next_paths, "chain_end", "left").selectExpr(
            "node",
            "target",
            "coalesce(further, chain_end) AS chain_end",
            "n_hops + coalesce(n_more, 0) AS n_hops",
            "further IS NOT NULL AS moved",
        )
        paths = checkpoint(extended_paths)
        if paths.where("moved").isEmpty():
            return paths.drop("moved")
    raise ValueError("The links form a cycle")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, group_id)`` for the connected components of undirected edges ``(a, b)``.

    ``group_id`` is the smallest node in the component. Each iteration links every node to its
    smallest neighbour, if smaller than itself, and contracts the resulting trees to their roots.
    This at least halves the node count every two iterations.
    """
    edges = checkpoint(_normalise_edges(edges))
    components = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    components = components.selectExpr("node", "node AS group_id")
    while not edges.isEmpty():
        links = edges.groupBy(F.expr("b AS node")).agg(F.expr("min(a) AS target"))
        roots = resolve_chains(links)
        components = _map_to_roots(components, "group_id", roots)
        edges = checkpoint(
            _normalise_edges(
                _map_to_roots(_map_to_roots(edges, "a", roots), "b", roots)
            )
        )
    return components.select("node", "group_id")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots.selectExpr(f"node AS {column}", "chain_end"), column, "left")
        .withColumn(column, F.expr(f"coalesce(chain_end, {column})"))
        .drop("chain_end")
    )
