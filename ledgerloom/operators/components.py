"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks its lowest-hash neighbour as its parent. Its representative
(`leader`) is whichever of itself, its parent and its grandparent has the lowest hash, and nodes
with the same representative are merged. A star contracts in one iteration and any other graph
shrinks by a constant factor, so even a long chain needs only O(log n) iterations. Neighbours are
aggregated rather than collected into lists, so a high-degree node costs no more than its edges.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.operators.joins import broadcast_if_small, lookup_join
from ledgerloom.operators.lineage import (
    materialize,
    materialize_and_count,
    materialize_iteration,
)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each undirected edge (`a`, `b`) in both directions, as `node` and `neighbour`."""
    return edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "* EXCEPT (a, b)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (`a`, `b`) with its `component` (minimum node id) and its `size`."""
    edges = materialize(edges.select("a", "b"))
    levels = []
    while True:
        representatives, node_count = _select_representatives(edges, seed=len(levels))
        levels.append((representatives, node_count))
        contracted = _contract_edges(
            edges, broadcast_if_small(representatives, node_count)
        )
        edges, metrics = materialize_iteration(
            contracted, len(levels), edges="count(*)"
        )
        if not metrics["edges"]:
            break
    representatives, node_count = levels.pop()
    for prev_representatives, prev_node_count in reversed(levels):
        root_mapping = broadcast_if_small(
            representatives.selectExpr("node AS leader", "leader AS final"), node_count
        )
        representatives = lookup_join(
            prev_representatives, root_mapping, "leader", how="left"
        ).selectExpr("node", "coalesce(final, leader) AS leader")
        node_count = prev_node_count
    representatives = materialize(representatives)
    components = representatives.groupBy("leader").agg(
        *named_exprs(component="min(node)", size="count(*)")
    )
    return lookup_join(
        representatives, broadcast_if_small(components, node_count), "leader"
    ).drop("leader")


def _select_representatives(edges: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return each `node` with its representative (`leader`), along with the node count."""
    parent_exprs = named_exprs(parent=f"min_by(neighbour, xxhash64(neighbour, {seed}))")
    parents, node_count = materialize_and_count(
        symmetrize_edges(edges).groupBy("node").agg(*parent_exprs)
    )
    grandparents = broadcast_if_small(
        parents.selectExpr("node AS parent", "parent AS grandparent"), node_count
    )
    candidates = (
        f"struct(xxhash64({column}, {seed}) AS priority, {column} AS id)"
        for column in ("node", "parent", "grandparent")
    )
    return (
        lookup_join(parents, grandparents, "parent").selectExpr(
            "node", f"least({', '.join(candidates)}).id AS leader"
        ),
        node_count,
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            representatives.selectExpr(
                f"node AS {endpoint}", f"leader AS leader_{endpoint}"
            ),
            endpoint,
        )
    cross_edges = edges.where("leader_a <> leader_b")
    return cross_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()
