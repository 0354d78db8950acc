"""Skew-resistant triangle enumeration and triangle-based community detection."""

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.operators.components import symmetrize_edges, connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.lineage import materialize


def add_degrees(edges: DataFrame) -> DataFrame:
    """Add `degree_a` and `degree_b` to distinct undirected `edges` (`a` < `b`) and materialize the result."""
    edges = materialize(edges)
    degrees = (
        symmetrize_edges(edges).groupBy("node").agg(*named_exprs(degree="count(*)"))
    )
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            degrees.selectExpr(f"node AS {endpoint}", f"degree AS degree_{endpoint}"),
            endpoint,
        )
    return materialize(edges)


def find_triangles(edges: DataFrame) -> DataFrame:
    """Return one row per triangle, with its three edges as the sorted array `sides`.

    `edges` must come from `add_degrees`. Each triangle is enumerated only from its lowest-degree
    node. No node has more than sqrt(2 * edges) neighbours of higher degree, so the self-join
    never generates all pairs of a hub's neighbours.
    """
    endpoints = (
        "struct(degree_a AS degree, a AS id)",
        "struct(degree_b AS degree, b AS id)",
    )
    oriented_edges = edges.where("degree_a > 1 AND degree_b > 1").selectExpr(
        f"least({', '.join(endpoints)}).id AS low",
        f"greatest({', '.join(endpoints)}) AS high",
        "struct(*) AS edge",
    )
    wedges = (
        oriented_edges.selectExpr("low", "high AS middle", "edge AS first")
        .join(oriented_edges.selectExpr("low", "high AS top", "edge AS second"), "low")
        .where("middle < top")
        .selectExpr("middle.id AS low", "top.id AS top", "first", "second")
    )
    triangles = wedges.join(
        oriented_edges.selectExpr("low", "high.id AS top", "edge AS third"),
        ["low", "top"],
    )
    return triangles.selectExpr("sort_array(array(first, second, third)) AS sides")


def structural_communities(
    edges: DataFrame, core_threshold: float, attach_threshold: float
) -> DataFrame:
    """Return each `node` of distinct undirected `edges` with its community ID (`component`) and `size`.

    As in SCAN (Xu et al., KDD 2007), an edge's similarity is the cosine similarity of its endpoints'
    closed neighbourhoods. It is high within a dense cluster and near zero on edges to a hub.
    Edges with a similarity of at least `core_threshold` connect a community. A node is also attached
    to its most similar neighbour if their similarity is at least `attach_threshold`. Any remaining
    node forms a singleton community.
    """
    edges = add_degrees(edges.select("a", "b"))
    triangle_edges = find_triangles(edges).selectExpr("inline(sides)")
    scored_edges = materialize(
        edges.union(triangle_edges)
        .groupBy(edges.columns)
        .agg(
            *named_exprs(
                similarity="(count(*) + 1) / sqrt((degree_a + 1D) * (degree_b + 1))"
            )
        )
    )
    nearest_edges = (
        symmetrize_edges(scored_edges)
        .groupBy("node")
        .agg(*named_exprs(best="max(struct(similarity, neighbour))"))
        .selectExpr(
            "node AS a",
            f"if(best.similarity >= {float(attach_threshold)}D, best.neighbour, node) AS b",
        )
    )
    return connected_components(
        scored_edges.where(f"similarity >= {float(core_threshold)}D")
        .select("a", "b")
        .union(nearest_edges)
    )
