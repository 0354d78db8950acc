"""Temporal reachability, where edges must be traversed in increasing sequence order."""

import logging
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.lineage import (
    ITERATIONS_PER_MERGE,
    materialize,
    materialize_and_count,
    materialize_iteration,
)

log = logging.getLogger(__name__)


def compute_temporal_reachability(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from `origins` via `edges` (`source`, `target`, `seq`) with increasing `seq`.

    `hops` is the length of the shortest such path, and `first_seq` is the lowest `seq` at which any
    such path arrives. The origins, which must be distinct, have `hops` 0 and a null `first_seq`.

    Iteration k finds the nodes reached earlier in k hops than in fewer; they form the next frontier.
    An edge is pruned once it is no earlier than the arrival at its target (as with any traversed edge),
    or no later than every arrival in the frontier. Each iteration therefore has fewer edges than the
    previous one and never rereads the visited set. There is no limit on path length.
    """
    frontier, origin_count = materialize_and_count(
        origins.selectExpr("node", "0 AS hops", "bigint(NULL) AS first_seq")
    )
    visited = [frontier]
    arrivals = broadcast_if_small(frontier.drop("hops"), origin_count)
    edges = edges.select("source", "target", "seq").join(
        arrivals.selectExpr("node AS target"), "target", "left_anti"
    )
    for hops in count(1):
        edges, edge_count = materialize_and_count(edges)
        log.info("Hop %d starts with %d open edges", hops, edge_count)
        outgoing_edges = edges.join(
            arrivals.withColumnRenamed("node", "source"), "source"
        )
        edges_by_target = outgoing_edges.where(
            "first_seq IS NULL OR seq > first_seq"
        ).groupBy(*named_exprs(node="target"))
        frontier, metrics = materialize_iteration(
            edges_by_target.agg(*named_exprs(hops=f"{hops}", first_seq="min(seq)")),
            hops,
            size="count(*)",
            soonest="min(first_seq)",
        )
        if not metrics["size"]:
            return _merge_arrivals(visited)
        visited.append(frontier)
        if len(visited) > ITERATIONS_PER_MERGE:
            visited = [materialize(_merge_arrivals(visited))]
        arrivals = broadcast_if_small(frontier.drop("hops"), metrics["size"])
        edges = (
            edges.join(arrivals.withColumnRenamed("node", "target"), "target", "left")
            .where(
                f"seq > {metrics['soonest']}L AND (first_seq IS NULL OR seq < first_seq)"
            )
            .drop("first_seq")
        )


def _merge_arrivals(arrivals: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, arrivals)
        .groupBy("node")
        .agg(*named_exprs(hops="min(hops)", first_seq="min(first_seq)"))
    )
