"""Weighted PageRank with a guaranteed relative error bound for every node.

Dangling nodes (those without outgoing edges) distribute their score uniformly, exactly as
teleportation does. The scores are therefore proportional to the solution y of y = 1 + A y, where
A is the damped transition matrix, and no iteration needs a global sum: y is normalized once, at the end.

The solution is the series 1 + A 1 + A A 1 + ..., which is summed in batches of a few terms. All
terms are non-negative. If a batch is at most `tolerance` times the first batch at every node, then
all later batches together are at most `tolerance` times y. This is the convergence criterion.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions import named_exprs
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.lineage import (
    materialize,
    materialize_measured,
    materialize_iteration,
)
from ledgerloom.operators.timeline import get_hot_key_threshold

ITERATIONS_PER_CHECKPOINT = 6


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return each `node`'s `score`, normalized to a mean of 1, given `edges` (`source`, `target`, positive `weight`)."""
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "PageRank needs a damping from 0 up to but excluding 1, and a positive tolerance."
        )
    source_totals = edges.groupBy("source").agg(
        *named_exprs(sent="sum(weight)", fan_out="count(*)")
    )
    transitions, graph_metrics = materialize_measured(
        lookup_join(edges, source_totals, "source").selectExpr(
            "source", "target", "fan_out", f"{float(damping)}D * weight / sent AS share"
        ),
        edges="count(*)",
        widest="coalesce(max(fan_out), 0)",
    )
    is_skewed = graph_metrics["widest"] > get_hot_key_threshold(
        nodes.sparkSession, graph_metrics["edges"]
    )

    one_hop_scores = transitions.groupBy(*named_exprs(node="target")).agg(
        *named_exprs(received="sum(share)")
    )
    first_batch = materialize(
        _propagate_scores(
            transitions, one_hop_scores, ITERATIONS_PER_CHECKPOINT - 2, is_skewed
        )
    )
    incoming_scores = first_batch
    for batch_number in count(1):
        updated_scores = (
            _propagate_scores(
                transitions, incoming_scores, ITERATIONS_PER_CHECKPOINT, is_skewed
            )
            .join(incoming_scores.selectExpr("node", "received AS before"), "node")
            .join(
                first_batch.selectExpr("node", "1 + received AS first_stretch"), "node"
            )
        )
        unconverged_expr = (
            f"count_if(received - before > {float(tolerance)}D * first_stretch)"
        )
        incoming_scores, metrics = materialize_iteration(
            updated_scores, batch_number, unsettled=unconverged_expr
        )
        if not metrics["unsettled"]:
            break
    raw_scores = nodes.join(incoming_scores, "node", "left").selectExpr(
        "node", "1 + coalesce(received, 0) AS score"
    )
    return raw_scores.withColumn(
        "score", col("score") / raw_scores.selectExpr("avg(score)").scalar()
    )


def _propagate_scores(
    transitions: DataFrame,
    incoming_scores: DataFrame,
    num_iterations: int,
    is_skewed: bool,
) -> DataFrame:
    """Run `num_iterations` more iterations and return the score `received` by each node with incoming edges.

    The join to the edges reuses the partitioning of the aggregated scores, so each iteration shuffles
    once. The scores are reshuffled only when one node has a large share of the edges, so that its
    skewed partition can be split.
    """
    for _ in range(num_iterations):
        source_scores = incoming_scores.selectExpr("node AS source", "received").hint(
            "shuffle_hash"
        )
        contributions = (
            lookup_join(transitions, source_scores, "source", how="left")
            if is_skewed
            else transitions.join(source_scores, "source", "left")
        )
        incoming_scores = contributions.groupBy(*named_exprs(node="target")).agg(
            *named_exprs(received="sum(share * (1 + nvl(received, 0)))")
        )
    return incoming_scores
