"""Graph analysis of transfer requests between accounts."""

from pyspark.sql import DataFrame

from ledgerloom.fraud.verdicts import get_latest_verdicts
from ledgerloom.functions import named_exprs
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.pagerank import pagerank
from ledgerloom.operators.reach import compute_temporal_reachability
from ledgerloom.operators.triangles import (
    structural_communities,
    find_triangles,
    add_degrees,
)
from ledgerloom.sources.bank import Bank


def get_valid_payments(bank: Bank) -> DataFrame:
    """Return transfer requests with a positive amount between two distinct, existing accounts."""
    return (
        bank.transfer_requests.where("amount > 0 AND from_acid <> to_acid")
        .selectExpr("seq", "from_acid AS source", "to_acid AS target", "amount")
        .join(bank.accounts.selectExpr("acid AS source"), "source", "left_semi")
        .join(bank.accounts.selectExpr("acid AS target"), "target", "left_semi")
    )


def find_circular_payments(bank: Bank) -> DataFrame:
    """Find directed three-account payment cycles, each listed from its lowest account ID.

    `circled_amount` is the minimum of the three edge totals: the most that could have completed the cycle.
    """
    low_mid = "sides[0]"
    low_high = "sides[1]"
    mid_high = "sides[2]"

    def build_cycle_exprs(second_acid: str, third_acid: str, *edges: str) -> str:
        request_count = " + ".join(f"{edge}_requests" for edge in edges)
        return f"{second_acid}, {third_acid}, {request_count}, least({', '.join(f'{edge}_total' for edge in edges)})"

    forward_cycle = build_cycle_exprs(
        f"{low_mid}.b",
        f"{low_high}.b",
        f"{low_mid}.up",
        f"{mid_high}.up",
        f"{low_high}.down",
    )
    reverse_cycle = build_cycle_exprs(
        f"{low_high}.b",
        f"{low_mid}.b",
        f"{low_high}.up",
        f"{mid_high}.down",
        f"{low_mid}.down",
    )
    stack_expr = f"stack(2, {forward_cycle}, {reverse_cycle}) AS (acid_b, acid_c, request_count, circled_amount)"
    cycles = find_triangles(add_degrees(_build_account_edges(bank))).selectExpr(
        f"{low_mid}.a AS acid_a", stack_expr
    )
    return cycles.where("request_count IS NOT NULL")


def find_connected_accounts(bank: Bank) -> DataFrame:
    """Label each account in the transfer graph with its connected component's lowest account ID and size."""
    components = connected_components(_build_account_edges(bank))
    return components.selectExpr(
        "node AS acid", "component AS group_id", "size AS group_size"
    )


def detect_communities(
    bank: Bank, tight: float = 0.45, loose: float = 0.25
) -> DataFrame:
    """Label each account in the transfer graph with its community's lowest account ID and size.

    Adjacent accounts share a community if their neighborhoods overlap enough. A hub account has
    low similarity to any single neighbor, so it neither joins communities nor merges them.
    """
    communities = structural_communities(_build_account_edges(bank), tight, loose)
    return communities.selectExpr(
        "node AS acid", "component AS community_id", "size AS community_size"
    )


def compute_account_pagerank(bank: Bank, **options) -> DataFrame:
    """Compute PageRank for every account, weighting edges by the total amount sent."""
    weighted_edges = (
        get_valid_payments(bank)
        .groupBy("source", "target")
        .agg(*named_exprs(weight="sum(amount)"))
    )
    return pagerank(
        bank.accounts.selectExpr("acid AS node"), weighted_edges, **options
    ).selectExpr("node AS acid", "score")


def trace_fraud_funds(bank: Bank) -> DataFrame:
    """Return accounts with confirmed fraud and all accounts reachable from them via successively later transfers."""
    confirmed_frauds = get_latest_verdicts(bank.fraud_reviews).where("is_fraud")
    seed_nodes = (
        bank.txns.join(confirmed_frauds, "tno", "left_semi")
        .selectExpr("acid AS node")
        .distinct()
    )
    return compute_temporal_reachability(
        seed_nodes, get_valid_payments(bank).drop("amount")
    ).withColumnRenamed("node", "acid")


def _build_account_edges(bank: Bank) -> DataFrame:
    """Build one undirected edge per account pair `a` < `b`, with request counts and totals per direction.

    `up` is a to b and `down` is b to a. A direction with no payments has null aggregates.
    """
    aggregates = {}
    for direction, condition in (
        ("up", "source < target"),
        ("down", "source > target"),
    ):
        aggregates[f"{direction}_requests"] = f"sum(if({condition}, 1, NULL))"
        aggregates[f"{direction}_total"] = f"sum(if({condition}, amount, NULL))"
    edge_key = named_exprs(a="least(source, target)", b="greatest(source, target)")
    return get_valid_payments(bank).groupBy(*edge_key).agg(*named_exprs(**aggregates))
