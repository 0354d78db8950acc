"""Tests for the graph jobs against brute-force reference implementations."""

import logging
from itertools import combinations

import pytest
from ledgerloom.fraud import jobs, network
from ledgerloom.operators import reach
from ledgerloom.operators.components import connected_components
from tests import brute_force
from tests.builders import make_account, make_entry, make_bank, make_request
from tests.comparing import collect_sorted


def make_network_bank(spark, edges: list[tuple], **tables):
    accounts = [
        make_account(acid) for acid in {acid for edge in edges for acid in edge}
    ]
    requests = [
        make_request(seq, payer, payee, 10) for seq, (payer, payee) in enumerate(edges)
    ]
    return make_bank(spark, accounts=accounts, transfer_requests=requests, **tables)


def test_connected_components_handles_path_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, n) for n in range(100, 160)]
        + [(900, 900)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert collect_sorted(components_df) == brute_force.components(edges)


def test_long_path_forms_single_component(spark):
    components_df = connected_components(
        spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_sorted(components_df.select("component", "size").distinct()) == [
        (0, 50_001)
    ]


def test_detects_fraud_rings_despite_shared_hub(spark):
    rings = [range(start, start + 6) for start in range(10, 210, 10)]
    clique_edges = [pair for ring in rings[::2] for pair in combinations(ring, 2)]
    cycle_edges = [
        (ring[index - 1], ring[index]) for ring in rings[1::2] for index in range(6)
    ]
    hub_edges = [
        (acid, 1)
        for acid in [*(acid for ring in rings for acid in ring), *range(1000, 1050)]
    ]
    actual = collect_sorted(
        network.detect_communities(
            make_network_bank(spark, clique_edges + cycle_edges + hub_edges)
        ).where("community_size > 1")
    )
    assert actual == [(acid, ring[0], 6) for ring in rings for acid in ring]


def test_longer_path_with_earlier_arrival_reaches_more_accounts(spark):
    edges = [(4, 6), (1, 2), (2, 3), (3, 4), (4, 5), (1, 4)]
    fraud_review = dict(review_no=1, tno=1, reviewed_at="2025-01-01", is_fraud=True)
    bank = make_network_bank(
        spark, edges, txns=[make_entry(1, 1, "CW", 5)], fraud_reviews=[fraud_review]
    )
    assert collect_sorted(network.trace_fraud_funds(bank)) == [
        (1, 0, None),
        (2, 1, 1),
        (3, 2, 2),
        (4, 1, 3),
        (5, 4, 4),
    ]


def test_temporal_reachability_prunes_edges_each_iteration(spark, caplog):
    edges = [(10 * n, n, n + 1) for n in range(20)] + [
        (10 * n + 35, n, n + 3) for n in range(0, 20, 7)
    ]
    source_nodes_df = spark.range(1).toDF("node")
    with caplog.at_level(logging.INFO, reach.__name__):
        reachable_df = reach.compute_temporal_reachability(
            source_nodes_df,
            spark.createDataFrame(edges, "seq long, source long, target long"),
        )
    assert collect_sorted(reachable_df) == brute_force.temporal_reachability({0}, edges)
    edge_counts = [record.args[1] for record in caplog.records]
    assert len(edge_counts) > 20
    assert edge_counts == sorted(set(edge_counts), reverse=True)
