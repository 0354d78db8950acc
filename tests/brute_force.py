"""Brute-force reference implementations used to verify the iterative jobs."""

import math
from collections import Counter, defaultdict

import numpy as np

from tests.builders import read_rows


def read_balances(folder: str) -> dict:
    return {row["acid"]: row["cbalance"] for row in read_rows(folder, "accounts")}


def move(balances: dict, deltas: list[tuple], guarded: bool = True) -> bool:
    """Apply (account, delta) pairs in order and return whether they were applied.

    If `guarded`, none are applied when any of them would leave a negative balance.
    """
    new_balances = {acid: balances[acid] for acid, _ in deltas}
    for acid, delta in deltas:
        if new_balances[acid] is not None:
            new_balances[acid] += delta
            if guarded and new_balances[acid] < 0:
                return False
    balances.update(new_balances)
    return True


def apply_transfers_sequentially(
    folder: str, balances: dict, guarded: bool
) -> list[dict]:
    """Return each transfer request with its outcome and resulting balances. Mutates `balances`."""
    staff_ids = {row["user_id"] for row in read_rows(folder, "staff")}
    branch_ids = {row["brid"] for row in read_rows(folder, "branches")}
    results = []
    for row in sorted(
        read_rows(folder, "transfer_requests"), key=lambda row: row["seq"]
    ):
        payer = row["from_acid"]
        payee = row["to_acid"]
        amount = row["amount"]
        has_valid_ids = (
            payer in balances and payee in balances and row["user_id"] in staff_ids
        )
        if (
            None in row.values()
            or not has_valid_ids
            or row["brid"].upper() not in branch_ids
        ):
            results.append(
                row | dict(outcome="invalid", from_balance=None, to_balance=None)
            )
            continue
        outcome = (
            "posted"
            if move(balances, [(payer, -amount), (payee, amount)], guarded)
            else "refused"
        )
        results.append(
            row
            | dict(
                outcome=outcome,
                from_balance=balances[payer],
                to_balance=balances[payee],
            )
        )
    return results


def apply_deltas_sequentially(folder: str, balances: dict) -> list[tuple]:
    """Return each delta with its outcome and resulting balance. Mutates `balances`."""
    results = []
    for row in sorted(
        read_rows(folder, "balance_deltas"), key=lambda row: row["adj_no"]
    ):
        if row["acid"] not in balances or row["delta"] is None:
            results.append((*row.values(), "skipped", None))
        else:
            outcome = (
                "applied"
                if move(balances, [(row["acid"], row["delta"])])
                else "refused"
            )
            results.append((*row.values(), outcome, balances[row["acid"]]))
    return results


def compute_account_trail(folder: str) -> list[tuple]:
    """Return each account's balances and its refusal, transaction and flag counts after a full batch cycle."""
    opening_balances = read_balances(folder)
    posted_balances = read_balances(folder)
    amounts_by_account = defaultdict(list)
    for row in read_rows(folder, "txns"):
        amounts_by_account[row["acid"]].append(row["txn_amount"])
    for row in apply_transfers_sequentially(folder, posted_balances, guarded=False):
        if row["outcome"] == "posted":
            amounts_by_account[row["from_acid"]].append(row["amount"])
            amounts_by_account[row["to_acid"]].append(row["amount"])
    final_balances = dict(posted_balances)
    refused_counts = Counter(
        row[1]
        for row in apply_deltas_sequentially(folder, final_balances)
        if row[3] == "refused"
    )
    flagged_counts = {
        acid: sum(x * len(amounts) > 2 * sum(amounts) for x in amounts)
        for acid, amounts in amounts_by_account.items()
    }
    return sorted(
        (
            acid,
            opening_balances[acid],
            posted_balances[acid],
            final_balances[acid],
            refused_counts[acid],
            len(amounts_by_account[acid]),
            flagged_counts.get(acid, 0),
        )
        for acid in opening_balances
    )


def components(edges) -> list[tuple]:
    """Find connected components and return (node, minimum node in its component, component size) tuples."""
    neighbours = _closed_neighbourhoods(edges)
    assignments = {}
    for start in sorted(neighbours):
        members, frontier = set(), {start} - assignments.keys()
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - members
        assignments |= {node: (node, start, len(members)) for node in members}
    return sorted(assignments.values())


def detect_communities(
    edges, strong_threshold: float, weak_threshold: float
) -> list[tuple]:
    neighbourhoods = _closed_neighbourhoods(edges)
    retained_edges = []
    for node, neighbourhood in neighbourhoods.items():
        neighbours = neighbourhood - {node}
        similarities = [
            (
                len(neighbourhood & neighbourhoods[other])
                / math.sqrt(len(neighbourhood) * len(neighbourhoods[other])),
                other,
            )
            for other in neighbours
        ]
        retained_edges += [
            (node, other) for score, other in similarities if score >= strong_threshold
        ]
        retained_edges.append(
            (
                node,
                (
                    max(similarities)[1]
                    if max(similarities)[0] >= weak_threshold
                    else node
                ),
            )
        )
    return components(retained_edges)


def pagerank(nodes: list, edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute exact PageRank scores by solving the linear system."""
    node_index = {node: index for index, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[node_index[target], node_index[source]] += float(weight)
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix,
        np.full(len(nodes), 1 - damping),
    )
    return dict(zip(nodes, scores, strict=True))


def temporal_reachability(origins, edges: list[tuple]) -> list[tuple]:
    """Return (node, minimum hops, first seq) for each reachable node, in one pass over the (seq, source, target) edges."""
    hops = dict.fromkeys(origins, 0)
    first_seq = dict.fromkeys(origins)
    for seq, source, target in sorted(edges):
        if source in hops:
            hops[target] = min(hops.get(target, math.inf), hops[source] + 1)
            first_seq.setdefault(target, seq)
    return sorted((node, hops[node], first_seq[node]) for node in hops)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def roc_auc(predictions: list[tuple]) -> float:
    """Compute ROC AUC from (score, label) rows as the fraction of positive-negative pairs ranked correctly."""
    positives, negatives = (
        [score for score, label in predictions if label == target_label]
        for target_label in (True, False)
    )
    sign_counts = Counter(np.sign(np.subtract.outer(positives, negatives)).ravel())
    return (sign_counts[1] + sign_counts[0] / 2) / sign_counts.total()


def _closed_neighbourhoods(edges) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a] |= {a, b}
        neighbours[b] |= {a, b}
    return neighbours
