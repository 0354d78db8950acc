"""Predict which active accounts are about to become dormant."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, to_date

from ledgerloom.functions import named_exprs
from ledgerloom.learning.scorecard import Scorecard, Trait, bin_features
from ledgerloom.operators.lineage import materialize
from ledgerloom.sources.bank import Bank

DORMANCY_FEATURES = {
    "idleness": Trait.banded("idle_days", (14, 30, 60, 120, 240)),
    "recent_use": Trait.banded("recent_entries", (2, 3, 5, 8, 13)),
    "usual_pause": Trait.banded("known_days / entries", (15, 30, 60, 120, 240)),
    "missed_visits": Trait.banded(
        "idle_days * entries / known_days", (0.5, 1, 2, 4, 8)
    ),
}


def predict_dormancy(
    bank: Bank, horizon_days: int = 180, active_days: int = 365
) -> DataFrame:
    """Backtest dormancy: return each active account's predicted probability and actual `went_silent` label.

    The prediction cutoff is `horizon_days` before the ledger's last date. An account is active if it
    had a transaction in the `active_days` up to the cutoff. To avoid label leakage, the model is trained
    on a snapshot from one horizon earlier, whose labels were all known at the cutoff.
    """
    last_date = bank.txns.selectExpr("to_date(max(dot))").scalar()
    known_at_cutoff = "days_ago >= cutoff"
    snapshots = (
        bank.txns.select("acid", datediff(last_date, to_date("dot")).alias("days_ago"))
        .selectExpr(
            "*", f"explode(array({horizon_days:d}, {2 * horizon_days:d})) AS cutoff"
        )
        .groupBy("acid", "cutoff")
        .agg(
            *named_exprs(
                entries=f"count_if({known_at_cutoff})",
                recent_entries=f"count_if({known_at_cutoff} AND days_ago < cutoff + {active_days:d})",
                idle_days=f"min(if({known_at_cutoff}, days_ago - cutoff, NULL))",
                known_days="max(days_ago - cutoff + 1)",
                went_silent=f"count_if(cutoff - days_ago BETWEEN 1 AND {horizon_days:d}) = 0",
            )
        )
        .where("recent_entries > 0")
    )
    features = materialize(
        bin_features(snapshots, DORMANCY_FEATURES, "acid", "cutoff", "went_silent")
    )
    model = Scorecard.fit(
        features.where(f"cutoff > {horizon_days:d}"), DORMANCY_FEATURES, "went_silent"
    )
    return features.where(f"cutoff = {horizon_days:d}").select(
        "acid", "went_silent", *named_exprs(dormancy_score=model.probability())
    )
