"""Tests that `sparse_lookup_join` matches `lookup_join` under every strategy and shuffles few unmatched rows."""

import pytest

from ledgerloom.operators import joins
from ledgerloom.operators.joins import lookup_join, sparse_lookup_join
from tests.comparing import collect_sorted
from tests.plan_facts import count_shuffled_rows

# Broadcast and pre-filter row limits that force each join strategy for a lookup table of about 200 rows.
JOIN_STRATEGIES = {
    "broadcast": (1000, 1000),
    "fine sieve": (0, 1000),
    "crowded sieve": (0, 4),
    "shuffle": (0, 1),
}


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("plan", JOIN_STRATEGIES)
def test_all_join_strategies_return_same_rows(
    spark, as_if_large, monkeypatch, plan, how
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", JOIN_STRATEGIES[plan][0])
    monkeypatch.setattr(joins, "SIEVE_ROWS", JOIN_STRATEGIES[plan][1])
    df = spark.range(3000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 7, id % 1400), 14) AS a", "nullif(id % 2, 0) AS b"
    )
    lookup_df = df.where("a IS NULL OR a % 7 = 0").groupBy("a", "b").count()
    expected_df = lookup_join(df, lookup_df, "a", "b", how=how)
    actual_df = sparse_lookup_join(df, lookup_df, "a", "b", how=how)
    assert actual_df.columns == expected_df.columns
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_avoids_shuffling_unmatched_rows(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.enabled": False})
    df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 100).selectExpr("id", "-id AS value")
    assert count_shuffled_rows(lookup_join(df, lookup_df, "id", how="left")) > 50_000
    assert (
        count_shuffled_rows(sparse_lookup_join(df, lookup_df, "id", how="left")) < 2000
    )


def test_rejects_join_key_types_that_hash_differently(spark):
    with pytest.raises(ValueError, match="equal types"):
        sparse_lookup_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id"
        )
