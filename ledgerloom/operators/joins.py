"""Many-to-one joins that tolerate key skew on the many side."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerloom.functions import named_exprs
from ledgerloom.operators.lineage import materialize, materialize_and_count

# Broadcast threshold in rows. With a few numeric columns, this is tens of megabytes per executor.
BROADCAST_ROWS = 1_000_000

# Maximum number of 64-bit rows in a Bloom filter, regardless of how many keys it holds.
SIEVE_ROWS = 1_000_000


def lookup_join(
    rows: DataFrame, summary: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate that has one row per key, using null-safe equality.

    Use this instead of a whole-partition window, which sends all rows of a key to one task.

    Adaptive query execution (AQE) broadcasts `summary` if it turns out to be small, and otherwise
    splits skewed partitions. It can only split a join whose sides both come directly from a
    shuffle, whereas an aggregate normally reuses its existing partitioning. A null-safe condition
    is hashed differently from the grouping keys, which forces that shuffle on `summary`.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        and_, (expr(f"{key} <=> {alias}") for key, alias in aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most `BROADCAST_ROWS` rows.

    If `row_count` is not given, `rows` is materialized and counted. This avoids the shuffle of
    the large join side that AQE would start before it knows the size of either side.
    """
    if row_count is None:
        rows, row_count = materialize_and_count(rows)
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def sparse_lookup_join(
    rows: DataFrame,
    summary: DataFrame,
    *keys: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Run an "inner", "left" or "left_anti" `lookup_join` that avoids shuffling unmatched rows.

    `size` is an upper bound on the rows of `summary`, or on its array elements; by default the rows
    are counted. A small summary is broadcast. For a larger one, a bounded-size Bloom filter of its
    keys is broadcast instead, and only rows that pass the filter are shuffled and joined exactly.
    If the summary has more keys than the filter has bits, this falls back to a regular `lookup_join`.

    Join keys must have the same types on both sides, and `rows` may be read twice.
    """
    if (
        how not in ("inner", "left", "left_anti")
        or rows.select(*keys).dtypes != summary.select(*keys).dtypes
    ):
        raise ValueError(
            "A sparse lookup is an inner, left or left_anti join on keys of equal types."
        )
    if size is None:
        summary, size = materialize_and_count(summary)
    if not BROADCAST_ROWS < size <= 64 * SIEVE_ROWS:
        return lookup_join(rows, broadcast_if_small(summary, size), *keys, how=how)

    key_hash = f"xxhash64({', '.join(keys)})"
    slot = f"pmod(shiftright({key_hash}, 12), {SIEVE_ROWS})"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    bloom_filter = summary.groupBy(*named_exprs(_sieve_slot=slot)).agg(
        *named_exprs(_sieve_bits=f"bit_or({bitmask})")
    )
    bloom_filter = broadcast(materialize(bloom_filter))
    might_match = expr(f"{slot} = _sieve_slot AND ({bitmask} & ~_sieve_bits) = 0")
    joined = lookup_join(
        rows.join(bloom_filter, might_match, "left_semi"), summary, *keys, how=how
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        rows.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def flag_key_exists(
    rows: DataFrame, value: str, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`: true where the expression `value` matches the unique `key` of `parent`, otherwise null."""
    parent_keys = parent.selectExpr(f"{key} AS _parent_key", f"true AS {flag_col}")
    return rows.join(parent_keys, expr(f"{value} = _parent_key"), "left").drop(
        "_parent_key"
    )
