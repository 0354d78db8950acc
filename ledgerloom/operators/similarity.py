"""Exact similarity self-join on strings with an edit distance of at most one per column.

Two strings that are one edit apart share the prefix before the edit and the suffix after it.
Given the length of the longer one, masking a range of positions that covers the edit leaves the
same characters in both, which serve as a blocking key. Each row is assigned to one block for every
combination, across columns, of candidate length (its own or one more) and half that may hold the edit.

Only small blocks are compared pairwise. An oversized block is refined by halving its masked ranges
until its sub-blocks are small or only one position is masked. At that point all rows in a block
match, so the cost is proportional to the output size and no pair is missed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.lineage import materialize_and_count

BLOCK_ROWS = 128


def pairs_within_one_edit(
    df: DataFrame,
    id_col: str,
    text_cols: Sequence[str],
    max_block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find all pairs of rows at Levenshtein distance 0 or 1 in each of the non-empty `text_cols`.

    Returns `left_id` < `right_id` and a `<column>_distance` per column. Deduplicate on `text_cols`
    first, since identical rows all pair with each other. `max_block_rows` only affects performance.
    """
    candidates = df = df.selectExpr(f"{id_col} AS id", *text_cols)
    for column in text_cols:
        mask_template = f"named_struct('{column}_length', {{0}}, '{column}_from', 0, '{column}_to', {{0}})"
        initial_masks = (
            mask_template.format(f"length({column})"),
            mask_template.format(f"length({column}) + 1"),
        )
        candidates = candidates.selectExpr(
            "*", f"inline(array({', '.join(initial_masks)}))"
        )

    is_splittable = " OR ".join(
        f"{column}_to - {column}_from > 1" for column in text_cols
    )
    needs_split = f"block_size > {max_block_rows:d} AND ({is_splittable})"
    pair_dfs, remaining = [], True
    while remaining:
        block_assignments = _assign_candidate_blocks(
            _split_masked_ranges(candidates, text_cols), text_cols
        )
        candidates, remaining = materialize_and_count(
            block_assignments.join(df, "id"), needs_split
        )
        pair_dfs.append(
            _find_matching_pairs(candidates.where(f"NOT ({needs_split})"), text_cols)
        )
        candidates = candidates.where(needs_split).drop("block", "block_size")
    return reduce(DataFrame.union, pair_dfs).distinct()


def _split_masked_ranges(candidates: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Split each masked range into its two halves."""
    for column in text_cols:
        midpoint = f"int(({column}_from + {column}_to) div 2)"
        halves = (
            f"named_struct('{column}_from', {column}_from, '{column}_to', {midpoint}), "
            f"named_struct('{column}_from', {midpoint}, '{column}_to', {column}_to)"
        )
        candidates = candidates.selectExpr(
            f"* EXCEPT ({column}_from, {column}_to)", f"inline(array({halves}))"
        )
        candidates = candidates.where(f"{column}_from < {column}_to")
    return candidates


def _assign_candidate_blocks(
    candidates: DataFrame, text_cols: Sequence[str]
) -> DataFrame:
    """Hash each candidate's unmasked text into a blocking key and keep the blocks with at least two rows.

    Most blocks are singletons, so the text columns are dropped before this shuffle.
    """
    blocking_key = ", ".join(
        f"{column}_length, {column}_from, left({column}, {column}_from), right({column}, {column}_length - {column}_to)"
        for column in text_cols
    )
    candidates = candidates.selectExpr("*", f"xxhash64({blocking_key}) AS block").drop(
        *text_cols
    )
    block_sizes = (
        candidates.groupBy("block")
        .agg(*named_exprs(block_size="count(*)"))
        .where("block_size > 1")
    )
    return lookup_join(candidates, block_sizes, "block")


def _find_matching_pairs(candidates: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    left, right = (
        candidates.selectExpr(
            "block", *(f"{column} AS {side}_{column}" for column in ("id", *text_cols))
        )
        for side in ("left", "right")
    )
    distances = {
        f"{column}_distance": f"levenshtein(left_{column}, right_{column}, 1)"
        for column in text_cols
    }
    return (
        left.join(right, "block")
        .where("left_id < right_id")
        .select("left_id", "right_id", *named_exprs(**distances))
        .where(" AND ".join(f"{distance_col} >= 0" for distance_col in distances))
    )
