"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each
(block, shard) pair is handled by one task, which runs a tiled matrix multiplication and keeps the
top k per query. The partial results are merged by tree reduction, so no task sees more than a few
lists per query. Neither side is broadcast or collected, so both may be of any size.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    forall,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgerloom.llm.batches import to_list_array, counts_to_offsets, concat_ranges
from ledgerloom.session import get_shuffle_partitions

# Size limits: vector components per query block or candidate shard, and scores per tile.
MAX_SHARD_COMPONENTS = 1 << 22
MAX_TILE_SCORES = 1 << 21
FAN_IN = 16

# Integer sums are exact in float64 up to this magnitude.
FLOAT64_EXACT_LIMIT = 2.0**52
MAX_SCORE = np.iinfo(np.int64).max


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x), or null if x is not finite."""
    return transform(
        vector, lambda x: when(_is_finite(x), floor(x.cast("double") * scale))
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = True,
    side_components: int = MAX_SHARD_COMPONENTS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. If both embeddings are integral,
    scores are exact longs that saturate at the type's limits; otherwise they are doubles. Ties are broken
    by the smaller id, and `exclude_own` skips candidates with the same id as the query.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors
    are zero-padded. A duplicate candidate can occupy several ranks. Duplicate queries count once, and
    different vectors with the same query id share one ranking. If either input is empty, so is the result.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2.")
    inputs = queries, candidates
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    queries, candidates = (_filter_valid_vectors(df, element_type) for df in inputs)
    num_blocks = _compute_num_shards(queries, side_components)
    num_shards = max(
        _compute_num_shards(candidates, side_components),
        ceil(get_shuffle_partitions(queries.sparkSession) / num_blocks),
    )

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        # Cap the duplicate count at k, since no more copies than that can appear in the top k.
        deduplicated = df.groupBy("vec_id", "embedding").agg(
            least(count("*"), lit(k)).alias("copies")
        )
        bucket_id = pmod(xxhash64("vec_id", "embedding"), lit(num_buckets)).cast("int")
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        replicated = deduplicated.select(
            "*", bucket_id.alias(bucket_col), replica_id.alias(replica_col)
        )
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), "block", "shard"
        )

    def search_group(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        results = _search_shard(block, shard, k, exclude_own)
        return results.append_column("shard", pa.repeat(key[1], len(results)))

    top_k_lists = (
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            partition_and_replicate(
                candidates, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            search_group,
            f"query_id long, best array<struct<negated: {element_type}, vec_id: long>>, shard int",
        )
    )
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    while True:
        top_k_lists = top_k_lists.groupBy(
            "query_id", expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged_top_k)
        if (num_shards := ceil(num_shards / fan_in)) == 1:
            break
    ranked = top_k_lists.select("query_id", posexplode("best"))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id AS vec_id", "-col.negated AS score"
    )


def _is_finite(x: Column) -> Column:
    return F.abs(x.cast("double")) < float("inf")


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    return typed.where(col("vec_id").isNotNull() & forall("embedding", _is_finite))


def _compute_num_shards(df: DataFrame, side_components: int) -> int:
    (total_components,) = df.agg(F.sum(size("embedding") + 1)).first()
    return ceil((total_components or 1) / side_components)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    """Return each query's top `k` candidates in one shard as `best`. Scores are negated so that the highest sort first."""
    shard = shard.sort_by("vec_id")
    shard = shard.take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))
    block = block if len(shard) else block.slice(0, 0)
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    # Drop dimensions that only one side has, since they would be multiplied by zero.
    num_dims = min(_embedding_lengths(table).max(initial=0) for table in (block, shard))
    queries = _to_embedding_matrix(block, num_dims)
    candidates = _to_embedding_matrix(shard, num_dims)

    counts = [np.zeros(0, np.int64)]
    negated_scores = [np.zeros(0, queries.dtype)]
    top_ids = [candidate_ids[:0]]
    tile_rows = max(1, MAX_TILE_SCORES // max(len(shard), 1))
    for start in range(0, len(block), tile_rows):
        scores = _compute_inner_products(queries[start : start + tile_rows], candidates)
        eligible = (query_ids[start : start + tile_rows, None] != candidate_ids) | (
            not exclude_own
        )
        rows, columns = np.nonzero(_top_k_mask(scores, eligible, k))
        counts.append(np.bincount(rows, minlength=len(scores)))
        negated_scores.append(-scores[rows, columns])
        top_ids.append(candidate_ids[columns])
    top_k = pa.StructArray.from_arrays(
        [np.concatenate(negated_scores), np.concatenate(top_ids)], ["negated", "vec_id"]
    )
    return pa.table(
        {
            "query_id": query_ids,
            "best": to_list_array(top_k, counts_to_offsets(np.concatenate(counts))),
        }
    )


def _embedding_lengths(table: pa.Table) -> np.ndarray:
    return table["embedding"].combine_chunks().value_lengths().to_numpy()


def _to_embedding_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    lengths = _embedding_lengths(table)
    matrix = np.zeros((len(table), num_dims), values.dtype)
    matrix[np.arange(num_dims) < lengths[:, None]] = values[
        concat_ranges(counts_to_offsets(lengths)[:-1], np.minimum(lengths, num_dims))
    ]
    return matrix


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers are multiplied as float64, except where that could lose precision."""
    left = queries.astype(np.float64, copy=False)
    right = candidates.astype(np.float64, copy=False)
    scores = left @ right.T
    if queries.dtype.kind == "f":
        return scores
    may_be_inexact = (
        np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        >= FLOAT64_EXACT_LIMIT
    )
    scores = np.where(may_be_inexact, 0, scores).astype(np.int64)
    for row, column in np.argwhere(may_be_inexact):
        exact_score = queries[row].astype(object) @ candidates[column].astype(object)
        scores[row, column] = max(-MAX_SCORE, min(exact_score, MAX_SCORE))
    return scores


def _top_k_mask(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest eligible scores per row, without sorting. Ties go to the leftmost column."""
    if scores.shape[1] <= k:
        return eligible
    scores = np.where(eligible, scores, scores.min())
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = (scores == kth_score) & eligible
    return above | tied & (
        np.cumsum(tied, axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    )
