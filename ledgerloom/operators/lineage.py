"""Materialize intermediate results so that they are computed once and survive executor loss."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation

from ledgerloom.functions import named_exprs
from ledgerloom.session import resolve_output_dir, get_shared_dir

# Iterative algorithms merge their results after this many iterations, to bound plan size and retained checkpoints.
ITERATIONS_PER_MERGE = 16
ITERATIONS_PER_STATS_RESET = 4

# A materialization function: `materialize_measured` or `store_measured`.
type Keep = Callable[..., tuple[DataFrame, dict[str, Any]]]


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared checkpoint directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, *named_exprs(**aggregates)))
    return materialized, observation.get


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those that match `condition` in the same pass."""
    materialized, metrics = materialize_measured(rows, matches=f"count_if({condition})")
    return materialized, metrics["matches"]


def store_measured(
    rows: DataFrame, partition_by: Sequence[str] = (), /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize_measured`, but write Parquet so later reads get column pruning and predicate pushdown.

    Use this for wide rows that are read several times. Spark cleans up checkpoints but not these
    files, so avoid it for streaming micro-batches.
    """
    observation = Observation()
    path = resolve_output_dir(rows.sparkSession)
    rows.observe(observation, *named_exprs(**aggregates)).write.parquet(
        path, partitionBy=list(partition_by)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


def materialize_iteration(
    rows: DataFrame, iteration: int, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize and measure one `iteration` of an algorithm that joins its rows with data derived from them.

    A checkpoint retains the planner's size estimate, and a join multiplies estimates. The number of digits
    would double with every iteration until planning stalls, so every few iterations the result is written
    to Parquet, which resets the statistics to the actual size.
    """
    return (
        materialize_measured
        if iteration % ITERATIONS_PER_STATS_RESET
        else store_measured
    )(rows, **aggregates)
