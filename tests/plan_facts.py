"""Helpers for inspecting Spark query plans and execution metrics."""

import time


def get_executed_plan(df) -> str:
    """Execute the query and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_metric(df, metric_name: str) -> int:
    """Return a file scan metric, such as `numOutputRows` or `numFiles`, for a simple filter query."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric_name)
        .value()
    )


def count_shuffled_rows(df) -> int:
    """Return the total number of rows written by all shuffles. Requires adaptive query execution to be off."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffled_rows = 0
    while stack:
        node = stack.pop()
        stack += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            shuffled_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return shuffled_rows


def max_rows_per_task(df) -> float:
    """Return the highest average rows per task of any shuffle. Requires adaptive query execution to be off."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    max_avg_rows = 0
    while stack:
        node = stack.pop()
        stack += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            max_avg_rows = max(
                max_avg_rows,
                node.metrics().apply("shuffleRecordsWritten").value()
                / node.numPartitions(),
            )
    return max_avg_rows


def largest_partition_share(df) -> float:
    """Return the fraction of all rows in the largest partition."""
    partition_sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def measure_planning_seconds(df) -> float:
    """Return the seconds spent optimizing and planning the query, without executing it."""
    start_time = time.perf_counter()
    df._jdf.queryExecution().executedPlan()
    return time.perf_counter() - start_time


def with_row_counter(df, accumulator):
    """Return the rows of `df` unchanged, adding the row count to `accumulator` each time they are read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def count_table_scans(df, table_name: str) -> int:
    """Return the number of file scans of a table in the optimized plan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        scan.relation().location().rootPaths().head().getName()
        == f"{table_name}.parquet"
        for scan in scans
    )
