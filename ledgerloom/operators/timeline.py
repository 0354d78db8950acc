"""Skew-tolerant running and rolling aggregates per key.

A plain window sorts all rows of a key in one task. A `Timeline` range-partitions each hot
key into slices of similar size, runs the window within each slice, and adds the carry (the
aggregate of all preceding slices). Other keys remain one slice, so the rows are shuffled once.
Slice boundaries only affect how work is distributed, never the result.
"""

from dataclasses import dataclass, replace
from datetime import timedelta

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from ledgerloom.functions import named_exprs
from ledgerloom.functions.clock import interval_literal
from ledgerloom.schema import TIME
from ledgerloom.session import get_shuffle_partitions

# Session config: keys with fewer rows than this are not worth slicing.
MIN_SLICE_ROWS_SETTING = "spark.ledgerloom.minSliceRows"
MIN_SLICE_ROWS = 50_000

# Caps the size of the broadcast slice boundaries and carries, regardless of data volume.
MAX_SLICES = 100_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32

_IS_BOUNDARY_SLICE = "(_slice & 1) = 1"


@dataclass(frozen=True)
class RunningAggregate:
    """A running `sum` or `max` of `value` over a key's rows up to each row's position.

    Rows tied at the current position are all included if `inclusive`, and all excluded otherwise.
    An empty sum is 0 and an empty maximum is null.
    """

    function: str
    value: str
    inclusive: bool = True

    def combine(self, *partials: str) -> str:
        """Return a SQL expression that merges nullable partial aggregates over disjoint sets of rows."""
        if self.function == "sum":
            return " + ".join(f"coalesce({partial}, 0)" for partial in partials)
        return f"greatest({', '.join(partials)}, NULL)"


@dataclass(frozen=True)
class Timeline:
    """`rows` ordered by `position` within each `key` and labelled with their `_slice`.

    The window is partitioned by key and `_lane`, which normally equals the slice. Rows exactly on a
    boundary form their own odd-numbered slice and take their results from the carry alone. They
    are salted across negative lanes, so even a very large number of ties cannot overload one task.
    """

    rows: DataFrame
    key: str
    position: str
    busy_keys: tuple[int, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str | None,
        position: str,
        *,
        row_id: str | None = None,
        row_count: int | None = None,
        slice_rows: int | None = None,
    ) -> "Timeline":
        """Build a timeline by detecting the hot keys in `df` and slicing them.

        `key` is an integer column, or None for a single global ordering. `position` is an
        integer or timestamp column; if it can have ties, `row_id` distinguishes the rows.
        Neither may be null. `df` is read several times, so it should be a scan or be
        materialized. Passing a known `row_count` saves one of those reads.
        """
        if key is None:
            key = "_whole"
            df = df.selectExpr("*", "0L AS _whole")
        unsliced = cls(
            df.selectExpr("*", "0 AS _slice", "0 AS _lane"), key, position, ()
        )
        row_count = df.count() if row_count is None else row_count
        slice_rows = max(
            slice_rows or get_hot_key_threshold(df.sparkSession, row_count),
            row_count // MAX_SLICES,
        )
        if row_count <= slice_rows:
            return unsliced

        estimated_boundaries = _estimate_slice_boundaries(df, key, position, slice_rows)
        # Collect once so that the window, the carries and any retries all use the same boundaries.
        boundaries = estimated_boundaries.toArrow()
        if not boundaries.num_rows:
            return unsliced
        boundaries_df = df.sparkSession.createDataFrame(
            boundaries, estimated_boundaries.schema
        )
        if key == "_whole":
            with_boundaries = df.withColumn(
                "_cuts", boundaries_df.select("_cuts").scalar()
            )
        else:
            with_boundaries = df.join(broadcast(boundaries_df), key, "left")
        sliced = _assign_slices(
            with_boundaries,
            position,
            most_cuts=pc.max(pc.list_value_length(boundaries["_cuts"])).as_py(),
        )
        lane_expr = f"if({_IS_BOUNDARY_SLICE}, -1 - pmod(hash({row_id or position}), {MAX_SLICES}), _slice) AS _lane"
        return cls(
            sliced.selectExpr(*df.columns, "_slice", lane_expr),
            key,
            position,
            tuple(boundaries[key].to_pylist()),
        )

    def running(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column per running aggregate. Later calls can build on these without another shuffle."""
        dtypes = dict(self.rows.dtypes)
        exclusive_end = f"{interval_literal(timedelta.resolution) if dtypes[self.position] == TIME else 1} PRECEDING"
        window = f"PARTITION BY {self.key}, _lane ORDER BY {self.position} RANGE BETWEEN UNBOUNDED PRECEDING"
        columns = []
        for name, aggregate in aggregates.items():
            frame_end = "CURRENT ROW" if aggregate.inclusive else exclusive_end
            within_slice = f"{aggregate.function}({aggregate.value}) OVER ({window} AND {frame_end})"
            partials = (
                [f"if(_lane < 0, NULL, {within_slice})", f"_carry_{name}"]
                if self.busy_keys
                else [within_slice]
            )
            columns.append(f"{aggregate.combine(*partials)} AS {name}")
        df = self.rows
        if self.busy_keys:
            df = df.join(
                broadcast(self._carries(aggregates)), [self.key, "_slice"], "left"
            )
        return replace(self, rows=df.selectExpr(*dtypes, *columns))

    def max_within_slices(self, output_col: str, value: str) -> DataFrame:
        """Return the rows with their `slice` and the per-slice running maximum of `value`, for the caller to merge.

        This needs no carry, so earlier aggregates are not recomputed. Rows tied on position must have the same `value`.
        """
        within_slice = f"max({value}) OVER (PARTITION BY {self.key}, _lane ORDER BY {self.position})"
        df = self.rows.selectExpr(
            "*",
            "_slice AS slice",
            f"if(_lane < 0, {value}, {within_slice}) AS {output_col}",
        )
        return replace(self, rows=df).result()

    def result(self, slice_col: str | None = None) -> DataFrame:
        """Return the rows with their aggregates. If given, `slice_col` counts the key's boundaries before each row."""
        df = (
            self.rows.selectExpr("*", f"_slice div 2 AS {slice_col}")
            if slice_col
            else self.rows
        )
        return df.drop("_whole", "_slice", "_lane")

    @property
    def is_busy(self) -> str:
        """SQL predicate that matches the rows of hot (sliced) keys."""
        return (
            f"{self.key} IN ({', '.join(map(str, self.busy_keys))})"
            if self.busy_keys
            else "false"
        )

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice of each hot key, with each aggregate computed over the preceding slices."""
        slice_totals, carry_exprs = {}, []
        for name, aggregate in aggregates.items():
            slice_totals[name] = f"{aggregate.function}({aggregate.value})"
            window = f"PARTITION BY {self.key} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING"
            carry = f"{aggregate.function}({name}) OVER ({window} AND 1 PRECEDING)"
            if aggregate.inclusive:
                carry = aggregate.combine(
                    carry, f"if({_IS_BOUNDARY_SLICE}, {name}, NULL)"
                )
            carry_exprs.append(f"{carry} AS _carry_{name}")
        return (
            self.rows.where(self.is_busy)
            .groupBy(self.key, "_slice")
            .agg(*named_exprs(**slice_totals))
            .selectExpr(self.key, "_slice", *carry_exprs)
        )


def add_rolling_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    duration: timedelta,
    *,
    row_id: str,
    inclusive: bool,
    **values: str,
) -> DataFrame:
    """Add the sums of `values` over each row's trailing window.

    The window at time t is (t - duration, t] if `inclusive`, otherwise [t - duration, t). Each row
    is added to a running sum at its timestamp and subtracted `duration` later. This takes linear
    time, whereas a sliding frame re-aggregates the whole window for every row.
    """
    events = df.selectExpr("*", "explode(array(true, false)) AS _enters").withColumn(
        time_col,
        expr(f"if(_enters, {time_col}, {time_col} + {interval_literal(duration)})"),
    )
    aggregates = {
        name: RunningAggregate("sum", f"if(_enters, {value}, -({value}))", inclusive)
        for name, value in values.items()
    }
    return (
        Timeline.of(events, key, time_col, row_id=row_id)
        .running(**aggregates)
        .result()
        .where("_enters")
        .drop("_enters")
    )


def add_row_number(
    df: DataFrame, order_col: str, output_col: str, row_count: int
) -> DataFrame:
    """Add a 1-based row number as `output_col`, ordered by the unique integer column `order_col`.

    All `row_count` rows share one global ordering, so the minimum slice size does not apply.
    """
    slice_rows = (
        row_count // (SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)) + 1
    )
    timeline = Timeline.of(
        df, None, order_col, row_count=row_count, slice_rows=slice_rows
    )
    return timeline.running(**{output_col: RunningAggregate("sum", "1")}).result()


def get_hot_key_threshold(spark: SparkSession, row_count: int) -> int:
    """Return the number of rows above which a key is hot: a fraction of the average rows per task."""
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    return max(
        min_slice_rows, row_count // (SLICES_PER_TASK * get_shuffle_partitions(spark))
    )


def _estimate_slice_boundaries(
    df: DataFrame, key: str, position: str, slice_rows: int
) -> DataFrame:
    """Return the sorted positions that split each hot key into slices of about `slice_rows` rows.

    Boundaries are estimated from a random sample, as in range partitioning.
    """
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    return (
        df.select(key, position)
        .sample(stride / slice_rows, seed=0)
        .selectExpr(
            "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {position}) AS _probe"
        )
        .where(f"pmod(_probe, {stride}) = 0")
        .groupBy(key)
        .agg(*named_exprs(_cuts=f"sort_array(collect_set({position}))"))
    )


def _assign_slices(df: DataFrame, position: str, most_cuts: int) -> DataFrame:
    """Replace `_cuts` with `_slice` using a binary search, unrolled so that it stays in generated code.

    Each step references the previous one three times. The optimizer would inline them all when tracing
    a join key back to its source, so the result goes through a generator, which acts as an optimization barrier.
    """
    df = df.selectExpr("*", "0 AS _passed")
    for power in reversed(range(most_cuts.bit_length())):
        next_index = f"_passed + {2**power}"
        df = df.withColumn(
            "_passed",
            expr(
                f"if(get(_cuts, {next_index} - 1) < {position}, {next_index}, _passed)"
            ),
        )
    slice_expr = f"2 * _passed + if(get(_cuts, _passed) = {position}, 1, 0)"
    sliced = df.selectExpr("* EXCEPT (_cuts, _passed)", f"{slice_expr} AS _number")
    return sliced.selectExpr("* EXCEPT (_number)", "stack(1, _number) AS _slice")
