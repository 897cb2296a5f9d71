"""Exact window functions over groups too large for one task.

``Window.partitionBy("symbol")`` sends a hot symbol's entire history to a single task. To avoid this skew, each
ordered group is split into consecutive slices, such as 15-minute intervals. Windows are evaluated per slice, and
only a few rows per slice go through a group-level window to propagate values across slice boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeworks.functions.times import MINUTE
from tapeworks.sources.workspace import materialize

# If rows are unique by group and millisecond, a slice of this length contains at most 900,000 rows.
TIME_SLICE = 15 * MINUTE

_SLICES_PER_CORE = 8
_SAMPLES_PER_SLICE = 50


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum that evaluates to 0 over an empty window frame."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class SlicedOrder:
    """A window specification whose ordered groups are split into slices.

    Attributes:
        group: non-null grouping columns; empty for a global ordering.
        order: columns that sort each group in ascending order, with no ties.
        slice_of: a non-null slice ID expression that is non-decreasing in that order.
    """

    group: Sequence[str]
    order: Sequence[Column | str]
    slice_of: Column

    def running(
        self, rows: DataFrame, *, inclusive: bool = True, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates over the preceding rows in each group, plus the current row if ``inclusive``."""
        sliced = rows.withColumn("_slice", self.slice_of)
        keys = ["_slice", *self.group]
        partials = sliced.groupBy(*keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        prefix_window = (
            Window.partitionBy(*self.group)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = partials.select(
            *keys,
            *(
                agg.aggregate(name).over(prefix_window).alias(f"_before_{name}")
                for name, agg in aggregates.items()
            ),
        )
        running_window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        result_cols = [
            agg.combine(
                F.col(f"_before_{name}"), agg.aggregate(agg.value).over(running_window)
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        return sliced.join(prefix_aggregates, keys).select(*rows.columns, *result_cols)

    def neighbours(
        self,
        rows: DataFrame,
        max_offset: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add the columns from ``build_columns(window)``, which may lag or lead by at most ``max_offset`` rows."""
        slice_window = self._in_slice()
        row_num = F.row_number().over(slice_window)
        slice_size = F.count("*").over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        ranked = rows.withColumn("_slice", self.slice_of).withColumn(
            "_depth", F.least(row_num, slice_size - row_num + 1)
        )
        interior_rows = ranked.withColumns(build_columns(slice_window)).filter(
            F.col("_depth") > max_offset
        )
        boundary_rows = (
            ranked.filter(F.col("_depth") <= 2 * max_offset)
            .withColumns(
                build_columns(Window.partitionBy(*self.group).orderBy(*self.order))
            )
            .filter(F.col("_depth") <= max_offset)
        )
        return interior_rows.unionByName(boundary_rows).drop("_slice", "_depth")

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.group).orderBy(*self.order)


def with_quantile_slices(
    rows: DataFrame, input_col: str, output_col: str = "slice"
) -> DataFrame:
    """Bucket a numeric column into ascending slice IDs with roughly equal row counts, whatever its distribution.

    Boundaries are sample quantiles, as in range partitioning. They only affect how work is distributed:
    no rows are dropped, and results do not depend on them.
    """
    num_slices = _SLICES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    sample = rows.select(input_col).sample(
        min(1.0, _SAMPLES_PER_SLICE * num_slices / (rows.count() + 1)), seed=0
    )
    quantiles = sample.approxQuantile(
        input_col, [i / num_slices for i in range(num_slices)], 0.25 / num_slices
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    sliced = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(rows)
    return sliced.withColumn(output_col, F.col(output_col).cast("int"))


def with_range_slices(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add an ascending ``slice`` ID by range partitioning on all ``order_cols``, splitting ties in leading columns.

    The result is materialized because recomputing the range partitioning could produce different boundaries.
    """
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        rows.repartitionByRange(num_slices, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
