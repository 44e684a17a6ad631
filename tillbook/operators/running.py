"""Exact running aggregates over ordered groups of any size.

A window function processes each group in a single task. Here, large groups are range-partitioned instead: each
range is scanned by its own task and then combined with the subtotals of the preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.operators.sizing import spread
from tillbook.session import HOT_GROUP_ROWS
from tillbook.sources.scratch import materialize

# Any group beyond this limit holds under 0.01% of the rows, so a plain window distributes those well enough.
_MAX_HOT_GROUPS = 10_000

SortOrder = Sequence[Column | str]
"""A sort order with no ties within a group."""


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate over a window frame from the start of the group to row offset `last_row`.

    `combine` merges the within-range and cross-range aggregates into the final value.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = -1

    def over(self, value: Column, keys: Sequence[str], order: SortOrder) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, self.last_row)
        )
        return self.aggregate(value).over(window)


WindowAggregates = Mapping[str, WindowAggregate]
AddAggregatesFn = Callable[[DataFrame, SortOrder, WindowAggregates], DataFrame]


def sum_before(value: Column) -> WindowAggregate:
    """Sum `value` over the preceding rows of the group; zero for the first row."""
    return WindowAggregate(
        value, F.sum, lambda within, across: F.zeroifnull(within) + F.zeroifnull(across)
    )


def max_before(value: Column) -> WindowAggregate:
    """Take the maximum `value` over the preceding rows of the group; null if there is none."""
    return WindowAggregate(value, F.max, F.greatest)


def group_sum(value: Column) -> WindowAggregate:
    """Sum `value` over the whole group."""
    return WindowAggregate(
        value,
        F.sum,
        lambda within, across: F.coalesce(across, within),
        Window.unboundedFollowing,
    )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: SortOrder, aggs: WindowAggregates
) -> DataFrame:
    """Add running aggregates to a DataFrame with many groups, a few of which may be very large."""
    return apply_with_skew_handling(
        df, keys, lambda subset, add_aggregates: add_aggregates(subset, order, aggs)
    )


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, AddAggregatesFn], DataFrame],
) -> DataFrame:
    """Apply a multi-step transformation with the same skew handling as `with_running_aggregates`.

    Group sizes are counted first. `transform` is then called separately for regular and hot groups, each time with
    a function that adds aggregates. Regular groups use plain windows, which share one shuffle into partitions of
    bounded size. Hot groups use range partitioning.
    """
    row_count, is_hot = detect_hot_groups(df, keys)

    def aggregate_by_window(
        subset: DataFrame, order: SortOrder, aggs: WindowAggregates
    ) -> DataFrame:
        agg_cols = {
            name: agg.combine(agg.over(agg.value, keys, order), F.lit(None))
            for name, agg in aggs.items()
        }
        return spread(subset, keys, row_count).withColumns(agg_cols)

    def aggregate_by_range(
        subset: DataFrame, order: SortOrder, aggs: WindowAggregates
    ) -> DataFrame:
        return with_running_aggregates_by_range(subset, keys, order, aggs)

    if is_hot is None:
        return transform(df, aggregate_by_window)
    return transform(df.filter(~is_hot), aggregate_by_window).unionByName(
        transform(df.filter(is_hot), aggregate_by_range)
    )


def with_running_aggregates_by_range(
    df: DataFrame, keys: Sequence[str], order: SortOrder, aggs: WindowAggregates
) -> DataFrame:
    """Add running aggregates to a DataFrame with a few very large groups, or a single group if `keys` is empty.

    Each row's partition ID is materialized before use, because range boundaries are sampled and would differ
    between evaluations.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_everything": F.lit(0)}
        )
    )
    group_keys = list(keys) or ["_everything"]
    range_keys = [*group_keys, "_range"]

    subtotals = partitioned.groupBy(*range_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    across_cols = [
        agg.over(F.col(name), group_keys, ["_range"]).alias(f"_across_{name}")
        for name, agg in aggs.items()
    ]
    within_df = partitioned.withColumns(
        {name: agg.over(agg.value, range_keys, order) for name, agg in aggs.items()}
    )
    combined_cols = [
        agg.combine(F.col(name), F.col(f"_across_{name}")).alias(name)
        for name, agg in aggs.items()
    ]
    return lookup_join(
        within_df, subtotals.select(*range_keys, *across_cols), range_keys
    ).select(*df.columns, *combined_cols)


def detect_hot_groups(df: DataFrame, keys: Sequence[str]) -> tuple[int, Column | None]:
    """Compute the total row count and a predicate matching hot groups (None if there are none) in a single pass."""
    group_hash = f"xxhash64({', '.join(keys)})"
    group_sizes = df.groupBy(F.expr(group_hash).alias("hash")).count()
    # Every group counts towards the grand total under the null hash; hot groups are also counted under their own hash.
    rollup_key = f"explode(if(count > {HOT_GROUP_ROWS.get(df.sparkSession)}, array(NULL, hash), array(NULL)))"
    totals = (
        group_sizes.withColumn("hash", F.expr(rollup_key))
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    counts = dict(totals.orderBy(F.desc("count")).take(_MAX_HOT_GROUPS + 1))
    row_count = counts.pop(None, 0)
    return row_count, (
        F.expr(f"{group_hash} IN ({', '.join(map(str, counts))})") if counts else None
    )
