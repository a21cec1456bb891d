"""Running aggregates over groups too large for one task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, least, zeroifnull

from playtally.operators.ranking import SortOrder

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` over the preceding rows, 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value`` over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value`` over the following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least, backwards=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    section: Column,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each group's rows in ascending ``order``.

    ``section`` splits a group into contiguous ranges, such as days when ordering by time. One
    window runs within each section, and a second, over one summary row per section, carries in the
    contribution of the other sections. No task holds more than one section of a group. Keys and
    sections must not be null, and ``order`` must have no ties within a group.
    """
    section_keys = [*keys, "_section"]
    sectioned_df = df.withColumn("_section", section)
    summaries = sectioned_df.groupBy(*section_keys).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    carry_in, combined = {}, {}
    for name, spec in aggregates.items():
        direction = desc if spec.backwards else asc
        summary_window = (
            Window.partitionBy(*keys)
            .orderBy(direction("_section"))
            .rowsBetween(*_PRECEDING_ROWS)
        )
        row_window = (
            Window.partitionBy(*section_keys)
            .orderBy(*map(direction, order))
            .rowsBetween(*_PRECEDING_ROWS)
        )
        carry_in[name] = spec.aggregate(col(name)).over(summary_window)
        combined[name] = spec.combine(
            spec.aggregate(spec.value).over(row_window), col(name)
        )
    return (
        sectioned_df.join(summaries.withColumns(carry_in), section_keys)
        .withColumns(combined)
        .drop("_section")
    )
