"""Helpers for rolling up pre-aggregated rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def sums(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def argmax(value: Column, metric: Column) -> Column:
    """Return the non-null value with the highest metric, breaking ties by lowest value."""
    sort_key = struct((-metric).alias("deficit"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
