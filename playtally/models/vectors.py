"""Vector operations on array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: str, right: str) -> Column:
    """Return the dot product of two equal-length arrays."""
    return _array_sum(zip_with(left, right, lambda x, y: x.cast("double") * y))


def distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two equal-length arrays."""
    return sqrt(_array_sum(zip_with(left, right, lambda x, y: (x - y) ** 2)))
