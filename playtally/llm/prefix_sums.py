"""Prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from playtally.operators.running import sum_before, with_running_aggregates
from playtally.sources.scratch import materialize


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` within each group as ``output_col``.

    Rows are range-partitioned by the group and order columns, so a skewed group can span multiple
    partitions. Each partition sums its own rows and adds the totals of the preceding partitions.
    ``df`` is read twice and should be materialized. Group keys must not be null, and ``order_cols``
    must have no ties within a group.
    """
    partitioned_df = df.repartitionByRange(group_col, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    aggregates = {output_col: sum_before(col(value_col))}
    return with_running_aggregates(
        materialize(partitioned_df),
        [group_col],
        order_cols,
        col("_range"),
        **aggregates
    ).drop("_range")
