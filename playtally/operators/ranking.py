"""Ranking and row numbering without shuffling a whole group or table into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from playtally.operators.joins import salted_join
from playtally.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row offset in these low bits and the partition id above.
_ROW_BITS = 33


def order_by_measure_desc(measure: str, *tie_breakers: str) -> list[Column]:
    """Return a sort order of ``measure`` descending, then ``tie_breakers`` ascending, nulls last."""
    return [desc(measure), *map(asc_nulls_last, tie_breakers)]


def get_top_k(
    df: DataFrame, order: SortOrder, k: int, rank: str | None = None
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in the column ``rank`` if given."""
    top_k = df.orderBy(*order).limit(k)
    return (
        top_k.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
        if rank
        else top_k
    )


def get_top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the column ``rank`` if given.

    Filtering directly on the row number makes Spark limit each group to ``k`` rows in every map
    task, so a hot group is small by the time it is shuffled.
    """
    rank_col = rank or "_rank"
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k).drop("_rank")


def rank_in_group(keys: Sequence[str], measure: str) -> Column:
    """Rank rows within each group by descending ``measure``. Ties share a rank and leave gaps."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(desc(measure)))


def filter_max_per_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Return the rows with the highest ``measure`` in each group, including ties."""
    return (
        df.withColumn("_rank", rank_in_group(keys, measure))
        .filter("_rank = 1")
        .drop("_rank")
    )


def with_count_rank(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add a global rank by descending ``count_col``. Ties share a rank and leave gaps.

    Ranks are computed on one row per distinct count. Counts that sum to N have at most about
    sqrt(2N) distinct values. ``df`` is read twice and should be materialized.
    """
    rows_above = F.sum("_rows").over(Window.orderBy(desc(count_col))) - col("_rows")
    histogram = df.groupBy(count_col).agg(count("*").alias("_rows"))
    return salted_join(
        df,
        histogram.select(count_col, (rows_above + 1).alias(output_col)),
        count_col,
        "inner",
    )


def with_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number following ``order``, which must have no ties.

    The rows are range-sorted and materialized with their offset within their partition. Only the
    partition sizes are collected, to compute each partition's first row number. The result is a
    plain scan, so it is cheap to reuse.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_starts = [1]
    for index in range(max(partition_sizes, default=0)):
        partition_starts.append(partition_starts[-1] + partition_sizes.get(index, 0))
    row_offset = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_col, lit(partition_starts)[partition_id] + row_offset
    )
