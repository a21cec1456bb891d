"""Aggregations and joins that reduce shuffle size for large DataFrames with narrow rows.

A shuffled row of two short IDs takes about twice the size of its values, and the overhead grows
with the partition count. These operators bundle each target partition's rows in a compressed
columnar format and process them with Arrow. Spark can't apply column pruning or predicate pushdown
through these steps, so select and filter the input first.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.operators.bundles import (
    SCHEMA,
    bundle,
    sort_by_first_column,
    join_lookup,
    summed,
    deserialize_bundles,
)
from playtally.operators.joins import fits_broadcast
from playtally.operators.skew import build_hot_key_condition
from playtally.session import estimate_partitions_by_size

Keys = Sequence[Column | str]
TableTransform = Callable[..., pa.Table]

_ROWS_PER_BATCH = 32_768


def apply_by_partition(
    df: DataFrame,
    keys: Keys,
    num_partitions: int,
    transform: TableTransform,
    schema: StructType,
    combiner: TableTransform | None = None,
) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` and apply ``transform`` to each partition.

    Each partition must fit in memory. The optional map-side ``combiner`` reduces rows before the
    shuffle and must preserve all columns. Bundles are sorted by the first column, which should be
    the one with the most repeated values.
    """
    return _shuffle_and_apply(
        [df.withColumn("_task", _task(keys, num_partitions))],
        [combiner],
        num_partitions,
        transform,
        schema,
    )


def compact_sums(
    df: DataFrame, keys: Keys, num_partitions: int, measures: Sequence[str] = ()
) -> DataFrame:
    """Sum the 64-bit ``measures`` grouped by all other columns, or deduplicate if there are none.

    ``keys`` controls partitioning and must be derived from the grouping columns. Nulls compare
    equal.
    """
    combiner = partial(summed, measures=measures)
    return apply_by_partition(
        df,
        keys,
        num_partitions,
        lambda partition: sort_by_first_column(combiner(partition)),
        df.schema,
        combiner,
    )


def compact_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "left",
    distinct: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join on one key like a ``left`` or ``inner`` ``salted_join``, but with a smaller shuffle.

    Size and hot keys are estimated from ``df``, or from its materialized ``source`` if given.
    """
    keep_unmatched = {"left": True, "inner": False}[how]
    if fits_broadcast(lookup_df) and not distinct:
        return df.join(broadcast(lookup_df), on, how)
    # Derived rows tend to be wider than their source rows.
    source, size_factor = (df, 1) if source is None else (source, 2)
    df, lookup_df = (
        side.select(on, *side.drop(on).columns) for side in (df, lookup_df)
    )
    num_partitions = max(
        estimate_partitions_by_size(source, size_factor),
        estimate_partitions_by_size(lookup_df),
    )
    key_partition = _task([on], num_partitions)
    row_partition = key_partition
    lookup_partitions = array(key_partition)
    if (is_hot := build_hot_key_condition(source, [on])) is not None:
        salted_partition = (
            _task(df.columns, num_partitions)
            if distinct
            else spark_partition_id() % num_partitions
        )
        row_partition = when(is_hot, salted_partition).otherwise(key_partition)
        all_partitions = sequence(lit(0), lit(num_partitions - 1))
        lookup_partitions = when(is_hot, all_partitions).otherwise(lookup_partitions)

    def join_partition(partition: pa.Table, lookup: pa.Table) -> pa.Table:
        return join_lookup(
            sort_by_first_column(summed(partition)) if distinct else partition,
            lookup,
            on,
            keep_unmatched,
        )

    return _shuffle_and_apply(
        [
            df.withColumn("_task", row_partition),
            lookup_df.withColumn("_task", explode(lookup_partitions)),
        ],
        [summed if distinct else None, None],
        num_partitions,
        join_partition,
        StructType([*df.schema, *lookup_df.drop(on).schema]),
    )


def _task(keys: Keys, num_partitions: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_partitions)).cast("int")


def _shuffle_and_apply(
    dfs: list[DataFrame],
    combiners: list[TableTransform | None],
    num_partitions: int,
    transform: TableTransform,
    schema: StructType,
) -> DataFrame:
    """Co-partition the inputs by ``_task`` and call ``transform`` with one table per input."""
    schema = schema.toNullable()
    input_schemas = [
        to_arrow_schema(df.drop("_task").schema.toNullable()) for df in dfs
    ]
    output_schema = to_arrow_schema(schema)

    def serialize_input(idx: int) -> DataFrame:
        combiner = combiners[idx]
        bundles_df = dfs[idx].mapInArrow(
            lambda batches: bundle(batches, combiner), SCHEMA
        )
        return bundles_df.withColumn("side", lit(idx))

    def process_partition(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shuffled = pa.Table.from_batches(batches)
        tables = (
            deserialize_bundles(
                shuffled["bundle"].filter(shuffled["side"].to_numpy() == idx),
                input_schema,
            )
            for idx, input_schema in enumerate(input_schemas)
        )
        yield from transform(*tables).select(output_schema.names).cast(
            output_schema
        ).to_batches(_ROWS_PER_BATCH)

    bundles_df = reduce(DataFrame.union, map(serialize_input, range(len(dfs))))
    return (
        bundles_df.repartitionById(num_partitions, "task")
        .groupBy("task")
        .applyInArrow(process_partition, schema)
    )
