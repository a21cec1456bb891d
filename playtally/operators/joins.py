"""Joins between a large, possibly skewed DataFrame and a lookup table.

Both join strategies broadcast the lookup only if it fits within the session's
``spark.sql.autoBroadcastJoinThreshold``. They differ in how they handle hot keys when it doesn't.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from playtally.operators.skew import build_hot_key_condition
from playtally.session import estimate_partitions_by_size, get_shuffle_partitions


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= threshold


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    distinct: bool = False,
) -> DataFrame:
    """Join a materialized DataFrame to a lookup, salting hot keys across all join partitions.

    Only the lookup rows for hot keys are replicated. Detecting those keys reads ``df``, so it
    should be cheap to scan. The partition count scales with the input so tasks can sort in memory.
    With ``distinct``, ``df`` is deduplicated in the same shuffle as the join.
    """
    spark = df.sparkSession
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return (df.distinct() if distinct else df).join(
            broadcast(lookup_df), join_keys, how
        )
    min_partitions = estimate_partitions_by_size(df)
    num_partitions = max(min_partitions, get_shuffle_partitions(spark))
    if (is_hot := build_hot_key_condition(df, join_keys)) is not None:
        num_salts = when(is_hot, num_partitions).otherwise(1)
        round_robin_id = spark_partition_id() + monotonically_increasing_id()
        salt_source = xxhash64(*df.columns) if distinct else round_robin_id
        df = df.withColumn("_salt", pmod(salt_source, num_salts).cast("int"))
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        join_keys.append("_salt")
    if distinct or min_partitions > spark.sparkContext.defaultParallelism:
        df = df.repartition(num_partitions, *join_keys)
    return (
        (df.distinct() if distinct else df)
        .join(lookup_df, join_keys, how)
        .drop("_salt")
    )


def adaptive_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a derived DataFrame to a lookup, letting adaptive query execution (AQE) handle skew.

    Each input is read once. AQE splits a skewed partition only if both sides come directly from a
    shuffle. A lookup just aggregated by the join key does not, so the rebalance hint adds one.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hinted_df = (
        broadcast(lookup_df)
        if fits_broadcast(lookup_df)
        else lookup_df.hint("rebalance")
    )
    return df.join(hinted_df, join_keys, how)


def join_plays_to_catalog(
    plays_df: DataFrame, songs_df: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add catalog columns to plays. By default, plays of unknown songs are kept with nulls."""
    return salted_join(plays_df, songs_df.select("song_id", *columns), "song_id", how)


def join_results_to_catalog(
    df: DataFrame, songs_df: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add catalog columns to a derived DataFrame, such as a chart or a list of recommendations."""
    return adaptive_join(df, songs_df.select("song_id", *columns), "song_id", how)


def filter_plays_by_users(logs_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return the plays of the given users."""
    return salted_join(logs_df, users_df.select("user_id"), "user_id", "left_semi")
