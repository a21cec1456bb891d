"""Merge late-arriving and redelivered plays into the stored log.

The stored log is partitioned by ``play_date`` and then by ``load``, the id of the load that wrote
the rows. Merges are append-only, so existing files are never rewritten.
"""

import math
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    unix_date,
)
from pyspark.sql.types import StructType

from playtally.functions.plays import play_date
from playtally.operators.compact import compact_sums
from playtally.operators.skew import get_salted_partition_keys
from playtally.session import estimate_partitions_by_size
from playtally.sources import filesystem
from playtally.sources.parquet_files import read_table, overwrite_partitions
from playtally.sources.schemas import PLAY_COLUMNS, SCHEMAS
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import InputPaths, Tables

_SCHEMA = (
    StructType([*SCHEMAS["listening_logs"]])
    .add("play_date", "date")
    .add("load", "string")
)
_INITIAL_LOAD_ID = "initial"

# If all plays fall on one date, each of its hash buckets holds this many tasks' worth of rows.
_SHARES_PER_SLICE = 4


def read_stored_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored log, including its ``play_date`` and ``load`` partition columns."""
    return read_table(spark, path, _SCHEMA)


def _write_load(plays: DataFrame, path: str, load_id: str) -> None:
    df = plays.select(*PLAY_COLUMNS, play_date(), lit(load_id).alias("load"))
    overwrite_partitions(df, path, ["play_date", "load"])


def seed_stored_log(logs: DataFrame, path: str) -> None:
    """Write the initial load, including duplicates, unless a previous run already completed it."""
    spark = logs.sparkSession
    marker_path = f"{path}/_SEEDED"
    if not filesystem.exists(spark, marker_path):
        _write_load(logs, path, _INITIAL_LOAD_ID)
        filesystem.touch(spark, marker_path)


def find_new_plays_by_date(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Run ``find_new_plays`` with the stored log's partitions pruned to the incoming dates."""
    dates = [
        day for (day,) in incoming.select(unix_date(play_date())).distinct().collect()
    ]
    stored_date = unix_date("play_date")
    partition_filter = stored_date.isin(dates) | (
        stored_date.isNull() & lit(None in dates)
    )
    return find_new_plays(incoming, stored.filter(partition_filter))


def find_new_plays(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct incoming plays that are not already stored, using null-safe equality.

    Both sides go through one aggregation, so duplicates are combined map-side before the shuffle.
    """
    return (
        incoming.select(*PLAY_COLUMNS, lit(False).alias("is_stored"))
        .unionByName(stored.select(*PLAY_COLUMNS, lit(True).alias("is_stored")))
        .groupBy(*PLAY_COLUMNS)
        .agg(bool_or("is_stored").alias("is_stored"))
        .filter("NOT is_stored")
        .drop("is_stored")
    )


def union_new_plays(
    incoming: DataFrame, stored: DataFrame, skew_source: DataFrame
) -> DataFrame:
    """Return the stored plays, including duplicates, plus the new ones (see ``find_new_plays``).

    A single shuffle both matches duplicates and partitions the plays by date and hash bucket, so
    the result can be written by date without repartitioning. Skewed timestamps are detected in
    ``skew_source``.
    """
    columns = "played_at", "user_id", "song_id", "duration_sec"
    plays = stored.selectExpr(*columns, "1L AS copies").union(
        incoming.selectExpr(*columns, "0L")
    )
    num_partitions = estimate_partitions_by_size(plays)
    salted_keys = get_salted_partition_keys(skew_source, "played_at", "user_id")
    bucket = pmod(
        F.hash(*salted_keys), lit(math.ceil(num_partitions / _SHARES_PER_SLICE))
    )
    counts = compact_sums(plays, [play_date(), bucket], num_partitions, ["copies"])
    copy_index = explode(sequence(lit(1), greatest("copies", lit(1))))
    return counts.withColumn("copies", copy_index).select(*PLAY_COLUMNS)


def merge_plays(incoming: DataFrame, path: str) -> None:
    """Append the incoming plays that are missing from the stored log.

    The merge is idempotent: new plays are found by comparing against the stored log itself, so
    rerunning a completed or interrupted merge adds only what is still missing.
    """
    stored = read_stored_log(incoming.sparkSession, path)
    _write_load(find_new_plays_by_date(incoming, stored), path, f"merge-{uuid4().hex}")


def merge_incoming_plays(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Merge incoming plays into the stored log without adding duplicates, and count by date."""
    tables = Tables(spark, data)
    output = output or new_scratch_path(spark)
    seed_stored_log(tables.logs, output)
    merge_plays(tables.incoming, output)
    return (
        read_stored_log(spark, output)
        .groupBy("play_date")
        .agg(
            count_if(col("load") == _INITIAL_LOAD_ID).alias("rows_before"),
            count_if(col("load") != _INITIAL_LOAD_ID).alias("rows_inserted"),
            count("*").alias("rows_after"),
        )
    )
