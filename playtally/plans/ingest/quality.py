"""Data quality checks and cleaning for the play log."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, zeroifnull

from playtally.defaults import AS_OF_DATE, LOG_DAYS
from playtally.functions import clock
from playtally.functions.aggregates import sum_where
from playtally.functions.text import (
    normalize_ascii,
    is_repairable_id,
    is_well_formed_id,
)
from playtally.operators.joins import adaptive_join
from playtally.session import run_in_parallel
from playtally.sources.parquet_files import write_table
from playtally.sources.schemas import PLAY_COLUMNS
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import InputPaths, Tables

# Minimum and maximum expected play duration, in seconds.
VALID_DURATION_RANGE = (12, 300)


def build_quality_report(
    logs: DataFrame, songs: DataFrame, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return ``check_name, failing_rows, total_rows`` for each check, in one pass over the log.

    A row may fail several checks. Null values do not fail range checks.
    """
    played_at = col("played_at")
    failure_conditions = {
        "null_user": isnull("user_id"),
        "null_song": isnull("song_id"),
        "null_time": isnull("played_at"),
        "null_duration": isnull("duration_sec"),
        "malformed_id": ~is_well_formed_id(col("user_id"))
        | ~is_well_formed_id(col("song_id")),
        "unknown_song": isnotnull("song_id") & isnull("in_catalog"),
        "future_time": clock.since(played_at, as_of + timedelta(days=1)),
        "stale_time": clock.before(played_at, as_of - timedelta(days=LOG_DAYS)),
        "odd_duration": ~col("duration_sec").between(*VALID_DURATION_RANGE),
    }
    distinct_rows = logs.groupBy(*PLAY_COLUMNS).agg(count("*").alias("copies"))
    catalog_ids = songs.select("song_id", lit(True).alias("in_catalog"))
    total_rows = zeroifnull(F.sum("copies"))
    counts = adaptive_join(distinct_rows, catalog_ids, "song_id").agg(
        total_rows.alias("total_rows"),
        *[
            sum_where(condition, "copies").alias(name)
            for name, condition in failure_conditions.items()
        ],
        (total_rows - count("*")).alias("repeated_row"),
    )
    counts_by_check = counts.unpivot("total_rows", None, "check_name", "failing_rows")
    return counts_by_check.select("check_name", "failing_rows", "total_rows")


def _rejection_reason() -> Column:
    """Return the reason a row is invalid even after id normalization, or null if it is valid."""
    return (
        when(isnull("user_id"), "null_user")
        .when(isnull("song_id"), "null_song")
        .when(~is_repairable_id(col("user_id")), "malformed_user")
        .when(~is_repairable_id(col("song_id")), "malformed_song")
        .when(isnull("played_at"), "null_time")
        .when(col("duration_sec") < 0, "negative_duration")
    )


def clean_plays(logs: DataFrame) -> DataFrame:
    """Drop invalid plays, normalize ids and deduplicate, counting occurrences in ``copies``."""
    normalized_ids = {
        name: normalize_ascii(col(name)) for name in ("user_id", "song_id")
    }
    valid_plays = logs.filter(_rejection_reason().isNull()).withColumns(normalized_ids)
    return valid_plays.groupBy(*PLAY_COLUMNS).agg(count("*").alias("copies"))


def get_rejected_plays(logs: DataFrame) -> DataFrame:
    """Return the rows that ``clean_plays`` rejects, unchanged, with a ``reason`` column."""
    return logs.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def log_quality_report(
    spark: SparkSession, data: InputPaths, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Count the log rows failing each check on nulls, ids, timestamps, durations and duplicates."""
    tables = Tables(spark, data)
    return build_quality_report(tables.logs, tables.songs, as_of)


def clean_listening_logs(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Write a cleaned ``listening_logs`` table and a ``quarantine`` table of rejected rows."""
    logs, output = Tables(spark, data).logs, output or new_scratch_path(spark)
    cleaned_logs, _ = run_in_parallel(
        spark,
        lambda: write_table(clean_plays(logs), f"{output}/listening_logs"),
        lambda: write_table(get_rejected_plays(logs), f"{output}/quarantine"),
    )
    return cleaned_logs
