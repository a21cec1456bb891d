"""Approximate distinct listener counts from HyperLogLog sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    xxhash64,
)

from playtally.defaults import WEEK_DAYS
from playtally.functions.aggregates import sums
from playtally.functions.plays import play_count, play_date
from playtally.operators.joins import join_plays_to_catalog
from playtally.sources.parquet_files import write_table
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import InputPaths, Tables

# 2^14 registers: 0.8% standard error in at most 16 KB, and only a few bytes at low cardinality.
SKETCH_PRECISION = 14


def _audience_sketch() -> Column:
    # HLL sketches ignore empty strings, so hash the ids to ensure an empty id is counted.
    return hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION)


def _merged_audience_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("audience")).alias("approx_listeners")


def estimate_song_reach(logs: DataFrame) -> DataFrame:
    """Return each song's exact play count by known users and approximate distinct listeners."""
    return (
        logs.dropna(subset=["user_id", "song_id"])
        .groupBy("song_id")
        .agg(
            play_count(),
            hll_sketch_estimate(_audience_sketch()).alias("approx_listeners"),
        )
    )


def build_daily_genre_sketches(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Return a ``play_count`` and a mergeable ``audience`` sketch per genre and day."""
    plays = logs.dropna(subset=["user_id", "played_at"])
    return (
        join_plays_to_catalog(plays, songs.dropna(subset="genre"), "genre", how="inner")
        .groupBy("genre", play_date())
        .agg(play_count(), _audience_sketch().alias("audience"))
    )


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge sketches in an inclusive date range into plays and approximate listeners per genre."""
    sketches_in_range = sketches.filter(col("play_date").between(start_date, end_date))
    return sketches_in_range.groupBy("genre").agg(
        *sums("play_count"), _merged_audience_estimate()
    )


def estimate_rolling_reach(
    sketches: DataFrame, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Return trailing-window plays and approximate listeners for each genre and day with plays."""
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy("genre", date_add("play_date", "days_later").alias("play_date"))
        .agg(
            F.sum("play_count").alias("week_plays"),
            _merged_audience_estimate(),
            F.min("days_later").alias("days_since_play"),
        )
        .filter("days_since_play = 0")
        .drop("days_since_play")
    )


def approx_song_listeners(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Estimate the number of distinct listeners per song."""
    return estimate_song_reach(Tables(spark, data).logs)


def approx_weekly_genre_reach(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Write daily listener sketches per genre and estimate rolling seven-day reach from them."""
    tables = Tables(spark, data)
    sketches = build_daily_genre_sketches(tables.logs, tables.songs)
    return estimate_rolling_reach(
        write_table(sketches, output or new_scratch_path(spark))
    )
