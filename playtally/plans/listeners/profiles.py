"""Per-listener song history, summaries and segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, struct, when

from playtally.defaults import SAD
from playtally.functions.aggregates import argmax, sums
from playtally.functions.plays import (
    daypart,
    duration_partial_aggs,
    explode_dimensions,
    listen_sec,
    mean_duration,
    play_count,
    play_date,
)
from playtally.operators.joins import salted_join, join_plays_to_catalog
from playtally.operators.ranking import order_by_measure_desc, get_top_k_per_group
from playtally.plans.reports.tally import mood_plays, night_plays
from playtally.sources.scratch import materialize
from playtally.sources.tables import InputPaths, Tables

_SEGMENT_DIMENSIONS = ("genre", "mood", "daypart")


def build_song_history(logs: DataFrame) -> DataFrame:
    """Aggregate play count, first and last play time and seconds played per listener and song."""
    return (
        logs.dropna(subset=["user_id", "song_id"])
        .groupBy("user_id", "song_id")
        .agg(
            play_count(),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
            listen_sec(),
        )
    )


def summarize_listeners(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Return one row per listener with activity, favourite genre, loyalty, sad share and night ratio.

    Distinct songs and days are counted separately, because two distinct counts in one aggregation
    would make Spark shuffle three copies of the log.
    """
    plays = logs.dropna(subset="user_id")
    # A null genre can be the favourite, but non-null genres take precedence in a tie.
    favorite_genre = F.min(struct(-col("play_count"), isnull("genre"), "genre"))[
        "genre"
    ]
    taste_stats = (
        join_plays_to_catalog(plays, songs, "genre", "mood")
        .groupBy("user_id", "genre")
        .agg(
            play_count(),
            mood_plays(SAD),
            count_distinct("song_id").alias("distinct_songs"),
        )
        .groupBy("user_id")
        .agg(
            *sums("distinct_songs", "mood_plays"),
            F.sum("play_count").alias("total_plays"),
            F.max("play_count").alias("top_genre_plays"),
            favorite_genre.alias("favorite_genre"),
        )
    )
    activity_stats = (
        plays.groupBy("user_id", play_date())
        .agg(
            F.max("played_at").alias("played_at"),
            night_plays(),
            *duration_partial_aggs(),
        )
        .groupBy("user_id")
        .agg(
            count("play_date").alias("active_days"),
            F.max("played_at").alias("last_played_at"),
            mean_duration(),
            *sums("night_plays"),
        )
    )
    total_plays = col("total_plays")
    return taste_stats.join(activity_stats, "user_id").select(
        "user_id",
        "total_plays",
        "distinct_songs",
        "active_days",
        "last_played_at",
        "avg_duration_sec",
        "favorite_genre",
        (col("top_genre_plays") / total_plays).alias("loyalty_score"),
        (col("mood_plays") / total_plays).alias("sad_share"),
        (col("night_plays") / total_plays).alias("night_play_ratio"),
    )


def assign_segments(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Segment listeners by their top genre, mood and daypart, and add each segment's size.

    Null categories are ignored, so a top value is null only if the listener has no value for that
    dimension.
    """
    dimension_col = col("dimension")
    play_count_col = col("play_count")
    top_category_aggs = [
        argmax(when(dimension_col == dim, col("category")), play_count_col).alias(
            f"top_{dim}"
        )
        for dim in _SEGMENT_DIMENSIONS
    ]
    user_profiles = materialize(
        join_plays_to_catalog(logs.dropna(subset="user_id"), songs, "genre", "mood")
        .withColumn("daypart", daypart())
        .select("user_id", explode_dimensions(*_SEGMENT_DIMENSIONS))
        .groupBy("user_id", "dimension", "category")
        .agg(play_count())
        .groupBy("user_id")
        .agg(
            *top_category_aggs,
            F.sum(when(dimension_col == "genre", play_count_col)).alias("total_plays"),
        )
    )
    # Use a struct as a null-safe join key: null fields inside a struct compare as equal.
    user_segments = user_profiles.withColumn(
        "segment", struct(*[f"top_{dim}" for dim in _SEGMENT_DIMENSIONS])
    )
    segment_sizes = user_segments.groupBy("segment").agg(
        count("*").alias("segment_size")
    )
    return salted_join(user_segments, segment_sizes, "segment", "inner").drop("segment")


def user_song_history(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Aggregate the play log to one row per listener and song."""
    return build_song_history(Tables(spark, data).logs)


def listener_top_songs(
    spark: SparkSession, data: InputPaths, *, k: int = 3
) -> DataFrame:
    """List each listener's most-played songs."""
    counts = build_song_history(Tables(spark, data).logs).select(
        "user_id", "song_id", "play_count"
    )
    return get_top_k_per_group(
        counts,
        ["user_id"],
        order_by_measure_desc("play_count", "song_id"),
        k,
        "song_rank",
    )


def listener_summary(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Combine listener metrics into one profile row per listener."""
    tables = Tables(spark, data)
    return summarize_listeners(tables.logs, tables.songs)


def listener_segments(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Assign each listener to a segment by their top genre, mood and time of day."""
    tables = Tables(spark, data)
    return assign_segments(tables.logs, tables.songs)
