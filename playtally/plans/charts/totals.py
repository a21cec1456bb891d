"""Listening totals by artist, by genre and mood, and by song."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, lit, when

from playtally.defaults import SHORT_PLAY_SEC
from playtally.functions.aggregates import argmax, sum_where, sums
from playtally.functions.plays import (
    duration_partial_aggs,
    listen_sec,
    listeners,
    mean_duration,
    play_count,
)
from playtally.operators.joins import join_plays_to_catalog, join_results_to_catalog
from playtally.operators.ranking import with_count_rank
from playtally.sources.scratch import materialize
from playtally.sources.tables import InputPaths, Tables


def compute_artist_stats(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute rank, plays, listeners, song count, listening time and top song per played artist."""
    songs_with_artist = songs.dropna(subset="artist")
    song_totals = logs.groupBy("song_id").agg(play_count(), listen_sec())
    artist_totals = (
        join_results_to_catalog(song_totals, songs_with_artist, "artist", how="inner")
        .groupBy("artist")
        .agg(
            *sums("play_count", "listen_sec"),
            count("*").alias("songs_played"),
            argmax(col("song_id"), col("play_count")).alias("top_song_id"),
        )
    )
    plays = join_plays_to_catalog(logs, songs_with_artist, "artist", how="inner")
    listener_counts = plays.groupBy("artist").agg(listeners())
    ranked = with_count_rank(
        materialize(artist_totals.join(listener_counts, "artist")),
        "play_count",
        "artist_rank",
    )
    return ranked.select(
        "artist",
        "artist_rank",
        "play_count",
        "listeners",
        "songs_played",
        "listen_sec",
        "top_song_id",
    )


def compute_category_totals(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute plays, exact distinct listeners and mean duration over a genre and mood cube.

    ``grain`` distinguishes subtotal rows from groups whose label is actually null. Plays are
    pre-aggregated to one row per listener, genre and mood before the cube is applied.
    """
    per_listener = (
        join_plays_to_catalog(logs, songs, "genre", "mood")
        .groupBy("genre", "mood", "user_id")
        .agg(play_count(), *duration_partial_aggs())
    )
    grain = lit(["genre_mood", "genre", "mood", "all"])[grouping_id().cast("int")]
    return (
        per_listener.cube("genre", "mood")
        .agg(grain.alias("grain"), *sums("play_count"), listeners(), mean_duration())
        .select("grain", "genre", "mood", "play_count", "listeners", "avg_duration_sec")
    )


def compute_listen_depth(logs: DataFrame, short_sec: int = SHORT_PLAY_SEC) -> DataFrame:
    """Compute each song's exact median and 10th-percentile duration, and its short play rate.

    Quantiles are computed from a histogram with one row per distinct duration, so even a heavily
    played song needs only a few hundred rows.
    """
    song_window = Window.partitionBy("song_id")
    histogram = (
        logs.filter("song_id IS NOT NULL AND duration_sec >= 0")
        .groupBy("song_id", "duration_sec")
        .agg(play_count())
        .withColumn(
            "so_far", F.sum("play_count").over(song_window.orderBy("duration_sec"))
        )
        .withColumn("in_all", F.sum("play_count").over(song_window))
    )

    def quantile(denominator: int) -> Column:
        return F.min(
            when(col("so_far") * denominator >= col("in_all"), col("duration_sec"))
        )

    return (
        histogram.groupBy("song_id")
        .agg(
            F.sum("play_count").alias("timed_plays"),
            quantile(2).alias("median_duration_sec"),
            quantile(10).alias("p10_duration_sec"),
            sum_where(col("duration_sec") < short_sec, "play_count").alias(
                "short_plays"
            ),
        )
        .withColumn("short_play_rate", col("short_plays") / col("timed_plays"))
    )


def artist_listening_stats(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Rank all artists by plays, with their listener count, listening time and top song."""
    tables = Tables(spark, data)
    return compute_artist_stats(tables.logs, tables.songs)


def genre_mood_totals(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Summarise plays, listeners and listening time by genre and mood, with subtotals."""
    tables = Tables(spark, data)
    return compute_category_totals(tables.logs, tables.songs)


def song_listen_depth(
    spark: SparkSession, data: InputPaths, *, short_sec: int = SHORT_PLAY_SEC
) -> DataFrame:
    """Summarise each song's play durations using statistics that are robust to outliers."""
    return compute_listen_depth(Tables(spark, data).logs, short_sec)
