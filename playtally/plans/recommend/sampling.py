"""Reproducible sampling of catalog songs, weighted by each listener's stated preferences."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    log,
    min_by,
    sequence,
    when,
)

from playtally.defaults import DIMENSIONS, SEED
from playtally.functions.hashing import random_below, random_int64, random_uniform
from playtally.operators.joins import adaptive_join
from playtally.operators.ranking import with_global_row_number
from playtally.plans.listeners.taste import filter_valid_preferences
from playtally.sources.tables import InputPaths, Tables


def index_songs_by_category(songs: DataFrame) -> DataFrame:
    """Index the catalog so that each (genre, mood) pair occupies a contiguous range of positions."""
    return with_global_row_number(
        songs.select(*DIMENSIONS, "song_id"), [*DIMENSIONS, "song_id"]
    )


def sample_categories(preferences: DataFrame, draws: int, seed: int) -> DataFrame:
    """Sample ``user_id, draw_no, genre, mood`` rows for users with valid weights in both dimensions.

    Each draw assigns every category an exponential random key with its weight as the rate and takes
    the minimum, which selects categories in proportion to their weights. This avoids cumulative
    sums and any rounding that could depend on row order. Keys are compared in log space so that
    extreme weights cannot overflow.
    """
    preference_columns = ["user_id", "dimension", "category", "weight"]
    weighted_categories = (
        filter_valid_preferences(preferences)
        .groupBy(*preference_columns)
        .count()
        .withColumn("log_rate", log("weight") + log("count"))
        .withColumn("ticket", random_int64(seed, *preference_columns))
    )

    def draw_category(draw_no: int) -> Column:
        log_key = log(-log(random_uniform(draw_no, "ticket"))) - col("log_rate")
        return min_by("category", log_key)

    def pivot_samples(dimension: str) -> Column:
        return F.max(when(col("dimension") == dimension, col("winners"))).alias(
            dimension
        )

    return (
        weighted_categories.groupBy("user_id", "dimension")
        .agg(array(*map(draw_category, range(1, draws + 1))).alias("winners"))
        .groupBy("user_id")
        .agg(*map(pivot_samples, DIMENSIONS))
        .dropna()
        .withColumn("draw_no", sequence(lit(1), lit(draws)))
        .select("user_id", inline(arrays_zip("draw_no", *DIMENSIONS)))
    )


def sample_songs_by_preference(
    preferences: DataFrame, songs: DataFrame, draws: int = 20, seed: int = SEED
) -> DataFrame:
    """Sample ``draws`` songs per user, with replacement.

    Each draw samples a genre and a mood by weight, then a matching song uniformly. If no song
    matches, ``fallback`` is true and the song is sampled from the whole catalog.
    """
    indexed_songs = index_songs_by_category(songs)
    category_ranges = indexed_songs.groupBy(*DIMENSIONS).agg(
        F.min("position").alias("first"), count("*").alias("songs")
    )
    candidate_count = coalesce("songs", lit(max(indexed_songs.count(), 1)))
    position = coalesce("first", lit(1)) + random_below(
        candidate_count, seed, "user_id", "draw_no"
    )
    samples = adaptive_join(
        sample_categories(preferences, draws, seed), category_ranges, DIMENSIONS
    ).select(
        "user_id",
        "draw_no",
        col("genre").alias("drawn_genre"),
        col("mood").alias("drawn_mood"),
        position.alias("position"),
        isnull("songs").alias("fallback"),
    )
    return adaptive_join(
        samples, indexed_songs.select("position", "song_id"), "position", "inner"
    ).select("user_id", "draw_no", "drawn_genre", "drawn_mood", "song_id", "fallback")


def preference_weighted_sample(
    spark: SparkSession, data: InputPaths, *, draws: int = 20, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample of songs for each listener using their genre and mood weights."""
    tables = Tables(spark, data)
    return sample_songs_by_preference(tables.preferences, tables.songs, draws, seed)
