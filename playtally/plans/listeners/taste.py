"""Listener taste profiles by genre and mood.

Window functions here run over a listener's per-category counts rather than raw plays, so window
partition size is bounded by the number of catalog categories and calendar periods.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lag,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from playtally.defaults import DIMENSIONS, NIGHT_RATIO
from playtally.functions import clock
from playtally.functions.aggregates import argmax, sum_where, sums
from playtally.functions.plays import (
    explode_dimensions,
    in_hour_range,
    play_count,
    play_date,
)
from playtally.operators.joins import join_plays_to_catalog
from playtally.operators.ranking import rank_in_group
from playtally.operators.skew import repartition_with_salt
from playtally.sources.tables import InputPaths, Tables

_PROFILE_KEYS = ["user_id", "dimension"]


def count_category_plays(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute ``play_count`` and ``night_plays`` per non-null user, dimension and category.

    Null categories are included.
    """
    return _count_categories(
        join_plays_to_catalog(logs.dropna(subset="user_id"), songs, *DIMENSIONS)
    )


def _count_categories(enriched_plays: DataFrame) -> DataFrame:
    return (
        enriched_plays.withColumn("at_night", in_hour_range())
        .select("user_id", "at_night", explode_dimensions())
        .groupBy(*_PROFILE_KEYS, "category")
        .agg(play_count(), count_if("at_night").alias("night_plays"))
    )


def compute_category_shares(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the play count, share and rank of each genre and mood per listener.

    Plays are first repartitioned by listener, with a partition count that scales with the log size,
    then counted and ranked within those partitions.
    """
    plays = logs.dropna(subset="user_id")
    enriched_plays = join_plays_to_catalog(plays, songs, *DIMENSIONS)
    return (
        _count_categories(
            repartition_with_salt(enriched_plays, "user_id", "song_id", plays)
        )
        .drop("night_plays")
        .withColumn(
            "total_plays", F.sum("play_count").over(Window.partitionBy(*_PROFILE_KEYS))
        )
        .withColumn("share", col("play_count") / col("total_plays"))
        .withColumn("category_rank", rank_in_group(_PROFILE_KEYS, "play_count"))
    )


def compute_night_owl_lift(
    logs: DataFrame, songs: DataFrame, min_ratio: float = NIGHT_RATIO
) -> DataFrame:
    """Compute each category's lift: its play share among night owls divided by that among other users.

    Shares include plays at all hours.
    """
    profile_window = Window.partitionBy(*_PROFILE_KEYS)
    dimension_window = Window.partitionBy("dimension")
    night_ratio = F.sum("night_plays").over(profile_window) / F.sum("play_count").over(
        profile_window
    )
    share_columns = {
        f"{group}_share": try_divide(
            f"{group}_plays", F.sum(f"{group}_plays").over(dimension_window)
        )
        for group in ("owl", "other")
    }
    return (
        count_category_plays(logs, songs)
        .withColumn("is_owl", night_ratio > min_ratio)
        .groupBy("dimension", "category")
        .agg(
            sum_where(col("is_owl"), "play_count").alias("owl_plays"),
            sum_where(~col("is_owl"), "play_count").alias("other_plays"),
        )
        .withColumns(share_columns)
        .withColumn("lift", try_divide("owl_share", "other_share"))
    )


def get_weekly_favorite_genres(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each listener's weekly favourite genre, flagging changes from their previous favourite."""
    plays = logs.dropna(subset=["user_id", "played_at"])
    previous_genre = lag("favorite_genre").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    return (
        join_plays_to_catalog(plays, songs.dropna(subset="genre"), "genre", how="inner")
        .groupBy("user_id", clock.week_start(play_date()).alias("week_start"), "genre")
        .agg(play_count())
        .repartition("user_id")
        .groupBy("user_id", "week_start")
        .agg(
            argmax(col("genre"), col("play_count")).alias("favorite_genre"),
            F.sum("play_count").alias("week_plays"),
            (F.max("play_count") / F.sum("play_count")).alias("loyalty_score"),
        )
        .withColumn("previous_genre", previous_genre)
        .withColumn("changed", expr("(previous_genre != favorite_genre) IS TRUE"))
    )


def filter_valid_preferences(preferences: DataFrame) -> DataFrame:
    """Return the genre and mood preferences that have a finite, positive weight."""
    weight = col("weight")
    is_valid_weight = (weight > 0) & (weight < float("inf"))
    return preferences.filter(col("dimension").isin(*DIMENSIONS) & is_valid_weight)


def compute_preference_overlap(
    preferences: DataFrame, logs: DataFrame, songs: DataFrame
) -> DataFrame:
    """Compute the overlap (0 to 1) of stated and played shares per listener and dimension."""
    profile_window = Window.partitionBy(*_PROFILE_KEYS)
    category_plays = (
        count_category_plays(logs, songs).dropna(subset="category").drop("night_plays")
    )
    stated_weights = (
        filter_valid_preferences(preferences)
        .groupBy(*_PROFILE_KEYS, "category", "weight")
        .count()
    )
    # Scale by the user's maximum weight so that summing large weights cannot overflow.
    scaled_weight = col("weight") / F.max("weight").over(profile_window) * col("count")
    stated_share = zeroifnull("weight") / col("total_weight")
    played_share = zeroifnull("play_count") / col("labelled_plays")
    return (
        category_plays.unionByName(stated_weights, allowMissingColumns=True)
        .withColumn("weight", scaled_weight)
        .groupBy(*_PROFILE_KEYS, "category")
        .agg(*sums("play_count", "weight"))
        .withColumn("labelled_plays", F.sum("play_count").over(profile_window))
        .withColumn("total_weight", F.sum("weight").over(profile_window))
        .dropna(subset=["labelled_plays", "total_weight"])
        .groupBy(*_PROFILE_KEYS, "labelled_plays")
        .agg(least(F.sum(least(stated_share, played_share)), lit(1.0)).alias("overlap"))
    )


def user_category_shares(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Build every listener's taste profile: count, share and rank of each genre and mood."""
    tables = Tables(spark, data)
    return compute_category_shares(tables.logs, tables.songs)


def night_owl_taste(
    spark: SparkSession, data: InputPaths, *, min_ratio: float = NIGHT_RATIO
) -> DataFrame:
    """Compare the genre and mood shares of night owls with those of all other listeners."""
    tables = Tables(spark, data)
    return compute_night_owl_lift(tables.logs, tables.songs, min_ratio)


def favorite_genre_by_week(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Track each listener's favourite genre by week and flag changes."""
    tables = Tables(spark, data)
    return get_weekly_favorite_genres(tables.logs, tables.songs)


def preference_match(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Measure how well each listener's stated preferences match their actual plays."""
    tables = Tables(spark, data)
    return compute_preference_overlap(tables.preferences, tables.logs, tables.songs)
