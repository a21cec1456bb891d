"""Per-user aggregates shared by the user reports, computed in a single pass over the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from playtally.defaults import NIGHT_HOURS, SAD
from playtally.functions.aggregates import sums
from playtally.functions.plays import in_hour_range, play_count
from playtally.operators.compact import compact_join, compact_sums
from playtally.operators.joins import join_plays_to_catalog
from playtally.session import estimate_partitions_by_size


def count_user_genre_plays(
    logs: DataFrame,
    songs: DataFrame,
    mood: str = SAD,
    hours: tuple[int, int] = NIGHT_HOURS,
    compact: bool = False,
) -> DataFrame:
    """Compute ``play_count``, ``mood_plays`` and ``night_plays`` per ``user_id`` and ``genre``.

    Null user IDs are treated as one user, and songs missing from the catalog get a null genre.
    By default Spark prunes counts that are unused downstream. With ``compact``, all counts are
    computed but much less data is shuffled.
    """
    plays = logs.select("user_id", "song_id", in_hour_range(hours).alias("at_night"))
    if compact:
        song_attributes = songs.select(
            "song_id", "genre", (col("mood") == mood).alias("in_mood")
        )
        indicators = compact_join(plays, song_attributes, "song_id").selectExpr(
            "user_id",
            "genre",
            "1L AS play_count",
            "if(in_mood, 1L, 0L) AS mood_plays",
            "if(at_night, 1L, 0L) AS night_plays",
        )
        return compact_sums(
            indicators,
            ["user_id"],
            estimate_partitions_by_size(plays),
            indicators.columns[2:],
        )
    return (
        join_plays_to_catalog(plays, songs, "genre", "mood")
        .groupBy("user_id", "genre")
        .agg(play_count(), mood_plays(mood), count_if("at_night").alias("night_plays"))
    )


def compute_listener_totals(genre_counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_user_genre_plays`` to one row per non-null user."""
    return (
        genre_counts.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.sum("play_count").alias("total_plays"),
            F.max("play_count").alias("top_genre_plays"),
            *sums("mood_plays", "night_plays"),
        )
    )


def compute_mood_totals(
    logs: DataFrame, songs: DataFrame, mood: str = SAD
) -> DataFrame:
    """Compute ``total_plays`` and ``mood_plays`` per non-null user.

    Plays of songs missing from the catalog count toward the total.
    """
    plays = join_plays_to_catalog(logs.dropna(subset="user_id"), songs, "mood")
    return plays.groupBy("user_id").agg(
        count("*").alias("total_plays"), mood_plays(mood)
    )


def compute_night_totals(
    logs: DataFrame, hours: tuple[int, int] = NIGHT_HOURS
) -> DataFrame:
    """Compute ``total_plays`` and ``night_plays`` per non-null user.

    Plays with a null timestamp count toward the total.
    """
    plays = logs.dropna(subset="user_id")
    return plays.groupBy("user_id").agg(
        count("*").alias("total_plays"), night_plays(hours)
    )


def mood_plays(mood: str) -> Column:
    """Return an aggregate expression counting plays of songs that exactly match ``mood``."""
    return count_if(col("mood") == mood).alias("mood_plays")


def night_plays(hours: tuple[int, int] = NIGHT_HOURS) -> Column:
    """Return an aggregate expression counting plays that start at night."""
    return count_if(in_hour_range(hours)).alias("night_plays")


def mood_share() -> Column:
    """Return the ratio of a user's ``mood_plays`` to their ``total_plays``."""
    return col("mood_plays") / col("total_plays")
