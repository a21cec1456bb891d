"""Happy-song recommendations for sad listeners, ranked by genre affinity and popularity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.defaults import HAPPY, MOOD_SHARE
from playtally.functions.plays import listeners
from playtally.operators.joins import join_plays_to_catalog, join_results_to_catalog
from playtally.operators.ranking import (
    order_by_measure_desc,
    with_global_row_number,
    get_top_k_per_group,
)
from playtally.operators.unheard import first_unheard
from playtally.plans.reports.tally import count_user_genre_plays
from playtally.session import run_in_parallel
from playtally.sources.scratch import materialize
from playtally.sources.tables import InputPaths, Tables


def count_sad_listener_genre_plays(
    logs: DataFrame, songs: DataFrame, min_share: float
) -> DataFrame:
    """Return ``user_id, genre, play_count`` for users whose share of sad plays exceeds ``min_share``."""
    user_window = Window.partitionBy("user_id")
    sad_share = F.sum("mood_plays").over(user_window) / F.sum("play_count").over(
        user_window
    )
    return (
        count_user_genre_plays(logs.dropna(subset="user_id"), songs)
        .withColumn("sad_share", sad_share)
        .filter(col("sad_share") > min_share)
        .select("user_id", "genre", "play_count")
    )


def rank_recommendations(
    logs: DataFrame, songs: DataFrame, min_share: float = MOOD_SHARE, k: int = 3
) -> DataFrame:
    """Return the top ``k`` unheard happy songs for each sad listener.

    A song's score is the listener's play count in its genre times the song's listener count. The
    ranking within a genre is the same for all listeners, so the overall top ``k`` are among the
    first ``k`` unheard songs of each genre the listener plays. Only those candidates are scored.
    """
    happy_songs = songs.filter(col("mood") == HAPPY).dropna(subset="genre")
    listener_counts = (
        join_plays_to_catalog(
            logs.dropna(subset="user_id"), happy_songs, "genre", how="inner"
        )
        .groupBy("genre", "song_id")
        .agg(listeners())
    )
    user_genre_plays, candidates = run_in_parallel(
        logs.sparkSession,
        lambda: materialize(count_sad_listener_genre_plays(logs, songs, min_share)),
        lambda: with_global_row_number(
            listener_counts, ["genre", *order_by_measure_desc("listeners", "song_id")]
        ),
    )
    scored_candidates = (
        first_unheard(user_genre_plays, candidates, logs, k, by=["genre"])
        .join(user_genre_plays, ["user_id", "genre"])
        .withColumn("score", col("play_count") * col("listeners"))
    )
    recommendations = get_top_k_per_group(
        scored_candidates,
        ["user_id"],
        order_by_measure_desc("score", "song_id"),
        k,
        "rec_rank",
    )
    return join_results_to_catalog(recommendations, songs, "title", "artist").select(
        "user_id", "rec_rank", "song_id", "title", "artist", "genre", "score"
    )


def ranked_happy_recommendations(
    spark: SparkSession, data: InputPaths, *, min_share: float = MOOD_SHARE, k: int = 3
) -> DataFrame:
    """Recommend unheard happy songs to sad listeners, ranked by genre affinity and popularity."""
    tables = Tables(spark, data)
    return rank_recommendations(tables.logs, tables.songs, min_share, k)
