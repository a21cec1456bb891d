"""Backtest of happy-song recommendation strategies against a holdout period."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    try_divide,
    when,
)

from playtally.defaults import HAPPY, HOLDOUT_START, MOOD_SHARE
from playtally.functions.aggregates import argmax, sums
from playtally.operators.joins import filter_plays_by_users
from playtally.operators.periods import plays_before, plays_since
from playtally.operators.ranking import order_by_measure_desc, with_global_row_number
from playtally.operators.unheard import first_unheard
from playtally.plans.catalog.audits import with_play_counts
from playtally.plans.recommend.ranked import count_sad_listener_genre_plays
from playtally.session import run_in_parallel
from playtally.sources.scratch import materialize_with_metrics
from playtally.sources.tables import InputPaths, Tables

STRATEGIES = ["lowest_id", "most_played", "favorite_genre"]

_CANDIDATE_LIST_KEYS = ["strategy", "scope"]


def _explode_strategies() -> Column:
    return explode(lit(STRATEGIES)).alias("strategy")


def _expand_by_strategy(df: DataFrame) -> DataFrame:
    """Replicate each song or user row per strategy. Only ``favorite_genre`` is scoped by genre."""
    scope = when(col("strategy") == "favorite_genre", col("genre")).otherwise("")
    return (
        df.select("*", _explode_strategies())
        .withColumn("scope", scope)
        .dropna(subset="scope")
    )


def _rank_candidates_by_strategy(history: DataFrame, songs: DataFrame) -> DataFrame:
    """Rank the happy songs in each strategy's recommendation order."""
    happy_songs = songs.filter(col("mood") == HAPPY).select("song_id", "genre")
    score = when(col("strategy") == "lowest_id", 0).otherwise(col("play_count"))
    candidates = _expand_by_strategy(with_play_counts(happy_songs, history))
    return with_global_row_number(
        candidates.select(*_CANDIDATE_LIST_KEYS, "song_id", score.alias("merit")),
        [*_CANDIDATE_LIST_KEYS, *order_by_measure_desc("merit", "song_id")],
    )


def run_backtest(
    logs: DataFrame,
    songs: DataFrame,
    holdout_start: date = HOLDOUT_START,
    min_share: float = MOOD_SHARE,
    k: int = 3,
) -> DataFrame:
    """Recommend from plays before ``holdout_start`` and return holdout hit metrics per strategy.

    All strategies share one candidate table, so the play history is searched only once.
    """
    spark = logs.sparkSession
    plays = logs.dropna(subset="user_id")
    history = plays_before(plays, holdout_start)
    holdout = plays_since(plays, holdout_start)
    favorite_genres = (
        count_sad_listener_genre_plays(history, songs, min_share)
        .groupBy("user_id")
        .agg(
            argmax(col("genre"), col("play_count")).alias("genre"), *sums("play_count")
        )
    )
    (cohort, cohort_metrics), candidates = run_in_parallel(
        spark,
        lambda: materialize_with_metrics(favorite_genres, users=count("*")),
        lambda: _rank_candidates_by_strategy(history, songs),
    )
    recommendations = first_unheard(
        _expand_by_strategy(cohort), candidates, history, k, by=_CANDIDATE_LIST_KEYS
    )
    holdout_plays = filter_plays_by_users(holdout, cohort).select(
        "user_id", "song_id", lit(True).alias("is_hit")
    )
    strategy_metrics = (
        recommendations.join(holdout_plays.distinct(), ["user_id", "song_id"], "left")
        .groupBy("strategy")
        .agg(
            count("*").alias("recommendations"),
            count("is_hit").alias("hits"),
            count_distinct(when(col("is_hit"), col("user_id"))).alias("users_with_hit"),
        )
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(
            _explode_strategies(),
            lit(cohort_metrics["users"]).cast("bigint").alias("cohort_users"),
        )
        .join(strategy_metrics, "strategy", "left")
        .fillna(0)
        .withColumn("hit_rate", try_divide("hits", "recommendations"))
    )


def recommendation_backtest(
    spark: SparkSession,
    data: InputPaths,
    *,
    holdout_start: date = HOLDOUT_START,
    min_share: float = MOOD_SHARE,
    k: int = 3,
) -> DataFrame:
    """Evaluate happy songs recommended by id, popularity or genre against holdout plays."""
    tables = Tables(spark, data)
    return run_backtest(tables.logs, tables.songs, holdout_start, min_share, k)
