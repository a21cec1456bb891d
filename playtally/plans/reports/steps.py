"""Intermediate datasets of the standard reports, exposed for validation and downstream use."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from playtally.defaults import (
    AS_OF_DATE,
    HAPPY,
    LOYALTY_FACTOR,
    MIN_LOYALTY_THRESHOLD,
    MOOD_SHARE,
    NIGHT_HOURS,
    SAD,
    WEEK_DAYS,
)
from playtally.functions.plays import in_hour_range
from playtally.operators.joins import filter_plays_by_users
from playtally.operators.periods import plays_up_to
from playtally.operators.quantiles import exact_median
from playtally.operators.selection import filter_or_top_k
from playtally.plans.reports import loyalty
from playtally.plans.reports.happy_songs import (
    select_cohort,
    recommend_for_cohort,
    flag_candidate_pool,
)
from playtally.plans.reports.tally import (
    count_user_genre_plays,
    compute_mood_totals,
    compute_night_totals,
)
from playtally.sources.schemas import PLAY_COLUMNS
from playtally.sources.scratch import materialize
from playtally.sources.tables import InputPaths, Tables


def recent_plays(
    spark: SparkSession,
    data: InputPaths,
    *,
    as_of: date = AS_OF_DATE,
    days: int = WEEK_DAYS,
    include_later: bool = True,
) -> DataFrame:
    """Return the plays used to compute the weekly top songs."""
    return plays_up_to(Tables(spark, data).logs, as_of, days, include_later).select(
        *PLAY_COLUMNS
    )


def plays_in_hours(
    spark: SparkSession,
    data: InputPaths,
    *,
    start_hour: int = NIGHT_HOURS[0],
    end_hour: int = NIGHT_HOURS[1],
) -> DataFrame:
    """Return plays that start within an hour range (night hours by default)."""
    return (
        Tables(spark, data)
        .logs.filter(in_hour_range((start_hour, end_hour)))
        .select(*PLAY_COLUMNS)
    )


def user_night_plays(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count total and night plays per user, before applying the night-owl threshold."""
    return compute_night_totals(Tables(spark, data).logs)


def user_genre_counts(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count total, sad-song and night plays per user and genre."""
    tables = Tables(spark, data)
    return count_user_genre_plays(tables.logs, tables.songs).withColumnRenamed(
        "mood_plays", "sad_plays"
    )


def loyalty_scores_all(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute the loyalty score for each user's top genre, without applying a threshold."""
    tables = Tables(spark, data)
    return loyalty.compute_loyalty_scores(
        count_user_genre_plays(tables.logs, tables.songs)
    )


def exact_loyalty_threshold(
    spark: SparkSession,
    data: InputPaths,
    *,
    floor: float = MIN_LOYALTY_THRESHOLD,
    factor: float = LOYALTY_FACTOR,
) -> DataFrame:
    """Return the exact median loyalty score, the derived threshold and how many scores meet it."""
    scores = materialize(loyalty_scores_all(spark, data))
    median = lit(exact_median(scores, "loyalty_score", 0.0, 1.0)).cast("double")
    threshold = loyalty.loyalty_threshold(median, floor, factor)
    return scores.agg(
        count("*").alias("score_rows"),
        median.alias("median_loyalty"),
        threshold.alias("threshold"),
        count_if(col("loyalty_score") >= threshold).alias("passing_rows"),
    )


def devoted_listeners(
    spark: SparkSession, data: InputPaths, *, min_score: float = 0.8
) -> DataFrame:
    """Return users who meet a fixed loyalty threshold, or the top scorers if too few qualify."""
    scores = materialize(loyalty_scores_all(spark, data))
    meets_threshold = col("loyalty_score") >= min_score
    return filter_or_top_k(
        scores,
        meets_threshold,
        loyalty.order_by_loyalty_desc(),
        loyalty.MIN_ROWS,
        loyalty.FALLBACK_ROWS,
    )


def mood_cohort(
    spark: SparkSession,
    data: InputPaths,
    *,
    mood: str = SAD,
    min_share: float = MOOD_SHARE,
) -> DataFrame:
    """Return the users in the recommendation cohort with their play counts."""
    tables = Tables(spark, data)
    return select_cohort(
        compute_mood_totals(tables.logs, tables.songs, mood), min_share
    )


def cohort_plays(
    spark: SparkSession,
    data: InputPaths,
    *,
    mood: str = SAD,
    min_share: float = MOOD_SHARE,
) -> DataFrame:
    """Return all plays by users in the recommendation cohort."""
    cohort = mood_cohort(spark, data, mood=mood, min_share=min_share)
    return filter_plays_by_users(Tables(spark, data).logs, cohort).select(*PLAY_COLUMNS)


def candidate_pool(
    spark: SparkSession, data: InputPaths, *, mood: str = HAPPY
) -> DataFrame:
    """Return the candidate songs for first-tier recommendations."""
    return (
        flag_candidate_pool(Tables(spark, data).songs, target_mood=mood)
        .filter("in_pool")
        .drop("in_pool")
    )


def tiered_recommendations(
    spark: SparkSession, data: InputPaths, *, k: int = 3
) -> DataFrame:
    """Return the happy-song recommendations with their source tiers."""
    tables = Tables(spark, data)
    return recommend_for_cohort(
        compute_mood_totals(tables.logs, tables.songs), tables.logs, tables.songs, k=k
    )
