"""Recommend unplayed happy songs to users with a high share of sad-song plays."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from playtally.defaults import HAPPY, MOOD_SHARE, SAD
from playtally.operators.joins import join_results_to_catalog
from playtally.operators.ranking import get_top_k
from playtally.operators.unheard import REPEAT, UNHEARD, first_tier_picks, tiered_shelf
from playtally.plans.reports.tally import mood_share, compute_mood_totals
from playtally.session import run_in_parallel
from playtally.sources.csv_files import write_csv
from playtally.sources.scratch import new_scratch_path, materialize_with_metrics
from playtally.sources.tables import InputPaths, Tables

log = logging.getLogger(__name__)

FALLBACK_USERS = 3
FALLBACK_SONGS = 5


def select_cohort(mood_totals: DataFrame, min_share: float = MOOD_SHARE) -> DataFrame:
    """Return ``user_id, play_count`` for users whose mood share exceeds ``min_share``.

    To avoid an empty cohort, fall back to the three users with the highest nonzero shares, or
    to the three lowest user IDs if every share is zero.
    """
    mood_totals, metrics = materialize_with_metrics(
        mood_totals.select("user_id", "total_plays", mood_share().alias("share")),
        users=F.count("*"),
        heavy=count_if(col("share") > min_share),
        occasional=count_if(col("share") > 0),
    )
    if metrics["heavy"]:
        cohort = mood_totals.filter(col("share") > min_share)
        cohort_size = metrics["heavy"]
    elif metrics["occasional"]:
        log.info("Fallback: no share is above %s, taking the highest shares", min_share)
        cohort = get_top_k(
            mood_totals.filter("share > 0"), [desc("share"), "user_id"], FALLBACK_USERS
        )
        cohort_size = min(metrics["occasional"], FALLBACK_USERS)
    else:
        log.info("Fallback: nobody plays the mood, taking the first users")
        cohort = get_top_k(mood_totals, ["user_id"], FALLBACK_USERS)
        cohort_size = min(metrics["users"], FALLBACK_USERS)
    log.info("%d users, %d of them in the cohort", metrics["users"], cohort_size)
    return cohort.select("user_id", col("total_plays").alias("play_count"))


def flag_candidate_pool(
    songs: DataFrame, source_mood: str = SAD, target_mood: str = HAPPY
) -> DataFrame:
    """Add an ``in_pool`` flag for target-mood songs, or the five lowest song IDs if none match."""
    in_pool = col("mood") == target_mood
    is_source = col("mood") == source_mood
    target_count, source_count = songs.agg(
        count_if(in_pool), count_if(is_source)
    ).first()
    log.info(
        "%d %s songs, %d %s songs", target_count, target_mood, source_count, source_mood
    )
    if not target_count:
        log.info(
            "Fallback: no %s songs, taking the first songs as the pool", target_mood
        )
        fallback_songs = get_top_k(
            songs.select("song_id"), ["song_id"], FALLBACK_SONGS
        ).collect()
        in_pool = col("song_id").isin([song["song_id"] for song in fallback_songs])
    return songs.withColumn("in_pool", in_pool)


def recommend_for_cohort(
    mood_totals: DataFrame,
    logs: DataFrame,
    songs: DataFrame,
    source_mood: str = SAD,
    target_mood: str = HAPPY,
    min_share: float = MOOD_SHARE,
    k: int = 3,
) -> DataFrame:
    """Return up to ``k`` recommendations per cohort user as ``user_id, song_id, tier``.

    Each user's songs come from their first non-empty tier: unplayed songs in the candidate pool
    (tier 1), any unplayed songs (tier 2), or any songs (tier 3).
    """
    cohort, candidates = run_in_parallel(
        logs.sparkSession,
        lambda: select_cohort(mood_totals, min_share),
        lambda: tiered_shelf(
            flag_candidate_pool(songs, source_mood, target_mood), col("in_pool"), k
        ),
    )
    return first_tier_picks(cohort, candidates, logs, k)


def publish_recommendations(
    recommendations: DataFrame, songs: DataFrame, output: str, single_file: bool
) -> DataFrame:
    """Write recommendations enriched with catalog metadata and log any fallback tiers used."""
    enriched, fallback_counts = materialize_with_metrics(
        join_results_to_catalog(recommendations, songs, "title", "artist", "genre"),
        outside_the_pool=count_if(col("tier") == UNHEARD),
        already_heard=count_if(col("tier") == REPEAT),
    )
    for tier_name, count in fallback_counts.items():
        if count:
            log.info(
                "Fallback: %d recommendations are songs %s",
                count,
                tier_name.replace("_", " "),
            )
    report_df = enriched.select("user_id", "song_id", "title", "artist", "genre")
    return write_csv(report_df, output, single_file)


def happy_recommendations(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    source_mood: str = SAD,
    target_mood: str = HAPPY,
    min_share: float = MOOD_SHARE,
    k: int = 3,
    single_file: bool = True,
) -> DataFrame:
    """Write unplayed happy-song recommendations for frequent sad-song listeners to a CSV file."""
    tables = Tables(spark, data)
    logs, songs = tables.logs, tables.songs
    mood_totals = compute_mood_totals(logs, songs, source_mood)
    recommendations = recommend_for_cohort(
        mood_totals, logs, songs, source_mood, target_mood, min_share, k
    )
    return publish_recommendations(
        recommendations, songs, output or new_scratch_path(spark), single_file
    )
