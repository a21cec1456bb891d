"""Play count spike detection and artist payout shares."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, unix_date, zeroifnull

from playtally.defaults import AS_OF_DATE, WEEK_DAYS
from playtally.functions import clock
from playtally.functions.aggregates import sums
from playtally.functions.plays import play_count, play_date
from playtally.operators.joins import salted_join, join_results_to_catalog
from playtally.operators.periods import plays_up_to
from playtally.sources.schemas import PLAY_COLUMNS
from playtally.sources.scratch import materialize, materialize_with_metrics
from playtally.sources.tables import InputPaths, Tables

# Minimum duration for a play to count towards payouts.
MIN_PAYABLE_SEC = 30


def detect_play_spikes(
    logs: DataFrame,
    as_of: date = AS_OF_DATE,
    min_plays: int = 10,
    min_factor: float = 3.0,
) -> DataFrame:
    """Find days in the current week when a song's plays reach ``min_factor`` times its baseline.

    The baseline is the daily mean over the previous seven days. ``top_listener_share`` separates
    organic growth from a single account looping a song. Only plays by known users are counted.
    """
    song_window = Window.partitionBy("song_id").orderBy(unix_date("play_date"))
    baseline = (
        zeroifnull(F.sum("play_count").over(song_window.rangeBetween(-WEEK_DAYS, -1)))
        / WEEK_DAYS
    )
    plays = col("play_count")
    return (
        plays_up_to(logs.dropna(subset=["user_id", "song_id"]), as_of, 2 * WEEK_DAYS)
        .groupBy("song_id", play_date(), "user_id")
        .agg(play_count())
        .groupBy("song_id", "play_date")
        .agg(
            *sums("play_count"),
            count("*").alias("listeners"),
            (F.max(plays) / F.sum(plays)).alias("top_listener_share"),
        )
        .withColumn("usual_plays", baseline)
        .filter(col("play_date") >= clock.period_start(as_of, WEEK_DAYS))
        .filter((plays >= min_plays) & (plays >= min_factor * col("usual_plays")))
    )


def compute_payout_shares(
    logs: DataFrame, songs: DataFrame, payable_sec: int = MIN_PAYABLE_SEC
) -> DataFrame:
    """Compute each artist's revenue share under the pro-rata and user-centric payout models.

    ``pooled_share`` weights all payable plays equally, so heavy users drive much of the payout.
    ``listener_share`` weights all listeners equally and splits each one's share by their plays.
    Duplicate rows are counted once, and plays without a known user or artist are excluded.
    """
    payable_plays = logs.filter(
        isnotnull("user_id") & (col("duration_sec") >= payable_sec)
    )
    songs_with_artist = songs.dropna(subset="artist")
    user_artist_counts = materialize(
        join_results_to_catalog(
            payable_plays.select(*PLAY_COLUMNS).distinct(),
            songs_with_artist,
            "artist",
            how="inner",
        )
        .groupBy("user_id", "artist")
        .agg(play_count())
    )
    user_totals, metrics = materialize_with_metrics(
        user_artist_counts.groupBy("user_id").agg(
            F.sum("play_count").alias("user_plays")
        ),
        users=count("*"),
        plays=F.sum("user_plays"),
    )
    return (
        salted_join(user_artist_counts, user_totals, "user_id", "inner")
        .groupBy("artist")
        .agg(
            F.sum("play_count").alias("payable_plays"),
            count("*").alias("listeners"),
            (F.sum("play_count") / metrics["plays"]).alias("pooled_share"),
            (expr("sum(play_count / user_plays)") / metrics["users"]).alias(
                "listener_share"
            ),
        )
    )


def song_play_spikes(
    spark: SparkSession,
    data: InputPaths,
    *,
    as_of: date = AS_OF_DATE,
    min_plays: int = 10,
    min_factor: float = 3.0,
) -> DataFrame:
    """Detect spikes in daily song plays and report the top listener's share of each."""
    return detect_play_spikes(Tables(spark, data).logs, as_of, min_plays, min_factor)


def artist_payout_shares(
    spark: SparkSession, data: InputPaths, *, payable_sec: int = MIN_PAYABLE_SEC
) -> DataFrame:
    """Compare each artist's revenue share under the pro-rata and user-centric payout models."""
    tables = Tables(spark, data)
    return compute_payout_shares(tables.logs, tables.songs, payable_sec)
