"""Forecast next week's daily play counts per genre."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from playtally.defaults import HOLDOUT_START, WEEK_DAYS
from playtally.functions.aggregates import sums
from playtally.functions.plays import play_count, play_date
from playtally.operators.joins import join_plays_to_catalog
from playtally.operators.periods import plays_up_to
from playtally.sources.scratch import materialize
from playtally.sources.tables import InputPaths, Tables

HISTORY_DAYS = 23

# Weekly exponential decay factors. Volume changes faster than genre shares, so it decays faster.
_VOLUME_DECAY = 0.3
_SHARE_DECAY = 0.7


def _recency_weight(week_start: date, decay: float) -> Column:
    return F.pow(lit(decay), datediff(lit(week_start), "play_date") / WEEK_DAYS)


def _expected_volumes(history_df: DataFrame, week_start: date) -> DataFrame:
    """Estimate total plays across all genres for each day of the forecast week.

    Uses the recency-weighted mean for the weekday, falling back to the weighted mean of all days.
    """
    weight = _recency_weight(week_start, _VOLUME_DECAY)
    weighted_mean = try_divide(F.sum(weight * col("play_count")), F.sum(weight)).alias(
        "volume"
    )
    daily_df = history_df.groupBy("play_date").agg(*sums("play_count"))
    weekday_means_df = daily_df.groupBy(weekday("play_date").alias("weekday")).agg(
        weighted_mean
    )
    return (
        history_df.sparkSession.range(0, WEEK_DAYS, 1, 1)
        .select(date_add(lit(week_start), col("id").cast("int")).alias("play_date"))
        .withColumn("weekday", weekday("play_date"))
        .join(weekday_means_df, "weekday", "left")
        .select(
            "play_date",
            coalesce("volume", daily_df.agg(weighted_mean).scalar()).alias("volume"),
        )
    )


def _genre_shares(history_df: DataFrame, week_start: date) -> DataFrame:
    """Compute each genre's recency-weighted ``share`` of plays and unweighted ``past_plays``."""
    weighted_plays = F.sum(
        _recency_weight(week_start, _SHARE_DECAY) * col("play_count")
    ).alias("weighted")
    return (
        history_df.groupBy("genre")
        .agg(weighted_plays, F.sum("play_count").alias("past_plays"))
        .withColumn(
            "share", try_divide("weighted", history_df.agg(weighted_plays).scalar())
        )
    )


def forecast_genres(
    logs_df: DataFrame,
    songs_df: DataFrame,
    terms_df: DataFrame,
    week_start: date = HOLDOUT_START,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return forecast, flat baseline and actual plays per valid genre and day of the forecast week.

    The forecast is the weekday's expected volume times the genre's share. Weekly seasonality is
    estimated across all genres to reduce noise from low-volume genres.
    """
    week_end = week_start + timedelta(days=WEEK_DAYS - 1)
    plays_df = join_plays_to_catalog(
        plays_up_to(logs_df, week_end, history_days + WEEK_DAYS), songs_df, "genre"
    )
    daily_df = materialize(plays_df.groupBy("genre", play_date()).agg(play_count()))
    history_df = daily_df.filter(col("play_date") < week_start)
    genre_dates_df = terms_df.filter("dimension = 'genre'").select(
        col("term").alias("genre"),
        explode(sequence(lit(week_start), lit(week_end))).alias("play_date"),
    )
    return (
        genre_dates_df.join(daily_df, ["genre", "play_date"], "left")
        .join(_genre_shares(history_df, week_start), "genre", "left")
        .join(_expected_volumes(history_df, week_start), "play_date", "left")
        .select(
            "genre",
            "play_date",
            zeroifnull("play_count").alias("actual_plays"),
            (zeroifnull("past_plays") / history_days).alias("baseline_plays"),
            zeroifnull(col("volume") * col("share")).alias("forecast_plays"),
        )
    )


def genre_play_forecast(
    spark: SparkSession,
    data: InputPaths,
    *,
    week_start: date = HOLDOUT_START,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Forecast a week of daily plays per genre, alongside a flat baseline and actual plays."""
    tables = Tables(spark, data)
    return forecast_genres(
        tables.logs, tables.songs, tables.terms, week_start, history_days
    )
