"""Listener activity by hour, day and week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hour,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from playtally.defaults import WEEK_DAYS
from playtally.functions import clock
from playtally.functions.aggregates import sum_where
from playtally.functions.plays import listeners, play_count, play_date
from playtally.sources.tables import InputPaths, Tables


def aggregate_by_weekday_hour(logs: DataFrame) -> DataFrame:
    """Return plays, listeners and mean duration for all 168 hours of the week. Monday is weekday 1."""
    hour_of_week = weekday(play_date()) * 24 + hour("played_at")
    hourly_stats = (
        logs.dropna(subset="played_at")
        .groupBy(hour_of_week.alias("id"))
        .agg(play_count(), listeners(), avg("duration_sec").alias("avg_duration_sec"))
    )
    all_hours = logs.sparkSession.range(0, WEEK_DAYS * 24, 1, 1).join(
        hourly_stats, "id", "left"
    )
    # This unpartitioned window covers only the 168 result rows, not the raw plays.
    total_plays = F.sum("play_count").over(Window.partitionBy())
    return all_hours.fillna(0, ["play_count", "listeners"]).select(
        (col("id") / 24 + 1).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("play_hour"),
        "play_count",
        "listeners",
        "avg_duration_sec",
        zeroifnull(try_divide("play_count", total_plays)).alias("play_share"),
    )


def count_daily_active_listeners(
    logs: DataFrame, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Count daily, rolling and new listeners, plays and first listens for each date with plays.

    Each active day of a listener covers the dates until their next one, capped at ``window_days``.
    These ranges don't overlap, so rolling listeners need only a plain count, not a distinct count.
    """
    plays = logs.dropna(subset=["user_id", "played_at"])
    user_window = Window.partitionBy("user_id").orderBy("play_date")
    days_to_next = datediff(lead("play_date").over(user_window), "play_date")
    is_active_day = col("days_later") == 0
    daily_stats = (
        plays.groupBy("user_id", play_date())
        .agg(play_count())
        .withColumn("is_first", lag("play_date").over(user_window).isNull())
        .withColumn("covers", least(days_to_next, lit(window_days)))
        .withColumn("days_later", explode(sequence(lit(0), col("covers") - 1)))
        .groupBy(date_add("play_date", "days_later").alias("play_date"))
        .agg(
            sum_where(is_active_day, "play_count").alias("play_count"),
            count_if(is_active_day).alias("daily_listeners"),
            count("*").alias("weekly_listeners"),
            count_if(is_active_day & col("is_first")).alias("new_listeners"),
        )
        .filter("play_count > 0")
    )
    first_listens = (
        plays.dropna(subset="song_id")
        .groupBy("user_id", "song_id")
        .agg(F.min("played_at").alias("played_at"))
        .groupBy(play_date())
        .agg(count("*").alias("first_listens"))
    )
    return daily_stats.join(first_listens, "play_date", "left").fillna(
        {"first_listens": 0}
    )


def retention(logs: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping listeners by the week they were first seen."""
    weeks_later = (datediff("week", "cohort_week") / WEEK_DAYS).cast("int")
    return (
        logs.dropna(subset=["user_id", "played_at"])
        .select("user_id", clock.week_start(play_date()).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_users"))
        # Everyone in a cohort is active in its first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
        .select(
            "cohort_week", "weeks_later", "cohort_size", "active_users", "retention"
        )
    )


def listening_by_weekday_hour(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Report listening activity for each hour of each weekday."""
    return aggregate_by_weekday_hour(Tables(spark, data).logs)


def daily_active_listeners(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Track daily and rolling seven-day active listeners, new listeners and first listens."""
    return count_daily_active_listeners(Tables(spark, data).logs)


def weekly_retention(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Report the share of each weekly cohort of new listeners that returns in later weeks."""
    return retention(Tables(spark, data).logs)
