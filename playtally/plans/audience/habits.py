"""Per-account listening patterns: night streaks and concurrent plays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    when,
)

from playtally.defaults import NIGHT_HOURS
from playtally.functions import clock
from playtally.functions.aggregates import argmax
from playtally.functions.plays import in_hour_range, play_date
from playtally.operators.running import max_before, sum_before, with_running_aggregates
from playtally.operators.skew import split_hot_keys
from playtally.sources.scratch import materialize
from playtally.sources.tables import InputPaths, Tables

_INTERVAL_COLUMNS = ("song_id", "played_at", "ended_at")


def compute_night_streaks(
    logs: DataFrame, hours: tuple[int, int] = NIGHT_HOURS
) -> DataFrame:
    """Return each night listener's night count, streak count and longest streak (earliest on ties)."""
    night_no = row_number().over(Window.partitionBy("user_id").orderBy("play_date"))
    streaks = (
        logs.filter(isnotnull("user_id") & in_hour_range(hours))
        .select("user_id", play_date())
        .distinct()
        # Gaps and islands: date minus row number is constant across consecutive nights.
        .withColumn("run", date_sub("play_date", night_no))
        .groupBy("user_id", "run")
        .agg(count("*").alias("length"), F.min("play_date").alias("start"))
    )
    return (
        streaks.groupBy("user_id")
        .agg(
            F.sum("length").alias("nights"),
            count("*").alias("streaks"),
            F.max("length").alias("longest_streak"),
            argmax(col("start"), col("length")).alias("streak_start"),
        )
        .withColumn(
            "streak_end", date_add("streak_start", expr("int(longest_streak) - 1"))
        )
    )


def _build_play_intervals(logs: DataFrame) -> DataFrame:
    """Return each valid play with its ``ended_at`` and a ``may_overlap`` flag.

    For non-hot accounts, one sort rules out overlap for most plays. Hot accounts are too large to
    sort, so all their plays remain overlap candidates.
    """
    ended_at = col("played_at") + clock.seconds(col("duration_sec"))
    valid_plays = logs.filter(
        "user_id IS NOT NULL AND played_at IS NOT NULL AND duration_sec > 0"
    )
    intervals = valid_plays.withColumn("ended_at", ended_at).select(
        "user_id", *_INTERVAL_COLUMNS
    )
    non_hot, hot = split_hot_keys(intervals, "user_id")
    user_window = Window.partitionBy("user_id").orderBy("played_at")
    max_prev_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = lead("played_at").over(user_window)
    overlaps = (col("played_at") < max_prev_end) | (col("ended_at") > next_start)
    plays = non_hot.withColumn("may_overlap", overlaps.eqNullSafe(True))
    return (
        plays
        if hot is None
        else plays.unionByName(hot.withColumn("may_overlap", lit(True)))
    )


def _count_overlaps(plays: DataFrame) -> DataFrame:
    """Compute each user's overlapping play count and peak concurrency from deduplicated plays.

    A sweep line over start and end events, partitioned by hour, gives the concurrency at each
    instant. A play has no overlap if it is the only one active when it ends and the previous event
    was its own start.
    """
    starts = col("starts")
    ends = col("ends")
    instant = col("instant")
    boundaries = posexplode(array("played_at", "ended_at")).alias("is_end", "instant")
    events = materialize(
        plays.select("user_id", boundaries)
        .groupBy("user_id", "instant")
        .agg(F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    sweep_state = with_running_aggregates(
        events,
        keys=["user_id"],
        order=["instant"],
        section=clock.slot(instant, clock.SECONDS_PER_HOUR),
        running_before=sum_before(starts - ends),
        last_start=max_before(when(starts > 0, instant)),
        last_event=max_before(instant),
    )
    ends_without_overlap = expr(
        "running_before = 1 AND ends = 1 AND last_start = last_event"
    )
    return (
        sweep_state.groupBy(
            "user_id", (col("running_before") + starts - ends).alias("running")
        )
        .agg(
            (F.sum(starts) - count_if(ends_without_overlap)).alias("plays"),
            F.min(instant).alias("first"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("overlapping_plays"),
            F.max("running").alias("max_concurrent"),
            max_by("first", "running").alias("first_peak_at"),
        )
    )


def find_concurrent_plays(logs: DataFrame) -> DataFrame:
    """Find users with two or more concurrent plays, without a pairwise self-join."""
    may_overlap = col("may_overlap")
    # Duplicate plays always overlap each other, so only overlap candidates need deduplication.
    # The other plays get null keys and collapse into one count per user.
    dedup_keys = [
        when(may_overlap, col(name)).alias(name) for name in _INTERVAL_COLUMNS
    ]
    plays = materialize(
        _build_play_intervals(logs).groupBy("user_id", may_overlap, *dedup_keys).count()
    )
    distinct_plays = F.sum(when(may_overlap, 1).otherwise(col("count")))
    totals = plays.groupBy("user_id").agg(distinct_plays.alias("total_plays"))
    return totals.join(
        _count_overlaps(plays.filter(may_overlap)).filter("max_concurrent > 1"),
        "user_id",
    )


def night_listening_streaks(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Distinguish habitual from occasional night listeners by their longest streak of nights."""
    return compute_night_streaks(Tables(spark, data).logs)


def overlapping_plays(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Find accounts with concurrent plays, a sign of account sharing or bots."""
    return find_concurrent_plays(Tables(spark, data).logs)
