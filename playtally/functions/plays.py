"""Predicates, derived columns and aggregates for the play log."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from playtally.defaults import DIMENSIONS, NIGHT_HOURS


def in_hour_range(hours: tuple[int, int] = NIGHT_HOURS) -> Column:
    """Check whether a play starts in a half-open hour range; ``(22, 5)`` wraps past midnight."""
    start, end = hours
    hour = F.hour("played_at")
    return (
        (hour >= start) & (hour < end)
        if start <= end
        else (hour >= start) | (hour < end)
    )


def play_date() -> Column:
    """Return the calendar date of a play."""
    return col("played_at").cast("date").alias("play_date")


def daypart() -> Column:
    """Classify a play as night, morning, afternoon or evening; null if ``played_at`` is null."""
    hour = F.hour("played_at")
    return (
        when(hour < 5, "night")
        .when(hour < 12, "morning")
        .when(hour < 18, "afternoon")
        .when(hour < 24, "evening")
    )


def play_count() -> Column:
    """Count the plays in each group."""
    return count("*").alias("play_count")


def listeners() -> Column:
    """Return the exact count of distinct non-null user ids in each group."""
    return count_distinct("user_id").alias("listeners")


def listen_sec() -> Column:
    """Sum listening seconds per group, ignoring null and negative durations; never null."""
    return F.sum(greatest("duration_sec", lit(0))).alias("listen_sec")


def duration_partial_aggs() -> list[Column]:
    """Return the partial aggregates (count and sum) that ``mean_duration`` merges into a mean.

    As in ``avg``, the sum is a double so that invalid, very large durations can't overflow it.
    """
    return [
        count("duration_sec").alias("timed_plays"),
        F.sum(col("duration_sec").cast("double")).alias("duration_total"),
    ]


def mean_duration() -> Column:
    """Merge ``duration_partial_aggs`` into a mean duration; null if no play has a duration."""
    return try_divide(F.sum("duration_total"), F.sum("timed_plays")).alias(
        "avg_duration_sec"
    )


def explode_dimensions(*dimensions: str) -> Column:
    """Unpivot the given columns (default: genre and mood) into ``dimension, category`` rows."""
    structs = [
        struct(lit(name).alias("dimension"), col(name).alias("category"))
        for name in dimensions or DIMENSIONS
    ]
    return inline(array(*structs))
