"""Operators on each listener's plays in time order.

Non-hot listeners need one shuffle and one sort. An always-on account can make up a large share of
the log, so the plays of hot accounts are bucketed by time and never sorted in one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, posexplode, sequence

from playtally.defaults import SESSION_GAP_SEC
from playtally.functions import clock
from playtally.operators.bundles import dense_ranks
from playtally.operators.compact import compact_sums, apply_by_partition
from playtally.operators.skew import split_hot_keys, get_salted_partition_keys
from playtally.session import estimate_partitions_by_size

_GAPS_PER_BUCKET = 2


def pair_consecutive_plays(
    logs: DataFrame, gap_sec: int = SESSION_GAP_SEC
) -> DataFrame:
    """Return ``song_id, next_song_id`` for each pair of consecutive plays at most ``gap_sec`` apart.

    Duplicate rows count once, and plays with the same start time are ordered by song id.
    """
    non_hot, hot = split_hot_keys(
        logs.select("user_id", "song_id", "played_at").dropna(), "user_id"
    )
    plays = non_hot.withColumns({"stretch": lit(0), "is_guest": lit(False)})
    if hot is not None:
        plays = plays.unionByName(_assign_time_buckets(hot.distinct(), gap_sec))

    def pair_within_partition(partition: pa.Table) -> pa.Table:
        song_ids = partition["song_id"]
        is_replica = partition["is_guest"].to_numpy()
        micros = partition["played_at"].cast(pa.int64()).to_numpy()
        sort_keys = (
            dense_ranks(song_ids),
            micros,
            partition["stretch"].to_numpy(),
            dense_ranks(partition["user_id"]),
        )
        order = np.lexsort(sort_keys)
        song_diff, time_diff, bucket_diff, user_diff = (
            np.diff(key[order]) for key in sort_keys
        )
        is_consecutive = (
            (user_diff == 0) & (bucket_diff == 0) & (time_diff <= gap_sec * 1_000_000)
        )
        indices = np.flatnonzero(
            is_consecutive
            & ~is_replica[order[1:]]
            & ((time_diff != 0) | (song_diff != 0))
        )
        return pa.table(
            {
                "song_id": song_ids.take(order[indices]),
                "next_song_id": song_ids.take(order[indices + 1]),
            }
        )

    schema = plays.selectExpr("song_id", "song_id AS next_song_id").schema
    return apply_by_partition(
        plays,
        ["user_id", "stretch"],
        estimate_partitions_by_size(logs),
        pair_within_partition,
        schema,
    )


def _assign_time_buckets(plays: DataFrame, gap_sec: int) -> DataFrame:
    """Assign each play to a time bucket (``stretch``), replicating plays near its end into the next.

    Replicas are flagged ``is_guest``. They let a bucket's first play find its predecessor locally.
    """
    played_at = col("played_at")
    bucket_sec = _GAPS_PER_BUCKET * gap_sec
    first_bucket = clock.slot(played_at, bucket_sec)
    last_bucket = clock.slot(played_at + clock.seconds(gap_sec), bucket_sec)
    bucketed = plays.select(
        "*",
        posexplode(sequence(first_bucket, last_bucket)).alias("is_guest", "stretch"),
    )
    return bucketed.withColumn("is_guest", col("is_guest") > 0)


def count_song_transitions(
    logs: DataFrame, gap_sec: int = SESSION_GAP_SEC
) -> DataFrame:
    """Count direct transitions between different songs, returning ``song_id, next_song_id, moves``."""
    transitions = pair_consecutive_plays(logs, gap_sec).filter(
        "song_id != next_song_id"
    )
    keys = get_salted_partition_keys(logs, "song_id", "next_song_id")
    num_partitions = estimate_partitions_by_size(logs)
    return compact_sums(
        transitions.selectExpr("*", "1L AS moves"), keys, num_partitions, ["moves"]
    )


def aggregate_sessions(logs: DataFrame, gap_sec: int, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``user_id`` and ``session_no``, skipping null users and timestamps.

    Hot accounts are sessionized on one row per ``session_gap_bucket``. Their plays are then joined
    to their bucket's session, so even a session that never ends is aggregated in parallel.
    """
    non_hot, hot = split_hot_keys(
        logs.dropna(subset=["user_id", "played_at"]), "user_id"
    )
    session_keys = ["user_id", "session_no"]
    sessionized = assign_session_numbers(
        non_hot, gap_sec, start="played_at", end="played_at"
    )
    sessions = sessionized.groupBy(*session_keys).agg(*aggregates)
    if hot is None:
        return sessions
    hot_plays = hot.withColumn("slot", session_gap_bucket(gap_sec))
    buckets = assign_session_numbers(
        hot_plays.groupBy("user_id", "slot").agg(*session_bound_aggregates()), gap_sec
    )
    hot_sessionized = hot_plays.join(
        buckets.select(*session_keys, "slot"), ["user_id", "slot"]
    )
    return sessions.unionByName(hot_sessionized.groupBy(*session_keys).agg(*aggregates))


def session_gap_bucket(gap_sec: int) -> Column:
    """Return each play's time bucket, ``gap_sec`` wide, as ``slot``.

    A listener's plays in one bucket always share a session, and the log's time range bounds the
    number of buckets per listener.
    """
    return clock.slot(col("played_at"), gap_sec).alias("slot")


def session_bound_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``started_at`` and ``last_played_at``."""
    return [
        F.min("played_at").alias("started_at"),
        F.max("played_at").alias("last_played_at"),
    ]


def assign_session_numbers(
    intervals: DataFrame,
    gap_sec: int,
    start: str = "started_at",
    end: str = "last_played_at",
) -> DataFrame:
    """Assign a ``session_no`` to each user's time intervals, which may overlap.

    An interval begins a new session if it starts more than ``gap_sec`` after all earlier ones end.
    """
    user_window = Window.partitionBy("user_id").orderBy(start)
    max_prev_end = F.max(end).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col(start) > max_prev_end + clock.seconds(gap_sec), lit(True)
    )
    return (
        intervals.withColumn("opens", is_new_session)
        .withColumn("session_no", count_if("opens").over(user_window).cast("int"))
        .drop("opens")
    )
