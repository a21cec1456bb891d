"""Incremental sessionization of the play stream.

Spark's session windows emit a session only after the watermark closes it, a day later, and sort
each user's plays in a single task. This module uses the sessions table as state instead, so open
sessions are visible immediately and persist across restarts. The table is partitioned by the date
of each session's last play, so a batch reads only the partitions it could affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.defaults import SESSION_GAP_SEC
from playtally.functions import clock
from playtally.functions.aggregates import sums
from playtally.functions.plays import listen_sec, play_count
from playtally.operators.sequences import (
    session_gap_bucket,
    assign_session_numbers,
    session_bound_aggregates,
)
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.scratch import new_scratch_path, materialize_with_metrics
from playtally.sources.tables import InputPaths, Tables
from playtally.streaming.runner import StreamSpec, run_streams
from playtally.streaming.timeliness import is_timely

_SESSIONS_SCHEMA = (
    "user_id string, started_at timestamp_ntz, last_played_at timestamp_ntz, play_count bigint, "
    "listen_sec bigint"
)


def build_partial_sessions(plays: DataFrame, gap_sec: int) -> DataFrame:
    """Aggregate plays into partial sessions, one per user and time bucket."""
    by_bucket = plays.dropna(subset="user_id").groupBy(
        "user_id", session_gap_bucket(gap_sec)
    )
    return by_bucket.agg(*session_bound_aggregates(), play_count(), listen_sec()).drop(
        "slot"
    )


def merge_partial_sessions(partial_sessions: DataFrame, gap_sec: int) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``gap_sec`` apart."""
    return (
        assign_session_numbers(partial_sessions, gap_sec)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_played_at").alias("last_played_at"),
            *sums("play_count", "listen_sec"),
        )
        .drop("session_no")
    )


def stream_listening_sessions(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    gap_sec: int = SESSION_GAP_SEC,
    files_per_batch: int | None = None,
    every_sec: int | None = None,
) -> DataFrame:
    """Maintain the ``sessions`` table, merging sessions when a late play closes the gap between them."""
    output = output or new_scratch_path(spark)
    sessions_table = KeyedTable(
        spark, f"{output}/sessions", _SESSIONS_SCHEMA, ["last_played_at", "user_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lookback_cutoff = (F.min("played_at") - clock.seconds(gap_sec)).alias("reach")
        user_cutoffs, metrics = materialize_with_metrics(
            batch.groupBy("user_id").agg(lookback_cutoff),
            since=F.min("reach").cast("date"),
        )
        if metrics["since"] is None:
            return
        candidate_sessions = (
            sessions_table.read(
                among=user_cutoffs.select("user_id"), since=metrics["since"]
            )
            .join(user_cutoffs, "user_id")
            .filter("last_played_at >= reach")
            .drop("reach")
        )
        merged = merge_partial_sessions(
            build_partial_sessions(batch, gap_sec).unionByName(candidate_sessions),
            gap_sec,
        )
        sessions_table.upsert(batch_id, merged, delete=candidate_sessions)

    input_stream = Tables(spark, data).stream("incoming_plays", files_per_batch)
    plays = input_stream.filter(is_timely()).select(
        "user_id", "played_at", "duration_sec"
    )
    run_streams(output, every_sec, StreamSpec("sessions", plays, process_batch))
    return sessions_table.read()
