"""Listening sessions and the mood transitions within them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from playtally.defaults import SESSION_GAP_SEC
from playtally.functions.plays import listen_sec, play_count
from playtally.operators.joins import adaptive_join
from playtally.operators.sequences import (
    aggregate_sessions,
    pair_consecutive_plays,
    session_bound_aggregates,
)
from playtally.sources.tables import InputPaths, Tables


def sessions(logs: DataFrame, gap_sec: int = SESSION_GAP_SEC) -> DataFrame:
    """Return one row per listener session, where consecutive plays start at most ``gap_sec`` apart."""
    distinct_songs = count_distinct("song_id").alias("distinct_songs")
    return aggregate_sessions(
        logs,
        gap_sec,
        *session_bound_aggregates(),
        play_count(),
        distinct_songs,
        listen_sec()
    )


def count_mood_transitions(
    logs: DataFrame, songs: DataFrame, gap_sec: int = SESSION_GAP_SEC
) -> DataFrame:
    """Count mood-to-mood transitions. Songs missing from the catalog are included with a null mood."""
    moods = songs.select("song_id", "mood")
    transitions = pair_consecutive_plays(logs, gap_sec)
    for song_col, mood_col in (("song_id", "from_mood"), ("next_song_id", "to_mood")):
        transitions = adaptive_join(
            transitions, moods.toDF(song_col, mood_col), song_col
        )
    from_mood_total = F.sum("transitions").over(Window.partitionBy("from_mood"))
    return (
        transitions.groupBy("from_mood", "to_mood")
        .agg(count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / from_mood_total)
    )


def listening_sessions(
    spark: SparkSession, data: InputPaths, *, gap_sec: int = SESSION_GAP_SEC
) -> DataFrame:
    """Sessionize each listener's plays based on the gap between consecutive start times."""
    return sessions(Tables(spark, data).logs, gap_sec)


def mood_transitions(
    spark: SparkSession, data: InputPaths, *, gap_sec: int = SESSION_GAP_SEC
) -> DataFrame:
    """Compute mood transition counts and probabilities between consecutive plays."""
    tables = Tables(spark, data)
    return count_mood_transitions(tables.logs, tables.songs, gap_sec)
