"""Mean listening time per song."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnotnull,
    lit,
    try_divide,
    zeroifnull,
)

from playtally.functions.plays import play_count
from playtally.operators.compact import compact_sums
from playtally.operators.joins import join_results_to_catalog
from playtally.operators.ranking import order_by_measure_desc
from playtally.session import estimate_partitions_by_size
from playtally.sources.csv_files import write_csv
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import InputPaths, Tables


def compute_song_stats(logs: DataFrame, **count_conditions: Column) -> DataFrame:
    """Compute ``avg_duration_sec`` and ``play_count`` per song ID.

    Plays with a null duration are counted but excluded from the average. Each entry in
    ``count_conditions`` adds a column counting the matching plays. Large batch inputs use compact
    shuffles, since each task sees most songs only once or twice and partial aggregation saves little.
    """
    num_partitions = 0 if logs.isStreaming else estimate_partitions_by_size(logs)
    if num_partitions <= logs.sparkSession.sparkContext.defaultParallelism:
        extra_counts = [
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
        avg_duration = avg("duration_sec").alias("avg_duration_sec")
        return logs.groupBy("song_id").agg(avg_duration, play_count(), *extra_counts)
    conditions = {
        "timed": isnotnull("duration_sec"),
        "play_count": lit(True),
        **count_conditions,
    }
    indicators = [
        zeroifnull(condition.cast("bigint")).alias(name)
        for name, condition in conditions.items()
    ]
    plays = logs.select("song_id", col("duration_sec").cast("bigint"), *indicators)
    avg_duration = try_divide("duration_sec", "timed").alias("avg_duration_sec")
    totals = compact_sums(plays, ["song_id"], num_partitions, plays.columns[1:])
    return totals.select("song_id", avg_duration, "play_count", *count_conditions)


def enrich_song_stats(stats: DataFrame, songs: DataFrame) -> DataFrame:
    """Add title and artist (null for unmatched songs) and sort by play count descending."""
    enriched = join_results_to_catalog(stats, songs, "title", "artist")
    return enriched.orderBy(*order_by_measure_desc("play_count", "song_id"))


def compute_listen_times(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute per-song listening statistics enriched with title and artist."""
    return enrich_song_stats(compute_song_stats(logs), songs)


def avg_listen_time_per_song(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Write every played song's mean listening time and play count to a CSV directory."""
    tables = Tables(spark, data)
    return write_csv(
        compute_listen_times(tables.logs, tables.songs),
        output or new_scratch_path(spark),
    )
