"""Enrich the play log with catalog details and store it for ad-hoc analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, hour, isnotnull, lit

from playtally.defaults import AS_OF_DATE
from playtally.functions.plays import play_date
from playtally.operators.joins import fits_broadcast, join_plays_to_catalog
from playtally.sources.parquet_files import write_table
from playtally.sources.schemas import PLAY_COLUMNS, SONG_DETAIL_COLUMNS
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import InputPaths, Tables

# Above this many dates, writing one file per task and date would produce too many small files.
_MAX_FILES_PER_TASK = 64


def enrich_plays(
    logs: DataFrame, songs: DataFrame, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return each log row exactly once, with song details, play date, hour and age in days."""
    flagged_songs = songs.withColumn("known", lit(True))
    return join_plays_to_catalog(
        logs, flagged_songs, *SONG_DETAIL_COLUMNS, "known"
    ).select(
        *PLAY_COLUMNS,
        *SONG_DETAIL_COLUMNS,
        isnotnull("known").alias("in_catalog"),
        play_date(),
        hour("played_at").alias("play_hour"),
        datediff(lit(as_of), play_date()).alias("days_before"),
    )


def enrich_logs(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    as_of: date = AS_OF_DATE
) -> DataFrame:
    """Write the log with catalog details, date and hour to a table partitioned by play date.

    If the catalog is too large to broadcast and the plays span few dates, the join output is
    written without rebalancing, which avoids a second shuffle of the much wider rows.
    """
    tables = Tables(spark, data)
    logs, songs = tables.logs, tables.songs
    dates = logs.select(play_date()).distinct()
    rebalance = fits_broadcast(songs) or dates.count() > _MAX_FILES_PER_TASK
    enriched = enrich_plays(logs, songs, as_of)
    return write_table(
        enriched, output or new_scratch_path(spark), ["play_date"], rebalance
    )
