"""The most-played songs of the current week."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from playtally.defaults import AS_OF_DATE, WEEK_DAYS
from playtally.functions.plays import play_count
from playtally.operators.periods import plays_up_to
from playtally.operators.ranking import order_by_measure_desc, get_top_k
from playtally.sources.csv_files import write_csv
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import InputPaths, Tables

log = logging.getLogger(__name__)


def count_recent_song_plays(
    logs: DataFrame, as_of: date, days: int = WEEK_DAYS, include_later: bool = True
) -> DataFrame:
    """Compute ``play_count`` per song ID over the ``days`` days up to ``as_of``.

    Later plays are included by default, so a slightly delayed run still gives current results.
    """
    return (
        plays_up_to(logs, as_of, days, include_later)
        .groupBy("song_id")
        .agg(play_count())
    )


def get_top_songs(play_counts: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` songs sorted by ``play_count``, breaking ties by lowest song ID.

    The top rows are eagerly collected to the driver so the catalog can be filtered to their IDs.
    """
    sort_cols = order_by_measure_desc("play_count", "song_id")
    song_cols = ["song_id", "title", "artist", "genre"]
    top_k_arrow = get_top_k(play_counts, sort_cols, k).toArrow()
    song_metadata = songs.filter(
        col("song_id").isin(top_k_arrow["song_id"].to_pylist())
    )
    top_k_df = songs.sparkSession.createDataFrame(top_k_arrow, play_counts.schema)
    enriched = top_k_df.join(
        broadcast(song_metadata.select(*song_cols)), "song_id", "left"
    )
    return get_top_k(enriched.select(*song_cols, "play_count"), sort_cols, k)


def publish_top_songs(
    play_counts: DataFrame, songs: DataFrame, output: str, as_of: date, k: int = 10
) -> DataFrame:
    """Write the top songs and log the total plays in range, observed during the same pass."""
    observation = Observation()
    observed = play_counts.observe(observation, F.sum("play_count").alias("plays"))
    report_df = write_csv(get_top_songs(observed, songs, k), output)
    log.info(
        "Top songs as of %s: %d plays in range", as_of, observation.get["plays"] or 0
    )
    return report_df


def top_songs_this_week(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    days: int = WEEK_DAYS,
    k: int = 10,
    include_later: bool = True,
) -> DataFrame:
    """Write the week's most-played songs as of a given date to a CSV directory."""
    tables = Tables(spark, data)
    play_counts = count_recent_song_plays(tables.logs, as_of, days, include_later)
    return publish_top_songs(
        play_counts, tables.songs, output or new_scratch_path(spark), as_of, k
    )
