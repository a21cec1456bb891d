"""Hourly aggregates of the play stream, maintained by merging each batch into stored counts."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, explode, sequence

from playtally.functions import clock
from playtally.functions.aggregates import sum_where, sums
from playtally.functions.plays import listen_sec, play_count
from playtally.operators.joins import join_results_to_catalog
from playtally.operators.ranking import order_by_measure_desc, get_top_k_per_group
from playtally.session import estimate_partitions_by_size
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.scratch import new_scratch_path, materialize
from playtally.sources.tables import InputPaths, Tables
from playtally.streaming.runner import StreamSpec, run_streams
from playtally.streaming.timeliness import is_timely, build_untimely_stream

_GENRE_HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, genre string, play_count bigint, listen_sec bigint"
)
_SONG_HOURLY_SCHEMA = "hour_start timestamp_ntz, song_id string, play_count bigint"
_TRENDING_SCHEMA = (
    "window_end timestamp_ntz, chart_position int, song_id string, recent_plays bigint, "
    "earlier_plays bigint, gain bigint"
)


def _group_by_hour_and_song(plays: DataFrame) -> GroupedData:
    return plays.groupBy(
        clock.hour_start(col("played_at")).alias("hour_start"), "song_id"
    )


def _merge_counts(
    table: KeyedTable, version: int, batch_counts: DataFrame, *keys: str
) -> None:
    """Add materialized batch counts to the stored counts, reading only the affected dates."""
    measures = [name for name in batch_counts.columns if name not in keys]
    combined = batch_counts.unionByName(table.read(among=batch_counts.select(*keys)))
    # Keys are unique on each side, so map-side aggregation would only waste task memory.
    combined = combined.repartition(estimate_partitions_by_size(combined), *keys)
    table.upsert(version, combined.groupBy(*keys).agg(*sums(*measures)))


def stream_hourly_genre_plays(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_sec: int | None = None,
) -> DataFrame:
    """Aggregate play count and listening time by genre and hour into the ``hourly_plays`` table.

    Each hour is written as soon as it has a play and updated as late data arrives.
    """
    tables = Tables(spark, data)
    output = output or new_scratch_path(spark)
    hourly_table = KeyedTable(
        spark, f"{output}/hourly_plays", _GENRE_HOURLY_SCHEMA, ["hour_start", "genre"]
    )
    input_stream = tables.stream("incoming_plays", files_per_batch)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        by_song = _group_by_hour_and_song(batch).agg(play_count(), listen_sec())
        by_genre = join_results_to_catalog(by_song, tables.songs, "genre").groupBy(
            "hour_start", "genre"
        )
        batch_counts = materialize(by_genre.agg(*sums("play_count", "listen_sec")))
        _merge_counts(hourly_table, batch_id, batch_counts, "hour_start", "genre")

    hourly_spec = StreamSpec(
        "hours", input_stream.filter(is_timely()).drop("user_id"), process_batch
    )
    run_streams(
        output, every_sec, hourly_spec, build_untimely_stream(input_stream, output)
    )
    return hourly_table.read()


def _explode_hours_after(timestamp_col: str, first: int, last: int) -> Column:
    """Generate one row per hour, from ``first`` to ``last`` hours after ``timestamp_col``."""
    start, end = (
        col(timestamp_col) + clock.seconds(hours * clock.SECONDS_PER_HOUR)
        for hours in (first, last)
    )
    return explode(sequence(start, end, clock.seconds(clock.SECONDS_PER_HOUR)))


def build_trending_charts(
    hourly_counts: DataFrame, hours: int = 6, k: int = 10
) -> DataFrame:
    """Return each hour's top ``k`` songs by gain in plays: the last ``hours`` vs. the prior period.

    ``hourly_counts`` has ``play_count`` per ``hour_start`` and ``song_id``. It is repartitioned by
    song before being exploded into sliding windows, with a partition count scaled to its size.
    """
    is_recent = col("window_end") <= col("hour_start") + clock.seconds(
        hours * clock.SECONDS_PER_HOUR
    )
    gains = (
        hourly_counts.repartition(
            estimate_partitions_by_size(hourly_counts, growth=2 * hours), "song_id"
        )
        .withColumn("window_end", _explode_hours_after("hour_start", 1, 2 * hours))
        .groupBy("window_end", "song_id")
        .agg(
            sum_where(is_recent, "play_count").alias("recent_plays"),
            sum_where(~is_recent, "play_count").alias("earlier_plays"),
        )
        .withColumn("gain", col("recent_plays") - col("earlier_plays"))
        .filter("gain > 0")
    )
    return get_top_k_per_group(
        gains,
        ["window_end"],
        order_by_measure_desc("gain", "song_id"),
        k,
        "chart_position",
    )


def stream_trending_songs(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    hours: int = 6,
    k: int = 10,
    files_per_batch: int | None = None,
    every_sec: int | None = None,
) -> DataFrame:
    """Maintain hourly charts of the songs with the largest gain in plays in the ``trending`` table.

    Each batch recomputes only the affected windows, using the stored hourly counts per song.
    """
    output = output or new_scratch_path(spark)
    hourly_table = KeyedTable(
        spark, f"{output}/song_hours", _SONG_HOURLY_SCHEMA, ["hour_start", "song_id"]
    )
    trending_table = KeyedTable(
        spark, f"{output}/trending", _TRENDING_SCHEMA, ["window_end"]
    )
    input_stream = Tables(spark, data).stream("incoming_plays", files_per_batch)
    plays = input_stream.filter(is_timely()).select("song_id", "played_at").dropna()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(_group_by_hour_and_song(batch).agg(play_count()))
        _merge_counts(hourly_table, batch_id, batch_counts, "hour_start", "song_id")
        window_end = _explode_hours_after("hour_start", 1, 2 * hours).alias(
            "window_end"
        )
        stale_windows = materialize(
            batch_counts.select("hour_start").distinct().select(window_end).distinct()
        )
        required_hours = stale_windows.select(
            _explode_hours_after("window_end", -2 * hours, -1).alias("hour_start")
        )
        charts = build_trending_charts(
            hourly_table.read(among=required_hours), hours, k
        )
        trending_table.upsert(
            batch_id,
            charts.join(stale_windows, "window_end", "left_semi"),
            delete=stale_windows,
        )

    run_streams(output, every_sec, StreamSpec("trending", plays, process_batch))
    return trending_table.read()
