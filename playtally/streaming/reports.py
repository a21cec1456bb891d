"""Streaming versions of the batch reports.

Running counts use streaming aggregations, which partially aggregate each batch on the map side
before the shuffle. They emit only updated counts, and only those keys are written.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from playtally.defaults import AS_OF_DATE, NIGHT_RATIO
from playtally.functions.aggregates import sums
from playtally.functions.plays import play_count
from playtally.operators.joins import join_plays_to_catalog, join_results_to_catalog
from playtally.operators.periods import plays_up_to
from playtally.operators.ranking import (
    order_by_measure_desc,
    get_top_k_per_group,
    get_top_k,
)
from playtally.plans.reports.listen_time import compute_song_stats
from playtally.plans.reports.loyalty import compute_loyalty_scores
from playtally.plans.reports.night_owls import night_owls
from playtally.plans.reports.tally import compute_night_totals
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.scratch import new_scratch_path, materialize
from playtally.sources.tables import InputPaths, Tables
from playtally.streaming.runner import StreamSpec, run_streams

_GENRE_COUNTS_SCHEMA = "user_id string, genre string, play_count bigint"
_FAVORITES_SCHEMA = (
    "user_id string, favorite_genre string, play_count bigint, total_plays bigint, "
    "loyalty_score double"
)
_CHART_SCHEMA = (
    "chart_position int, song_id string, title string, artist string, genre string, "
    "play_count bigint, avg_duration_sec double"
)
_NIGHT_OWLS_SCHEMA = (
    "user_id string, night_plays bigint, total_plays bigint, night_play_ratio double"
)


def stream_favorite_genres(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_sec: int | None = None,
) -> DataFrame:
    """Maintain each user's favorite genre and loyalty score in the ``favorites`` table.

    Rescoring a user requires counts for all their genres, not just those in the batch, so the
    counts are kept in a separate table rather than in the streaming state store.
    """
    tables = Tables(spark, data)
    output = output or new_scratch_path(spark)
    counts_table = KeyedTable(
        spark, f"{output}/genre_counts", _GENRE_COUNTS_SCHEMA, ["user_id"]
    )
    favorites_table = KeyedTable(
        spark, f"{output}/favorites", _FAVORITES_SCHEMA, ["user_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        plays = join_plays_to_catalog(batch, tables.songs, "genre")
        batch_counts = materialize(plays.groupBy("user_id", "genre").agg(play_count()))
        users = batch_counts.select("user_id")
        combined = batch_counts.unionByName(counts_table.read(among=users))
        counts_table.upsert(
            batch_id, combined.groupBy("user_id", "genre").agg(*sums("play_count"))
        )
        scores = compute_loyalty_scores(counts_table.read(among=users))
        favorites_table.upsert(
            batch_id, scores.withColumnRenamed("plays_in_genre", "play_count")
        )

    logs = tables.stream("listening_logs", files_per_batch).dropna(subset="user_id")
    run_streams(
        output,
        every_sec,
        StreamSpec("favorites", logs.select("user_id", "song_id"), process_batch),
    )
    return favorites_table.read()


def update_chart(
    chart: DataFrame, updated_stats: DataFrame, songs: DataFrame, k: int
) -> DataFrame:
    """Merge updated running totals from ``compute_song_stats`` into the top-``k`` chart.

    Counts never decrease, so an unchanged song outside the chart can't enter it.
    """
    sort_order = order_by_measure_desc("play_count", "song_id")
    candidates = get_top_k(updated_stats, sort_order, k).unionByName(
        chart.select(*updated_stats.columns)
    )
    latest_stats = get_top_k_per_group(candidates, ["song_id"], [desc("play_count")], 1)
    top_songs = get_top_k(latest_stats, sort_order, k, "chart_position")
    return join_results_to_catalog(top_songs, songs, "title", "artist", "genre")


def stream_top_songs_this_week(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    k: int = 10,
    files_per_batch: int | None = None,
    every_sec: int | None = None,
) -> DataFrame:
    """Maintain the week's top songs and their average listening times in the ``chart`` table."""
    tables = Tables(spark, data)
    output = output or new_scratch_path(spark)
    chart_table = KeyedTable(
        spark, f"{output}/chart", _CHART_SCHEMA, ["chart_position"]
    )

    def process_batch(updated_stats: DataFrame, batch_id: int) -> None:
        chart_table.replace_all(
            batch_id, update_chart(chart_table.read(), updated_stats, tables.songs, k)
        )

    logs = tables.stream("listening_logs", files_per_batch)
    recent_plays = plays_up_to(logs, as_of, include_later=True)
    run_streams(
        output,
        every_sec,
        StreamSpec(
            "chart", compute_song_stats(recent_plays), process_batch, has_state=True
        ),
    )
    return chart_table.read()


def stream_night_owls(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    min_ratio: float = NIGHT_RATIO,
    files_per_batch: int | None = None,
    every_sec: int | None = None,
) -> DataFrame:
    """Maintain the ``night_owls`` table, upserting or deleting users as their night ratio changes."""
    output = output or new_scratch_path(spark)
    night_owls_table = KeyedTable(
        spark, f"{output}/night_owls", _NIGHT_OWLS_SCHEMA, ["user_id"]
    )

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        existing_users = night_owls_table.read(among=updated_totals.select("user_id"))
        night_owls_table.upsert(
            batch_id, night_owls(updated_totals, min_ratio), delete=existing_users
        )

    totals = compute_night_totals(
        Tables(spark, data).stream("listening_logs", files_per_batch)
    )
    run_streams(
        output,
        every_sec,
        StreamSpec("night_owls", totals, process_batch, has_state=True),
    )
    return night_owls_table.read()
