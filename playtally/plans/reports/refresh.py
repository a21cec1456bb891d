"""Daily refresh pipeline: ingest all incoming data, republish the reports and summarize changes."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct

from playtally.defaults import AS_OF_DATE, REFRESHED_AS_OF_DATE
from playtally.functions.plays import play_date
from playtally.functions.text import normalize_ascii
from playtally.operators.joins import salted_join
from playtally.plans.catalog.updates import get_latest_updates
from playtally.plans.ingest.csv_load import (
    QUARANTINE_COLUMNS,
    parse_play_lines,
    parse_song_lines,
)
from playtally.plans.ingest.merge import union_new_plays
from playtally.plans.reports.suite import publish_reports
from playtally.session import run_in_parallel
from playtally.sources.parquet_files import write_table
from playtally.sources.schemas import PLAY_COLUMNS, SONG_COLUMNS
from playtally.sources.scratch import new_scratch_path, materialize
from playtally.sources.tables import InputPaths, Tables

# Primary key columns for each report.
REPORT_KEYS = {
    "user_favorite_genres": ("user_id", "favorite_genre"),
    "avg_listen_time_per_song": ("song_id",),
    "top_songs_this_week": ("song_id",),
    "happy_recommendations": ("user_id", "song_id"),
    "genre_loyalty_scores": ("user_id", "favorite_genre"),
    "night_owl_users": ("user_id",),
}


def exclude_erased_users(plays: DataFrame, erasure_requests: DataFrame) -> DataFrame:
    """Drop plays by users who requested erasure, normalizing ID case and whitespace to match."""
    join_key = normalize_ascii(col("user_id")).alias("listener")
    erased_users = erasure_requests.select(join_key).dropna().distinct()
    retained_plays = salted_join(
        plays.select(*PLAY_COLUMNS, join_key), erased_users, "listener", "left_anti"
    )
    return retained_plays.drop("listener")


def build_current_log(
    logs: DataFrame, incoming: DataFrame, erasure_requests: DataFrame
) -> DataFrame:
    """Add incoming plays that are not already in the log and exclude erased users.

    The result is clustered by date.
    """
    erasure_requests = materialize(erasure_requests.select("user_id").distinct())
    return union_new_plays(
        exclude_erased_users(incoming, erasure_requests),
        exclude_erased_users(logs, erasure_requests),
        logs,
    )


def build_current_catalog(
    songs: DataFrame, updates: DataFrame, loaded_songs: DataFrame
) -> DataFrame:
    """Add new songs from ``loaded_songs``, then apply each song's latest upsert or delete."""
    latest_updates = materialize(get_latest_updates(updates, ["song_id"]))
    new_songs = loaded_songs.select(*SONG_COLUMNS).join(songs, "song_id", "left_anti")
    unchanged_songs = songs.unionByName(new_songs).join(
        latest_updates, "song_id", "left_anti"
    )
    return unchanged_songs.unionByName(
        latest_updates.filter("NOT removed").select(*SONG_COLUMNS)
    )


def count_report_changes(report: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a one-row summary of before and after counts and rows added, removed and changed."""
    join_key = struct(*REPORT_KEYS[report]).alias("key")
    old_df, new_df = (df.select(join_key, struct("*")) for df in (before, after))
    return (
        old_df.toDF("key", "old")
        .join(new_df.toDF("key", "new"), "key", "full")
        .agg(
            lit(report).alias("report"),
            F.count("old").alias("rows_before"),
            F.count("new").alias("rows_after"),
            count_if(isnull("old")).alias("rows_added"),
            count_if(isnull("new")).alias("rows_removed"),
            count_if(col("old") != col("new")).alias("rows_changed"),
        )
    )


def refresh_reports(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    as_of: date = REFRESHED_AS_OF_DATE,
    previous_as_of: date = AS_OF_DATE,
    single_file: bool = True,
) -> DataFrame:
    """Update the log and catalog, republish the six reports and count the changes in each.

    The output contains the ``listening_logs`` and ``songs_metadata`` tables, invalid CSV lines under
    ``quarantine``, and one directory per report. All depend only on the inputs and are fully
    overwritten, so the job is idempotent and safe to rerun after a partial failure.
    """
    tables, output = Tables(spark, data), output or new_scratch_path(spark)

    def quarantine_invalid_rows(parsed: DataFrame, record_type: str) -> DataFrame:
        invalid_rows = parsed.filter("status != 'ok'").select(*QUARANTINE_COLUMNS)
        write_table(invalid_rows, f"{output}/quarantine/kind={record_type}")
        return parsed.filter("status = 'ok'")

    def refresh_log() -> DataFrame:
        loaded_plays = quarantine_invalid_rows(
            materialize(parse_play_lines(tables.read("log_csv_lines"))), "play"
        )
        incoming = tables.incoming.select(*PLAY_COLUMNS).union(
            loaded_plays.select(*PLAY_COLUMNS)
        )
        plays = build_current_log(
            tables.logs, incoming, tables.read("erasure_requests")
        )
        plays_with_date = plays.select("*", play_date())
        return write_table(
            plays_with_date, f"{output}/listening_logs", ["play_date"], rebalance=False
        )

    def refresh_catalog() -> DataFrame:
        loaded_songs = quarantine_invalid_rows(
            parse_song_lines(tables.read("song_csv_lines")), "song"
        )
        songs = build_current_catalog(tables.songs, tables.updates, loaded_songs)
        return write_table(songs, f"{output}/songs_metadata")

    baseline_args = (tables.logs, tables.songs, new_scratch_path(spark), previous_as_of)
    logs, songs, before = run_in_parallel(
        spark,
        refresh_log,
        refresh_catalog,
        partial(publish_reports, *baseline_args, single_file=False),
    )
    after = publish_reports(logs, songs, output, as_of, single_file=single_file)
    changes = (
        count_report_changes(report, before[report], after[report])
        for report in REPORT_KEYS
    )
    row_counts = {"log_rows": logs.count(), "catalog_songs": songs.count()}
    return reduce(DataFrame.unionByName, changes).withColumns(
        {name: lit(count).cast("bigint") for name, count in row_counts.items()}
    )
