"""Test shuffle-efficient merging of incoming plays and aggregation of the log."""

from pyspark.sql.functions import col

from playtally import session
from playtally.plans.ingest.merge import find_new_plays
from playtally.plans.reports.listen_time import compute_song_stats
from playtally.plans.reports.refresh import build_current_log
from playtally.plans.reports.tally import count_user_genre_plays
from tests.scale.support import (
    measure_total_shuffle_bytes,
    make_synthetic_plays,
    make_synthetic_songs,
)
from tests.support import make_df, collect_sorted_rows

# Synthetic duplicate plays in which all columns, or all except user_id, are null.
BLANK_PLAYS = [(None, None, None, None), ("u", None, None, None)] * 3


def test_merge_stays_within_shuffle_budget(spark):
    logs_df, incoming_df = (
        make_synthetic_plays(spark, num_rows, 3000, 4000) for num_rows in (60_000, 5000)
    )
    erasures_df = make_df(spark, "user_id string", [("nobody",)])
    assert (
        measure_total_shuffle_bytes(
            spark, lambda: build_current_log(logs_df, incoming_df, erasures_df)
        )
        < 45 * 60_000
    )


def test_merge_keeps_existing_duplicates_and_deduplicates_incoming_plays(
    spark, as_on_a_cluster
):
    null_plays_df = make_df(spark, "listening_logs", BLANK_PLAYS)
    logs_df = make_synthetic_plays(spark, 10, 3, 4).union(
        null_plays_df.filter("user_id IS NULL")
    )
    incoming_df = make_synthetic_plays(spark, 20, 3, 4).union(null_plays_df)
    merged_df = build_current_log(
        logs_df, incoming_df, make_df(spark, "user_id string", [(None,)])
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        logs_df.union(find_new_plays(incoming_df, logs_df))
    )
    assert merged_df.count() == 20 + 3 + 1


def test_song_stats_match_between_small_and_large_log_plans(spark, monkeypatch):
    logs_df = make_synthetic_plays(spark, 2000, 7, 30).union(
        make_df(spark, "listening_logs", BLANK_PLAYS)
    )
    is_long = col("duration_sec") > 100
    expected = collect_sorted_rows(compute_song_stats(logs_df, long=is_long))
    monkeypatch.setattr(session, "_STORED_BYTES_PER_PARTITION", 4096)
    assert (
        session.estimate_partitions_by_size(logs_df)
        > spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_rows(compute_song_stats(logs_df, long=is_long)) == expected


def test_compact_aggregation_matches_standard_counts(spark, as_on_a_cluster):
    logs_df = make_synthetic_plays(spark, 2000, 7, 30).union(
        make_df(spark, "listening_logs", BLANK_PLAYS)
    )
    songs_df = make_synthetic_songs(spark, 25)
    standard_df, compact_df = (
        count_user_genre_plays(logs_df, songs_df, "3", compact=flag)
        for flag in (False, True)
    )
    assert collect_sorted_rows(compact_df) == collect_sorted_rows(standard_df)
