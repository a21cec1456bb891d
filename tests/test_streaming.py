"""Tests that streaming jobs match batch results across micro-batches, failures and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playtally.plans.ingest.csv_load import csv_scan_logs
from playtally.sources.tables import Tables, find_tables
from playtally.streaming import runner
from playtally.streaming.hourly import stream_hourly_genre_plays, stream_trending_songs
from playtally.streaming.ingest import stream_csv_ingest, stream_enrich_plays
from playtally.streaming.recommendations import stream_happy_recommendations
from playtally.streaming.reports import (
    stream_favorite_genres,
    stream_night_owls,
    stream_top_songs_this_week,
)
from playtally.streaming.sessions import stream_listening_sessions
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    collect_sorted_rows,
    write_parquet_file,
    write_lines,
    write_tables,
)

STREAMED_TABLES = {
    stream_csv_ingest: "log_csv_lines",
    stream_enrich_plays: "incoming_plays",
    stream_favorite_genres: "listening_logs",
    stream_top_songs_this_week: "listening_logs",
    stream_night_owls: "listening_logs",
    stream_happy_recommendations: "incoming_plays",
    stream_hourly_genre_plays: "incoming_plays",
    stream_trending_songs: "incoming_plays",
    stream_listening_sessions: "incoming_plays",
}
FEED_JOBS = [job for job, table in STREAMED_TABLES.items() if table == "incoming_plays"]


def add_input_file(folder: Path, table: str, rows: list[tuple]) -> None:
    """Write a Parquet file with a later modification time than any other in the folder."""
    mtimes = [file.stat().st_mtime for file in folder.glob("*.parquet")]
    file = folder / f"delivery-{len(mtimes)}.parquet"
    write_parquet_file(file, table, rows)
    if mtimes:
        os.utime(file, (max(mtimes) + 1, max(mtimes) + 1))


def inject_failure_after_write(monkeypatch, failing_batch_id: int) -> None:
    """Make streams fail after writing the given micro-batch but before Spark commits it."""
    original_start = runner._start

    def start_with_failure(spec, *args):
        def handle_batch(batch_df, batch_id):
            spec.handle(batch_df, batch_id)
            if batch_id == failing_batch_id and spec.name != "untimely":
                raise RuntimeError("simulated crash")

        return original_start(spec._replace(handle=handle_batch), *args)

    monkeypatch.setattr(runner, "_start", start_with_failure)


def test_csv_stream_maps_columns_by_header_and_fails_on_mismatch(spark, tmp_path):
    logs_dir = tmp_path / "listening_logs"
    output = str(tmp_path / "output")
    logs_dir.mkdir()
    (logs_dir / "a.csv").write_text(
        "timestamp,song_id,user_id,duration_sec\n2025-03-10 01:00:00,s,u,9"
    )
    assert collect_sorted_rows(stream_night_owls(spark, tmp_path, output)) == [
        ("u", 1, 1, 1.0)
    ]
    stream_df = Tables(spark, tmp_path).stream("listening_logs")
    (logs_dir / "b.csv").write_text(
        "timestamp,user_id,song_id,duration_sec\n2025-03-10 01:00:00,u,s,9"
    )
    with pytest.raises(StreamingQueryException, match="b.csv"):
        runner.run_streams(
            output,
            None,
            runner.StreamSpec("rows", stream_df, lambda df, _: df.collect()),
        )
    with pytest.raises(ValueError, match="different headers"):
        stream_night_owls(spark, tmp_path, output)


def test_raw_files_are_ingested_incrementally(spark, odd, tmp_path):
    lines = make_edge_case_tables()["log_csv_lines"]
    raw_dir = tmp_path / "raw"
    output = tmp_path / "output"
    for is_first_run in (True, False):
        write_lines(
            raw_dir, [line for line in lines if (line[0] == "b.csv") == is_first_run]
        )
        audit_df = stream_csv_ingest(spark, {"log_csv_lines": raw_dir}, str(output))
    assert_matches_sql(audit_df, stream_csv_ingest, odd)
    scan_df = csv_scan_logs(spark, odd)
    plays_df = Tables(spark, output).logs
    assert collect_sorted_rows(plays_df) == collect_sorted_rows(
        scan_df.filter("status = 'ok'"), *plays_df.columns
    )
    quarantine_df = spark.read.parquet(str(output / "quarantine"))
    assert collect_sorted_rows(
        quarantine_df, "file_name", "line_no", "reason"
    ) == collect_sorted_rows(
        scan_df.filter("status != 'ok'"), "file_name", "line_no", "status"
    )


def test_night_owl_is_removed_when_night_ratio_drops(spark, tmp_path):
    logs_dir = tmp_path / "listening_logs"
    output = str(tmp_path / "output")
    add_input_file(logs_dir, "listening_logs", [("u", "s", at("03-10 01:00"), 200)])
    assert collect_sorted_rows(stream_night_owls(spark, tmp_path, output)) == [
        ("u", 1, 1, 1.0)
    ]
    add_input_file(logs_dir, "listening_logs", [("u", "s", at("03-10 12:00"), 200)] * 3)
    assert collect_sorted_rows(stream_night_owls(spark, tmp_path, output)) == []


def test_late_arriving_play_merges_two_sessions(spark, tmp_path):
    feed_dir = tmp_path / "incoming_plays"
    output = str(tmp_path / "output")
    start_ts, middle_ts, end_ts = (
        at(f"04-03 {time}") for time in ("10:00", "10:30", "11:00")
    )
    add_input_file(
        feed_dir,
        "incoming_plays",
        [("u", "s", ts, 10, end_ts) for ts in (start_ts, end_ts)],
    )
    assert stream_listening_sessions(spark, tmp_path, output).count() == 2
    add_input_file(
        feed_dir, "incoming_plays", [("u", "s", middle_ts, 10, at("04-04 10:30"))]
    )
    sessions_df = stream_listening_sessions(spark, tmp_path, output)
    assert collect_sorted_rows(sessions_df) == [("u", start_ts, end_ts, 3, 30)]


def test_stale_recommendations_are_removed(spark, tmp_path):
    moods = {"sad": "Sad", "h1": "Happy", "h2": "Happy"}
    data_dir = write_tables(
        tmp_path / "data",
        songs_metadata=[
            (song_id, None, None, None, mood) for song_id, mood in moods.items()
        ],
        listening_logs=[
            (user_id, "sad", None, None) for user_id in ("stays", "leaves")
        ],
    )
    output = str(tmp_path / "output")
    assert stream_happy_recommendations(spark, data_dir, output).count() == 4
    plays = [("stays", "h1")] + [("leaves", "other")] * 3
    feed = [(*play, None, None, at("04-03")) for play in plays]
    add_input_file(data_dir / "incoming_plays.parquet", "incoming_plays", feed)
    recommendations_df = stream_happy_recommendations(spark, data_dir, output)
    assert collect_sorted_rows(recommendations_df, "user_id", "song_id") == [
        ("stays", "h2")
    ]
