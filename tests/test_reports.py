"""Test the six standard reports, their output files and CLI commands on a hand-checkable log."""

import csv
import logging
from datetime import date
from pathlib import Path

import pytest

from playtally import cli
from playtally.jobs import discover_jobs
from playtally.plans.catalog.exports import csv_export_catalog
from playtally.plans.ingest.export import csv_export_logs
from playtally.plans.reports.favorite_genres import user_favorite_genres
from playtally.plans.reports.happy_songs import happy_recommendations
from playtally.plans.reports.listen_time import avg_listen_time_per_song
from playtally.plans.reports.loyalty import genre_loyalty_scores, select_loyal_listeners
from playtally.plans.reports.night_owls import night_owl_users
from playtally.plans.reports.suite import run_all_reports
from playtally.plans.reports.tally import count_user_genre_plays
from playtally.plans.reports.top_songs import top_songs_this_week
from playtally.sources.tables import Tables
from tests.support import assert_matches_sql, at, collect_sorted_rows, write_tables

SONGS = [
    ("s1", "Alpha", "Ann", "Pop", "Happy"),
    ("s2", "Beta", "Bob", "Rock", "Happy"),
    ("s3", "Gamma", "Cy", "Jazz", "Happy"),
    ("s4", "Delta", "Di", "Pop", "Happy"),
    ("s5", 'Echo, "live"\nagain', "Ed", "Rock", "Sad"),
    ("s6", "Foxtrot", "Flo", "Pop", "Sad"),
    ("s7", "Golf", "Gus", "Jazz", "Chill"),
]
LOGS = [
    ("u1", "s5", at("03-26 00:00:00"), 100),
    ("u1", "s6", at("03-25 23:59:59"), 200),
    ("u2", "s2", at("04-01 04:59:59"), 130),
    ("u2", "s5", at("04-01 05:00:00"), 150),
    ("u2", "s5", at("04-02 12:00:00"), None),
    *[("u3", f"s{number}", at("03-10 12:00"), 100) for number in (1, 2, 3, 4, 5, 6)],
    *[
        ("u4", f"s{number}", at("03-10 12:00"), 100)
        for number in (1, 2, 3, 4, 5, 5, 6, 7)
    ],
    *[("u5", f"s{number}", at("03-10 12:00"), 100) for number in (9, 9, 7)],
    *[("u6", "s6", at("03-10 02:00"), 100)] * 3,
    *[("u6", "s7", at("03-10 12:00"), 100)] * 7,
]


@pytest.fixture(scope="module")
def by_hand(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hand"), listening_logs=LOGS, songs_metadata=SONGS
    )


def read_csv_records(csv_dir: Path) -> list[dict]:
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


def collect_songs_by_user(df) -> dict[str, str]:
    pairs = collect_sorted_rows(df, "user_id", "song_id")
    return {
        user: " ".join(song for row_user, song in pairs if row_user == user)
        for user, _ in pairs
    }


def test_favorite_genres_include_ties_and_null_genre(spark, by_hand):
    favorites = collect_sorted_rows(
        user_favorite_genres(spark, by_hand).filter("user_id IN ('u1', 'u5')")
    )
    assert favorites == [("u1", "Pop", 1), ("u1", "Rock", 1), ("u5", None, 2)]


def test_null_duration_plays_are_counted_but_excluded_from_mean(spark, by_hand):
    songs = collect_sorted_rows(avg_listen_time_per_song(spark, by_hand).drop("title"))
    assert ("s5", 110.0, 6, "Ed") in songs and ("s9", 100.0, 2, None) in songs


@pytest.mark.parametrize(("include_later", "plays"), [(True, 3), (False, 2)])
def test_weekly_window_starts_at_midnight(spark, by_hand, caplog, include_later, plays):
    caplog.set_level(logging.INFO, "playtally")
    chart = top_songs_this_week(spark, by_hand, include_later=include_later)
    assert collect_sorted_rows(chart, "song_id", "play_count") == [
        ("s2", 1),
        ("s5", plays),
    ]
    assert f"as of 2025-04-01: {plays + 1} plays in range" in caplog.text


def test_recommendations_use_a_single_fallback_tier_per_user(spark, by_hand, caplog):
    caplog.set_level(logging.INFO, "playtally")
    recommendations = collect_songs_by_user(happy_recommendations(spark, by_hand))
    assert recommendations == {
        "u1": "s1 s2 s3",
        "u2": "s1 s3 s4",
        "u3": "s7",
        "u4": "s1 s2 s3",
    }
    assert sorted(caplog.messages) == [
        "4 Happy songs, 2 Sad songs",
        "6 users, 4 of them in the cohort",
        "Fallback: 1 recommendations are songs outside the pool",
        "Fallback: 3 recommendations are songs already heard",
    ]


@pytest.mark.parametrize(
    ("settings", "users", "message"),
    [
        ({"min_share": 1.0}, ["u1", "u2", "u4"], "taking the highest shares"),
        ({"source_mood": "Angry"}, ["u1", "u2", "u3"], "taking the first users"),
    ],
)
def test_cohort_fallbacks(spark, by_hand, caplog, settings, users, message):
    caplog.set_level(logging.INFO, "playtally")
    assert (
        list(collect_songs_by_user(happy_recommendations(spark, by_hand, **settings)))
        == users
    )
    assert message in caplog.text


def test_falls_back_to_first_five_songs_without_happy_songs(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "playtally")
    songs = [(*song[:4], song[4].replace("Happy", "happy")) for song in SONGS]
    logs = LOGS + [("u7", song, None, None) for song in ("s1", "s2", "s3", "s5", "s5")]
    data_dir = write_tables(tmp_path, listening_logs=logs, songs_metadata=songs)
    recommendations = happy_recommendations(spark, data_dir)
    assert_matches_sql(recommendations, happy_recommendations, data_dir)
    assert (
        collect_songs_by_user(recommendations)["u7"] == "s4"
        and "no Happy songs" in caplog.text
    )


def test_loyalty_falls_back_only_when_too_few_rows_meet_threshold(spark, by_hand):
    tables = Tables(spark, by_hand)
    loyal_listeners = select_loyal_listeners(
        count_user_genre_plays(tables.logs, tables.songs), min_rows=3
    )
    assert collect_sorted_rows(loyal_listeners, "user_id") == [
        ("u2",),
        ("u5",),
        ("u6",),
    ]
    assert genre_loyalty_scores(spark, by_hand).count() == 8


def test_night_owl_threshold_excludes_exactly_thirty_percent(spark, by_hand):
    assert collect_sorted_rows(night_owl_users(spark, by_hand)) == [
        ("u1", 1, 2, 0.5),
        ("u2", 1, 3, 1 / 3),
    ]


def test_night_window_can_span_midnight(spark, by_hand):
    night_owls = night_owl_users(spark, by_hand, start_hour=23, end_hour=1)
    assert collect_sorted_rows(night_owls) == [("u1", 2, 2, 1.0)]


def test_empty_reports_still_have_headers(spark, empty, as_on_a_cluster, tmp_path):
    for report, row_count, header in collect_sorted_rows(
        run_all_reports(spark, empty, str(tmp_path))
    ):
        assert row_count == 0
        assert {path.read_text() for path in (tmp_path / report).glob("*.csv")} == {
            f"{header}\n"
        }


def run_command(spark, *args) -> None:
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_cli_reads_csv_and_accepts_job_options(spark, by_hand, tmp_path):
    csv_export_logs(spark, by_hand, str(tmp_path / "logs"))
    csv_export_catalog(spark, by_hand, str(tmp_path / "songs"))
    input_args = ["--logs", tmp_path / "logs", "--songs", tmp_path / "songs"]
    job_args = ["--as-of", date(2025, 4, 2), "--k", 1, "--no-include-later"]
    run_command(
        spark,
        "top_songs_this_week",
        *input_args,
        *job_args,
        "--output",
        tmp_path / "chart",
    )
    [song] = read_csv_records(tmp_path / "chart")
    assert list(song.values()) == [*SONGS[4][:4], "2"]


def test_cli_writes_returned_dataframe(spark, by_hand, tmp_path):
    run_command(
        spark,
        "dataset_counts",
        "--data",
        by_hand,
        "--format",
        "csv",
        "--output",
        tmp_path,
    )
    assert [list(row.values()) for row in read_csv_records(tmp_path)] == [
        ["4", "2", "6", "4", "4"]
    ]


def test_every_job_has_subcommand_with_matching_defaults():
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        parsed_args = vars(parser.parse_args([name, "--output", "anywhere"]))
        assert (
            parsed_args["job"] is job
            and (job.__kwdefaults__ or {}).items() <= parsed_args.items()
        )


def test_cli_refuses_to_overwrite_inputs(spark, by_hand):
    with pytest.raises(ValueError, match="could replace the input"):
        run_command(
            spark, "night_owl_users", "--data", by_hand, "--output", f"file:{by_hand}/"
        )
