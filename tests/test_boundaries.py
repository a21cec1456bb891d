"""Boundary condition tests with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from playtally.plans.audience.habits import find_concurrent_plays
from playtally.plans.audience.replays import compute_replay_curves
from playtally.plans.audience.sessions import sessions
from playtally.plans.catalog.audits import find_duplicate_songs, compute_genre_coverage
from playtally.plans.catalog.history import count_daily_genre_plays_as_of
from playtally.plans.charts.integrity import compute_payout_shares
from playtally.plans.listeners.taste import compute_preference_overlap
from tests.support import assert_same_rows, at, make_df, collect_sorted_rows

SONGS = [("a", "A", "Ann", "Pop", "Happy"), ("b", "B", "Bob", "Rock", "Sad")]


@pytest.fixture
def songs(spark):
    return make_df(spark, "songs_metadata", SONGS)


@pytest.fixture(params=["ordinary", "hot"])
def any_account(request):
    if request.param == "hot":
        request.getfixturevalue("as_on_a_cluster")


def make_logs_df(spark, plays):
    return make_df(spark, "listening_logs", plays)


def test_gap_equal_to_timeout_continues_session_across_dst_change(spark, any_account):
    timestamps = [
        at(f"03-09 {time}") for time in ("01:30", "02:00", "02:30", "03:00:00.000001")
    ]
    result = sessions(make_logs_df(spark, [("u", "a", ts, -1) for ts in timestamps]))
    assert collect_sorted_rows(result, "session_no", "play_count", "listen_sec") == [
        (1, 3, 0),
        (2, 1, 0),
    ]


def test_back_to_back_and_duplicate_plays_are_not_concurrent(spark, any_account):
    start = at("03-10 11:59")
    sequential_plays = [
        ("u", "a", start + timedelta(minutes=minute), 60) for minute in (0, 0, 1, 2)
    ]
    overlapping_plays = [("u", "b", at("03-11"), 2**31 - 1), ("u", "a", at("03-30"), 1)]
    accounts = find_concurrent_plays(
        make_logs_df(spark, sequential_plays + overlapping_plays)
    )
    assert collect_sorted_rows(accounts) == [("u", 5, 2, 2, at("03-30"))]


def test_catalog_update_effective_time_is_inclusive(spark, songs):
    noon = at("03-10 12:00")
    logs = make_logs_df(
        spark,
        [("u", "a", noon - timedelta(microseconds=offset), 1) for offset in (0, 1)],
    )
    updates = make_df(
        spark, "song_updates", [(1, "a", noon, False, "A", "Ann", "Jazz", "Happy")]
    )
    counts = count_daily_genre_plays_as_of(logs, songs, updates).drop("play_date")
    assert collect_sorted_rows(counts) == [("Jazz", 1, 1), ("Pop", 1, 0)]


def test_genre_coverage_head_ends_at_exactly_eighty_percent(spark):
    catalog = make_df(
        spark, "songs_metadata", [(song, None, None, "Pop", None) for song in "abc"]
    )
    logs = make_logs_df(spark, [(None, song, None, None) for song in "aaaab"])
    assert collect_sorted_rows(compute_genre_coverage(catalog, logs)) == [
        ("Pop", 3, 1, 5, 1, 2 / 3)
    ]


def test_duplicate_detection_uses_unicode_case_folding_and_preserves_accents(spark):
    titles = {"1": "ΟΔΟΣ", "2": "οδος", "3": "Café", "4": "Cafe"}
    records = [(*song, "Ann", None, None) for song in titles.items()]
    catalog = make_df(spark, "songs_metadata", records)
    duplicates = find_duplicate_songs(
        catalog, make_logs_df(spark, [("u", "2", None, None)])
    )
    assert collect_sorted_rows(duplicates, "song_id", "kept_song_id") == [
        ("1", "2"),
        ("2", "2"),
    ]


@pytest.mark.parametrize("unit", [1.0, 1e308, 5e-324])
def test_preference_overlap_is_invariant_to_weight_scale(spark, songs, unit):
    weights = [("u", "genre", genre, unit) for genre in ("Pop", "Pop", "Pop", "Rock")]
    logs = make_logs_df(spark, [("u", song, None, None) for song in "ab"])
    overlap = compute_preference_overlap(
        make_df(spark, "user_preferences", weights), logs, songs
    )
    assert collect_sorted_rows(overlap) == [("u", "genre", 2, 0.75)]


def test_heavy_user_skews_only_pro_rata_payout(spark, songs):
    plays = [("heavy", "a", at("03-10"), duration) for duration in (30, 30, 31, 32)]
    plays += [("light", "b", at("03-10"), duration) for duration in (29, 30)]
    shares = compute_payout_shares(make_logs_df(spark, plays), songs)
    assert collect_sorted_rows(shares) == [
        ("Ann", 3, 1, 0.75, 0.5),
        ("Bob", 1, 1, 0.25, 0.5),
    ]


def test_replay_curves_right_censor_plays_near_end_of_log(spark, songs):
    days_by_user = {
        "soon": ["03-10", "03-11"],
        "later": ["03-10", "03-15"],
        "never": ["03-10"],
    }
    days_by_user["just now"] = ["03-31"]
    logs = make_logs_df(
        spark,
        [
            (user, "a", at(day), 200)
            for user in days_by_user
            for day in days_by_user[user]
        ],
    )
    expected = [("Pop", 1, 4, 1, 0.25), ("Pop", 5, 2, 1, 0.625)]
    assert_same_rows(
        collect_sorted_rows(compute_replay_curves(logs, songs, date(2025, 4, 1))),
        expected,
    )


def test_replay_curves_use_full_history_and_ignore_outlier_timestamps(spark, songs):
    timestamps = {
        "early": [at("01-10"), at("01-12")],
        "late": [at("04-01"), at("04-02")],
    }
    timestamps["wrong clock"] = [
        datetime(1970, 1, 1),
        at("04-01"),
        datetime(2035, 1, 1),
    ]
    logs = make_logs_df(
        spark, [(user, "a", ts, 200) for user in timestamps for ts in timestamps[user]]
    )
    expected = [("Pop", 1, 3, 1, 1 / 3), ("Pop", 2, 1, 1, 1.0)]
    assert_same_rows(collect_sorted_rows(compute_replay_curves(logs, songs)), expected)
