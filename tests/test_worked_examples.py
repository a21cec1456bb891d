"""End-to-end tests on small synthetic inputs, with results hand-computed from job definitions."""

from datetime import date

import pytest

from playtally.plans.catalog.exports import catalog_buckets
from playtally.plans.catalog.history import catalog_versions
from playtally.plans.charts.integrity import song_play_spikes
from playtally.plans.charts.weekly import weekly_chart_movers
from playtally.plans.ingest.monitoring import delivery_drift, feed_lateness_profile
from playtally.plans.ingest.quality import log_quality_report
from playtally.plans.listeners.cohorts import mood_cohorts
from playtally.plans.recommend.backtest import recommendation_backtest
from playtally.plans.recommend.favorite_artist import tiered_artist_recommendations
from playtally.plans.recommend.ranked import ranked_happy_recommendations
from playtally.plans.reports.diagnostics import threshold_sweep
from playtally.plans.reports.loyalty import loyal_fans_per_genre
from tests.support import assert_same_rows, at, collect_sorted_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, logs=(), songs=(), options=None, **tables):
        write_tables(tmp_path, listening_logs=logs, songs_metadata=songs, **tables)
        return collect_sorted_rows(job(spark, tmp_path, **(options or {})))

    return run_job


def plays(time: str | None = "03-10 12:00", **songs_by_user: str) -> list[tuple]:
    """Build one log row per single-character song ID. Song ``?`` and user ``nobody`` are null."""
    return [
        (
            None if user_id == "nobody" else user_id,
            None if song_id == "?" else song_id,
            time and at(time),
            200,
        )
        for user_id, song_ids in songs_by_user.items()
        for song_id in song_ids
    ]


def song(song_id: str, artist=None, genre=None, mood=None) -> tuple:
    return song_id, song_id.upper(), artist, genre, mood


def test_song_play_spikes(run):
    history = plays("03-19", u="a" * 28 + "b" * 29) + plays(
        "03-18 23:59:59", u="a" * 99
    )
    spike_day_logs = plays("03-26", u="a" * 9 + "b" * 12 + "c" * 9, v="aaa", nobody="c")
    boundary_logs = plays("04-01 23:59:59", u="d" * 10 + "?" * 10) + plays(
        "04-02", u="e" * 10
    )
    assert run(song_play_spikes, history + spike_day_logs + boundary_logs) == [
        ("a", date(2025, 3, 26), 12, 2, 0.75, 4.0),
        ("d", date(2025, 4, 1), 10, 1, 1.0, 0.0),
    ]


def test_feed_lateness_profile(run):
    event_times = [
        "04-03 12:00",
        "04-03 11:59:50",
        "04-03 11:59:49",
        "04-02 12:00",
        "04-03 12:00:01",
    ]
    feed = [
        (None, None, time and at(time), None, at("04-03 12:00"))
        for time in [*event_times, None]
    ]
    on_time_counts = {
        10: 2,
        60: 3,
        600: 3,
        3600: 3,
        21_600: 3,
        86_400: 4,
        259_200: 4,
        604_800: 4,
    }
    assert run(feed_lateness_profile, incoming_plays=feed) == [
        (date(2025, 4, 3), allowed_lateness, count, 6, count / 6)
        for allowed_lateness, count in on_time_counts.items()
    ]


def test_delivery_drift(run):
    songs = [song("a", genre="Pop", mood="Sad"), song("b", genre="Rock", mood="Sad")]
    events = [("a", "12", 119), ("b", "04", 120), ("b", "05", 120), ("x", "12", 120)]
    feed = [
        ("u", song_id, at(f"04-03 {hour}:00"), duration, at("04-04"))
        for song_id, hour, duration in events
    ]
    actual = run(delivery_drift, plays(u="aaab"), songs, incoming_plays=feed)
    assert actual == [
        (date(2025, 4, 4), "daypart", 0.5, "morning", 0.25),
        (date(2025, 4, 4), "genre", 0.5, None, 0.25),
        (date(2025, 4, 4), "length", 0.25, "short", 0.25),
        (date(2025, 4, 4), "mood", 0.25, None, 0.25),
    ]


def test_mood_cohorts(run):
    songs = [
        song("s", mood="Sad"),
        song("h", mood="Happy"),
        song("e", mood=""),
        song("n"),
    ]
    logs = plays(
        d="sssshnnnnn", c="ssshhh????", b="hxxxxxxxxx", a="hnnnnnnnnn", nobody="hhe"
    )
    assert run(mood_cohorts, logs, songs) == [
        ("", "a", 0.0, "any"),
        ("", "b", 0.0, "any"),
        ("", "c", 0.0, "any"),
        ("Happy", "a", 0.1, "top"),
        ("Happy", "b", 0.1, "top"),
        ("Happy", "c", 0.3, "top"),
        ("Sad", "d", 0.4, "share"),
    ]


def test_loyal_fans_per_genre(run):
    songs = [song("p", genre="Pop"), song("r", genre="Rock"), song("j", genre="Jazz")]
    logs = plays(
        **dict.fromkeys("abcde", "p"), **dict.fromkeys("fghi", "r"), nobody="r"
    )
    logs += plays(pop_edge="ppppr", rock_edge="rrrrp", tied="rj", unknown="?xj")
    assert run(loyal_fans_per_genre, logs, songs) == [
        ("Jazz", "tied", 0.5, 2, "top"),
        *[("Pop", user_id, 1.0, 1, "threshold") for user_id in "abcde"],
        *[("Rock", user_id, 1.0, 1, "top") for user_id in "fghi"],
        ("Rock", "rock_edge", 0.8, 5, "top"),
        ("Rock", "tied", 0.5, 2, "top"),
    ]


def test_threshold_sweep(run):
    songs = [song("s", genre="Pop", mood="Sad"), song("r", genre="Rock")]
    logs = plays("03-10 04:59:59", u="sss") + plays(
        "03-10 05:00", u="???xxxx", v="s", nobody="s"
    )
    percentages = {"loyalty": (70, 50), "night_ratio": (30, 0), "sad_share": (30, 50)}
    assert run(threshold_sweep, logs + plays(None, v="r"), songs) == [
        (metric, threshold, (u_pct > threshold) + (v_pct > threshold), 2)
        for metric, (u_pct, v_pct) in percentages.items()
        for threshold in range(0, 100, 5)
    ]


def test_tiered_artist_recommendations(run):
    songs = [song(song_id, "Ann") for song_id in "abcd"] + [
        song("h", "Ann", mood="Happy")
    ]
    songs += [song("y", "Bob", mood="happy"), song("z", "Bob"), song("n")]
    logs = plays(
        tied="za", happy="hnn", sated="yzza", bob="z", unknown="n?x", nobody="a"
    )
    assert run(tiered_artist_recommendations, logs, songs) == [
        ("bob", "y", "Y", "Bob", 2),
        *[("happy", song_id, song_id.upper(), "Ann", 2) for song_id in "abc"],
        ("sated", "y", "Y", "Bob", 3),
        ("sated", "z", "Z", "Bob", 3),
        ("tied", "h", "H", "Ann", 1),
    ]


def test_ranked_happy_recommendations(run):
    genres = {
        "a": "Pop",
        "b": "Rock",
        "c": "Rock",
        "d": "Jazz",
        "e": None,
        "f": "Pop",
        "h": "Rock",
    }
    songs = [song(song_id, None, genre, "Happy") for song_id, genre in genres.items()]
    logs = plays(sad="ssh", edge="sssaaabcde", v="bc", w="c", nobody="f")
    assert run(
        ranked_happy_recommendations, logs, [*songs, song("s", None, "Pop", "Sad")]
    ) == [
        ("sad", 1, "c", "C", None, "Rock", 3),
        ("sad", 2, "a", "A", None, "Pop", 2),
        ("sad", 3, "b", "B", None, "Rock", 2),
    ]


def test_recommendation_backtest(run):
    songs = [song(song_id, None, "Rock", "Happy") for song_id in "abcde"]
    songs += [song("f", None, "Pop", "Happy"), song("s", None, "Pop", "Sad")]
    history = plays("03-25 23:59:59", sad="sa", edge="ssseeefxxx", nobody="ddddd")
    logs = history + plays("03-26", sad="aeeff", edge="b") + plays(None, sad="b")
    expected = [
        ("favorite_genre", 1, 1, 1, 1, 1.0),
        ("lowest_id", 1, 3, 0, 0, 0.0),
        ("most_played", 1, 3, 2, 1, 2 / 3),
    ]
    assert_same_rows(run(recommendation_backtest, logs, songs), expected)


def test_weekly_chart_movers(run):
    previous_week = (
        plays("03-19", u="sssddgg")
        + plays("03-25 23:59:59", u="uz")
        + plays("03-18", u="n")
    )
    current_week = (
        plays("03-26", u="sssuud")
        + plays("04-01", nobody="nnz????")
        + plays("04-02", u="g")
    )
    assert run(weekly_chart_movers, previous_week + current_week, options={"k": 3}) == [
        ("d", 4, 2, 1, 2, "down"),
        ("g", None, 3, 0, 2, "gone"),
        ("n", 2, None, 2, 0, "new"),
        ("s", 1, 1, 3, 3, "same"),
        ("u", 3, 4, 2, 1, "up"),
    ]


def test_catalog_versions(run):
    day1 = at("03-10")
    day2 = at("03-11")
    day3 = at("03-12")
    changes = [(9, "a", day1, False, "Wins"), (8, "a", day1, True, None)] * 2
    changes += [(2, "a", day2, True, None), (1, "a", day3, False, None)]
    changes += [(3, "new", day2, False, "New"), (4, "unknown", day1, True, None)]
    updates = [(*change, None, None, None) for change in changes]
    actual = run(catalog_versions, songs=[song("a"), song("b")], song_updates=updates)
    assert [row[:3] + row[6:] for row in actual] == [
        ("a", 1, "A", None, day1),
        ("a", 2, "Wins", day1, day2),
        ("a", 3, None, day3, None),
        ("b", 1, "B", None, None),
        ("new", 1, "New", day2, None),
    ]


def test_log_quality_report(run):
    valid_id = "0000000a"
    logs = [(None, None, None, None)] * 3
    logs += [
        (valid_id, valid_id, at("03-02"), 12),
        (valid_id, valid_id, at("04-01 23:59:59"), 300),
    ]
    logs += [
        ("0000000A", "short", at("04-02"), 11),
        (valid_id, "0000000b", at("03-01 23:59:59"), 301),
    ]
    failure_counts = {
        "future_time": 1,
        "malformed_id": 1,
        "odd_duration": 2,
        "repeated_row": 2,
    }
    failure_counts |= {
        "null_duration": 3,
        "null_song": 3,
        "null_time": 3,
        "null_user": 3,
    }
    failure_counts |= {"stale_time": 1, "unknown_song": 2}
    expected = sorted((check, count, 7) for check, count in failure_counts.items())
    assert run(log_quality_report, logs, [song(valid_id)]) == expected


def test_catalog_buckets_row_per_song(run):
    genres = {"c": "Pop", "b": "Rock", "a": "Pop", "d": "pop", "e": None}
    songs = [song(song_id, None, genre, "Sad") for song_id, genre in genres.items()]
    terms = [("Pop", "genre"), ("Rock", "genre"), ("Sad", "mood")]
    assert run(
        catalog_buckets, [], songs, {"row_per_song": True}, catalog_terms=terms
    ) == [
        ("Pop", "Sad", 2, 1, "a"),
        ("Pop", "Sad", 2, 2, "c"),
        ("Rock", "Sad", 1, 1, "b"),
    ]
