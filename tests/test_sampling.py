"""Test that weighted sampling follows the weights and is deterministic given the data and seed."""

import math
from collections import Counter

from playtally.plans.recommend.sampling import (
    preference_weighted_sample,
    sample_songs_by_preference,
)
from playtally.sources.tables import Tables
from tests.support import assert_same_rows, make_df, query_duckdb, collect_sorted_rows


def test_draws_match_valid_user_preferences(spark, any_tables):
    draws = collect_sorted_rows(preference_weighted_sample(spark, any_tables))
    valid_prefs_sql = "user_preferences WHERE weight > 0 AND isfinite(weight)"
    preferences = set(
        query_duckdb(
            any_tables, f"SELECT user_id, dimension, category FROM {valid_prefs_sql}"
        ).fetchall()
    )
    catalog = query_duckdb(
        any_tables, "SELECT song_id, genre, mood FROM songs_metadata"
    ).fetchall()
    bucket_by_song = {song: (genre, mood) for song, genre, mood in catalog}
    buckets = set(bucket_by_song.values())
    for user, _, genre, mood, song, is_fallback in draws:
        assert {(user, "genre", genre), (user, "mood", mood)} <= preferences
        assert (
            is_fallback
            == ((genre, mood) not in buckets)
            == (bucket_by_song[song] != (genre, mood))
        )
    eligible_users = {
        user for user, dimension, _ in preferences if dimension == "genre"
    }
    eligible_users &= {
        user for user, dimension, _ in preferences if dimension == "mood"
    }
    expected = [
        (user, draw_number) for user in eligible_users for draw_number in range(1, 21)
    ]
    assert_same_rows([draw[:2] for draw in draws], expected)


def test_draw_frequencies_match_weights(spark):
    weights = [("genre", "Pop", 1.0), ("genre", "Pop", 1.0), ("genre", "Pop", 2.0)]
    weights += [
        ("genre", "Rock", 1.0),
        ("mood", "Happy", 1.5e308),
        ("mood", "Sad", 0.5e308),
    ]
    preferences = [(f"u{user}", *weight) for user in range(2000) for weight in weights]
    labels = {
        "a": ("Pop", "Happy"),
        "b": ("Pop", "Happy"),
        "c": ("Pop", "Sad"),
        "d": (None, None),
    }
    songs = [(song, None, None, *label) for song, label in labels.items()]
    draws = sample_songs_by_preference(
        make_df(spark, "user_preferences", preferences),
        make_df(spark, "songs_metadata", songs),
    )
    probabilities = {
        ("Pop", "Happy", "a"): 0.3,
        ("Pop", "Happy", "b"): 0.3,
        ("Pop", "Sad", "c"): 0.2,
    }
    for song in labels:
        probabilities |= {
            ("Rock", "Happy", song): 0.15 / 4,
            ("Rock", "Sad", song): 0.05 / 4,
        }
    counts = Counter(collect_sorted_rows(draws, "drawn_genre", "drawn_mood", "song_id"))
    assert counts.keys() == probabilities.keys()
    for outcome, probability in probabilities.items():
        assert abs(counts[outcome] - 40_000 * probability) < 4 * math.sqrt(
            40_000 * probability
        )


def test_draws_depend_on_seed_but_not_partitioning(spark, odd, as_on_a_cluster):
    preferences = Tables(spark, odd).preferences
    songs = Tables(spark, odd).songs
    draws = collect_sorted_rows(sample_songs_by_preference(preferences, songs))
    assert (
        collect_sorted_rows(
            sample_songs_by_preference(preferences.repartition(7), songs.repartition(3))
        )
        == draws
    )
    assert (
        collect_sorted_rows(sample_songs_by_preference(preferences, songs, seed=43))
        != draws
    )


def test_empty_catalog_returns_no_draws(spark, odd, empty):
    assert sample_songs_by_preference(
        Tables(spark, odd).preferences, Tables(spark, empty).songs
    ).isEmpty()
