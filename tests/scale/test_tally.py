"""Test that per-user genre play counts shuffle only the required columns."""

from playtally.plans.reports.tally import count_user_genre_plays
from tests.scale.support import (
    make_synthetic_plays,
    make_synthetic_songs,
    measure_shuffle_bytes,
)


def test_catalog_join_does_not_shuffle_play_timestamps(spark, as_on_a_cluster):
    logs_df = make_synthetic_plays(spark, 50_000, 1, 1)
    songs_df = make_synthetic_songs(spark, 1)
    assert (
        measure_shuffle_bytes(spark, lambda: count_user_genre_plays(logs_df, songs_df))
        < 4 * 50_000
    )
