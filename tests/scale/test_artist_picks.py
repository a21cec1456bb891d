"""Test that top-artist recommendations scan the log only once."""

from playtally.plans.recommend.favorite_artist import (
    recommend_by_top_artist,
    get_top_artists,
)
from tests.scale.support import (
    measure_total_shuffle_bytes,
    make_synthetic_plays,
    make_synthetic_songs,
)


def test_log_is_not_rescanned_for_played_songs(spark):
    logs_df = make_synthetic_plays(spark, 400, 20, 200)
    recommendations_df = recommend_by_top_artist(
        logs_df, make_synthetic_songs(spark, 200)
    )
    assert not set(recommendations_df.inputFiles()) & set(logs_df.inputFiles())
    assert recommendations_df.select("user_id").distinct().count() == 20


def test_top_artists_stay_within_shuffle_budget(spark, as_on_a_cluster):
    logs_df = make_synthetic_plays(spark, 60_000, 3000, 4000)
    songs_df = make_synthetic_songs(spark, 4000)
    assert (
        measure_total_shuffle_bytes(spark, lambda: get_top_artists(logs_df, songs_df))
        < 75 * 60_000
    )
