"""Test that short-play rate features are added without redundant shuffles."""

import re

from playtally.models.skips import predict_short_plays
from tests.scale.support import (
    make_synthetic_plays,
    make_synthetic_songs,
    written_plans,
)


def test_deduplication_and_genre_rates_add_no_extra_shuffles(spark, as_on_a_cluster):
    logs_df = make_synthetic_plays(spark, 400, 20, 30)
    songs_df = make_synthetic_songs(spark, 30)
    with written_plans(spark) as plans:
        predict_short_plays(logs_df, songs_df)
    assert not re.search(r"hashpartitioning\(.*played_at", plans[0])
    assert len(re.findall(r"Join \[user_id", plans[-1])) == 1


def test_plays_are_shuffled_by_song_only_once(spark, as_on_a_cluster):
    logs_df = make_synthetic_plays(spark, 400, 20, 30)
    songs_df = make_synthetic_songs(spark, 30)
    skewed_plays_df = make_synthetic_plays(spark, 200, 20, 1)
    logs_df = logs_df.union(skewed_plays_df).union(skewed_plays_df)
    with written_plans(spark) as plans:
        predictions_df = predict_short_plays(logs_df, songs_df)
    assert "Join [song_id" not in plans[-1]
    assert (
        predictions_df.count()
        == logs_df.filter("played_at >= '2025-03-26'").distinct().count()
    )
