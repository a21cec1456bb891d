"""Test that taste profiles are aggregated in partitions of bounded size."""

from playtally.plans.listeners.taste import compute_category_shares
from tests.scale.support import (
    make_synthetic_plays,
    make_synthetic_songs,
    measure_max_stage_tasks,
)


def test_profile_aggregation_task_count_scales_with_log_size(spark, as_on_a_cluster):
    logs_df = make_synthetic_plays(spark, 5000, 10, 20)
    songs_df = make_synthetic_songs(spark, 20)
    assert (
        measure_max_stage_tasks(
            spark, lambda: compute_category_shares(logs_df, songs_df)
        )
        > 10
    )


def test_profile_ranking_reuses_aggregation_partitioning(spark, monkeypatch):
    monkeypatch.setattr("playtally.session._STORED_BYTES_PER_PARTITION", 4096)
    logs_df = make_synthetic_plays(spark, 5000, 50, 20)
    songs_df = make_synthetic_songs(spark, 20)
    assert compute_category_shares(logs_df, songs_df).rdd.getNumPartitions() > 10
