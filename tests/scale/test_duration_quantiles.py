"""Test that play durations are joined to genres in partitions of bounded size."""

from playtally.plans.estimates.distributions import estimate_duration_quantiles
from playtally.sources.scratch import materialize
from tests.scale.support import (
    make_synthetic_plays,
    make_synthetic_songs,
    measure_max_stage_tasks,
    written_plans,
)


def test_duration_join_task_count_scales_with_log_size(spark, as_on_a_cluster):
    logs_df = make_synthetic_plays(spark, 5000, 10, 20)
    songs_df = make_synthetic_songs(spark, 20)
    assert (
        measure_max_stage_tasks(
            spark, lambda: estimate_duration_quantiles(logs_df, songs_df)
        )
        > 10
    )


def test_avoids_sort_merge_join_with_large_catalog(spark, as_on_a_cluster):
    logs_df = make_synthetic_plays(spark, 5000, 10, 20)
    songs_df = make_synthetic_songs(spark, 15)
    with written_plans(spark) as plans:
        quantiles_df = materialize(estimate_duration_quantiles(logs_df, songs_df))
    assert not any("SortMergeJoin" in plan for plan in plans)
    assert sum(row["timed_plays"] for row in quantiles_df.collect()) == 5000
