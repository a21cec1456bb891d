"""Test that rolling charts are aggregated in partitions of bounded size."""

import re

from playtally.plans.charts.weekly import build_rolling_charts
from playtally.sources.scratch import materialize
from tests.scale.support import (
    make_synthetic_plays,
    make_synthetic_songs,
    measure_max_stage_tasks,
    written_plans,
)


def test_weekly_aggregation_task_count_scales_with_log_size(spark):
    logs_df = make_synthetic_plays(spark, 1000, 10, 20)
    songs_df = make_synthetic_songs(spark, 20)
    assert (
        measure_max_stage_tasks(spark, lambda: build_rolling_charts(logs_df, songs_df))
        > 10
    )


def test_daily_aggregation_does_not_use_fixed_partition_count(spark):
    logs_df = make_synthetic_plays(spark, 1000, 10, 20)
    songs_df = make_synthetic_songs(spark, 20)
    with written_plans(spark) as plans:
        charts_df = materialize(build_rolling_charts(logs_df, songs_df))
    assert not re.search(r"hashpartitioning\(song_id.*ENSURE_REQUIREMENTS", plans[-1])
    assert charts_df.count() == 31 * 10
