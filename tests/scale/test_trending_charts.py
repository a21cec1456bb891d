"""Test that trending charts are aggregated in partitions of bounded size."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.functions import clock
from playtally.functions.plays import play_count
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.scratch import new_scratch_path, materialize
from playtally.streaming.hourly import _merge_counts, build_trending_charts
from tests.scale.support import make_synthetic_plays, measure_max_stage_tasks


def test_window_aggregation_task_count_scales_with_input_size(spark):
    hour_start = clock.hour_start(col("played_at")).alias("hour_start")
    counts_df = materialize(
        make_synthetic_plays(spark, 1000, 10, 20)
        .groupBy(hour_start, "song_id")
        .agg(play_count())
    )
    assert measure_max_stage_tasks(spark, lambda: build_trending_charts(counts_df)) > 10


def test_batch_merge_task_count_scales_with_input_size(spark):
    hour_start = clock.hour_start(col("played_at")).alias("hour_start")
    counts_df = materialize(
        make_synthetic_plays(spark, 5000, 10, 5000)
        .groupBy(hour_start, "song_id")
        .agg(play_count())
    )
    keys = ["hour_start", "song_id"]
    table = KeyedTable(spark, new_scratch_path(spark), counts_df.schema.toDDL(), keys)

    def merge_batch():
        _merge_counts(table, 0, counts_df, *keys)
        return table.read()

    assert measure_max_stage_tasks(spark, merge_batch) > 20
    assert table.read().agg(F.sum("play_count")).first()[0] == 5000
