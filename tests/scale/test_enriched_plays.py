"""Test that plays are joined to a large catalog in partitions of bounded size."""

from playtally.plans.ingest.enrichment import enrich_logs, enrich_plays
from tests.scale.support import (
    make_synthetic_plays,
    make_synthetic_songs,
    measure_max_stage_tasks,
    written_plans,
)


def test_enrichment_task_count_scales_with_log_size(spark, as_on_a_cluster):
    logs_df = make_synthetic_plays(spark, 5000, 10, 20)
    songs_df = make_synthetic_songs(spark, 20)
    assert measure_max_stage_tasks(spark, lambda: enrich_plays(logs_df, songs_df)) > 10


def test_partitioned_write_avoids_extra_shuffle_for_few_dates(
    spark, as_on_a_cluster, tmp_path
):
    make_synthetic_plays(spark, 40, 10, 20).write.parquet(f"{tmp_path}/listening_logs")
    make_synthetic_songs(spark, 20).write.parquet(f"{tmp_path}/songs_metadata")
    with written_plans(spark) as plans:
        enriched_df = enrich_logs(spark, tmp_path)
    assert "hashpartitioning(play_date" not in plans[-1]
    assert enriched_df.count() == 40 and all(
        "play_date=" in file for file in enriched_df.inputFiles()
    )
