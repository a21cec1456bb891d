"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from playtally.defaults import AS_OF_DATE
from playtally.plans.affinity.flow import next_song_suggestions
from playtally.plans.audience.sessions import listening_sessions
from playtally.plans.charts.weekly import top_songs_per_category
from playtally.plans.reports.favorite_genres import get_favorite_genres
from playtally.plans.reports.tally import count_user_genre_plays
from playtally.plans.reports.top_songs import count_recent_song_plays, get_top_songs
from playtally.sources.tables import Tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(spark, sample):
    return Tables(spark, sample)


def test_favorite_genres_prunes_each_scan_to_two_columns(tables, plan_of):
    plan = plan_of(
        get_favorite_genres(count_user_genre_plays(tables.logs, tables.songs))
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "user_id:string,song_id:string",
        "song_id:string,genre:string",
    ]
    assert "BroadcastHashJoin" in plan


def test_large_catalog_uses_salted_join_instead_of_broadcast(
    spark, odd, as_on_a_cluster, plan_of
):
    tables = Tables(spark, odd)
    plan = plan_of(
        get_favorite_genres(count_user_genre_plays(tables.logs, tables.songs))
    )
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(song_id#\d+, _salt", plan
    )
    assert "ReadSchema: struct<user_id:string,song_id:string>" in plan


def test_top_songs_pushes_down_filters_and_avoids_global_sort(tables, plan_of):
    weekly_counts = count_recent_song_plays(tables.logs, AS_OF_DATE)
    assert "GreaterThanOrEqual(played_at,2025-03-26T00:00)" in plan_of(weekly_counts)
    plan = plan_of(get_top_songs(weekly_counts, tables.songs))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert re.search(r"PushedFilters: .*In\(song_id", plan)


def test_weekly_chart_prunes_date_partitions(spark, odd_by_date, plan_of):
    plan = plan_of(top_songs_per_category(spark, odd_by_date))
    assert re.search(
        r"PartitionFilters: .*play_date#\d+ >= 2025-03-26.* < 2025-04-02", plan
    )


@pytest.mark.parametrize("job", [top_songs_per_category, next_song_suggestions])
def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, sample)))


def test_sessionization_uses_one_shuffle_without_hot_keys(spark, sample, plan_of):
    assert plan_of(listening_sessions(spark, sample)).count("hashpartitioning") == 1


def test_sessionization_partitions_hot_keys_by_time_bucket(
    spark, odd, as_on_a_cluster, plan_of
):
    plan = plan_of(listening_sessions(spark, odd))
    assert re.search(r"hashpartitioning\(user_id#\d+, slot", plan)
