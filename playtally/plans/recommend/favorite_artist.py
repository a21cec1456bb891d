"""Song recommendations from each listener's most-played artist."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode

from playtally.defaults import HAPPY
from playtally.functions.plays import play_count
from playtally.operators.bundles import dense_ranks
from playtally.operators.compact import compact_join, apply_by_partition
from playtally.operators.joins import join_results_to_catalog
from playtally.operators.ranking import order_by_measure_desc, get_top_k_per_group
from playtally.operators.skew import split_hot_keys
from playtally.operators.unheard import first_tier_picks, tiered_shelf
from playtally.session import run_in_parallel, estimate_partitions_by_size
from playtally.sources.scratch import materialize
from playtally.sources.tables import InputPaths, Tables


def get_top_artists(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each non-null user's top ``artist``, its ``play_count`` and played song ids (``heard``).

    Ties are broken by artist name, ascending.
    """

    def join_artist(plays: DataFrame) -> DataFrame:
        return compact_join(
            plays, songs.select("song_id", "artist").dropna(), "song_id", "inner"
        )

    def select_top_artists(plays: DataFrame) -> DataFrame:
        heard_song_ids = collect_set("song_id").alias("heard")
        counts = plays.groupBy("user_id", "artist").agg(play_count(), heard_song_ids)
        return get_top_k_per_group(
            counts, ["user_id"], order_by_measure_desc("play_count", "artist"), 1
        )

    def select_top_artists_arrow(partition: pa.Table) -> pa.Table:
        groups = partition.group_by(["user_id", "artist"], use_threads=False)
        counts = groups.aggregate([("song_id", "count"), ("song_id", "distinct")])
        counts = counts.rename_columns(
            {"song_id_count": "play_count", "song_id_distinct": "heard"}
        )
        user_ranks = dense_ranks(counts["user_id"])
        sort_indices = np.lexsort(
            (
                dense_ranks(counts["artist"]),
                -counts["play_count"].to_numpy(),
                user_ranks,
            )
        )
        return counts.take(
            sort_indices[np.diff(user_ranks[sort_indices], prepend=0) > 0]
        )

    regular_plays, hot_plays = split_hot_keys(
        logs.select("user_id", "song_id").dropna(), "user_id"
    )
    # Partition the non-skewed plays by user first, so aggregating them needs no further shuffle.
    plays = join_artist(regular_plays)
    top_artists = apply_by_partition(
        plays,
        ["user_id"],
        estimate_partitions_by_size(regular_plays),
        select_top_artists_arrow,
        select_top_artists(plays).schema,
    )
    return (
        top_artists
        if hot_plays is None
        else top_artists.unionByName(select_top_artists(join_artist(hot_plays)))
    )


def recommend_by_top_artist(
    logs: DataFrame, songs: DataFrame, mood: str = HAPPY, k: int = 3
) -> DataFrame:
    """Recommend up to ``k`` songs by each listener's top artist, all from a single ``tier``.

    Tier 1 is unheard songs matching ``mood``, tier 2 is other unheard songs and tier 3 is previously
    played songs.
    """
    songs_with_artist = songs.dropna(subset="artist")
    top_artists, candidates = run_in_parallel(
        logs.sparkSession,
        lambda: materialize(get_top_artists(logs, songs)),
        lambda: tiered_shelf(songs_with_artist, col("mood") == mood, k, by=["artist"]),
    )
    heard_songs = top_artists.select("user_id", explode("heard").alias("song_id"))
    recommendations = first_tier_picks(
        top_artists, candidates, heard_songs, k, by=["artist"]
    )
    with_titles = join_results_to_catalog(recommendations, songs, "title")
    return with_titles.select("user_id", "song_id", "title", "artist", "tier")


def tiered_artist_recommendations(
    spark: SparkSession, data: InputPaths, *, mood: str = HAPPY, k: int = 3
) -> DataFrame:
    """Recommend songs by each listener's top artist, preferring unheard songs of the given mood."""
    tables = Tables(spark, data)
    return recommend_by_top_artist(tables.logs, tables.songs, mood, k)
