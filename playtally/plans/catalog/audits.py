"""Catalog data quality and completeness audits, weighted by the number of affected plays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    call_function,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from playtally.functions.aggregates import argmax, sum_where, sums
from playtally.functions.plays import explode_dimensions, listeners, play_count
from playtally.functions.text import normalize_ascii, normalize_name
from playtally.operators.joins import salted_join, join_plays_to_catalog
from playtally.sources.scratch import materialize
from playtally.sources.tables import InputPaths, Tables


def with_play_counts(songs: DataFrame, logs: DataFrame) -> DataFrame:
    """Add each song's ``play_count``, 0 if unplayed. The log is aggregated before the join."""
    counts = logs.groupBy("song_id").agg(play_count())
    return songs.join(counts, "song_id", "left").fillna({"play_count": 0})


def audit_labels(songs: DataFrame, logs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each distinct genre or mood label with its song count, play count and ``status``.

    A label is ``valid``, ``missing`` (null or blank), a ``variant`` of an accepted ``term`` that
    differs only in case or surrounding spaces, or otherwise ``unknown``.
    """
    labels = (
        with_play_counts(songs, logs)
        .select(explode_dimensions(), "play_count")
        .groupBy("dimension", col("category").alias("label"))
        .agg(count("*").alias("song_count"), *sums("play_count"))
        .withColumn("folded", normalize_ascii(col("label")))
    )
    accepted_terms = terms.groupBy(
        "dimension", normalize_ascii(col("term")).alias("folded")
    ).agg(collect_list("term").alias("terms"))
    status = (
        when(array_contains("terms", col("label")), "valid")
        .when(isnull("label") | (col("folded") == ""), "missing")
        .when(isnotnull("terms"), "variant")
        .otherwise("unknown")
    )
    term = when(status == "valid", col("label")).when(
        status == "variant", array_min("terms")
    )
    return labels.join(accepted_terms, ["dimension", "folded"], "left").select(
        "dimension",
        "label",
        status.alias("status"),
        term.alias("term"),
        "song_count",
        "play_count",
    )


def find_unknown_songs(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Return play and listener counts and first and last play times for songs not in the catalog."""
    return (
        join_plays_to_catalog(logs.dropna(subset="song_id"), songs, how="left_anti")
        .groupBy("song_id")
        .agg(
            play_count(),
            listeners(),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
    )


def find_duplicate_songs(songs: DataFrame, logs: DataFrame) -> DataFrame:
    """Find songs with the same normalized title and artist, and map each to the most-played id.

    Groups are aggregated and joined back, so a placeholder title shared by a large part of the
    catalog is never shuffled into a single task.
    """
    dedup_keys = ["title", "artist"]
    normalized_songs = songs.dropna(subset=dedup_keys).select(
        "song_id", *[normalize_name(col(name)).alias(name) for name in dedup_keys]
    )
    valid_songs = materialize(with_play_counts(normalized_songs, logs)).filter(
        "title != '' AND artist != ''"
    )
    duplicate_groups = (
        valid_songs.groupBy(*dedup_keys)
        .agg(
            argmax(col("song_id"), col("play_count")).alias("kept_song_id"),
            count("*").alias("group_size"),
            F.sum("play_count").alias("group_plays"),
        )
        .filter("group_size > 1")
    )
    return salted_join(valid_songs, duplicate_groups, dedup_keys, "inner").select(
        "song_id", "kept_song_id", "play_count", "group_size", "group_plays"
    )


def compute_genre_coverage(
    songs: DataFrame, logs: DataFrame, head_pct: int = 80
) -> DataFrame:
    """Count each genre's unplayed songs and the fewest songs covering ``head_pct``% of its plays.

    Songs with equal play counts are interchangeable, so the running total uses one row per
    distinct count. N plays yield at most about sqrt(2N) distinct counts.
    """
    genre_window = Window.partitionBy("genre")
    plays = col("songs") * col("plays_each")
    plays_above = F.sum(plays).over(genre_window.orderBy(desc("plays_each"))) - plays
    head_plays = call_function(
        "div", F.sum(plays).over(genre_window) * head_pct + 99, lit(100)
    )
    histogram = (
        with_play_counts(songs, logs)
        .groupBy("genre", col("play_count").alias("plays_each"))
        .agg(count("*").alias("songs"))
        .withColumn("lacking", head_plays - plays_above)
    )
    songs_needed = least("songs", expr("(lacking + plays_each - 1) div plays_each"))
    return (
        histogram.groupBy("genre")
        .agg(
            F.sum("songs").alias("catalog_songs"),
            sum_where(col("plays_each") == 0, "songs").alias("unplayed_songs"),
            F.sum(plays).alias("play_count"),
            F.sum(when(col("lacking") > 0, songs_needed).otherwise(0)).alias(
                "head_songs"
            ),
        )
        .withColumn(
            "coverage", expr("(catalog_songs - unplayed_songs) / catalog_songs")
        )
    )


def catalog_label_audit(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Find genre and mood labels that exact-match filters miss, and the songs and plays affected."""
    tables = Tables(spark, data)
    return audit_labels(tables.songs, tables.logs, tables.terms)


def unknown_song_report(spark: SparkSession, data: InputPaths) -> DataFrame:
    """List the played song ids that are missing from the catalog, so they can be backfilled."""
    tables = Tables(spark, data)
    return find_unknown_songs(tables.logs, tables.songs)


def duplicate_catalog_songs(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Find duplicate songs whose plays are split across several ids, and pick the canonical id."""
    tables = Tables(spark, data)
    return find_duplicate_songs(tables.songs, tables.logs)


def catalog_coverage(
    spark: SparkSession, data: InputPaths, *, head_pct: int = 80
) -> DataFrame:
    """Report, per genre, how much of the catalog is unplayed and how concentrated the plays are."""
    tables = Tables(spark, data)
    return compute_genre_coverage(tables.songs, tables.logs, head_pct)
