"""Catalog version history (SCD Type 2) and point-in-time play counts by genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from playtally.functions import clock
from playtally.functions.aggregates import sum_where, sums
from playtally.functions.plays import play_count, play_date
from playtally.operators.joins import salted_join
from playtally.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from playtally.plans.catalog.updates import get_latest_updates
from playtally.sources.parquet_files import write_table
from playtally.sources.schemas import SONG_DETAIL_COLUMNS
from playtally.sources.scratch import new_scratch_path, materialize
from playtally.sources.tables import InputPaths, Tables


def build_song_versions(songs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all song versions, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The base catalog record comes first and has a null ``valid_from``. A delete closes a version
    without opening a new one. If a song's changes share a timestamp, only the last one is kept.
    """
    changes = get_latest_updates(updates, ["song_id", "changed_at"]).drop("update_id")
    records = changes.unionByName(
        songs.withColumn("removed", lit(False)), allowMissingColumns=True
    )
    timeline = with_running_aggregates(
        records,
        keys=["song_id"],
        order=["changed_at"],
        section=coalesce(
            clock.slot(col("changed_at"), clock.SECONDS_PER_HOUR), lit(-1)
        ),
        earlier_versions=sum_before((~col("removed")).cast("int")),
        valid_to=min_after(col("changed_at")),
    )
    return timeline.filter("NOT removed").select(
        "song_id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        *SONG_DETAIL_COLUMNS,
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def count_daily_genre_plays_as_of(
    logs: DataFrame, songs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count plays by date and genre at play time, and how many differ from the base genre.

    A range join of plays to versions would multiply a popular song's plays by its number of
    changes. Instead, plays are pre-aggregated at the coarsest grain each song allows. Counts for
    changed songs are then unioned with the changes into a per-song timeline, where each count is
    matched to the latest preceding change.
    """
    changes = materialize(
        get_latest_updates(updates, ["song_id", "changed_at"]).select(
            "song_id",
            col("changed_at").alias("moment"),
            struct(
                "changed_at", when(~col("removed"), col("genre")).alias("genre")
            ).alias("change"),
        )
    )
    counts = materialize(_count_plays_by_lookup_time(logs, songs, changes))
    timeline = with_running_aggregates(
        counts.dropna(subset="song_id").unionByName(changes, allowMissingColumns=True),
        keys=["song_id"],
        order=["moment", isnull("change")],
        section=clock.slot(col("moment"), clock.SECONDS_PER_HOUR),
        last_change=max_before(col("change")),
    )
    counts_as_of = timeline.filter("change IS NULL").unionByName(
        counts.filter("song_id IS NULL"), allowMissingColumns=True
    )
    base_genre = col("base_genre")
    genre = when(isnull("last_change"), base_genre).otherwise(col("last_change.genre"))
    return counts_as_of.groupBy(
        col("moment").cast("date").alias("play_date"), genre.alias("genre")
    ).agg(
        *sums("play_count"),
        sum_where(~genre.eqNullSafe(base_genre), "play_count").alias("retagged_plays"),
    )


def _count_plays_by_lookup_time(
    logs: DataFrame, songs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return ``play_count`` per ``song_id``, ``base_genre`` and ``moment``.

    ``moment`` is the exact play timestamp on days when the song changes, and midnight otherwise.
    Songs that never change are grouped under a null ``song_id``.
    """
    change_days = changes.groupBy("song_id").agg(
        collect_set(col("moment").cast("date")).alias("change_days")
    )
    base_genres = songs.select("song_id", col("genre").alias("base_genre"))
    lookup = materialize(base_genres.join(change_days, "song_id", "full"))
    lookup_time = when(
        array_contains("change_days", play_date()), col("played_at")
    ).otherwise(play_date().cast("timestamp_ntz"))
    changed_song_id = when(isnotnull("change_days"), col("song_id"))
    return (
        salted_join(logs.dropna(subset="played_at"), lookup, "song_id")
        .groupBy(
            changed_song_id.alias("song_id"), "base_genre", lookup_time.alias("moment")
        )
        .agg(play_count())
    )


def catalog_versions(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Write every version of every catalog record with its validity period."""
    tables = Tables(spark, data)
    return write_table(
        build_song_versions(tables.songs, tables.updates),
        output or new_scratch_path(spark),
    )


def genre_plays_as_of(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Count daily total and retagged plays by each song's genre at play time."""
    tables = Tables(spark, data)
    return count_daily_genre_plays_as_of(tables.logs, tables.songs, tables.updates)
