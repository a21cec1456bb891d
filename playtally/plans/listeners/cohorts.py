"""Listener cohorts by mood."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, when

from playtally.defaults import MOOD_SHARE
from playtally.functions.plays import play_count
from playtally.operators.joins import join_plays_to_catalog
from playtally.operators.ranking import order_by_measure_desc, get_top_k
from playtally.operators.selection import filter_or_top_k_per_group
from playtally.plans.reports.happy_songs import FALLBACK_USERS
from playtally.sources.scratch import materialize
from playtally.sources.tables import InputPaths, Tables


def build_mood_cohorts(
    logs: DataFrame, songs: DataFrame, min_share: float = MOOD_SHARE
) -> DataFrame:
    """Build a cohort for each catalog mood, recording the selection rule in ``basis``.

    The basis is ``share`` for users above ``min_share``. If none qualify, the three users with the
    highest shares are selected (``top``). A mood with no plays gets the three lowest user ids (``any``).
    """
    user_plays = F.sum("play_count").over(Window.partitionBy("user_id"))
    shares = materialize(
        join_plays_to_catalog(logs.dropna(subset="user_id"), songs, "mood")
        .groupBy("user_id", "mood")
        .agg(play_count())
        .select("mood", "user_id", (col("play_count") / user_plays).alias("mood_share"))
    )
    cohort_members = filter_or_top_k_per_group(
        shares.dropna(subset="mood"),
        "mood",
        passes=col("mood_share") > min_share,
        order=order_by_measure_desc("mood_share", "user_id"),
        min_rows=1,
        k=FALLBACK_USERS,
    )
    basis = when(col("fallback"), "top").otherwise("share")
    return cohort_members.select(*shares.columns, basis.alias("basis")).unionByName(
        _get_fallback_users(shares, songs)
    )


def _get_fallback_users(shares: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the ``FALLBACK_USERS`` lowest user ids for each mood with no plays."""
    fallback_users = get_top_k(
        shares.select("user_id").distinct(), ["user_id"], FALLBACK_USERS
    )
    moods = songs.select("mood").dropna().distinct()
    return (
        moods.join(shares.select("mood").distinct(), "mood", "left_anti")
        .withColumn("users", fallback_users.agg(collect_list("user_id")).scalar())
        .select(
            "mood",
            explode("users").alias("user_id"),
            lit(0.0).alias("mood_share"),
            lit("any").alias("basis"),
        )
    )


def mood_cohorts(
    spark: SparkSession, data: InputPaths, *, min_share: float = MOOD_SHARE
) -> DataFrame:
    """Select the heavy listeners of each mood, with fallbacks so that no cohort is empty."""
    tables = Tables(spark, data)
    return build_mood_cohorts(tables.logs, tables.songs, min_share)
