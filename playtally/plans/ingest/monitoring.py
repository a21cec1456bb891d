"""Monitoring of the incoming feed for late data and distribution drift from the play log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from playtally.defaults import DIMENSIONS, SHORT_PLAY_SEC
from playtally.functions import clock
from playtally.functions.aggregates import argmax, sums
from playtally.functions.plays import daypart, explode_dimensions, play_count
from playtally.operators.joins import join_plays_to_catalog
from playtally.sources.tables import InputPaths, Tables

ALLOWED_LATENESS_SEC = (
    10,
    60,
    600,
    3600,
    6 * 3600,
    clock.SECONDS_PER_DAY,
    3 * clock.SECONDS_PER_DAY,
    7 * clock.SECONDS_PER_DAY,
)

_DRIFT_DIMENSIONS = (*DIMENSIONS, "daypart", "length")


def _delivery_date() -> Column:
    return col("received_at").cast("date").alias("delivery_date")


def compute_lateness_profile(
    incoming: DataFrame, thresholds_sec: Sequence[int] = ALLOWED_LATENESS_SEC
) -> DataFrame:
    """Count the rows a stream would accept as on time, per delivery date and lateness threshold."""
    received_at = col("received_at")

    def count_on_time_rows(threshold_sec: int) -> Column:
        on_time_count = count_if(
            col("played_at").between(
                received_at - clock.seconds(threshold_sec), received_at
            )
        )
        return struct(
            lit(threshold_sec).alias("allowance_sec"),
            on_time_count.alias("timely_rows"),
        )

    return (
        incoming.groupBy(_delivery_date())
        .agg(
            array(*map(count_on_time_rows, thresholds_sec)).alias("counts"),
            count("*").alias("total_rows"),
        )
        .select("delivery_date", inline("counts"), "total_rows")
        .withColumn("timely_share", col("timely_rows") / col("total_rows"))
    )


def _compute_dimension_shares(
    plays: DataFrame, songs: DataFrame, *group_keys: str
) -> DataFrame:
    """Compute the ``share`` of plays for each genre, mood, daypart and length, including nulls."""
    duration = col("duration_sec")
    length_bucket = when(duration < SHORT_PLAY_SEC, "short").when(
        duration.isNotNull(), "whole"
    )
    total_plays = F.sum("play_count").over(Window.partitionBy(*group_keys, "dimension"))
    return (
        join_plays_to_catalog(plays, songs, *DIMENSIONS)
        .groupBy(
            *group_keys,
            *DIMENSIONS,
            daypart().alias("daypart"),
            length_bucket.alias("length")
        )
        .agg(play_count())
        .select(*group_keys, explode_dimensions(*_DRIFT_DIMENSIONS), "play_count")
        .groupBy(*group_keys, "dimension", struct("category").alias("category"))
        .agg(*sums("play_count"))
        .select(
            *group_keys,
            "dimension",
            "category",
            (col("play_count") / total_plays).alias("share")
        )
    )


def compute_distribution_drift(
    incoming: DataFrame, logs: DataFrame, songs: DataFrame
) -> DataFrame:
    """Compute the total variation distance from the play log, per delivery date and dimension.

    The distance is the share of plays that would have to change category to match the log. It
    spikes when a client starts sending bad timestamps, durations or ids, well before the reports
    show a problem. ``grown_category`` is the category whose share increased the most.
    """
    baseline_shares = _compute_dimension_shares(logs, songs).withColumnRenamed(
        "share", "usual_share"
    )
    delivery_shares = _compute_dimension_shares(
        incoming.select("*", _delivery_date()), songs, "delivery_date"
    )
    share_delta = col("share") - zeroifnull("usual_share")
    return (
        delivery_shares.join(baseline_shares, ["dimension", "category"], "left")
        .groupBy("delivery_date", "dimension")
        .agg(
            F.sum(greatest(share_delta, lit(0.0))).alias("distance"),
            argmax(col("category"), share_delta)["category"].alias("grown_category"),
            F.max(share_delta).alias("growth"),
        )
    )


def feed_lateness_profile(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Report the share of each day's feed that arrives within each lateness threshold."""
    return compute_lateness_profile(Tables(spark, data).incoming)


def delivery_drift(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Measure each delivery's drift from the play log in genre, mood, time of day and length."""
    tables = Tables(spark, data)
    return compute_distribution_drift(tables.incoming, tables.logs, tables.songs)
