"""Pre-run diagnostics for checking report inputs and choosing thresholds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from playtally.defaults import AS_OF_DATE, HAPPY, MOOD_SHARE, SAD, WEEK_DAYS
from playtally.functions import clock
from playtally.functions.aggregates import sums
from playtally.operators.joins import join_plays_to_catalog
from playtally.plans.reports.tally import (
    count_user_genre_plays,
    compute_listener_totals,
    mood_plays,
    mood_share,
)
from playtally.sources.tables import InputPaths, Tables

# Maps each ratio that a report filters on to its numerator column.
_MEASURES = {
    "loyalty": "top_genre_plays",
    "sad_share": "mood_plays",
    "night_ratio": "night_plays",
}


def compute_input_counts(
    logs: DataFrame,
    songs: DataFrame,
    as_of: date = AS_OF_DATE,
    min_share: float = MOOD_SHARE,
) -> DataFrame:
    """Return one row of counts, scanning each table once. A null user id counts as a distinct user."""
    catalog_counts = songs.agg(
        count_if(col("mood") == HAPPY).alias("happy_songs"),
        count_if(col("mood") == SAD).alias("sad_songs"),
    )
    is_recent = clock.since(col("played_at"), clock.period_start(as_of, WEEK_DAYS))
    is_sad_listener = col("user_id").isNotNull() & (mood_share() > min_share)
    log_counts = (
        join_plays_to_catalog(logs, songs, "mood")
        .groupBy("user_id")
        .agg(
            count("*").alias("total_plays"),
            mood_plays(SAD),
            count_if(is_recent).alias("recent_plays"),
        )
        .agg(
            count("*").alias("distinct_users"),
            count_if(is_sad_listener).alias("sad_listeners"),
            zeroifnull(F.sum("recent_plays")).alias("recent_plays"),
        )
    )
    combined_counts = catalog_counts.unionByName(log_counts, allowMissingColumns=True)
    return combined_counts.agg(*sums(*combined_counts.columns))


def count_users_above_cutoffs(
    listener_totals: DataFrame, step_pct: int = 5
) -> DataFrame:
    """Count the users from ``compute_listener_totals`` strictly above each cutoff of each measure.

    For each measure, users are bucketed by the highest cutoff they exceed (-1 for none), using
    integer arithmetic so that 3 of 10 is not above 30%. A cumulative sum over that histogram, in
    descending cutoff order, gives the count for each cutoff.
    """
    measure_structs = [
        struct(lit(measure).alias("measure"), col(column).alias("plays"))
        for measure, column in _MEASURES.items()
    ]
    bucket_index = expr(f"(100 * plays - 1) div ({step_pct:d} * total_plays)")
    highest_cutoff = when(col("plays") > 0, bucket_index * step_pct).otherwise(-1)
    user_buckets = listener_totals.select(
        "total_plays", inline(array(*measure_structs))
    ).select("measure", highest_cutoff.alias("cutoff_pct"), lit(1).alias("users"))
    cutoff_grid = listener_totals.sparkSession.range(0, 100, step_pct, 1).select(
        explode(lit(list(_MEASURES))).alias("measure"),
        col("id").alias("cutoff_pct"),
        lit(0).alias("users"),
    )
    measure_window = Window.partitionBy("measure")
    return (
        user_buckets.unionByName(cutoff_grid)
        .groupBy("measure", "cutoff_pct")
        .agg(*sums("users"))
        .withColumn(
            "users_above",
            F.sum("users").over(measure_window.orderBy(desc("cutoff_pct"))),
        )
        .withColumn("total_users", F.sum("users").over(measure_window))
        .filter("cutoff_pct >= 0")
        .select("measure", col("cutoff_pct").cast("int"), "users_above", "total_users")
    )


def dataset_counts(
    spark: SparkSession,
    data: InputPaths,
    *,
    as_of: date = AS_OF_DATE,
    min_share: float = MOOD_SHARE,
) -> DataFrame:
    """Count the happy and sad songs, users, sad listeners and recent plays that reports need."""
    tables = Tables(spark, data)
    return compute_input_counts(tables.logs, tables.songs, as_of, min_share)


def threshold_sweep(
    spark: SparkSession, data: InputPaths, *, step_pct: int = 5
) -> DataFrame:
    """Count the listeners above each cutoff for loyalty, sad share and night ratio."""
    tables = Tables(spark, data)
    return count_users_above_cutoffs(
        compute_listener_totals(count_user_genre_plays(tables.logs, tables.songs)),
        step_pct,
    )
