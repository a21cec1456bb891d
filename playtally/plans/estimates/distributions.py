"""Approximate quantiles and heavy hitters from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from playtally.defaults import LOYALTY_FACTOR, MIN_LOYALTY_THRESHOLD
from playtally.operators.compact import compact_join
from playtally.plans.reports.loyalty import compute_loyalty_scores, loyalty_threshold
from playtally.plans.reports.tally import count_user_genre_plays
from playtally.sources.tables import InputPaths, Tables

DURATION_PERCENTILES = (10, 50, 90, 99)

_MERGE_GROUPS = 256


def estimate_loyalty_threshold(
    scores: DataFrame,
    floor: float = MIN_LOYALTY_THRESHOLD,
    factor: float = LOYALTY_FACTOR,
    accuracy: int = 20_000,
) -> DataFrame:
    """Return the score count, approximate median (rank error <= 1/``accuracy``) and threshold."""
    return scores.agg(
        count("*").alias("score_rows"),
        percentile_approx("loyalty_score", 0.5, accuracy).alias("median_loyalty"),
    ).withColumn("threshold", loyalty_threshold(col("median_loyalty"), floor, factor))


def estimate_duration_quantiles(
    logs: DataFrame, songs: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles of non-negative durations per genre (rank error <= 1/``accuracy``)."""
    quantiles = [pct / 100 for pct in DURATION_PERCENTILES]
    timed_plays = logs.select("song_id", "duration_sec").filter("duration_sec >= 0")
    return (
        compact_join(timed_plays, songs.select("song_id", "genre"), "song_id")
        .groupBy("genre")
        .agg(
            count("*").alias("timed_plays"),
            percentile_approx("duration_sec", quantiles, accuracy).alias("values"),
        )
        .withColumns(
            {
                f"p{pct}_sec": col("values")[i]
                for i, pct in enumerate(DURATION_PERCENTILES)
            }
        )
        .drop("values")
    )


def find_frequent_songs(logs: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return all songs with at least 1/``one_in`` of plays, and none below half that share.

    A frequent-items sketch with ten counters per potential heavy hitter never underestimates a
    tracked song and overestimates by less than half the threshold. Per-task sketches are merged in
    two levels so that no single task receives them all.
    """
    num_counters = 10 * one_in
    max_heavy_hitters = 2 * one_in
    merged_sketch_sql = f"approx_top_k_combine(sketch, {num_counters:d})"
    return (
        logs.dropna(subset="song_id")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(song_id, {num_counters:d})").alias("sketch"),
            count("*").alias("plays"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(
            expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {max_heavy_hitters:d})"
            ).alias("hits"),
            F.sum("plays").alias("total_plays"),
        )
        .select(inline("hits").alias("song_id", "approx_plays"), "total_plays")
        .filter(col("approx_plays") * one_in >= col("total_plays"))
    )


def approx_loyalty_threshold(
    spark: SparkSession,
    data: InputPaths,
    *,
    floor: float = MIN_LOYALTY_THRESHOLD,
    factor: float = LOYALTY_FACTOR,
) -> DataFrame:
    """Estimate the median genre loyalty and the threshold derived from it in one pass."""
    tables = Tables(spark, data)
    scores = compute_loyalty_scores(count_user_genre_plays(tables.logs, tables.songs))
    return estimate_loyalty_threshold(scores, floor, factor)


def approx_duration_quantiles(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Estimate play duration percentiles per genre."""
    tables = Tables(spark, data)
    return estimate_duration_quantiles(tables.logs, tables.songs)


def approx_hit_songs(
    spark: SparkSession, data: InputPaths, *, one_in: int = 1000
) -> DataFrame:
    """Find the songs with a large share of all plays, using bounded memory."""
    return find_frequent_songs(Tables(spark, data).logs, one_in)
