"""Genre loyalty: the share of a user's plays that are in their favorite genre."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from playtally.defaults import LOYALTY_FACTOR, MIN_LOYALTY_THRESHOLD
from playtally.operators.quantiles import exact_median
from playtally.operators.ranking import order_by_measure_desc
from playtally.operators.selection import filter_or_top_k, filter_or_top_k_per_group
from playtally.plans.reports.tally import count_user_genre_plays
from playtally.sources.csv_files import write_csv
from playtally.sources.scratch import new_scratch_path, materialize
from playtally.sources.tables import InputPaths, Tables

log = logging.getLogger(__name__)

# If fewer than MIN_ROWS rows qualify, fall back to the top FALLBACK_ROWS by score.
MIN_ROWS = 5
FALLBACK_ROWS = 10


def compute_loyalty_scores(genre_counts: DataFrame) -> DataFrame:
    """Compute the loyalty score for each non-null user's top genre, with one row per tied genre."""
    user_window = Window.partitionBy("user_id")
    return (
        genre_counts.dropna(subset="user_id")
        .withColumn("total_plays", F.sum("play_count").over(user_window))
        .withColumn("most_plays", F.max("play_count").over(user_window))
        .filter("play_count = most_plays")
        .select(
            "user_id",
            col("genre").alias("favorite_genre"),
            (col("play_count") / col("total_plays")).alias("loyalty_score"),
            col("play_count").alias("plays_in_genre"),
            "total_plays",
        )
    )


def loyalty_threshold(
    median: Column, floor: float = MIN_LOYALTY_THRESHOLD, factor: float = LOYALTY_FACTOR
) -> Column:
    """Return the greater of ``floor`` and ``median * factor``, or ``floor`` if the median is null."""
    return greatest(lit(floor), median * factor)


def order_by_loyalty_desc() -> list[Column]:
    """Return sort columns for descending loyalty score, breaking ties by user ID and genre."""
    return order_by_measure_desc("loyalty_score", "user_id", "favorite_genre")


def select_loyal_listeners(
    genre_counts: DataFrame,
    floor: float = MIN_LOYALTY_THRESHOLD,
    factor: float = LOYALTY_FACTOR,
    min_rows: int = MIN_ROWS,
    fallback_rows: int = FALLBACK_ROWS,
) -> DataFrame:
    """Return scores meeting a threshold based on the exact median, or the top scores if too few do."""
    scores = materialize(compute_loyalty_scores(genre_counts))
    median = exact_median(scores, "loyalty_score", 0.0, 1.0)
    log.info("Median loyalty score: %s", median)
    meets_threshold = col("loyalty_score") >= loyalty_threshold(
        lit(median), floor, factor
    )
    return filter_or_top_k(
        scores, meets_threshold, order_by_loyalty_desc(), min_rows, fallback_rows
    )


def select_genre_fans(
    genre_counts: DataFrame,
    min_score: float = 0.8,
    min_rows: int = MIN_ROWS,
    fallback_rows: int = FALLBACK_ROWS,
) -> DataFrame:
    """Return each genre's fans scoring above ``min_score``, or its top fans if too few qualify."""
    fans = materialize(
        compute_loyalty_scores(genre_counts)
        .select(
            col("favorite_genre").alias("genre"),
            "user_id",
            "loyalty_score",
            "total_plays",
        )
        .dropna(subset="genre")
    )
    above_threshold = col("loyalty_score") > min_score
    sort_cols = order_by_measure_desc("loyalty_score", "user_id")
    selected_fans = filter_or_top_k_per_group(
        fans, "genre", above_threshold, sort_cols, min_rows, fallback_rows
    )
    basis = when(col("fallback"), "top").otherwise("threshold")
    return selected_fans.select(*fans.columns, basis.alias("basis"))


def genre_loyalty_scores(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    floor: float = MIN_LOYALTY_THRESHOLD,
    factor: float = LOYALTY_FACTOR,
    single_file: bool = True,
) -> DataFrame:
    """Write users with high genre loyalty scores to a CSV file."""
    tables = Tables(spark, data)
    loyal_listeners = select_loyal_listeners(
        count_user_genre_plays(tables.logs, tables.songs), floor, factor
    )
    return write_csv(loyal_listeners, output or new_scratch_path(spark), single_file)


def loyal_fans_per_genre(
    spark: SparkSession, data: InputPaths, *, min_score: float = 0.8
) -> DataFrame:
    """Return each genre's fans above a loyalty threshold, or its top fans if too few qualify."""
    tables = Tables(spark, data)
    return select_genre_fans(
        count_user_genre_plays(tables.logs, tables.songs), min_score
    )
