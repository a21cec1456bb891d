"""Survival analysis of the time until a listener replays a song."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    lead,
    lit,
    product,
    row_number,
)

from playtally.defaults import AS_OF_DATE
from playtally.functions.plays import play_count, play_date
from playtally.operators.joins import join_plays_to_catalog
from playtally.operators.periods import plays_up_to, true_span
from playtally.sources.tables import InputPaths, Tables


def compute_replay_curves(
    logs: DataFrame, songs: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the cumulative replay probability per genre, by days since the first listen.

    A song first heard yesterday has had little time to be replayed, so a simple ratio would be
    biased low. The Kaplan-Meier estimator handles this right censoring: each listener-song pair is
    ``at_risk`` only until it is replayed on a later day or the observation period ends.

    Uses the whole log, except for the outlier timestamps that ``true_span`` excludes. The
    observation period ends on ``as_of`` if given, otherwise on the date of the last play.
    """
    first_date, last_date = true_span(logs.groupBy(play_date()).agg(play_count())) or (
        AS_OF_DATE,
        AS_OF_DATE,
    )
    as_of = as_of or last_date
    plays = plays_up_to(
        logs.dropna(subset="user_id"), as_of, (as_of - first_date).days + 1
    )
    user_song_window = Window.partitionBy("user_id", "song_id").orderBy("play_date")
    days_observed = datediff(coalesce("next_date", lit(as_of)), "play_date")
    event_counts = (
        join_plays_to_catalog(plays, songs.dropna(subset="genre"), "genre", how="inner")
        .select("user_id", "song_id", "genre", play_date())
        .distinct()
        .withColumn("visit_no", row_number().over(user_song_window))
        .withColumn("next_date", lead("play_date").over(user_song_window))
        .filter("visit_no = 1")
        .groupBy("genre", days_observed.alias("days_later"))
        .agg(count("*").alias("pairs"), count("next_date").alias("replays"))
    )
    genre_window = Window.partitionBy("genre")
    survival_prob = product(1 - col("replays") / col("at_risk"))
    return (
        event_counts.withColumn(
            "at_risk", F.sum("pairs").over(genre_window.orderBy(desc("days_later")))
        )
        .filter("replays > 0")
        .withColumn(
            "replayed_share", 1 - survival_prob.over(genre_window.orderBy("days_later"))
        )
        .select("genre", "days_later", "at_risk", "replays", "replayed_share")
    )


def genre_replay_curves(
    spark: SparkSession, data: InputPaths, *, as_of: date | None = None
) -> DataFrame:
    """Estimate, per genre, the probability that a song is replayed within N days."""
    tables = Tables(spark, data)
    return compute_replay_curves(tables.logs, tables.songs, as_of)
