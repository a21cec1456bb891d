"""Predict listener churn, defined as having no plays in the coming week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from playtally.defaults import HOLDOUT_START, WEEK_DAYS
from playtally.functions.aggregates import sum_where
from playtally.functions.plays import play_count, play_date
from playtally.models.logistic import fit_logistic_regression
from playtally.operators.periods import true_span
from playtally.sources.scratch import materialize
from playtally.sources.tables import InputPaths, Tables

_FEATURES = ("silence", "recent_days", "regularity", "missed_visits", "plays_per_visit")


def build_churn_features(user_days_df: DataFrame, cutoff: date) -> DataFrame:
    """Build per-listener features from activity before ``cutoff``, plus the ``lapsed`` label.

    Ages in days are not capped, however long the log is. Plays dated before the log start have
    invalid timestamps and don't count as visits. A listener with only such plays is treated as
    having one visit, on the day before the log start.
    """
    age = datediff(lit(cutoff), "play_date")
    log_start, _ = true_span(user_days_df.filter(age > 0)) or (cutoff, cutoff)
    log_age = (cutoff - log_start).days
    visit_age = when(age.between(1, log_age), age)
    default_age = lit(log_age + 1)
    visit_rate = col("visits") / (col("first_age") - col("last_age") + 3)
    return (
        user_days_df.groupBy("user_id")
        .agg(
            sum_where(age > 0, "play_count").alias("history_plays"),
            greatest(count(visit_age), lit(1)).alias("visits"),
            coalesce(F.min(visit_age), default_age).alias("last_age"),
            coalesce(F.max(visit_age), default_age).alias("first_age"),
            log1p(count_if(age.between(1, WEEK_DAYS))).alias("recent_days"),
            (count_if(age.between(1 - WEEK_DAYS, 0)) == 0).alias("lapsed"),
        )
        .filter("history_plays > 0")
        .withColumns(
            {
                "silence": log("last_age"),
                "regularity": log(visit_rate),
                "missed_visits": log1p(visit_rate * (col("last_age") - 1)),
                "plays_per_visit": log(col("history_plays") / col("visits")),
            }
        )
    )


def predict_churn(logs_df: DataFrame, week_start: date = HOLDOUT_START) -> DataFrame:
    """Return each existing listener's churn probability and outcome for the ``week_start`` week.

    The model is trained with a cutoff one week earlier, so its labels all predate ``week_start``.
    """
    plays_df = logs_df.dropna(subset=["user_id", "played_at"])
    user_days_df = materialize(
        plays_df.groupBy("user_id", play_date()).agg(play_count())
    )
    train_df = build_churn_features(
        user_days_df, week_start - timedelta(days=WEEK_DAYS)
    )
    probability = fit_logistic_regression(train_df, _FEATURES, "lapsed")
    return build_churn_features(user_days_df, week_start).select(
        "user_id", "history_plays", "lapsed", probability.alias("lapse_probability")
    )


def listener_lapse_prediction(
    spark: SparkSession, data: InputPaths, *, week_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict which listeners will have no plays in the coming week."""
    return predict_churn(Tables(spark, data).logs, week_start)
