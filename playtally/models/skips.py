"""Predict whether a listener will stop a song early."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    hour,
    isnotnull,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from playtally.defaults import HOLDOUT_START, SHORT_PLAY_SEC
from playtally.functions import clock
from playtally.models.logistic import fit_logistic_regression, logit
from playtally.operators.joins import (
    adaptive_join,
    salted_join,
    join_results_to_catalog,
)
from playtally.operators.skew import split_hot_keys
from playtally.session import run_in_parallel, estimate_partitions_by_size
from playtally.sources.schemas import PLAY_COLUMNS
from playtally.sources.scratch import materialize, materialize_with_metrics
from playtally.sources.tables import InputPaths, Tables

# Each feature is the historical short-play rate, grouped by the keys in its name.
_RATE_FEATURES = ("user_rate", "user_genre_rate", "song_rate", "hour_rate")

# Pseudo-count (in plays) that smooths each rate toward the global rate.
_SMOOTHING = 10


def _outcome_counts(history_df: DataFrame, *keys: str) -> DataFrame:
    """Return a ``counts`` struct of ``plays`` and ``short_plays`` per key."""
    counts = struct(
        count("*").alias("plays"), count_if("is_short").alias("short_plays")
    )
    return history_df.groupBy(*keys).agg(counts.alias("counts"))


def _with_song_counts(
    plays_df: DataFrame, songs_df: DataFrame, flags: dict[str, Column]
) -> DataFrame:
    """Deduplicate plays and add the ``flags`` columns, ``genre`` and ``song_counts``.

    Deduplication, the catalog join and the counts share one shuffle by song. Hot songs are never
    shuffled to a single partition: they are aggregated separately and their totals joined back.
    """
    count_aggs = {
        "plays": count_if("is_history"),
        "short_plays": count_if(col("is_history") & col("is_short")),
    }
    non_hot_df, hot_df = split_hot_keys(plays_df, "song_id")
    song_window = Window.partitionBy("song_id")
    counts = struct(
        *[agg.over(song_window).alias(name) for name, agg in count_aggs.items()]
    )
    deduped_df = non_hot_df.repartition(
        estimate_partitions_by_size(plays_df), "song_id"
    ).distinct()
    enriched_df = (
        deduped_df.join(songs_df.select("song_id", "genre"), "song_id", "left")
        .withColumns(flags)
        .withColumn("song_counts", counts)
    )
    if hot_df is None:
        return enriched_df
    hot_deduped_df = materialize(hot_df.distinct().withColumns(flags))
    counts = struct(*[agg.alias(name) for name, agg in count_aggs.items()])
    hot_counts_df = join_results_to_catalog(
        hot_deduped_df.groupBy("song_id").agg(counts.alias("song_counts")),
        songs_df,
        "genre",
    )
    return enriched_df.unionByName(
        salted_join(hot_deduped_df, materialize(hot_counts_df), "song_id")
    )


def _listener_counts(history_df: DataFrame) -> DataFrame:
    """Return each listener's total ``counts`` and a ``by_genre`` map, so one join provides both."""
    totals = [F.sum(f"counts.{name}").alias(name) for name in ("plays", "short_plays")]
    genre_entries = collect_list(when(isnotnull("genre"), struct("genre", "counts")))
    return (
        _outcome_counts(history_df, "user_id", "genre")
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            struct(*totals).alias("counts"),
            map_from_entries(genre_entries).alias("by_genre"),
        )
    )


def _smoothed_log_odds(counts: Column, global_rate: float) -> Column:
    """Return the smoothed log odds of a short play, excluding the current row from the counts."""
    num_plays = zeroifnull(counts["plays"] - expr("int(is_history)"))
    num_short_plays = zeroifnull(
        counts["short_plays"] - expr("int(is_history AND is_short)")
    )
    return logit(
        (num_short_plays + _SMOOTHING * global_rate) / (num_plays + _SMOOTHING)
    )


def predict_short_plays(
    logs_df: DataFrame,
    songs_df: DataFrame,
    holdout_start: date = HOLDOUT_START,
    short_play_sec: int = SHORT_PLAY_SEC,
) -> DataFrame:
    """Predict the short-play probability of each distinct valid play from ``holdout_start`` on.

    All rates are computed from plays before ``holdout_start``. Training rows use leave-one-out
    rates to avoid target leakage, so the fitted weights generalize to unseen plays.
    """
    valid_df = logs_df.select(*PLAY_COLUMNS).dropna().filter("duration_sec >= 0")
    is_history = clock.before(col("played_at"), holdout_start)
    flags = {"is_short": col("duration_sec") < short_play_sec, "is_history": is_history}
    plays_df, metrics = materialize_with_metrics(
        _with_song_counts(valid_df, songs_df, flags).withColumns(
            {
                "hour": hour("played_at"),
                # Historical plays aren't returned, so null out these columns to save storage.
                "song_id": when(~is_history, col("song_id")),
                "played_at": when(~is_history, col("played_at")),
                "duration_sec": when(~is_history, col("duration_sec")),
            }
        ),
        rate=expr(
            "(count_if(is_history AND is_short) + 1) / (count_if(is_history) + 2)"
        ),
    )
    history_df = plays_df.filter("is_history")
    user_counts_df, hour_counts_df = run_in_parallel(
        logs_df.sparkSession,
        lambda: materialize(_listener_counts(history_df)),
        lambda: materialize(_outcome_counts(history_df, "hour")),
    )
    log_odds = _smoothed_log_odds(col("counts"), metrics["rate"])
    genre_log_odds = _smoothed_log_odds(
        try_element_at("by_genre", "genre"), metrics["rate"]
    )
    plays_df = plays_df.withColumn(
        "song_rate", _smoothed_log_odds(col("song_counts"), metrics["rate"])
    )
    plays_df = adaptive_join(plays_df, user_counts_df, "user_id").select(
        *plays_df.columns,
        log_odds.alias("user_rate"),
        genre_log_odds.alias("user_genre_rate"),
    )
    plays_df = adaptive_join(plays_df, hour_counts_df, "hour").select(
        *plays_df.columns, log_odds.alias("hour_rate")
    )
    probability = fit_logistic_regression(
        plays_df.filter("is_history"), _RATE_FEATURES, "is_short"
    )
    return plays_df.filter("NOT is_history").select(
        *PLAY_COLUMNS, "is_short", probability.alias("short_probability")
    )


def short_play_prediction(
    spark: SparkSession, data: InputPaths, *, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict whether a listener will stop a song early, to avoid recommending likely skips."""
    tables = Tables(spark, data)
    return predict_short_plays(tables.logs, tables.songs, holdout_start)
