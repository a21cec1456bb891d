"""Predict missing or invalid genre and mood labels.

Features come from two signals: a label's frequency among the artist's other songs, and its
frequency among the other songs played by the song's listeners. Both are leave-one-out, so they are
comparable for labelled and unlabelled songs. A logistic regression combines them.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    log,
    log1p,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from playtally.defaults import DIMENSIONS
from playtally.functions.aggregates import argmax
from playtally.models.logistic import fit_logistic_regression
from playtally.models.vocabulary import Term, collect_terms
from playtally.operators.compact import compact_join, compact_sums
from playtally.operators.joins import salted_join
from playtally.operators.skew import repartition_with_salt
from playtally.session import run_in_parallel, estimate_partitions_by_size
from playtally.sources.scratch import materialize, materialize_with_metrics
from playtally.sources.tables import InputPaths, Tables

# Songs whose ID ends in one of these suffixes have their labels held out for evaluation.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

# Pseudo-counts (in songs) that smooth artist and listener label distributions toward the prior.
_ARTIST_SMOOTHING = 1.0
_LISTENER_SMOOTHING = 5.0

_LOW_BITS, _COUNTS_PER_WORD = 7, 9

_FEATURES = ("log_prior", "artist_lift", "audience_lift", "weighted_audience_lift")


class _LabelDistribution:
    """Label priors and expressions over per-term ``is_<n>`` flags and ``seen_<n>`` counts."""

    def __init__(self, terms: Sequence[Term], totals: dict[str, int | None]):
        self.terms = list(terms)
        self._counts = [totals[f"is_{idx}"] or 0 for idx in range(len(terms))]

    def places(self, dimension: str) -> list[int]:
        return [
            idx for idx, term in enumerate(self.terms) if term.dimension == dimension
        ]

    def labelled_songs(self, dimension: str) -> int:
        return sum(self._counts[idx] for idx in self.places(dimension))

    def prior(self, idx: int) -> float:
        dimension = self.terms[idx].dimension
        num_classes = len(self.places(dimension))
        return (self._counts[idx] + 1) / (self.labelled_songs(dimension) + num_classes)

    def codes(self) -> dict[str, Column]:
        """Encode the one-hot flags as one term index per dimension, or -1 if unlabelled."""
        codes = {}
        for dimension in DIMENSIONS:
            index_exprs = [
                when(col(f"is_{idx}") == 1, idx) for idx in self.places(dimension)
            ]
            codes[f"{dimension}_code"] = coalesce(*index_exprs, lit(-1))
        return codes

    def flags(self) -> dict[str, Column]:
        """Decode the output of ``codes`` back into one-hot flags."""
        return {
            f"is_{idx}": (col(f"{term.dimension}_code") == self.terms.index(term)).cast(
                "int"
            )
            for idx, term in enumerate(self.terms)
        }

    def seen(self) -> list[Column]:
        """Return aggregate expressions that count a group's songs per label."""
        return [
            F.sum(f"is_{idx}").alias(f"seen_{idx}") for idx in range(len(self.terms))
        ]

    def packed(self) -> list[Column]:
        """Bit-pack the low bits of the ``seen`` counts into 64-bit words.

        The remaining bits go in the ``high`` array, which is null if none are set.
        """
        indices, words = range(len(self.terms)), {}
        for idx in indices:
            word, slot = divmod(idx, _COUNTS_PER_WORD)
            low_bits = f"shiftleft(seen_{idx} % {1 << _LOW_BITS}, {slot * _LOW_BITS})"
            words.setdefault(f"low_{word}", []).append(low_bits)
        high_bits = array(
            *[shiftright(f"seen_{idx}", _LOW_BITS) for idx in indices], lit(0)
        )
        low_words = [
            expr(" + ".join(parts)).alias(name) for name, parts in words.items()
        ]
        return [*low_words, when(array_max(high_bits) > 0, high_bits).alias("high")]

    def unpacked(self) -> dict[str, Column]:
        """Decode the output of ``packed`` back into per-label counts."""
        counts = {}
        for idx in range(len(self.terms)):
            word, slot = divmod(idx, _COUNTS_PER_WORD)
            low_bits = f"shiftright(low_{word}, {slot * _LOW_BITS}) % {1 << _LOW_BITS}"
            counts[f"seen_{idx}"] = expr(
                f"{low_bits} + shiftleft(nvl(high[{idx}], 0), {_LOW_BITS})"
            )
        return counts

    def lift(self, idx: int, smoothing: float) -> Column:
        """Return the ratio of a label's smoothed leave-one-out group frequency to its prior."""
        class_indices = self.places(self.terms[idx].dimension)
        total_count = expr(" + ".join(f"seen_{i} - is_{i}" for i in class_indices))
        label_count = expr(f"seen_{idx} - is_{idx}")
        return (label_count / self.prior(idx) + smoothing) / (total_count + smoothing)


def _build_features(
    songs_df: DataFrame, logs_df: DataFrame, mix: _LabelDistribution
) -> DataFrame:
    """Add a ``listeners`` count and per-term ``artist_<n>`` and ``audience_<n>`` lift columns."""
    indices = range(len(mix.terms))
    count_aggs = [count("*").alias("songs"), *mix.seen()]
    codes_df = songs_df.select(
        "song_id", *[code.alias(name) for name, code in mix.codes().items()]
    )
    plays_df = logs_df.select("user_id", "song_id").dropna()
    user_songs_df = materialize(
        compact_join(plays_df, codes_df, "song_id", "inner", distinct=True)
    )
    one_hot_cols = [
        flag.cast("bigint").alias(f"seen_{idx}")
        for idx, flag in enumerate(mix.flags().values())
    ]
    one_hot_df = user_songs_df.select("user_id", *one_hot_cols)
    user_counts_df = compact_sums(
        one_hot_df,
        ["user_id"],
        estimate_partitions_by_size(user_songs_df, 2),
        one_hot_df.columns[1:],
    )
    user_counts_df = materialize(user_counts_df.select("user_id", *mix.packed()))
    # Partial sums of lifts take more space than the packed counts, so shuffle before aggregating.
    listeners_df = compact_join(user_songs_df, user_counts_df, "user_id", "inner")
    listeners_df = listeners_df.withColumn("origin", spark_partition_id()).drop(
        "user_id"
    )
    audience_lifts_df = (
        repartition_with_salt(listeners_df, "song_id", "origin", user_songs_df)
        .withColumns(mix.flags() | mix.unpacked())
        .groupBy("song_id")
        .agg(
            count("*").alias("listeners"),
            *[
                avg(mix.lift(idx, _LISTENER_SMOOTHING)).alias(f"audience_{idx}")
                for idx in indices
            ],
        )
    )
    artist_counts_df = songs_df.groupBy("artist").agg(*count_aggs)
    artist_lifts_df = salted_join(songs_df, artist_counts_df, "artist").select(
        *songs_df.columns,
        *[mix.lift(idx, _ARTIST_SMOOTHING).alias(f"artist_{idx}") for idx in indices],
    )
    return artist_lifts_df.join(audience_lifts_df, "song_id", "left")


def _predict_dimension(
    evidence: DataFrame, mix: _LabelDistribution, dimension: str
) -> DataFrame:
    """Train on one dimension's labelled songs, then predict for unlabelled and held-out songs."""
    indices = mix.places(dimension)
    label = col(dimension)
    songs_df = evidence.withColumns(
        {
            "dimension": lit(dimension),
            "known_label": when(
                label.isin([mix.terms[idx].label for idx in indices]), label
            ),
        }
    )
    group_cols = ["song_id", "dimension", "known_label"]
    needs_prediction = col("held_out") | isnull("known_label")
    if not mix.labelled_songs(dimension):
        null_predictions = [
            "string(NULL) AS predicted_label",
            "double(NULL) AS confidence",
        ]
        return songs_df.filter(needs_prediction).selectExpr(
            *group_cols, *null_predictions
        )
    candidates = [
        struct(
            lit(mix.terms[idx].label).alias("option"),
            log(lit(mix.prior(idx))).alias("log_prior"),
            zeroifnull(log(f"artist_{idx}")).alias("artist_lift"),
            zeroifnull(log(f"audience_{idx}")).alias("audience_lift"),
        )
        for idx in indices
    ]
    candidates_df = songs_df.select(
        *group_cols, "held_out", "listeners", inline(array(*candidates))
    ).withColumns(
        {
            "weighted_audience_lift": col("audience_lift")
            * log1p(zeroifnull("listeners")),
            "is_right": col("option") == col("known_label"),
        }
    )
    probability = fit_logistic_regression(
        candidates_df.filter(~needs_prediction), _FEATURES, "is_right"
    )
    return (
        candidates_df.filter(needs_prediction)
        .withColumn("chance", probability)
        .groupBy(*group_cols)
        .agg(
            argmax(col("option"), col("chance")).alias("predicted_label"),
            zeroifnull(try_divide(F.max("chance"), F.sum("chance"))).alias(
                "confidence"
            ),
        )
    )


def predict_labels(
    songs_df: DataFrame, logs_df: DataFrame, terms: Sequence[Term]
) -> DataFrame:
    """Return a predicted label and confidence for each invalid or held-out genre or mood.

    ``known_label`` is the held-out ground truth, which is never used in features or training.
    """
    is_holdout = substring("song_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES)
    flags = {
        f"is_{idx}": (term.applies() & ~is_holdout).cast("int")
        for idx, term in enumerate(terms)
    }
    flagged_df, metrics = materialize_with_metrics(
        songs_df.drop("title").withColumns({"held_out": is_holdout, **flags}),
        songs=count("*"),
        **{name: F.sum(name) for name in flags},
    )
    distribution = _LabelDistribution(terms, metrics)
    features_df = materialize(_build_features(flagged_df, logs_df, distribution))
    jobs = [
        partial(_predict_dimension, features_df, distribution, dimension)
        for dimension in DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, run_in_parallel(songs_df.sparkSession, *jobs))


def missing_label_prediction(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Predict missing or invalid genre and mood labels from each song's artist and audience."""
    tables = Tables(spark, data)
    return predict_labels(tables.songs, tables.logs, collect_terms(tables.terms))
