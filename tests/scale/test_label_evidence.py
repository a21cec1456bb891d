"""Test that audience evidence is aggregated after partitioning listeners by song."""

import re

from playtally.models.labels import _LabelDistribution, predict_labels
from playtally.models.vocabulary import Term
from tests.scale.support import (
    measure_total_shuffle_bytes,
    make_synthetic_plays,
    make_synthetic_songs,
    written_plans,
)
from tests.support import collect_sorted_rows


def test_listeners_are_partitioned_by_song_before_lift_aggregation(spark):
    logs_df = make_synthetic_plays(spark, 400, 20, 30)
    songs_df = make_synthetic_songs(spark, 30)
    with written_plans(spark) as plans:
        predict_labels(songs_df, logs_df, [Term("genre", "1"), Term("genre", "2")])
    [evidence_plan] = [plan for plan in plans if "partial_avg" in plan]
    assert re.search(
        r"partial_avg.*Exchange hashpartitioning\(song_id", evidence_plan, re.DOTALL
    )


def test_audience_evidence_stays_within_shuffle_budget(spark, as_on_a_cluster):
    logs_df = make_synthetic_plays(spark, 60_000, 3000, 4000)
    songs_df = make_synthetic_songs(spark, 4000)
    terms = [Term("genre", str(genre)) for genre in range(10)]
    assert (
        measure_total_shuffle_bytes(
            spark, lambda: predict_labels(songs_df, logs_df, terms)
        )
        < 120 * 60_000
    )


def test_packing_round_trips_small_and_large_label_counts(spark):
    terms = [Term("genre", str(i)) for i in range(20)]
    distribution = _LabelDistribution(terms, {f"is_{i}": 1 for i in range(20)})
    counts_df = spark.range(130).selectExpr(
        *[f"id * {i**6 + 1} AS seen_{i}" for i in range(20)]
    )
    counts_df = counts_df.union(spark.range(130).selectExpr(*["id"] * 20))
    unpacked_df = counts_df.select(*distribution.packed()).withColumns(
        distribution.unpacked()
    )
    assert collect_sorted_rows(unpacked_df, *counts_df.columns) == collect_sorted_rows(
        counts_df
    )
