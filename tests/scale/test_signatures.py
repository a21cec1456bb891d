"""Test that MinHash signatures are computed locally within each set's partition."""

import re

from playtally.operators.minhash import find_similar_sets
from playtally.plans.estimates.twins import find_similar_listeners
from playtally.sources.scratch import materialize
from tests.scale.support import (
    measure_total_shuffle_bytes,
    make_synthetic_plays,
    written_plans,
)


def test_partial_signatures_of_non_skewed_listeners_are_not_shuffled(spark):
    logs_df = make_synthetic_plays(spark, 400, 20, 30)
    with written_plans(spark) as plans:
        find_similar_listeners(logs_df)
    [signature_plan] = [plan for plan in plans if "partial_min(hash" in plan]
    assert not re.search(r"Exchange.*partial_min\(hash", signature_plan, re.DOTALL)


def test_pairs_sharing_only_frequent_elements_are_not_shuffled(spark):
    num_sets = 1500
    element_expr = "if(id % 8 < 3, -1 - id % 8, id) AS element"
    members_df = materialize(
        spark.range(8 * num_sets).selectExpr("id div 8 AS owner", element_expr)
    )
    assert (
        measure_total_shuffle_bytes(
            spark, lambda: find_similar_sets(members_df, 0.5, 5)
        )
        < 2000 * num_sets
    )


def test_similarity_and_overlap_thresholds_are_inclusive(spark):
    element_expr = "id div 15 * 10 + if(id % 15 < 7, id % 15, id % 15 - 5) AS element"
    members_df = spark.range(15 * 100).selectExpr(
        "id div 15 * 2 + int(id % 15 < 7) AS owner", element_expr
    )
    pairs_df = find_similar_sets(
        materialize(members_df), 0.5, 5, bands=32, rows_per_band=1
    )
    assert pairs_df.filter("shared = 5 AND similarity = 0.5").count() == 100
