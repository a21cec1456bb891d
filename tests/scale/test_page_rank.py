"""Test that PageRank iterations shuffle numeric IDs rather than node names."""

from playtally.operators import graph
from playtally.operators.graph import page_rank
from playtally.operators.sequences import count_song_transitions
from playtally.plans.affinity.flow import compute_song_pagerank
from playtally.sources.scratch import materialize
from tests.scale.support import (
    measure_total_shuffle_bytes,
    make_synthetic_plays,
    written_plans,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_iterations_do_not_shuffle_node_names(spark):
    ring_exprs = [
        "md5(string(id)) AS src",
        "md5(string((id + 1) % 50)) AS dst",
        "1L AS weight",
    ]
    edges_df = materialize(spark.range(50).selectExpr(*ring_exprs))
    with written_plans(spark) as plans:
        ranks_df = page_rank(edges_df, iterations=2, damping=0.85)
    iteration_plan = plans[-1].partition("InMemoryRelation")[0]
    assert (
        "Exchange" in iteration_plan
        and "node#" not in iteration_plan
        and "dst#" not in iteration_plan
    )
    assert ranks_df.filter("abs(score - 0.02) < 1e-12").count() == 50


def test_graph_construction_stays_within_shuffle_budget(spark, as_on_a_cluster):
    logs_df = make_synthetic_plays(spark, 60_000, 20, 4000)
    assert (
        measure_total_shuffle_bytes(
            spark, lambda: compute_song_pagerank(count_song_transitions(logs_df), 1)
        )
        < 150 * 60_000
    )


def test_scores_are_independent_of_edge_batch_size(spark, monkeypatch):
    transitions_df = materialize(
        count_song_transitions(make_synthetic_plays(spark, 3000, 2, 50))
    )
    expected = collect_sorted_rows(compute_song_pagerank(transitions_df, 2))
    monkeypatch.setattr(graph, "_LINKS_PER_FOLD", 1)
    assert_same_rows(
        collect_sorted_rows(compute_song_pagerank(transitions_df, 2)), expected
    )
