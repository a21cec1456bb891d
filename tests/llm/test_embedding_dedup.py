"""Test embedding deduplication against a brute-force reference, and check filter recall."""

import numpy as np
import pytest

from playtally.llm.cap_filters import design_codes, list_decode, unit_rows
from playtally.llm.embedding_dedup import embedding_groups
from playtally.llm.queries import near_duplicate_vectors
from tests.llm.support import reference_component_ids, stored, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, seed: int = 1
) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal = unit_rows(
        noise - vectors * np.sum(vectors * noise, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_groups(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = range(len(vectors))
    adjacency = normalized @ normalized.T >= 0.9
    component_ids = reference_component_ids(ids, zip(*np.nonzero(adjacency)))
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in ids
    ]


def test_list_decode_finds_all_directions_above_threshold():
    scores = np.random.default_rng(1).normal(size=(3, 50, 12)).astype(np.float32)
    sums = (
        scores[0][:, :, None, None]
        + scores[1][:, None, :, None]
        + scores[2][:, None, None]
    )
    sums = sums.reshape(50, -1)
    expected_mask = (sums >= 4.5) | (sums == sums.max(axis=1, keepdims=True))
    assert sorted(zip(*list_decode(scores, 4.5))) == sorted(
        zip(*np.nonzero(expected_mask))
    )


@pytest.mark.parametrize(("size", "dimension"), [(10, 3), (10**5, 64), (10**6, 128)])
def test_filter_recall_at_cosine_threshold(size, dimension):
    codes = design_codes(size, min_cosine=0.9, recall=0.999, seed=1)
    base = unit_rows(np.random.default_rng(2).normal(size=(500, dimension)))
    collisions = {*zip(*codes.filters(base))} & {
        *zip(*codes.filters(make_vectors_at_cosine(base, 0.9)))
    }
    assert len({row for row, _ in collisions}) >= 495


def test_groups_match_brute_force_reference(spark, tmp_path):
    base = unit_rows(np.random.default_rng(3).normal(size=(200, 64)))
    similar = make_vectors_at_cosine(base[:30], 0.905)
    parts = [
        base,
        similar,
        make_vectors_at_cosine(similar, 0.91, 2),
        make_vectors_at_cosine(base[30:60], 0.895),
        3 * base[50:70],
    ]
    vectors = np.concatenate([*parts, base[[0] * 100]]).astype(np.float32)
    df = make_df(
        spark, "vec_id bigint, embedding array<float>", enumerate(vectors.tolist())
    )
    result_df = near_duplicate_vectors(spark, stored(df, tmp_path, "embeddings"))
    assert_same_rows(
        collect_sorted_rows(result_df), reference_groups(vectors.astype(float))
    )


def test_tiled_dense_cluster_counts_each_edge_once(spark, as_on_a_cluster):
    vectors = make_vectors_at_cosine(unit_rows(np.ones((90, 16))), 0.945)
    df = make_df(
        spark, "vec_id bigint, embedding array<double>", enumerate(vectors.tolist())
    )
    result_df = embedding_groups(df, recall=1 - 1e-7, block_size=16)
    assert_same_rows(collect_sorted_rows(result_df), reference_groups(vectors))


def test_clique_with_outer_neighbors_counts_each_edge_once(spark):
    centre = unit_rows(np.ones((40, 16)))
    shells = [
        make_vectors_at_cosine(centre, cosine, seed)
        for seed, cosine in enumerate((0.995, 0.975, 0.93))
    ]
    vectors = np.concatenate([*shells, shells[0][:5]])
    df = make_df(
        spark, "vec_id bigint, embedding array<double>", enumerate(vectors.tolist())
    )
    result_df = embedding_groups(df, recall=1 - 1e-7, block_size=16)
    assert_same_rows(collect_sorted_rows(result_df), reference_groups(vectors))


def test_near_duplicate_clique_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr("playtally.llm.embedding_dedup._new_links", None)
    df = spark.range(3000).selectExpr(
        "id vec_id", "array(1D, 1 + id / 1e5, 2D) embedding"
    )
    assert collect_sorted_rows(
        embedding_groups(df).drop("vec_id", "kept").distinct()
    ) == [(2999, 0)]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = list(enumerate(invalid * 2))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, -0.0]),
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    rows += [(30, [1.0, 0.0, 0.0]), (None, [0.0, 1.0])]
    expected += [(30, 0, 30, True), (None, 0, None, True)]
    df = with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )
    assert_same_rows(collect_sorted_rows(embedding_groups(df)), expected)
    assert embedding_groups(df.limit(0)).isEmpty()
