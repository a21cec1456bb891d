"""Near-duplicate detection by cosine similarity, using spherical-cap filters (see ``cap_filters``).

Identical vectors are first deduplicated into a single point. Points are joined on their filter
buckets, and a vector is shuffled only to buckets it shares with another point. Candidate pairs are
verified in bounded-size tiles, each pair only in its lowest shared bucket, so that tasks can emit
link counts instead of pairs.

Dense clusters of near duplicates skip pairwise comparison. Points within half the threshold angle
of a common centroid form a *clique*: by the triangle inequality, every pair of them is linked.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode_outer,
    expr,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from playtally.defaults import SEED
from playtally.llm.arrays import to_list_array
from playtally.llm.cap_filters import ProductCodes, design_codes, unit_rows
from playtally.llm.tiles import (
    UnionFind,
    split_buckets_into_blocks,
    partition_by_tile,
    align_batches_to_tiles,
    with_group_minimum,
)
from playtally.models.vectors import dot
from playtally.operators.graph import connected_components
from playtally.operators.joins import adaptive_join
from playtally.sources.scratch import materialize, materialize_with_metrics

MIN_COSINE = 0.9
RECALL = 0.999
BLOCK_SIZE = 1024

# Tolerances that stop rounding error and underflow from wrongly assigning a point to a clique.
_ROUNDING, _SHORTEST_NORM = 1e-9, 1e-100


def embedding_groups(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    block_size: int = BLOCK_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id, n_links, component_id, kept`` for each input row of ``vec_id, embedding``.

    Vectors are linked only if their double-precision cosine similarity is at least ``min_cosine``.
    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. ``n_links`` counts the other directly linked rows, ``component_id`` is
    the lowest id in the component, and ``kept`` is true for rows with that id. ``block_size`` only
    affects how the work is partitioned.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, have no
    links. Vectors of different dimensions are never linked. Duplicate rows are treated as separate,
    mutually linked vectors. ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("the cosine must lie in (0, 1] and the recall in (0, 1)")
    vectors_df = embeddings_df.select(
        "vec_id", col("embedding").cast("array<double>").alias("vector")
    )
    is_valid = _is_finite_nonzero(col("vector"))
    points_df, metrics = materialize_with_metrics(
        vectors_df.filter(is_valid)
        .groupBy("vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("point", monotonically_increasing_id()),
        points=count("*"),
    )
    codes = design_codes(metrics["points"], min_cosine, recall, seed)
    edges_df = materialize(
        _build_similarity_edges(points_df, codes, min_cosine, block_size)
    )
    link_counts_df = edges_df.groupBy(col("src").alias("point")).agg(
        F.sum("links").alias("links")
    )
    components_df = materialize(connected_components(edges_df))
    groups_df = with_group_minimum(points_df, components_df, "point", "first").join(
        link_counts_df, "point", "left"
    )
    valid_df = adaptive_join(
        vectors_df.filter(is_valid), groups_df, "vector", "inner"
    ).selectExpr(
        "vec_id", "copies - 1 + zeroifnull(links) AS n_links", "lowest AS component_id"
    )
    invalid_df = vectors_df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_df.unionByName(invalid_df).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _build_similarity_edges(
    points_df: DataFrame, codes: ProductCodes, min_cosine: float, block_size: int
) -> DataFrame:
    """Return ``src, dst, links``: edges spanning each component, with partial counts by ``src``."""
    buckets_df = materialize(_assign_shared_buckets(points_df, codes))
    cliques_df = materialize(
        _find_dense_cliques(
            points_df, buckets_df.filter(col("count") > block_size // 8), min_cosine
        )
    )
    entries_df = adaptive_join(
        buckets_df.drop("count"), cliques_df.drop("copies"), "point"
    )
    assignments_df = (
        split_buckets_into_blocks(materialize(entries_df), "point", block_size)
        .groupBy("point", coalesce("clique", -1 - col("point")).alias("ball"))
        .agg(
            sort_array(collect_list(struct("bucket", "block", "meets"))).alias("places")
        )
    )
    exploded_df = points_df.join(assignments_df, "point").select(
        "*", posexplode("places").alias("at", "place")
    )
    lower_buckets = F.slice("places.bucket", 1, col("at")).alias("below")
    tiles_df = partition_by_tile(
        exploded_df.select(
            "point", "copies", "vector", "ball", "place.*", lower_buckets
        )
    )
    verify = partial(_verify_tiles, min_cosine=min_cosine)
    clique_stats_df = cliques_df.groupBy("clique").agg(
        F.min("point").alias("hub"), F.sum("copies").alias("rows")
    )
    clique_edges_df = adaptive_join(cliques_df, clique_stats_df, "clique").selectExpr(
        "point", "hub", "rows - copies"
    )
    return tiles_df.mapInArrow(verify, "src bigint, dst bigint, links bigint").union(
        clique_edges_df
    )


def _find_dense_cliques(
    points_df: DataFrame, hot_buckets_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``point, copies, clique`` for points close to their group's centroid.

    Points are grouped by the largest bucket they belong to.
    """
    assignments_df = hot_buckets_df.groupBy("point").agg(
        F.max(struct("count", "bucket")).bucket.alias("clique")
    )
    candidates_df = materialize(
        points_df.join(assignments_df, "point").withColumn(
            "norm", sqrt(dot("vector", "vector"))
        )
    )
    centroids_df = (
        candidates_df.select("clique", "norm", posexplode("vector"))
        .groupBy("clique", "pos")
        .agg(F.sum(try_divide("col", "norm")).alias("total"))
        .groupBy("clique")
        .agg(sort_array(collect_list(struct("pos", "total"))).total.alias("centre"))
    )
    threshold = (math.sqrt((1 + min_cosine) / 2) + _ROUNDING) * sqrt(
        dot("centre", "centre")
    )
    is_member = dot("vector", "centre") > threshold * greatest(
        "norm", lit(_SHORTEST_NORM)
    )
    members_df = adaptive_join(candidates_df, centroids_df, "clique").filter(is_member)
    return members_df.select("point", "copies", "clique")


def _assign_shared_buckets(points_df: DataFrame, codes: ProductCodes) -> DataFrame:
    """Return ``bucket, point, count`` for each point in each filter bucket with ``count > 1``."""

    @arrow_udf("array<bigint>")
    def get_buckets(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        row_indices = []
        filter_ids = []
        for dim in np.unique(dims).tolist():
            dim_rows = np.flatnonzero(dims == dim)
            matched_rows, matched_filters = codes.filters(
                _to_unit_matrix(vectors.take(dim_rows))
            )
            row_indices.append(dim_rows[matched_rows])
            filter_ids.append(matched_filters)
        row_indices = np.concatenate(row_indices)
        return to_list_array(
            np.concatenate(filter_ids)[np.argsort(row_indices)],
            np.bincount(row_indices),
        )

    entries_df = materialize(
        points_df.select("point", explode_outer(get_buckets("vector")).alias("bucket"))
    )
    shared_buckets_df = entries_df.groupBy("bucket").count().filter("count > 1")
    return adaptive_join(entries_df, shared_buckets_df, "bucket", "inner")


def _to_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    return unit_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield, per batch, each linked point's count of linked rows and lowest connected point."""
    for batch, offsets in align_batches_to_tiles(batches):
        union_find = UnionFind(batch["point"].to_numpy())
        link_counts = np.zeros(len(batch), np.int64)
        copies, sides, clique_ids = (
            batch[name].to_numpy() for name in ("copies", "side", "ball")
        )
        columns = batch["vector"], batch["below"], sides, clique_ids
        for tile in map(slice, offsets.tolist(), offsets[1:].tolist()):
            left, right = _new_links(*(column[tile] for column in columns), min_cosine)
            if len(left):
                left = left + tile.start
                right = right + tile.start
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                union_find.link(left, right)
        totals = np.zeros(len(union_find.members), np.int64)
        np.add.at(totals, union_find.of_row, link_counts)
        edges = pa.record_batch(
            {"src": union_find.members, "dst": union_find.roots, "links": totals}
        )
        yield edges.filter(totals > 0)


def _new_links(
    vectors: pa.Array,
    lower_buckets: pa.Array,
    sides: np.ndarray,
    clique_ids: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's similar row pairs, excluding those that share a clique or a lower bucket."""
    normalized = _to_unit_matrix(vectors)
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    is_match = (normalized[left] @ normalized[right].T >= min_cosine) & (
        left[:, None] < right
    )
    if is_match.any():
        is_match &= clique_ids[left, None] != clique_ids[right]
        buckets, bucket_indices = np.unique(
            lower_buckets.flatten().to_numpy(), return_inverse=True
        )
        membership = np.zeros((len(sides), len(buckets)), np.float32)
        membership[
            np.repeat(np.arange(len(sides)), lower_buckets.value_lengths()),
            bucket_indices,
        ] = 1
        is_match &= membership[left] @ membership[right].T == 0
    left_matches, right_matches = np.nonzero(is_match)
    return left[left_matches], right[right_matches]
