"""Iterative graph algorithms on DataFrames. Each iteration's state is staged in shared storage."""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from playtally.operators.compact import compact_join, compact_sums
from playtally.operators.joins import adaptive_join
from playtally.operators.packed import pack, unpack
from playtally.operators.ranking import with_global_row_number
from playtally.session import estimate_partitions_by_size, estimate_partitions_by_rows
from playtally.sources.scratch import materialize, materialize_with_metrics

LINKS_PER_SHARD = 10_000

# Larger map tasks pre-aggregate more contributions per target node, which reduces shuffle size.
_LINKS_PER_SENDER = 16_000_000
_LINKS_PER_FOLD = 4_000_000

# A numeric node ID stores the node's position in these low bits and its last shard index above them.
_POSITION_BITS = 36


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Run weighted PageRank on ``src, dst, weight`` edges and return ``node, score, weight_in``.

    Dangling nodes distribute their score evenly across all nodes. Adjacency lists are split into
    bounded shards and cached by shard, so a high-degree node's links span many tasks and each
    iteration shuffles only scores. Nodes get numeric IDs so tasks can emit partial sums as arrays.
    """
    edges, edge_metrics = materialize_with_metrics(edges, edges=count("*"))
    nodes_df = with_global_row_number(
        _compute_node_stats(edges, links_per_shard), ["node"]
    )
    shard_bits = shiftleft(col("shards").cast("bigint") - 1, _POSITION_BITS)
    nodes_df, num_nodes = (
        nodes_df.withColumn("number", shard_bits + col("position")),
        nodes_df.count(),
    )
    state_df = nodes_df.select("number", lit(0.0).alias("received"))
    num_blocks = estimate_partitions_by_rows(
        edges.sparkSession, edge_metrics["edges"], _LINKS_PER_SENDER
    )
    num_partitions = num_blocks * math.ceil(
        estimate_partitions_by_rows(edges.sparkSession, edge_metrics["edges"])
        / num_blocks
    )
    links = _build_link_shards(edges, nodes_df, num_partitions).persist()
    base_score = 1 / max(num_nodes, 1)
    try:
        # Populate the cache first; Spark only uses its partitioning once it is materialized.
        links.count()
        for _ in range(iterations if num_nodes else 0):
            score = damping * col("received") + base_score
            contribs_df = _propagate_scores(
                state_df.withColumn("score", score), links, num_blocks
            )
            state_df, score_metrics = materialize_with_metrics(
                contribs_df, total=F.sum("received")
            )
            # Evenly redistribute the score lost to damping and dangling nodes.
            base_score = (1 - damping * score_metrics["total"]) / num_nodes
    finally:
        links.unpersist()
    return state_df.join(
        nodes_df.select("number", "node", "weight_in"), "number"
    ).select(
        "node", (damping * col("received") + base_score).alias("score"), "weight_in"
    )


def _compute_node_stats(edges: DataFrame, links_per_shard: int) -> DataFrame:
    """Compute each node's incoming and outgoing weight and the shard count for its out-links."""
    endpoints_df = edges.select(
        posexplode(array("dst", "src")).alias("is_out", "node"), "weight"
    )
    endpoints_df = endpoints_df.selectExpr(
        "node",
        "weight * bigint(1 - is_out) AS weight_in",
        "weight * bigint(is_out) AS weight_out",
        "bigint(is_out) AS links",
    )
    nodes_df = compact_sums(
        endpoints_df,
        ["node"],
        estimate_partitions_by_size(edges),
        endpoints_df.columns[1:],
    )
    num_shards = (floor(col("links") / links_per_shard) + 1).cast("int")
    return materialize(nodes_df.withColumn("shards", num_shards).drop("links"))


def _build_link_shards(
    edges: DataFrame, nodes_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Build sharded adjacency lists (``number, shard, links``) with normalized edge weights."""
    link = struct("target", (col("weight") / col("weight_out")).alias("part"))
    edges = edges.selectExpr("src AS node", "dst", "weight")
    with_targets_df = compact_join(
        edges, nodes_df.selectExpr("node AS dst", "number AS target"), "dst", "inner"
    )
    sources_df = nodes_df.select("node", "number", "weight_out", "shards")
    return (
        compact_join(
            with_targets_df.drop("dst"), sources_df, "node", "inner", source=edges
        )
        .withColumn("shard", pmod(F.hash("target"), col("shards")))
        .repartition(num_partitions, "number", "shard")
        .groupBy("number", "shard")
        .agg(collect_list(link).alias("links"))
        .sortWithinPartitions("number", "shard")
    )


def _propagate_scores(
    state_df: DataFrame, links: DataFrame, num_blocks: int
) -> DataFrame:
    """Propagate each node's ``score`` along its out-links and sum the contributions per target.

    Each map task pre-aggregates its contributions and emits one packed row per block of nodes.
    """

    def sum_by_node(node_ids: list, contribs: list) -> tuple[np.ndarray, np.ndarray]:
        unique_ids, inverse = np.unique(np.concatenate(node_ids), return_inverse=True)
        return unique_ids, np.bincount(inverse, np.concatenate(contribs))

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        node_ids, contribs, num_buffered = [], [], 0
        for batch in batches:
            targets, weights = (
                field.to_numpy() for field in batch["links"].flatten().flatten()
            )
            scores = np.repeat(
                batch["score"], batch["links"].value_lengths().fill_null(0)
            )
            # Add a zero contribution for each node so those without in-links aren't dropped.
            node_ids += [targets, batch["number"].to_numpy()]
            contribs += [scores * weights, np.zeros(len(batch))]
            num_buffered += len(targets) + len(batch)
            if num_buffered >= _LINKS_PER_FOLD:
                unique_ids, sums = sum_by_node(node_ids, contribs)
                node_ids = [unique_ids]
                contribs = [sums]
                num_buffered = 0
        if not node_ids:
            return
        node_ids, contribs = sum_by_node(node_ids, contribs)
        order = np.argsort(node_ids % num_blocks, kind="stable")
        for indices in np.split(
            order, np.flatnonzero(np.diff(node_ids[order] % num_blocks)) + 1
        ):
            deltas = pack(np.diff(node_ids[indices] // num_blocks, prepend=0))
            sums = pack(contribs[indices], "<f8")
            block = node_ids[indices[:1]] % num_blocks
            yield pa.record_batch(
                {"block": block.astype(np.int32), "gaps": [deltas], "sums": [sums]}
            )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        local_ids = [np.cumsum(unpack(deltas)) for deltas in partials["gaps"]]
        local_ids, contribs = sum_by_node(
            local_ids, [unpack(sums, "<f8") for sums in partials["sums"]]
        )
        return pa.table(
            {
                "number": local_ids * num_blocks + partials["block"][0].as_py(),
                "received": contribs,
            }
        )

    last_shard = shiftright("number", _POSITION_BITS).cast("int")
    return (
        state_df.select(
            "number", explode(sequence(lit(0), last_shard)).alias("shard"), "score"
        )
        .join(links.hint("merge"), ["number", "shard"], "left")
        .coalesce(num_blocks)
        .mapInArrow(emit_partial_sums, "block int, gaps binary, sums binary")
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(merge_partial_sums, "number bigint, received double")
    )


def nearest_targets(edges: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find the shortest path from each node to any ``node`` in ``targets_df``, if one exists.

    Returns ``node, steps, target, next_node``, with 0 steps for the targets themselves. Ties are
    broken by the lowest target, then the lowest next node. Runs a multi-source breadth-first search
    backwards from the targets, materializing only the newly visited nodes in each iteration.
    """
    edges = materialize(edges.select("src", "dst"))
    node = col("node")
    initial_cols = [
        node,
        lit(0).alias("steps"),
        node.alias("target"),
        node.alias("next_node"),
    ]
    levels = [materialize(targets_df.select(*initial_cols).distinct())]
    for depth in itertools.count(1):
        paths_df = reduce(DataFrame.unionByName, levels)
        frontier_df = levels[-1].select(node.alias("dst"), "target")
        level_df, metrics = materialize_with_metrics(
            adaptive_join(edges, frontier_df, "dst", "inner")
            .groupBy(col("src").alias("node"))
            .agg(F.min(struct("target", col("dst").alias("next_node"))).alias("best"))
            .join(paths_df.select("node"), "node", "left_anti")
            .select("node", lit(depth).alias("steps"), "best.*"),
            reached=count("*"),
        )
        if not metrics["reached"]:
            return paths_df
        levels.append(level_df)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``src, dst`` edges.

    Returns ``node, component``, where each component is identified by its lowest node. Alternates
    the large-star and small-star steps of Kiveris et al. (2014), which converge in a number of
    iterations logarithmic in the path length and use only joins and min aggregations.
    """
    metric_aggs = {"links": count("*"), "checksum": bit_xor(xxhash64("high", "low"))}
    links, fingerprint = materialize_with_metrics(
        _canonicalize_edges(edges, col("src"), col("dst")), **metric_aggs
    )
    prev_fingerprint = None
    while fingerprint["links"] and fingerprint != prev_fingerprint:
        prev_fingerprint = fingerprint
        links, fingerprint = materialize_with_metrics(
            _small_star(_large_star(links)), **metric_aggs
        )
    return links.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    ).distinct()


def _canonicalize_edges(rows: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Order each edge's endpoints as ``high, low`` and drop self-loops and duplicates."""
    links = rows.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return links.filter("high != low").distinct()


def _min_neighbors(links: DataFrame, key: str) -> DataFrame:
    return links.groupBy(col("high").alias(key)).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to the lowest node in its neighborhood."""
    with_min_df = adaptive_join(links, _min_neighbors(links, "low"), "low")
    return _canonicalize_edges(with_min_df, col("high"), coalesce("lowest", "low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the lowest of them."""
    with_min_df = adaptive_join(links, _min_neighbors(links, "high"), "high")
    new_src = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(with_min_df, new_src, col("lowest"))
