"""Pairwise comparison within hash buckets of any size, without emitting the candidate pairs.

An oversized bucket is split into blocks, and each pair of blocks is a *tile* compared by one task.
A normal bucket is a single tile. Members already known to be connected form a *clique*. A bucket's
largest clique gets dedicated blocks that are never compared with each other, so a large cluster of
near-duplicates costs its size times the number of other members rather than its size squared. Tasks
emit edges as a spanning forest, so their output is linear in their input.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    sign,
    struct,
    when,
    zeroifnull,
)

from playtally.llm.arrays import concat_ranges, slices_by_size
from playtally.operators.joins import adaptive_join

_PAIRS_PER_BATCH = 250_000


def split_buckets_into_blocks(
    entries: DataFrame, member_col: str, block_size: int
) -> DataFrame:
    """Add each entry's ``block`` and ``meets``, the list of blocks to compare it with.

    ``entries`` has ``bucket, clique`` and should be materialized. Each pair in a bucket is compared
    once, unless both are in its largest non-null clique. Buckets with no such pairs are dropped.
    """
    clique_sizes = entries.dropna(subset="clique").groupBy("bucket", "clique").count()
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.max(struct("count", "clique")).alias("core")
    )
    buckets = (
        entries.groupBy("bucket")
        .count()
        .filter("count > 1")
        .join(largest_cliques, "bucket", "left")
        .select(
            "bucket",
            col("core.clique").alias("core"),
            ceil(expr("count - zeroifnull(core.count)") / block_size).alias("outer"),
            ceil(zeroifnull("core.count") / block_size).alias("inner"),
        )
    )
    n_other_blocks = col("outer")
    n_clique_blocks = col("inner")
    in_largest_clique = col("clique") == col("core")
    block = when(
        in_largest_clique, n_other_blocks + pmod(F.hash(member_col), n_clique_blocks)
    )
    n_paired_blocks = when(in_largest_clique, n_other_blocks).otherwise(
        n_other_blocks + n_clique_blocks
    )
    return adaptive_join(
        entries, buckets.filter(n_other_blocks > 0), "bucket", "inner"
    ).select(
        *entries.columns,
        block.otherwise(pmod(F.hash(member_col), n_other_blocks)).alias("block"),
        sequence(lit(0), n_paired_blocks - 1).alias("meets"),
    )


def partition_by_tile(entries: DataFrame) -> DataFrame:
    """Replicate each ``bucket, block, meets`` entry to its tiles, then partition and sort by tile.

    In the result, ``side`` is -1 or 1 in a two-block ``tile`` and 0 for a block paired with itself.
    """
    block = col("block")
    other_block = col("other")
    return (
        entries.withColumn("other", explode_outer("meets"))
        .withColumn(
            "tile",
            shiftleft(least(block, other_block), 32) + greatest(block, other_block),
        )
        .withColumn("side", sign(block - other_block).cast("tinyint"))
        .drop("block", "meets", "other")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
    )


def align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a task's input on tile boundaries, yielding each batch with its tile offsets."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        buckets = rows["bucket"].to_numpy()
        tiles = rows["tile"].to_numpy()
        is_boundary = (buckets[1:] != buckets[:-1]) | (tiles[1:] != tiles[:-1])
        starts = np.flatnonzero(np.concatenate([[True], is_boundary]))
        pending = [rows.slice(starts[-1])]
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def iter_tile_pairs(
    offsets: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of every candidate pair in each tile, in batches of bounded size."""
    sizes = np.diff(offsets)
    row_indices = np.arange(len(sides))
    ends = np.repeat(offsets[1:], sizes)
    right_counts = np.repeat(np.add.reduceat(sides > 0, offsets[:-1]), sizes)
    pair_counts = np.select(
        [sides == 0, sides < 0], [ends - row_indices - 1, right_counts]
    )
    for row_slice in slices_by_size(pair_counts, _PAIRS_PER_BATCH):
        counts = pair_counts[row_slice]
        yield np.repeat(row_indices[row_slice], counts), concat_ranges(
            ends[row_slice] - counts, counts
        )


class UnionFind:
    """Disjoint sets over the distinct members in a batch, with vectorized unions."""

    def __init__(self, members: np.ndarray) -> None:
        self.members, self.of_row = np.unique(members, return_inverse=True)
        self._parents = np.arange(len(self.members))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the sets containing the members at each pair of row indices."""
        left = self._parents[self.of_row[left_rows]]
        right = self._parents[self.of_row[right_rows]]
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self._parents[self._parents], self._parents
            ):
                self._parents = grandparents
            left = self._parents[left]
            right = self._parents[right]

    @property
    def roots(self) -> np.ndarray:
        """The root of each member's set, which is its smallest member."""
        return self.members[self._parents]


def with_group_minimum(
    nodes: DataFrame, components: DataFrame, key: str, value: str
) -> DataFrame:
    """Add ``lowest``: the minimum ``value`` in each node's component, or its own if it is isolated.

    ``nodes`` has one row per ``key``, and ``components`` has ``node, component``. Both should be
    materialized.
    """
    components = components.withColumnRenamed("node", key)
    component_values = components.join(nodes.select(key, value), key)
    min_by_component = component_values.groupBy("component").agg(
        F.min(value).alias("lowest")
    )
    min_by_node = adaptive_join(components, min_by_component, "component").drop(
        "component"
    )
    return nodes.join(min_by_node, key, "left").withColumn(
        "lowest", coalesce("lowest", value)
    )
