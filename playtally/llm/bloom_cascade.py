"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017), in pure Spark SQL.

The first level stores the member keys. The second stores the first level's false positives from a
known *universe* of keys, the third stores the member keys that pass the second, and so on until a
level has no false positives. Lookups are then exact for keys in that universe. The cascade is a
plain column expression that takes a few bytes per member key, regardless of key length.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    when,
    xxhash64,
)

from playtally.sources.scratch import materialize_with_metrics

# Enough for about 20 million member keys.
MAX_BYTES = 64 << 20
ERROR_RATE = 1 / 64


class BloomLevel(NamedTuple):
    """A single Bloom filter, with its bitset serialized as comma-separated 64-bit words."""

    depth: int
    hashes: int
    bits: int
    words: str = ""

    def positions(self, key: Column) -> Column:
        """Return the bit positions for a key. Hashes are salted with the level's depth."""
        hash_indices = sequence(lit(1), lit(self.hashes))
        return transform(
            hash_indices,
            lambda i: pmod(xxhash64(lit(self.depth), i, key), lit(self.bits)),
        )

    def admits(self, key: Column) -> Column:
        """Check whether all the key's bits are set. The optimizer constant-folds the bitset."""
        words = split(lit(self.words), ",").cast("array<bigint>")
        return forall(
            self.positions(key),
            lambda bit: getbit(words[shiftright(bit, 6).cast("int")], bit % 64) == 1,
        )


def cascade_contains(cascade: Sequence[BloomLevel], key: Column) -> Column:
    """Check whether a key from the cascade's universe is a member.

    The first level that rejects the key determines the result.
    """
    is_member = lit(len(cascade) % 2 == 1)
    for level in reversed(cascade):
        is_member = when(level.admits(key), is_member).otherwise(level.depth % 2 == 1)
    return is_member


def build_cascade(
    members_df: DataFrame,
    universe_df: DataFrame,
    error_rate: float = ERROR_RATE,
    max_bytes: int = MAX_BYTES,
) -> list[BloomLevel]:
    """Build a cascade that separates the keys in ``members_df`` from the rest of ``universe_df``.

    Both DataFrames have a single non-null ``key`` column and may contain duplicates. The universe
    is scanned twice, and only keys that pass the first level are shuffled. That level is sized to
    yield fewer false positives than there are member keys. Raises ``ValueError`` if the cascade
    would exceed ``max_bytes``.
    """
    included_df, num_keys = _stage_and_count(members_df.distinct())
    universe_size = universe_df.agg(approx_count_distinct("key")).first()[0]
    level_error_rate = min(error_rate, num_keys / max(2 * universe_size, 1))
    cascade, excluded_df = [], None
    while num_keys:
        level = _create_empty_level(len(cascade), num_keys, level_error_rate)
        if sum(bloom_filter.bits for bloom_filter in [*cascade, level]) > 8 * max_bytes:
            raise ValueError(f"the filter cascade needs more than {max_bytes} bytes")
        cascade.append(_populate_level(level, included_df))
        passes_filter = cascade[-1].admits(col("key"))
        if excluded_df is None:
            false_positives_df = (
                universe_df.filter(passes_filter).distinct().exceptAll(included_df)
            )
        else:
            false_positives_df = excluded_df.filter(passes_filter)
        excluded_df = included_df
        level_error_rate = error_rate
        included_df, num_keys = _stage_and_count(false_positives_df)
    return cascade


def _stage_and_count(keys_df: DataFrame) -> tuple[DataFrame, int]:
    staged_df, metrics = materialize_with_metrics(keys_df, keys=count("*"))
    return staged_df, metrics["keys"]


def _create_empty_level(depth: int, num_keys: int, error_rate: float) -> BloomLevel:
    num_hashes = math.ceil(-math.log2(error_rate))
    return BloomLevel(
        depth, num_hashes, 64 * math.ceil(num_keys * num_hashes / math.log(2) / 64)
    )


def _populate_level(level: BloomLevel, keys_df: DataFrame) -> BloomLevel:
    nonzero_words_df = (
        keys_df.select(explode(level.positions(col("key"))).alias("bit"))
        .groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
    )
    words = ["0"] * (level.bits // 64)
    for index, word in nonzero_words_df.collect():
        words[index] = str(word)
    return level._replace(words=",".join(words))
