"""Set similarity search using MinHash LSH banding (Broder, 1997), with exact candidate verification.

Sets are given as distinct ``owner, element`` rows and are never collected into arrays, so one huge
set costs no more than many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playtally.defaults import SEED
from playtally.operators.compact import compact_join
from playtally.operators.joins import adaptive_join, salted_join
from playtally.operators.skew import split_hot_keys
from playtally.session import estimate_partitions_by_size
from playtally.sources.scratch import materialize

BLOCK_SIZE = 1000

_PAIR_COLUMNS = ("a", "b", "size_a", "size_b")
_BITMAP_WORDS = 8


def find_similar_sets(
    members: DataFrame,
    min_similarity: float,
    min_shared: int,
    bands: int = 32,
    rows_per_band: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``a, b, shared, similarity`` for pairs of similar sets.

    Values are exact, but a few pairs may be missed. With the default bands, recall is 98.6% at a
    Jaccard similarity of 0.5, and only one pair in a billion is missed at 0.8. Any two sets that
    share a bucket are candidates, regardless of bucket size, and each pair is verified exactly.
    ``block_size`` only affects parallelism. ``members`` should be materialized.
    """
    non_hot, hot = split_hot_keys(members, "owner")
    # For non-hot sets, shuffle the elements: a task's partial signature is larger than its input.
    repartitioned = non_hot.repartition(estimate_partitions_by_size(members), "owner")
    signatures = _compute_signatures(repartitioned, bands, rows_per_band, min_shared)
    if hot is not None:
        signatures = signatures.union(
            _compute_signatures(hot, bands, rows_per_band, min_shared)
        )
    signatures = materialize(signatures)
    entries = signatures.select("owner", explode("keys").alias("key"))
    buckets = entries.groupBy("key").count().filter("count > 1")
    block_counts = buckets.select(
        "key", ceil(col("count") / block_size).alias("blocks")
    )
    entries = adaptive_join(entries, block_counts, "key", "inner")
    entries = materialize(
        adaptive_join(entries, signatures.drop("keys"), "owner", "inner")
    )
    pairs = _count_shared_elements(
        materialize(_find_candidate_pairs(entries, min_similarity, min_shared)), members
    )
    similarity = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    similar_pairs = pairs.filter(
        (col("shared") >= min_shared) & (similarity >= min_similarity)
    )
    return similar_pairs.select("a", "b", "shared", similarity.alias("similarity"))


def _compute_signatures(
    members: DataFrame, bands: int, rows_per_band: int, min_size: int
) -> DataFrame:
    """Return ``owner, size, keys, bitmap`` for each set, with one bucket key per band.

    The bitmap is a fingerprint of the set: each element flips one bit, chosen by its hash.
    """
    bit_mask_sql = f"if(pmod(element >> 6, {_BITMAP_WORDS}) = {{}}, shiftleft(1L, int(element & 63)), 0L)"
    bitmap_words = [
        bit_xor(expr(bit_mask_sql.format(word))) for word in range(_BITMAP_WORDS)
    ]
    hash_names = [f"min_{row}" for row in range(bands * rows_per_band)]
    min_hashes = [
        expr(f"min(hash(element, {row})) AS {name}")
        for row, name in enumerate(hash_names)
    ]
    bucket_keys = [
        xxhash64(lit(start), *hash_names[start : start + rows_per_band])
        for start in range(0, len(hash_names), rows_per_band)
    ]
    return (
        members.select("owner", xxhash64(lit(SEED), "element").alias("element"))
        .groupBy("owner")
        .agg(
            count("*").alias("size"), *min_hashes, array(*bitmap_words).alias("bitmap")
        )
        .filter(col("size") >= min_size)
        .select("owner", "size", array(*bucket_keys).alias("keys"), "bitmap")
    )


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the intersection size of two sets (Sandes, Teodoro and Melo, 2020).

    Each bit that differs between their bitmaps implies an element present in only one of the sets.
    """
    bit_diffs = (
        f"bit_count(bitmap_a[{word}] ^ bitmap_b[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    return expr(
        f"least(size_a, size_b, (size_a + size_b - {' - '.join(bit_diffs)}) div 2)"
    )


def _find_candidate_pairs(
    entries: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Return the pairs that share a bucket, pruned by set size and bitmap.

    A frequent element puts a constant fraction of all sets in one bucket. Those pairs are pruned as
    they are generated, before any shuffle.

    Each bucket is split into ``blocks``, and each pair of blocks gets its own join key.
    """
    own_block = pmod(F.hash("owner"), col("blocks"))
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    join_keys = ["key", "block_a", "block_b"]
    set_cols = "owner", "size", "bitmap"
    left = entries.select("key", own_block, all_blocks, *set_cols).toDF(
        *join_keys, "a", "size_a", "bitmap_a"
    )
    right = entries.select("key", all_blocks, own_block, *set_cols).toDF(
        *join_keys, "b", "size_b", "bitmap_b"
    )
    max_overlap = _overlap_upper_bound()
    may_be_similar = (
        max_overlap / (col("size_a") + col("size_b") - max_overlap) >= min_similarity
    )
    pairs = (
        left.join(right, join_keys)
        .filter("a < b")
        .filter((max_overlap >= min_shared) & may_be_similar)
    )
    return pairs.select(*_PAIR_COLUMNS).distinct()


def _count_shared_elements(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Add the exact number of ``shared`` elements to each candidate pair."""
    owners = materialize(
        candidates.select(explode(array("a", "b")).alias("owner")).distinct()
    )
    members = materialize(compact_join(members, owners, "owner", "inner"))
    members_a, members_b = (members.withColumnRenamed("owner", side) for side in "ab")
    return (
        salted_join(members_a, candidates, "a", "inner")
        .join(
            salted_join(members_b, candidates, "b", "left_semi"),
            ["b", "element"],
            "left_semi",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )
