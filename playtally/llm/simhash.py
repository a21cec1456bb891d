"""Near-duplicate detection with SimHash (Charikar, 2002), bucketed by Golay-code fuzzy keys.

Fingerprints are first deduplicated into graph nodes, so exact duplicates add no downstream cost.
Nodes are bucketed by their keys (see ``golay``), and Hamming distances are verified inside the
tasks. The search is exact: no pair within the distance threshold is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    isnull,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from playtally.llm.arrays import to_list_array
from playtally.llm.columns import content_hash, text_or_empty
from playtally.llm.golay import MAX_DISTANCE, fuzzy_keys
from playtally.llm.tiles import (
    UnionFind,
    split_buckets_into_blocks,
    partition_by_tile,
    iter_tile_pairs,
    align_batches_to_tiles,
    with_group_minimum,
)
from playtally.operators.graph import connected_components
from playtally.operators.joins import adaptive_join
from playtally.operators.ranking import get_top_k_per_group
from playtally.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
BLOCK_SIZE = 1024

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_SAMPLED_PER_BLOCK = 16


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Transitively group ``doc_id, text`` rows with fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``text_hash``, the signed ``fingerprint``,
    ``component_id`` (the group's minimum id) and ``leads``, which flags the group's first document
    by id, then text hash, and its exact duplicates. ``block_size`` only affects partitioning.

    Null texts and texts with no words have fingerprint zero and are matched like any other. A text
    shorter than a shingle counts as one shingle, and long texts are not truncated. Rows that share
    an id remain separate documents. Null ids sort last, so ``component_id`` is null only if the
    group has no other id. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances of 0 to {MAX_DISTANCE} bits")
    fingerprint = simhash_fingerprint(text_or_empty(), shingle_words).alias(
        "fingerprint"
    )
    fingerprinted = materialize(
        docs.select(_document_key().alias("document"), fingerprint)
    )
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components = _find_components(nodes.select("fingerprint"), max_distance, block_size)
    groups = with_group_minimum(nodes, components, "fingerprint", "first").drop("first")
    return adaptive_join(fingerprinted, groups, "fingerprint").select(
        "document.doc_id",
        "document.text_hash",
        "fingerprint",
        col("lowest.doc_id").alias("component_id"),
        (col("document") == col("lowest")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``simhash_groups``.

    Among rows with the same id and text, the one with the lowest full-row hash is kept. These are
    deduplicated within each task before the shuffle, so heavily repeated rows don't cause skew.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    representatives, metrics = materialize_with_metrics(
        groups.filter("leads")
        .groupBy(_document_key(col("text_hash")).alias("document"))
        .count(),
        repeated=count_if(col("count") > 1),
    )
    # Materialized struct fields are nullable. An implicit cast in the join would add a shuffle.
    document_key = _document_key().cast(representatives.schema["document"].dataType)
    keyed_docs = docs.select(document_key.alias("document"), struct("*").alias("row"))
    if not metrics["repeated"]:
        return keyed_docs.join(representatives, "document", "left_semi").select("row.*")
    # Use an inner join: the optimizer would push a semi join and its shuffle below the top-k.
    deduplicated = get_top_k_per_group(
        keyed_docs, ["document"], [content_hash(col("row"))], 1
    )
    return deduplicated.join(representatives, "document").select("row.*")


def simhash_fingerprint(text: Column, shingle_words: int) -> Column:
    """Return the bitwise strict majority of the XXH64 hashes of a text's lowercased shingles."""

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _document_key(text_hash: Column | None = None) -> Column:
    """Build a key that identifies documents even with duplicate or null ids. Null ids sort last."""
    text_hash = xxhash64("text") if text_hash is None else text_hash
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", text_hash.alias("text_hash")
    )


def _with_buckets(nodes: DataFrame) -> DataFrame:
    @arrow_udf("array<bigint>")
    def compute_bucket_keys(fingerprints: pa.Array) -> pa.Array:
        return to_list_array(*fuzzy_keys(fingerprints.to_numpy()))

    # explode_outer avoids the inferred filter that would evaluate the UDF a second time.
    return nodes.withColumn("bucket", explode_outer(compute_bucket_keys("fingerprint")))


def _find_components(nodes: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Return materialized ``node, component`` rows for fingerprints with at least one edge.

    Oversized buckets, detected by sampling, are first compared only within their blocks. This
    connects most of a large near-duplicate cluster, and a second pass compares across components.
    """

    def find_edges(entries: DataFrame, between: str) -> DataFrame:
        verify = partial(_verify_tiles, between=between, max_distance=max_distance)
        return partition_by_tile(entries).mapInArrow(verify, "src bigint, dst bigint")

    sample_modulus = max(block_size // _SAMPLED_PER_BLOCK, 1)
    hot_buckets, metrics = materialize_with_metrics(
        _with_buckets(nodes.filter(xxhash64("fingerprint") % sample_modulus == 0))
        .groupBy("bucket")
        .agg(ceil(count("*") * sample_modulus / block_size).alias("blocks"))
        .filter("blocks > 1"),
        buckets=count("*"),
    )
    block = zeroifnull(pmod(F.hash("fingerprint"), col("blocks")))
    entries = adaptive_join(_with_buckets(nodes), hot_buckets, "bucket").select(
        "bucket", "fingerprint", block.alias("block"), array(block).alias("meets")
    )
    components = materialize(connected_components(find_edges(entries, "fingerprint")))
    if not metrics["buckets"]:
        return components
    labeled = nodes.join(
        components.toDF("fingerprint", "clique"), "fingerprint", "left"
    )
    labeled = labeled.withColumn("clique", coalesce("clique", "fingerprint"))
    hot_entries = materialize(
        adaptive_join(_with_buckets(labeled), hot_buckets, "bucket", "left_semi")
    )
    new_edges, metrics = materialize_with_metrics(
        find_edges(
            split_buckets_into_blocks(hot_entries, "fingerprint", block_size), "clique"
        ),
        links=count("*"),
    )
    return (
        materialize(connected_components(new_edges.union(components)))
        if metrics["links"]
        else components
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], between: str, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of rows within ``max_distance``, using ``between`` as the node id."""
    for batch, offsets in align_batches_to_tiles(batches):
        union_find = UnionFind(batch[between].to_numpy())
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for left, right in iter_tile_pairs(offsets, batch["side"].to_numpy()):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            union_find.link(left[is_match], right[is_match])
        non_root = union_find.members != union_find.roots
        yield pa.record_batch(
            {"src": union_find.members[non_root], "dst": union_find.roots[non_root]}
        )
