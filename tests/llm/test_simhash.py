"""Test SimHash groups against a brute-force reference, and the Golay key collision guarantee."""

import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from playtally.llm.golay import fuzzy_keys, nearby_codewords
from playtally.llm.queries import near_duplicate_documents
from playtally.llm.simhash import drop_near_duplicates, simhash_groups
from playtally.llm.tables import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_component_ids,
    get_query_plan,
    prose,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(rows: list[tuple], max_distance: int = 4) -> list[tuple]:
    ids = [row[0] for row in rows]
    hashes = [reference_fingerprint(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]
    return list(
        zip(ids, [f"{h:016x}" for h in hashes], reference_component_ids(ids, edges))
    )


def make_near_duplicates(seed: int, num_words: int, count: int) -> list[str]:
    words = prose(seed, num_words).split()
    return [" ".join([*words[:i], "edit", *words[i + 1 :]]) for i in range(count)]


def test_words_at_hamming_distance_two_share_a_codeword():
    # The Golay code is linear, so testing one word per syndrome covers all words.
    words = np.arange(2048)
    original = nearby_codewords(words)
    assert set((original >= 0).sum(axis=1)) == {1, 6}
    for bit_a, bit_b in combinations(range(23), 2):
        flipped = nearby_codewords(words ^ 1 << bit_a ^ 1 << bit_b)
        assert (
            ((original[:, :, None] == flipped[:, None]) & (flipped[:, None] >= 0))
            .any(axis=(1, 2))
            .all()
        )


def test_fingerprints_within_hamming_distance_four_share_a_key():
    rng = np.random.default_rng(1)
    segments = (range(22), range(22, 43), range(43, 64))
    for flip_counts in (
        counts for counts in product(range(5), repeat=3) if sum(counts) <= 4
    ):
        fingerprints = rng.integers(-(2**63), 2**63, 200)
        bits_to_flip = [
            np.concatenate(
                [
                    rng.choice(segment, n, False)
                    for segment, n in zip(segments, flip_counts)
                ]
            )
            for _ in fingerprints
        ]
        flipped = fingerprints ^ [
            np.bitwise_or.reduce(np.int64(1) << bits) for bits in bits_to_flip
        ]
        keys, flipped_keys = (
            np.split(k, n.cumsum()[:-1])
            for k, n in map(fuzzy_keys, (fingerprints, flipped))
        )
        assert all(
            {*left} & {*right} for left, right in zip(keys, flipped_keys)
        ), flip_counts


def test_groups_match_brute_force_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c",
        "a b c d e",
        "so long " * 40_000 + prose(9, 300),
    ]
    texts += (
        make_near_duplicates(1, 200, 25)
        + make_near_duplicates(2, 60, 15)
        + [prose(3)] * 30
    )
    rows = [
        *zip(range(500, 0, -1), texts),
        (None, prose(3)),
        (None, prose(4)),
        (500, prose(5)),
    ]
    result_df = near_duplicate_documents(
        spark, stored(documents(spark, rows), tmp_path)
    )
    assert_same_rows(collect_sorted_rows(result_df), reference_groups(rows))


def test_oversized_buckets_preserve_all_matches(spark, as_on_a_cluster):
    rows = list(enumerate(make_near_duplicates(1, 300, 120)))
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in reference_groups(rows, max_distance=2)
    ]
    assert 1 < len({component_id for _, component_id in expected}) < 100
    result_df = simhash_groups(documents(spark, rows), max_distance=2, block_size=8)
    assert_same_rows(collect_sorted_rows(result_df, "doc_id", "component_id"), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = map(prose, range(4))
    rows = [
        (2, a),
        (1, a.upper()),
        (1, a.upper()),
        (None, a),
        (1, b),
        (None, c),
        (None, c),
        (2, d),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert deduped_df.columns == with_conflicting_columns(documents(spark, [])).columns
    expected = [(1, a.upper()), (1, b), (2, d), (None, c)]
    assert_same_rows(collect_sorted_rows(deduped_df, "doc_id", "text"), expected)


def test_texts_are_shuffled_once(spark, as_on_a_cluster, tmp_path):
    data_dir = stored(documents(spark, enumerate(map(prose, [1, 1, 2]))), tmp_path)
    deduped_df = drop_near_duplicates(read_corpus(spark, data_dir))
    assert get_query_plan(deduped_df).count(
        "hashpartitioning"
    ) == 2 and collect_sorted_rows(deduped_df, "doc_id") == [(0,), (2,)]


def test_ties_are_pruned_before_shuffle_and_broken_deterministically(
    spark, as_on_a_cluster
):
    rows = [(None, prose(1), "en", source) for source in "abcdefgh"]
    deduped_df, reversed_deduped_df = (
        drop_near_duplicates(documents(spark, ordering))
        for ordering in (rows, rows[::-1])
    )
    [retained_row] = collect_sorted_rows(deduped_df)
    assert collect_sorted_rows(reversed_deduped_df) == [retained_row]
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(deduped_df.select("*")), re.M
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert operators.count("Exchange") == 2


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="distances"):
        simhash_groups(documents(spark, []), max_distance=5)
