"""Test that sequence packing preserves every token, leaves no gaps and adds little padding."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from zlib import crc32

import numpy as np
import pytest

from playtally.llm.nnls import solve_nnls
from playtally.llm.packing import pack_documents, assign_chunks_to_sequences
from playtally.llm.packing_plan import enumerate_exact_packings, plan_packs
from playtally.llm.queries import packed_pieces, build_packing_layout
from playtally.llm.tokenizer import default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def validate_sequence_lengths(placements: list[tuple], window: int) -> list[int]:
    """Check ``sequence_id, offset, length`` rows for gaps and overlaps; return sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    assert all(sum(lengths) <= window for lengths in sequences.values())
    return [sum(lengths) for lengths in sequences.values()]


@pytest.mark.parametrize("window", [1, 2, 7, 32])
def test_enumerates_each_exact_packing_once(window):
    triples = combinations_with_replacement(range(window, -1, -1), 3)
    expected = [list(triple) for triple in triples if sum(triple) == window]
    assert sorted(enumerate_exact_packings(window).T.tolist()) == sorted(expected)


@pytest.mark.parametrize("seed", range(4))
def test_nnls_solution_is_optimal_and_sparse(seed):
    packings = enumerate_exact_packings(48)
    weights = np.arange(49) / 48
    target = np.random.default_rng(seed).integers(0, 10 ** (3 * seed + 1), 49)
    solution = solve_nnls(packings, weights, target)
    matrix = (packings[:, None] == np.arange(49)[:, None]).sum(axis=0)
    gradient = matrix.T @ (weights**2 * (matrix @ solution - target)) / target.max()
    assert solution.min() >= 0 and np.count_nonzero(solution) <= 48
    assert gradient.min() > -1e-6 and np.abs(gradient[solution > 0]).max() < 1e-6


@pytest.mark.parametrize("scale", [1, 3, 10**10])
def test_plan_matches_histogram_with_little_padding(scale):
    histogram = np.append(
        0, np.random.default_rng(1).poisson(scale * np.linspace(2, 0.5, 128))
    )
    packs = plan_packs(histogram)
    packed_counts = np.zeros_like(histogram)
    for lengths, repeats in packs:
        assert 0 < sum(lengths) <= 128 and repeats > 0
        np.add.at(packed_counts, list(lengths), repeats)
    assert np.array_equal(packed_counts, histogram)
    assert histogram @ np.arange(129) > 0.97 * 128 * sum(pack.repeats for pack in packs)


def test_every_token_is_in_exactly_one_chunk(spark, as_on_a_cluster):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 1023,
        " a" * 1024,
        prose(1, 30_000),
        *[prose(2, 30)] * 40,
    ]
    rows = [*enumerate(texts), (None, prose(3)), (3, "one"), (3, prose(4))]
    chunks_df = build_packing_layout(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (
            doc_id,
            start,
            len(chunk),
            crc32(np.array(chunk, "<u4").tobytes()),
            len(token_ids),
        )
        for (doc_id, _), token_ids in zip(
            rows, reference_token_ids(text for _, text in rows)
        )
        for start in range(0, len(token_ids), 1024)
        for chunk in [token_ids[start : start + 1024]]
    ]
    actual = collect_sorted_rows(chunks_df)
    assert_same_rows([row[:5] for row in actual], expected)
    validate_sequence_lengths([(row[5], row[6], row[2]) for row in actual], 1024)


def test_packing_efficiency_on_sample_data(spark, sample):
    placements = collect_sorted_rows(
        packed_pieces(spark, sample), "sequence_id", "offset", "length"
    )
    assert np.mean(validate_sequence_lengths(placements, 1024)) > 0.97 * 1024


def test_packed_sequences_round_trip_to_document_tokens(spark):
    texts = [prose(size, size) for size in range(12)]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), default_tokenizer_path(), window=64
    )
    actual = {}
    for _, data, doc_ids, lengths in collect_sorted_rows(packed_df):
        *chunks, padding = np.split(
            np.frombuffer(data, "<u4"), list(accumulate(lengths))
        )
        assert len(data) == 4 * 64 and not padding.any()
        actual |= {doc_id: chunk.tolist() for doc_id, chunk in zip(doc_ids, chunks)}
    assert actual == dict(enumerate(reference_token_ids(texts)))


def test_duplicate_chunks_get_distinct_placements(spark, as_on_a_cluster):
    chunks_df = spark.range(3000).selectExpr(
        "1 doc_id", "0 start", "5 length", "'x' offset", "7 row"
    )
    placements = collect_sorted_rows(
        assign_chunks_to_sequences(chunks_df, window=16),
        "sequence_id",
        "offset",
        "length",
        "row",
    )
    assert Counter(validate_sequence_lengths([row[:3] for row in placements], 16)) == {
        15: 1000
    }
    assert {row[3] for row in placements} == {7}


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert pack_documents(documents(spark, []), default_tokenizer_path()).isEmpty()
    with pytest.raises(ValueError, match="length of 1 to 8"):
        assign_chunks_to_sequences(
            make_df(spark, "doc_id int, start int, length int", [(1, 0, 9)]), window=8
        )
