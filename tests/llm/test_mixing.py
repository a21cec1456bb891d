"""Test that source mixing meets manually calculated targets exactly."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from playtally.llm.mixing import cyclic_weights, mix_sources, apply_mix
from playtally.llm.prefix_sums import with_prefix_sum
from playtally.llm.queries import source_mixture
from tests.llm.support import (
    documents,
    get_query_plan,
    prose,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_sorted_rows


def make_weights_df(spark, **weights):
    return make_df(spark, "source string, weight double", weights.items())


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uffff", "😀", None]
    docs_df = documents(spark, [(1, "", None, source) for source in sources[::-1] * 2])
    assert collect_sorted_rows(cyclic_weights(docs_df)) == list(
        zip(sources, [5, 2, 1] * 3)
    )


def test_redistributes_excess_and_meets_budgets_exactly(
    spark, tmp_path, as_on_a_cluster
):
    # The budget is 150% of 2,400 words. Every source except c hits the two-epoch cap in turn.
    sizes = {"a": 100, "b": 300, "c": 1400, "d": 0, None: 600}
    targets = {"a": 200, "b": 600, "c": 1600, "d": 0, None: 1200}
    rows = [(None, None, None, "d"), (0, " ", None, "c")]
    for source, size in sizes.items():
        for n_words in [7, 13, 30] * (size // 50):
            rows.append((len(rows), prose(len(rows), n_words), None, source))
    mix_rows = collect_sorted_rows(
        source_mixture(spark, stored(documents(spark, rows), tmp_path))
    )
    words_by_source = Counter()
    for _, size, source_size, target, n_words, source in mix_rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert size <= n_words <= 2 * size
        words_by_source[source] += n_words
    assert len(mix_rows) == len(rows) and words_by_source == targets
    assert (
        sum(n_words % size > 0 for _, size, _, _, n_words, _ in mix_rows if size) <= 1
    )
    random.Random(1).shuffle(rows)
    assert (
        collect_sorted_rows(
            source_mixture(spark, stored(documents(spark, rows), tmp_path))
        )
        == mix_rows
    )


def test_apply_mix_truncates_duplicate_rows_to_exact_budget(spark):
    rows = [(None, " one\ttwo\n three ", None, "a")] * 100 + [
        (1, "left out", None, "b")
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mix_df = mix_sources(
        docs_df, make_weights_df(spark, a=1.0, b=-1.0, c=9.0), volume=350 / 302
    )
    assert Counter(collect_sorted_rows(apply_mix(mix_df), "text", "key", "`a.b`")) == {
        (" one\ttwo\n three ", "extra", "extra"): 116,
        (" one\ttwo", "extra", "extra"): 1,
    }


def test_sampling_with_duplicate_ids_is_independent_of_row_order(spark):
    rows = [(7, prose(seed, 10), None, "a") for seed in range(20)]
    weights_df = make_weights_df(spark, a=1.0)
    forward, backward = (
        collect_sorted_rows(
            mix_sources(documents(spark, ordered_rows), weights_df, 0.525),
            "text",
            "taken",
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward and sum(taken for _, taken in forward) == 105


def test_rows_with_null_ids_are_sampled_independently(spark, tmp_path):
    docs_df = documents(
        spark, [(None, prose(seed, 10 + seed % 2), None, "a") for seed in range(200)]
    )
    mix_df = mix_sources(docs_df, make_weights_df(spark, a=1.0), 0.5)
    sampled = Counter(
        size for size, taken in collect_sorted_rows(mix_df, "size", "taken") if taken
    )
    assert min(sampled[10], sampled[11]) >= 35
    mix_df = source_mixture(spark, stored(docs_df, tmp_path))
    upsampled = Counter(
        size
        for size, taken in collect_sorted_rows(mix_df, "size", "taken")
        if taken > size
    )
    assert min(upsampled[10], upsampled[11]) >= 35


def test_truncates_long_document_without_shuffling_text(spark):
    text = prose(1, 100_000)
    mix_df = mix_sources(
        documents(spark, [(1, text, None, "a")]), make_weights_df(spark, a=1.0), 0.75
    )
    assert "hashpartitioning" not in get_query_plan(mix_df)
    [(prefix,)] = collect_sorted_rows(apply_mix(mix_df), "text")
    assert text.startswith(prefix) and len(split_words(prefix)) == 75_000


def test_volume_is_capped_at_max_epochs(spark):
    docs_df = make_df(
        spark, "doc_id int, source string, tokens int", [(1, "a", 5), (2, "a", None)]
    )
    mix_df = mix_sources(
        docs_df, make_weights_df(spark, a=1.0), 9.0, max_epochs=3, size=col("tokens")
    )
    assert collect_sorted_rows(mix_df, "doc_id", "target", "taken") == [
        (1, 15.0, 15),
        (2, 15.0, 0),
    ]


def test_handles_empty_input(spark, tmp_path):
    assert source_mixture(spark, stored(documents(spark, []), tmp_path)).isEmpty()


def test_prefix_sums_accumulate_across_partitions(spark, as_on_a_cluster):
    df = spark.range(1000).selectExpr("id >= 900 AS late", "id", "2 AS value")
    actual = collect_sorted_rows(
        with_prefix_sum(df, "late", ["id"], "value", "before"), "id", "before"
    )
    assert actual == [(i, 2 * (i % 900)) for i in range(1000)]
