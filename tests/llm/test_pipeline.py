"""Test that each pipeline stage's output feeds the next. The email address is synthetic."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from playtally.llm.pii.scan import fit_tagger
from playtally.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    reference_token_ids,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

BLANK_TEXT_ROWS = [(1, None, None, None), (2, "", "en", "a"), (None, " \n", None, "a")]
LONG = (None, prose(1, 20_000), None, None)
REPEATED = (3, prose(2, 100), "en", "a")
EDGE_CASE_ROWS = [*BLANK_TEXT_ROWS, LONG, REPEATED, REPEATED]


@pytest.fixture(autouse=True)
def brief_training(monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "fit_tagger", partial(fit_tagger, steps=30))


def test_each_stage_consumes_previous_stage_output(spark):
    rows = [
        (doc_id, prose(doc_id, 100), "en", "ab"[doc_id % 2]) for doc_id in range(10)
    ]
    rows += [
        (10, prose(0, 100), "en", "b"),
        (11, prose(11).upper(), "en", "a"),
        rows[1],
    ]
    rows += [
        (12, prose(12, 99) + " ann@example.com"),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = documents(spark, rows)
    stage_outputs = []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents(spark, []).dtypes
        docs_df = materialize(stage_fn(spark, with_conflicting_columns(docs_df), ""))
        stage_outputs.append(collect_sorted_rows(docs_df))
    filtered, deduplicated, redacted, mixed, chunks = stage_outputs
    assert [row[0] for row in filtered] == [0, 1, *range(1, 11), 12]
    assert [row[0] for row in deduplicated] == [*range(10), 12]
    assert [row[:4] for row in redacted[:10]] == rows[:10]
    assert redacted[10][1] == prose(12, 99) + " [EMAIL]"
    words_by_source = Counter()
    for _, text, _, source, n_chars in mixed:
        words_by_source[source] += len(split_words(text))
        assert n_chars == len(text)
    assert words_by_source == {"a": 1000, "b": 450, None: 200}
    assert sum(row[2] for row in chunks) == sum(
        map(len, reference_token_ids(row[1] for row in mixed))
    )


def run_stage(spark, name, rows):
    return dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(documents(spark, rows)), ""
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", [LONG, REPEATED, REPEATED]),
        ("near_duplicates", [BLANK_TEXT_ROWS[0], LONG, REPEATED]),
        ("personal_data", EDGE_CASE_ROWS),
    ],
)
def test_cleaning_stage_handles_edge_case_rows(spark, name, expected):
    result_df = run_stage(spark, name, EDGE_CASE_ROWS)
    assert result_df.dtypes == documents(spark, []).dtypes
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "text", "lang", "source"), expected
    )


def test_mixing_stage_handles_edge_case_rows(spark):
    mixed = collect_sorted_rows(
        run_stage(spark, "source_mixing", EDGE_CASE_ROWS), "doc_id", "text"
    )
    sizes = Counter((doc_id, len(split_words(text))) for doc_id, text in mixed)
    # The budget is 150% of 20,200 words. Source a is capped at two epochs of its 200 words.
    assert sizes == {(3, 100): 4, (None, 20_000): 1, (None, 9_900): 1}


def test_packing_stage_handles_edge_case_rows(spark):
    chunks = collect_sorted_rows(
        run_stage(spark, "packing", EDGE_CASE_ROWS), "doc_id", "start", "length"
    )
    expected = [
        (row[0], start, min(len(token_ids) - start, 1024))
        for row, token_ids in zip(
            EDGE_CASE_ROWS, reference_token_ids(row[1] for row in EDGE_CASE_ROWS)
        )
        for start in range(0, len(token_ids), 1024)
    ]
    assert_same_rows(chunks, expected)


@pytest.mark.parametrize("name", ["personal_data", "packing"])
def test_stage_tolerates_invalid_utf8(spark, name):
    # Synthetic test data: the text is deliberately corrupted.
    docs_df = documents(spark, [(1, "")]).withColumn(
        "text", lit(b"ab \xff\xc3 cd").cast("string")
    )
    assert (
        materialize(dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")).count() == 1
    )


def test_output_is_empty_when_first_stage_drops_all_rows(spark, tmp_path):
    input_dir = stored(documents(spark, enumerate(EDGE_CASE_TEXTS)), tmp_path)
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
